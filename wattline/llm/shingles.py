"""Shingling, MinHash signatures, and near-duplicate matching within one size-bounded tile."""

import functools
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattline.llm.tokens import Tokens, between_blanks, splitmix64
from wattline.llm.workers import to_list_array

SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature array<bigint>"

_MAX_PRODUCTS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection over shingles of `words` words.

    Two texts are near-duplicates if their Jaccard similarity is at least `percent` percent.
    Signatures have `coordinates` values, of which the first `screening` are used as a prefilter.
    In each of the two stages, the false negative rate at the threshold is at most `miss`.
    """

    words: int = 5
    percent: int = 75
    coordinates: int = 128
    screening: int = 32
    miss: float = 1e-7

    def least_collisions(self, coordinates: int) -> int:
        """Return the minimum number of matching coordinates, derived from the binomial tail."""
        return _min_collisions(coordinates, self.percent / 100, self.miss)

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's shingle count, 128-bit shingle set digest and screening signature."""
        return _compute_minhash_sketches(self._shingle_sets(texts), self.screening)

    def describe(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the `sketch` columns with the full signature, plus the `shingles` themselves."""
        shingle_sets = self._shingle_sets(texts)
        return _compute_minhash_sketches(shingle_sets, self.coordinates) | {
            "shingles": shingle_sets
        }

    def link(self, tile: pa.Table) -> pa.Table:
        """Merge the components connected by near-duplicate pairs in a tile.

        Each probe is compared with the targets not yet in its component. Candidates with enough
        signature collisions are verified by exact Jaccard similarity. The result maps each former
        root (`node`) to the smallest `root` of its merged component.
        """
        ids, roots, sizes, is_prober, is_probe, is_target = (
            tile[name].to_numpy()
            for name in (
                "doc_id",
                "root",
                "n_shingles",
                "is_prober",
                "is_probe",
                "is_target",
            )
        )
        signatures = pc.list_flatten(tile["signature"]).to_numpy().reshape(len(ids), -1)
        encoded = pc.list_flatten(tile["shingles"]).combine_chunks().dictionary_encode()
        shingle_sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
        in_probe = np.zeros(len(encoded.dictionary), bool)
        min_collisions = self.least_collisions(self.coordinates)
        new_roots = roots.copy()

        for probe in np.flatnonzero(is_probe):
            is_reverse_pair = is_prober & (ids < ids[probe])
            candidates = np.flatnonzero(
                is_target & ~is_reverse_pair & (new_roots != new_roots[probe])
            )
            candidates = candidates[
                (signatures[candidates] == signatures[probe]).sum(axis=1)
                >= min_collisions
            ]
            if not candidates.size:
                continue
            in_probe[shingle_sets[probe]] = True
            is_shared = in_probe[np.concatenate([shingle_sets[i] for i in candidates])]
            in_probe[shingle_sets[probe]] = False
            overlap = np.add.reduceat(
                is_shared, np.cumsum(sizes[candidates]) - sizes[candidates]
            )
            matches = candidates[
                100 * overlap
                >= self.percent * (sizes[probe] + sizes[candidates] - overlap)
            ]
            roots_to_merge = np.unique(new_roots[[probe, *matches]])
            new_roots[np.isin(new_roots, roots_to_merge)] = roots_to_merge[0]

        nodes, first_idx = np.unique(roots, return_index=True)
        return pa.table({"node": nodes, "root": new_roots[first_idx]}).filter(
            nodes != new_roots[first_idx]
        )

    def _shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct 64-bit shingle hashes of each text."""
        tokens = Tokens.of(pc.ascii_lower(texts), between_blanks())
        # Zero-pad each text so that one with too few words still produces a single shingle.
        padded = np.insert(tokens.hashes(), np.repeat(tokens.bounds[1:], self.words), 0)
        hashes = padded
        for offset in range(1, self.words):
            hashes = splitmix64(hashes[:-1]) ^ padded[offset:]
        starts = tokens.bounds[:-1] + self.words * np.arange(len(texts))
        ends = starts + np.maximum(tokens.counts - self.words + 1, tokens.counts > 0)
        shingle_sets = [
            _sorted_unique(hashes[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64), list(map(len, shingle_sets))
        )


@functools.cache
def _min_collisions(coordinates: int, agree: float, miss: float) -> int:
    probabilities = (
        math.comb(coordinates, count)
        * agree**count
        * (1 - agree) ** (coordinates - count)
        for count in range(coordinates)
    )
    if min_collisions := sum(tail <= miss for tail in accumulate(probabilities)):
        return min_collisions
    raise ValueError(
        f"{coordinates} coordinates are too few for a similarity of {agree}"
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _compute_minhash_sketches(
    shingle_sets: pa.ListArray, coordinates: int
) -> dict[str, pa.Array]:
    """Compute the size, digest and MinHash signature of each shingle set.

    Shingle hashes are already random, so one odd multiplier per coordinate permutes them well.
    """
    hashes = shingle_sets.values.to_numpy().view(np.uint64)
    offsets = shingle_sets.offsets.to_numpy()
    non_empty = np.flatnonzero(np.diff(offsets))
    multipliers = splitmix64(np.arange(coordinates, dtype=np.uint64))[:, None] | 1
    signatures = np.zeros((coordinates, len(shingle_sets)), np.uint64)
    step = 1 + _MAX_PRODUCTS_PER_BATCH // (1 + len(hashes))
    for start in range(0, coordinates, step):
        permuted = multipliers[start : start + step] * hashes
        signatures[start : start + step, non_empty] = np.minimum.reduceat(
            permuted, offsets[non_empty], 1
        )
    digests = np.zeros((len(shingle_sets), 2), np.uint64)
    digests[non_empty] = np.add.reduceat(
        [hashes, splitmix64(hashes)], offsets[non_empty], axis=1
    ).T
    return {
        "n_shingles": pc.list_value_length(shingle_sets).cast(pa.int64()),
        "digest": pa.array([digest.tobytes() for digest in digests], pa.binary()),
        "signature": to_list_array(
            signatures.T.ravel().view(np.int64), [coordinates] * len(shingle_sets)
        ),
    }
