"""Tests for winnowing: parity with a sequential reference implementation, and match guarantees."""

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, collect_rows
from tests.llm.corpora import LONG_TEXTS, documents, generate_text
from wattline.llm import winnowing

UINT64_MASK = 2**64 - 1

# (prefix length in words, language) for each of two texts that share a token sequence.
SIDES = [(10, "north"), (25, "east")]


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) & UINT64_MASK


def reference_rolling_hashes(values, k):
    """Yield k-gram hashes sequentially: rotate the state, then XOR in the new value and XOR out the oldest."""
    values = [value & UINT64_MASK for value in values] + [0] * (k - len(values)) * bool(
        values
    )
    state = 0
    for i, value in enumerate(values):
        state = (
            rotate_left(state, 1)
            ^ value
            ^ (rotate_left(values[i - k], k) if i >= k else 0)
        )
        if i >= k - 1:
            yield state


def reference_winnow(hashes, window):
    starts = range(max(len(hashes) - window + 1, bool(hashes)))
    window_ranges = (range(start, min(start + window, len(hashes))) for start in starts)
    return sorted(
        {min(reversed(indices), key=hashes.__getitem__) for indices in window_ranges}
    )


def evaluate_on_arrays(spark, arrays, expression):
    df = spark.createDataFrame(zip(arrays), "numbers array<bigint>")
    return [result for (result,) in collect_rows(df.select(expression))]


@pytest.mark.parametrize("k", [1, 2, 5, 8, 11])
def test_rolling_hashes_match_reference(spark, k):
    rng = random.Random(k)
    arrays = [[rng.getrandbits(64) - 2**63 for _ in range(size)] for size in range(30)]
    actual = evaluate_on_arrays(
        spark, arrays, winnowing.rolling_hashes(F.col("numbers"), k)
    )
    assert [[value & UINT64_MASK for value in row] for row in actual] == [
        [*reference_rolling_hashes(a, k)] for a in arrays
    ]


@pytest.mark.parametrize("window", [1, 3, 4, 7])
def test_selects_rightmost_minimum_of_each_window(spark, window):
    rng = random.Random(window)
    arrays = [[rng.randrange(-2, 2) for _ in range(size)] for size in range(40)]
    actual = evaluate_on_arrays(
        spark, arrays, winnowing.winnow(F.col("numbers"), window)
    )
    for hashes, fingerprints in zip(arrays, actual, strict=True):
        assert fingerprints == [
            {"position": i, "hash": hashes[i]} for i in reference_winnow(hashes, window)
        ]


def test_detects_shared_sequence_of_guaranteed_length_at_correct_offset(spark):
    rng, pairs = random.Random(1), []
    for pair_idx in range(100):
        shared_text = " ".join(
            f"w{pair_idx}x{i}" for i in range(7 if pair_idx % 2 else 3)
        )
        pairs.append(
            [
                f"{generate_text(rng, n, lang)} {shared_text} {generate_text(rng, 9, lang)}"
                for n, lang in SIDES
            ]
        )
    pairs_df = create_df(spark, "one string, other string", pairs)
    fingerprints_df = pairs_df.withColumns(
        {name: winnowing.fingerprint(F.col(name)) for name in pairs_df.columns}
    )
    for pair_idx, (left, right) in enumerate(collect_rows(fingerprints_df)):
        matches = [(a, b) for a in left for b in right if a["hash"] == b["hash"]]
        offsets = {b["position"] - a["position"] for a, b in matches}
        assert offsets == ({15} if pair_idx % 2 else set())


def test_jaccard_similarity_ignores_formatting_and_handles_empty_texts(spark):
    pairs = [
        ("One, two;\nTHREE", "one two three"),
        (None, "?!"),
        ("", "word"),
        ("one", "two"),
    ]
    pairs_df = create_df(spark, "one string, other string", pairs)
    similarity = winnowing.jaccard_similarity(
        *[winnowing.fingerprint(F.col(name)) for name in pairs_df.columns]
    )
    assert collect_rows(pairs_df.select(similarity)) == [(1,), (1,), (0,), (0,)]


def test_fingerprints_cover_long_texts_without_truncation(spark):
    docs_df = documents(spark, LONG_TEXTS[:2])
    result_df = winnowing.with_fingerprints(
        docs_df, k=5, window=6, tokens=winnowing.CHARACTER_PATTERN
    )
    for text, positions in collect_rows(result_df, "text", "fingerprint.position"):
        assert positions == list(range(5, len(text) - 4))
