"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the
encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A
nondeterministic transducer can therefore propose token boundaries and validate each candidate
against the previous token. A deterministic state is the set of active candidates, each with its
pending output. Tokens are emitted as soon as all candidates agree on them, so the required
lookahead depends on the vocabulary and not on the text.
"""

import marshal
import math
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, pairwise, takewhile

# The input alphabet is the 256 byte values plus this end-of-input marker.
END_SYMBOL = 256
_ALPHABET_SIZE = END_SYMBOL + 1
_ID_BYTES = array("i").itemsize

# States are stored as serialised candidate lists, which takes a fifth of the memory. Version 2 of
# the marshal format has no back-references, so equal values serialise to equal bytes.
_MARSHAL_VERSION = 2
_START_STATE = marshal.dumps([], _MARSHAL_VERSION)

# A candidate is validated early once at most this many tokens could complete it.
_MAX_LOOKAHEAD_CHECKS = 40

# A candidate tokenisation: packed ids not yet emitted, the last complete token if it still
# constrains the next one, and the bytes read since.
type _Guess = tuple[bytes, bytes, bytes]

# The merge history of one end of a token: each successive part at that end, followed by the
# highest rank among the merges up to its replacement.
type _Edge = tuple[bytes | float, ...]


class Transducer:
    """A BPE encoder for the given merge ranks. Token ids are packed as 32-bit integers.

    The first `max_arcs` arcs are cached, as they tend to be the most common; later ones are rebuilt
    on each use. After twenty times as many builds, the cache is reset in case the input has drifted.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 340_000):
        self._ranks = ranks
        self._max_arcs = max_arcs
        self._stems = set(ranks)
        self._stems.update(
            token[:size] for token in ranks for size in range(1, len(token))
        )
        self._tokens = sorted(ranks)
        self._edges = _TokenEdges(ranks)
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece of text as packed token ids."""
        if self._arcs_built > 20 * self._max_arcs:
            self._forget()
        if piece in self._ranks and not self._is_reachable(piece):
            # No merge sequence produces this token, so it can only match an entire piece.
            return self._packed(piece)
        return b"".join(self.run((*piece, END_SYMBOL)))

    def run(self, symbols: Iterable[int]) -> Iterator[bytes]:
        """Yield the packed token ids finalised by each input symbol."""
        state, arcs = _START_STATE, self._arcs
        for symbol in symbols:
            state, emitted = arcs[symbol].get(state) or self._build_arc(state, symbol)
            yield emitted

    def _forget(self) -> None:
        # Intern states and outputs so that arcs share one object per distinct value.
        self._shared = {_START_STATE: _START_STATE}
        self._arcs: list[dict[bytes, tuple[bytes, bytes]]] = [
            {} for _ in range(_ALPHABET_SIZE)
        ]
        self._arcs_built = 0

    def _build_arc(self, state: bytes, symbol: int) -> tuple[bytes, bytes]:
        candidates, emitted = self._advance(marshal.loads(state), symbol)
        next_state = marshal.dumps(candidates, _MARSHAL_VERSION)
        self._arcs_built += 1
        if self._arcs_built > self._max_arcs:
            return next_state, emitted
        intern = self._shared.setdefault
        arc = self._arcs[symbol][state] = intern(next_state, next_state), intern(
            emitted, emitted
        )
        return arc

    def _advance(
        self, candidates: list[_Guess], symbol: int
    ) -> tuple[list[_Guess], bytes]:
        """Consume a symbol and return the remaining candidates and the ids they all agree on."""
        ids, last_token = self._close(candidates)
        if symbol == END_SYMBOL:
            return [], ids
        byte, active, common_ids = symbol.to_bytes(), [], ids
        for pending, previous, prefix in candidates:
            prefix += byte
            if (
                prefix in self._stems
                and (previous := self._check_ahead(previous, prefix)) is not None
            ):
                active.append((pending, previous, prefix))
                while not pending.startswith(common_ids):
                    common_ids = common_ids[:-_ID_BYTES]
        active.append((ids, last_token, byte))
        return [
            (pending[len(common_ids) :], previous, prefix)
            for pending, previous, prefix in active
        ], common_ids

    def _close(self, candidates: list[_Guess]) -> tuple[bytes, bytes]:
        """Return the ids and last token of the one candidate that is valid if a token ends here."""
        for pending, previous, prefix in candidates:
            is_token = prefix in self._ranks and self._is_reachable(prefix)
            if is_token and (not previous or self._stay_apart(previous, prefix)):
                return pending + self._packed(prefix), prefix
        return b"", b""

    def _check_ahead(self, previous: bytes, prefix: bytes) -> bytes | None:
        """Check whether the tokens starting with `prefix` may follow `previous`.

        Return None if none may, empty bytes if all may, and `previous` if still undecided. This
        allows output to be emitted sooner and merges equivalent states.
        """
        start = bisect_left(self._tokens, prefix)
        tokens = self._tokens[start : start + _MAX_LOOKAHEAD_CHECKS + 1]
        if not previous or tokens[-1].startswith(prefix):
            return previous
        may_follow = self._stay_apart(previous, tokens[0])
        for token in takewhile(lambda token: token.startswith(prefix), tokens[1:]):
            if self._stay_apart(previous, token) != may_follow:
                return previous
        return b"" if may_follow else None

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Replay two tokens' merges in rank order and check that no merge crosses the boundary."""
        left_iter = iter(self._edges[left][1])
        right_iter = iter(self._edges[right][0])
        left_part = next(left_iter)
        left_rank = next(left_iter)
        right_part = next(right_iter)
        right_rank = next(right_iter)
        while True:
            boundary_rank = self._ranks.get(left_part + right_part, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_part = next(right_iter)
                right_rank = next(right_iter)
            elif left_rank < math.inf:
                left_part = next(left_iter)
                left_rank = next(left_iter)
            else:
                return True

    def _is_reachable(self, token: bytes) -> bool:
        left_edge, _ = self._edges[token]
        return left_edge[-2] == token

    def _packed(self, token: bytes) -> bytes:
        return array("i", [self._ranks[token]]).tobytes()


class _TokenEdges(dict[bytes, tuple[_Edge, _Edge]]):
    """A cache of each token's left and right edge, computed from the merges on first access."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__()
        self._ranks = ranks
        self._parts: dict[bytes, bytes] = {}

    def __missing__(self, token: bytes) -> tuple[_Edge, _Edge]:
        parts = [byte.to_bytes() for byte in token]
        left_edge = {}
        right_edge = {}
        while True:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            min_rank = min(ranks, default=math.inf)
            for edge, part in ((left_edge, parts[0]), (right_edge, parts[-1])):
                edge[part] = max(edge.get(part, min_rank), min_rank)
            if min_rank == math.inf:
                return self.setdefault(
                    token, (self._flat(left_edge), self._flat(right_edge))
                )
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _flat(self, edge: Mapping[bytes, float]) -> _Edge:
        pairs = (
            (self._parts.setdefault(part, part), rank) for part, rank in edge.items()
        )
        return tuple(chain.from_iterable(pairs))
