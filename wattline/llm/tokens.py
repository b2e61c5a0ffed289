"""Vectorised tokenisation and hashing of text batches, without a Python object per token."""

import functools
import sys
import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

_SEPARATOR, _WORD, _SYMBOL = 0, 1, 2
_WHITESPACE = " \t\n\v\f\r"
_CODE_POINT_BITS = 21


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijection on uint64 that mixes every input bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


@functools.cache
def between_blanks() -> np.ndarray:
    """Return a character class table that splits tokens on ASCII whitespace only."""
    char_classes = np.full(sys.maxunicode + 1, _WORD, np.uint8)
    char_classes[list(map(ord, _WHITESPACE))] = _SEPARATOR
    return char_classes


@functools.cache
def by_category(words: str, symbols: str = "") -> np.ndarray:
    """Build a character class table from Unicode major categories, such as "LM" for letters."""
    char_classes = np.full(sys.maxunicode + 1, _SEPARATOR, np.uint8)
    char_classes[np.isin(_unicode_major_categories(), list(words.encode()))] = _WORD
    char_classes[np.isin(_unicode_major_categories(), list(symbols.encode()))] = _SYMBOL
    return char_classes


@functools.cache
def _unicode_major_categories() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((ord(category[0]) for category in categories), np.uint8)


@dataclass(frozen=True)
class Tokens:
    """A tokenised batch of texts. A token is a maximal run of one non-separator character class.

    `points` holds the code points of all texts, with a space before and after each. Token `i` is
    `points[starts[i]:ends[i]]`, and text `t` has the tokens from `bounds[t]` to `bounds[t + 1]`.
    """

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_classes: np.ndarray) -> Self:
        """Tokenise non-null texts using a lookup table from code point to character class."""
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        class_ids = char_classes.take(code_points)
        run_starts = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        token_runs = np.flatnonzero(class_ids[run_starts] != _SEPARATOR)
        starts = run_starts[token_runs]
        text_starts = np.cumsum([0, *(len(string) + 1 for string in strings)])
        return cls(
            code_points,
            starts,
            run_starts[token_runs + 1],
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array with one value per token into one view per text."""
        return np.split(values, self.bounds[1:-1])

    def hashes(self, prefix_len: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first `prefix_len` characters."""
        ends = (
            self.ends
            if prefix_len is None
            else np.minimum(self.ends, self.starts + prefix_len)
        )
        return splitmix64(
            self._running_hash[ends - 1] - self._running_hash[self.starts - 1]
        )

    @functools.cached_property
    def _running_hash(self) -> np.ndarray:
        """Prefix sums of the hash of each (position in token, code point) pair."""
        segment_starts = np.concatenate([[0], self.starts])
        positions = np.arange(len(self.points))
        positions -= np.repeat(
            segment_starts, np.diff(segment_starts, append=len(self.points))
        )
        positions <<= _CODE_POINT_BITS
        positions |= self.points
        return np.cumsum(splitmix64(positions.view(np.uint64)))
