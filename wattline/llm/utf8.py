"""Incremental decoding of token ids to text, handling tokens that split a UTF-8 character."""

import functools
from collections.abc import Mapping, Sequence

import numpy as np

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_CONTINUATION_BYTES = range(0x80, 0xC0)

# Well-formed UTF-8 sequences per the Unicode standard: lead bytes and their continuation ranges.
_VALID_SEQUENCES = (
    (range(0x00, 0x80), ()),
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: continuations
    for lead_bytes, continuations in _VALID_SEQUENCES
    for byte in lead_bytes
}


@functools.lru_cache(maxsize=1 << 16)
def _advance(begun: bytes, data: bytes) -> tuple[bytes, str]:
    """Feed `data` to the UTF-8 state machine and return the next state and the decoded text.

    The state, `begun`, holds the bytes of an incomplete character. Each maximal subpart of an
    ill-formed sequence is replaced with one U+FFFD.
    """
    output = []
    for byte in data:
        if begun and byte not in _CONTINUATIONS_BY_LEAD_BYTE[begun[0]][len(begun) - 1]:
            output.append(_REPLACEMENT_CHAR)
            begun = b""
        begun += byte.to_bytes()
        continuations = _CONTINUATIONS_BY_LEAD_BYTE.get(begun[0])
        if continuations is None or len(begun) > len(continuations):
            output.append(
                _REPLACEMENT_CHAR if continuations is None else begun.decode()
            )
            begun = b""
    return begun, "".join(output)


class TokenDecodeTable:
    """Maps token ids to bytes, and to text if valid UTF-8. Unknown ids use the last entry."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.data = [_REPLACEMENT_CHAR.encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            self.data[rank] = token
        texts = [token.decode(errors="ignore") for token in self.data]
        self.texts = np.array(texts, dtype=object)
        self.is_whole = np.array(
            [
                text.encode() == token != b""
                for text, token in zip(texts, self.data, strict=True)
            ]
        )


class StreamDecoder:
    """Decodes one stream of token ids. The output does not depend on how the input is chunked."""

    def __init__(self, tokens: TokenDecodeTable):
        self._tokens = tokens
        self._begun = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode the next chunk of ids and return the characters it completes.

        With no bytes buffered, a valid UTF-8 token has a precomputed output and leaves the buffer
        empty, so the state machine runs only on the other tokens and those directly after them.
        """
        tokens = self._tokens
        ids = np.clip(np.asarray(ids, np.int64), -1, len(tokens.data) - 1)
        is_valid_utf8 = tokens.is_whole[ids]
        output = tokens.texts[ids].tolist()
        at_char_boundary = np.concatenate([[not self._begun], is_valid_utf8])[:-1]
        slow_path_idx = np.flatnonzero(~(is_valid_utf8 & at_char_boundary))
        for i, token_id in zip(
            slow_path_idx.tolist(), ids[slow_path_idx].tolist(), strict=True
        ):
            self._begun, output[i] = _advance(self._begun, tokens.data[token_id])
        return "".join(output)

    def finish(self) -> str:
        """Flush any incomplete character as U+FFFD and reset the decoder for a new stream."""
        pending, self._begun = self._begun, b""
        return _REPLACEMENT_CHAR if pending else ""
