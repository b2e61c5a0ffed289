"""Byte-level BPE encoding and decoding of documents. Each runs in one pass without a shuffle."""

import base64
import functools
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.transducer import Transducer
from wattline.llm.utf8 import StreamDecoder, TokenDecodeTable
from wattline.llm.workers import (
    to_list_array,
    to_numpy_views,
    prepare_workers,
    apply_text_kernel,
)

# Pre-tokenizes text into contractions, words, numbers, symbols and whitespace. Merges never cross
# the boundaries between these pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_VOCABULARY_BYTES = 64 << 20
_MAX_CACHED_PIECES = 170_000
_MAX_CACHED_PIECE_LENGTH = 32


def read_ranks(
    file_name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
) -> dict[bytes, int]:
    """Read a file with one base64 token and rank per line. `folder` defaults to `TOKENIZER_DIR`."""
    lines = (
        Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    )
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Tokenizer:
    """BPE tokenizer with a broadcast vocabulary. Text is never parsed as a special token."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if sum(map(len, ranks)) > _MAX_VOCABULARY_BYTES:
            raise ValueError("the vocabulary is too large to send to every executor")
        self._codec = spark.sparkContext.broadcast(_Codec(dict(ranks), pattern))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add `token_ids` for each document's full text. Null or empty text gives an empty array."""
        codec = self._codec
        return apply_text_kernel(
            docs,
            lambda texts: {"token_ids": codec.value.encode(texts)},
            "token_ids array<int>",
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each row's `token_ids` into a `decoded` text column.

        A null array decodes to an empty string and null ids are skipped. Unknown ids and invalid
        UTF-8 byte sequences are replaced with U+FFFD.
        """
        prepare_workers(df.sparkSession)
        codec = self._codec

        @F.arrow_udf("string")
        def decode_tokens(token_ids: pa.Array) -> pa.Array:
            return codec.value.decode(token_ids)

        return df.withColumn("decoded", decode_tokens(F.array_compact("token_ids")))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one worker. `lossless` is true if `decoded` matches the input."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
            token_ids = codec.value.encode(texts)
            decoded = codec.value.decode(token_ids)
            return {
                "token_ids": token_ids,
                "decoded": decoded,
                "lossless": pc.equal(decoded, texts),
            }

        schema = "token_ids array<int>, decoded string, lossless boolean"
        return apply_text_kernel(docs, encode_and_decode, schema)


class _PieceIdCache(dict[str, bytes]):
    """Bounded cache of token ids for the first pieces seen, since most text is common words.

    The cache is cleared after every `20 * _MAX_CACHED_PIECES` misses.
    """

    def __init__(self, transducer: Transducer):
        super().__init__()
        self._transducer = transducer
        self._misses = 0

    def __missing__(self, piece: str) -> bytes:
        ids = self._transducer.encode(piece.encode())
        self._misses += 1
        if self._misses % (20 * _MAX_CACHED_PIECES) == 0:
            self.clear()
        if len(self) < _MAX_CACHED_PIECES and len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


class _Codec:
    """Per-worker vocabulary. The transducer and decode table are built lazily and cached."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._ranks = ranks
        self._splitter = regex.compile(pattern)
        if self._splitter.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # Without concurrent=False, the regex module would release the GIL for every match.
        split = functools.partial(self._splitter.findall, concurrent=False)
        encode_piece = self._piece_ids.__getitem__
        packed_ids = [
            b"".join(map(encode_piece, split(text))) for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return to_list_array(
            ids, [len(id_bytes) // ids.itemsize for id_bytes in packed_ids]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        decoder = StreamDecoder(self._token_texts)
        texts = [
            decoder.feed(ids) + decoder.finish() for ids in to_numpy_views(token_ids)
        ]
        return pa.array(texts, pa.string())

    @functools.cached_property
    def _piece_ids(self) -> _PieceIdCache:
        return _PieceIdCache(Transducer(self._ranks))

    @functools.cached_property
    def _token_texts(self) -> TokenDecodeTable:
        return TokenDecodeTable(self._ranks)
