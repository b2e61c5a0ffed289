"""Test byte-level BPE encoding against tiktoken and decoding against Python's UTF-8 codec."""

import hashlib
import random
import tracemalloc
from array import array
from itertools import accumulate

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    write_corpus,
)
from wattline.llm.bpe import SPLIT_PATTERN, Tokenizer, read_ranks
from wattline.llm.queries import bpe_round_trip
from wattline.llm.transducer import Transducer
from wattline.llm.utf8 import StreamDecoder, TokenDecodeTable

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def sample_texts():
    rng = random.Random(1)
    special_cases = [
        "a" * 30_001,
        "=" * 999,
        " " * 70 + "x",
        "\n\n\n",
        "it's 1234567 <|endoftext|>",
    ]
    return [
        *EDGE_CASE_TEXTS,
        *special_cases,
        *(generate_text(rng, 3000, lang) for lang in SYLLABLES),
    ]


def test_round_trip_digests_match_tiktoken_ids_and_input_text(spark, tmp_path):
    texts = sample_texts()
    encode = build_reference_encoder(read_ranks())

    def build_expected_row(doc_id, text):
        ids = encode(text or "")
        hash_inputs = " ".join(map(str, ids)), text or ""
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
            True,
        )

    result = bpe_round_trip(spark, write_corpus(tmp_path, enumerate(texts)))
    assert collect_sorted_rows(result) == [
        build_expected_row(*row) for row in enumerate(texts)
    ]


def test_encode_then_decode_with_alternate_vocabulary(spark):
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    texts = sample_texts()
    tokenizer = Tokenizer(spark, ranks)
    encode = build_reference_encoder(ranks)
    result = tokenizer.decode(tokenizer.encode(documents(spark, texts)))
    assert collect_rows(result, "token_ids", "decoded") == [
        (encode(t or ""), t or "") for t in texts
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=40),
    pieces=st.lists(st.text("abc", max_size=30), max_size=8),
    max_arcs=st.sampled_from([1, 5, 10_000]),
)
def test_transducer_matches_tiktoken_for_any_ranks_and_cache_size(
    tokens, pieces, max_arcs
):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, start=256)
    }
    transducer = Transducer(ranks, max_arcs)
    encode = build_reference_encoder(ranks, ".+")
    for piece in [*pieces, *tokens]:
        assert array("i", transducer.encode(piece.encode())).tolist() == encode(piece)


def test_transducer_emits_tokens_with_bounded_lookahead():
    ranks = read_ranks()
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    long_word = generate_text(random.Random(2), 3000).replace(" ", "").encode()
    emitted_lengths = (
        sum(map(token_lengths.get, array("i", ids)))
        for ids in Transducer(ranks).run(long_word)
    )
    assert (
        max(
            n_read - n_emitted
            for n_read, n_emitted in enumerate(accumulate(emitted_lengths), start=1)
        )
        < 24
    )


def test_transducer_cache_has_small_memory_footprint():
    ranks = read_ranks()
    transducer = Transducer(ranks)
    words = random.Random(4).sample(sorted(ranks), 600)
    tracemalloc.start()
    try:
        for word in words:
            transducer.encode(word + b"s")
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 6_000_000


def test_stream_decoder_matches_utf8_codec_for_any_split():
    rng = random.Random(3)
    boundary_bytes = (
        b"a\x7f\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf4\xf5"
    )
    multibyte_tokens = ["é".encode(), b"ok", b"\xe2\x82", b"\xacx\xf0", "�".encode()]
    ranks = BYTE_RANKS | {
        token: rank for rank, token in enumerate(multibyte_tokens, start=256)
    }
    decoder = StreamDecoder(TokenDecodeTable(ranks))
    for _ in range(3000):
        # Synthetic, deliberately malformed UTF-8.
        tokens = rng.choices(
            [*(bytes([byte]) for byte in boundary_bytes), *multibyte_tokens],
            k=rng.randrange(9),
        )
        ids = [ranks[token] for token in tokens]
        split_index = rng.randrange(9)
        text = (
            decoder.feed(ids[:split_index])
            + decoder.feed(ids[split_index:])
            + decoder.finish()
        )
        assert text == b"".join(tokens).decode(errors="replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = StreamDecoder(TokenDecodeTable(BYTE_RANKS))
    assert [decoder.feed([byte]) for byte in "a€".encode()] == ["a", "", "", "€"]


def test_decode_handles_null_and_unknown_ids(spark):
    ids = [(None,), ([],), ([104, None, 105],), ([-7, 104, 2**31 - 1],)]
    decoded = Tokenizer(spark, BYTE_RANKS).decode(
        spark.createDataFrame(ids, "token_ids array<int>")
    )
    assert collect_rows(decoded, "decoded") == [("",), ("",), ("hi",), ("�h�",)]


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="256"):
        Tokenizer(spark, {b"a": 0})
