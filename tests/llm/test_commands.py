"""End-to-end tests for the text CLI commands. The toxic word and email address are synthetic."""

import random
from collections import Counter
from dataclasses import asdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import generate_low_quality_text, generate_text, write_corpus
from wattline.llm.commands import main
from wattline.llm.language import LanguageModel
from wattline.llm.model_files import load_model, save_model
from wattline.llm.toxicity import Link, ToxicityChain

SEPARATOR_TOKEN_ID = 50_256
SIZE = 200


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(1)
    rows = []
    for n in range(SIZE):
        lang = "east" if n % 5 == 2 else "north"
        text = (
            generate_low_quality_text(rng, 60, 2)
            if n % 5 == 1
            else generate_text(rng, 60, lang)
        )
        rows.append(
            (n, text + " zapzap" * (n % 10 == 0), lang, "web" if n % 4 else "books")
        )
    rows.append((SIZE, "Under the MIT license, by me@mail.example", None, "mail"))
    write_corpus(
        corpus_dir, rows, [(n, int(n % 5 != 1), int(n % 10 == 0)) for n in range(SIZE)]
    )
    return corpus_dir / "documents.parquet", corpus_dir / "labels.parquet"


def run(*args):
    main(list(map(str, args)))


def read_output_column(path, column):
    return pq.read_table(path).sort_by("doc_id")[column].to_pylist()


def test_saved_toxicity_chain_filters_documents(corpus, tmp_path):
    run("learn-toxicity", *corpus, tmp_path / "model")
    run("drop-toxic", corpus[0], tmp_path / "model", tmp_path / "out")
    assert read_output_column(tmp_path / "out", "doc_id") == [
        *(n for n in range(SIZE) if n % 10),
        SIZE,
    ]


def test_saved_language_model_identifies_languages(corpus, tmp_path):
    run("learn-languages", corpus[0], tmp_path / "model")
    run("identify-languages", corpus[0], tmp_path / "model", tmp_path / "out")
    assert (
        read_output_column(tmp_path / "out", "lang_pred")[:SIZE]
        == read_output_column(corpus[0], "lang")[:SIZE]
    )


def test_saved_quality_model_and_rules_flag_low_quality_documents(corpus, tmp_path):
    run("learn-quality", *corpus, tmp_path / "model")
    run("score-quality", corpus[0], tmp_path / "model", tmp_path / "scored")
    run("apply-quality-rules", *corpus, tmp_path / "judged", "--risk", 0.2)
    assert read_output_column(tmp_path / "scored", "predicted")[
        :SIZE
    ] == read_output_column(corpus[1], "quality")
    assert read_output_column(tmp_path / "judged", "kept")[:SIZE] == read_output_column(
        corpus[1], "quality"
    )


def test_saved_span_classifier_redacts_pii(corpus, tmp_path):
    run("learn-personal-data", corpus[0], tmp_path / "model")
    run("redact", corpus[0], tmp_path / "model", tmp_path / "out")
    *other_texts, redacted_text = read_output_column(tmp_path / "out", "text")
    assert other_texts == read_output_column(corpus[0], "text")[:SIZE]
    assert redacted_text == "Under the MIT license, by [EMAIL]"


def test_commands_without_a_model_can_be_chained(spark, tmp_path):
    write_corpus(tmp_path, [(1, "the MIT license"), (2, "The MIT License"), (3, None)])
    run("scan-licenses", tmp_path / "documents.parquet", tmp_path / "scanned")
    run("fingerprint", tmp_path / "scanned", tmp_path / "marked")
    run("drop-near-duplicates", tmp_path / "marked", tmp_path / "out")
    assert read_output_column(tmp_path / "out", "licenses") == [["mit"], []]
    assert list(map(len, read_output_column(tmp_path / "out", "fingerprint"))) == [1, 0]


def test_shards_contain_all_tokens_of_selected_source_in_slot_order(corpus, tmp_path):
    encoded_dir = tmp_path / "encoded"
    shards_dir = tmp_path / "shards"
    run("encode", corpus[0], encoded_dir)
    size_args = "--block-length", 64, "--shard-blocks", 50
    run(
        "mix",
        encoded_dir,
        shards_dir,
        "--weights",
        "books=1",
        "--separator",
        SEPARATOR_TOKEN_ID,
        *size_args,
    )

    book_token_ids = read_output_column(encoded_dir, "token_ids")[:SIZE:4]
    files = [
        pq.read_table(path).to_pydict() for path in shards_dir.glob("shard=*/*.parquet")
    ]
    token_counts = Counter(
        token for file in files for block in file["tokens"] for token in block
    )
    assert token_counts == Counter(
        token for ids in book_token_ids * 2 for token in [*ids, SEPARATOR_TOKEN_ID]
    )
    assert len(files) == len(list(shards_dir.glob("shard=*"))) > 1
    assert all(file["slot"] == list(range(len(file["slot"]))) for file in files)
    with pytest.raises(ValueError, match="no source 'boks'"):
        run("mix", encoded_dir, tmp_path / "misspelled", "--weights", "boks=1")


def test_existing_output_raises_and_is_not_overwritten(corpus):
    with pytest.raises(AnalysisException, match="already exists"):
        run("fingerprint", corpus[0], corpus[0])
    assert len(read_output_column(corpus[0], "text")) == SIZE + 1


def test_saved_model_round_trips_and_rejects_overwrite_and_wrong_type(spark, tmp_path):
    classifier = Link(np.array([0.1, 1 / 3]), np.zeros(0, np.float32))
    path = tmp_path.as_uri()
    chain = ToxicityChain(("toxic",), np.array([-(2**63), 2**63 - 1]), (classifier,))
    save_model(spark, chain, path)
    with pytest.raises(FileExistsError):
        save_model(spark, LanguageModel((), np.zeros(0)), path)
    with pytest.raises(ValueError, match="not a LanguageModel"):
        load_model(spark, LanguageModel, path)
    np.testing.assert_equal(
        asdict(load_model(spark, ToxicityChain, path)), asdict(chain)
    )
