"""Test language identification on held-out documents and mixtures with known proportions."""

import random
import zlib

import numpy as np
import pytest

from tests.builders import create_df, collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    generate_text,
    write_corpus,
)
from wattline.llm import language
from wattline.llm.corpus import read_table
from wattline.llm.queries import language_predictions


def make_labelled_rows(count):
    rng, langs = random.Random(1), list(SYLLABLES)
    return [
        (n, generate_text(rng, 80, langs[n % 3]), langs[n % 3]) for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(60),
        (60, "ignored", None),
        (61, "123", "digits"),
        (62, None, "north"),
    ]
    return language.learn_languages(create_df(spark, DOCUMENTS_SCHEMA, rows))


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    docs = read_table(spark, sf_dir, "documents")
    joined = language_predictions(spark, sf_dir).join(docs, "doc_id")
    pairs = collect_rows(joined.filter("held_out"), "lang", "lang_pred")
    assert np.mean([lang == predicted for lang, predicted in pairs]) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = make_labelled_rows(60)
    is_held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n, *_ in rows]
    masked_rows = [
        (n, text, "leak" if is_held_out[n] else lang) for n, text, lang in rows
    ]
    result = language_predictions(spark, write_corpus(tmp_path, masked_rows))
    expected = [(n, is_held_out[n], lang) for n, _, lang in rows]
    assert collect_sorted_rows(result, "doc_id", "held_out", "lang_pred") == expected


def test_estimates_language_proportions_and_ignores_single_foreign_word(spark, model):
    rng = random.Random(2)
    mixtures = [
        {"south": 70, "north": 30},
        {"east": 50_000, "north": 30_000, "south": 20_000},
        {"north": 999, "east": 1},
    ]
    texts = [
        " ".join(generate_text(rng, n, lang) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    result = language.identify_languages(
        documents(spark, [t.upper() for t in texts]), model
    )
    assert collect_rows(result, "languages.lang", "languages.share") == [
        (["south", "north"], pytest.approx([0.7, 0.3], abs=0.02)),
        (["east", "north", "south"], pytest.approx([0.5, 0.3, 0.2], abs=0.02)),
        (["north"], [1.0]),
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", "12 !? \U0001f50c", "\N{COMBINING ACUTE ACCENT}", "电"]
    *no_letter_rows, unseen_script_row = collect_rows(
        language.identify_languages(documents(spark, texts), model)
    )
    assert model.languages == ("east", "north", "south")
    assert [row[-3:] for row in no_letter_rows] == [("und", 0.0, [])] * 4
    assert unseen_script_row[-3] in model.languages


def test_rejects_too_many_distinct_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="distinct"):
        language.learn_languages(
            create_df(spark, DOCUMENTS_SCHEMA, make_labelled_rows(3))
        )
