"""Tests for the toxicity classifier chain on held-out documents. The abusive words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, collect_rows, collect_sorted_rows
from tests.llm.corpora import LABELS_SCHEMA, documents, generate_text
from wattline.llm import toxicity
from wattline.llm.corpus import sample_labelled_docs, read_table, majority_vote_labels

CATEGORIES = ["rude", "menacing", "toxic"]


@pytest.fixture(scope="module")
def examples(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        is_rude = doc_id % 7 == 0
        is_menacing = doc_id % 11 == 0
        length = 4000 if doc_id % 5 == 0 else 60
        text = f"{generate_text(rng, length)} {f'Blorg{doc_id % 3}!' * is_rude} {'zapzap' * is_menacing}"
        rows.append(
            (doc_id, text, int(is_rude), int(is_menacing), int(is_rude or is_menacing))
        )
    return create_df(
        spark, "doc_id bigint, text string, rude int, menacing int, toxic int", rows
    )


@pytest.fixture(scope="module")
def chain(examples):
    return toxicity.fit_classifier_chain(examples, CATEGORIES)


def train_toxicity_model(spark, toxic, clean):
    rows = [
        (f"doc-{n}", text, int(n < len(toxic))) for n, text in enumerate(toxic + clean)
    ]
    labelled_df = create_df(spark, "doc_id string, text string, toxic int", rows)
    return toxicity.learn_toxicity(labelled_df, labelled_df)


def test_held_out_predictions_match_labels(spark, data_root):
    data_dir = data_root / "sf0.1"
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.learn_toxicity(docs_df, labels_df.filter(~is_held_out))
    )
    ground_truth_df = labels_df.filter(is_held_out).withColumnRenamed("toxic", "truth")
    rows = collect_rows(
        scored_df.join(ground_truth_df, "doc_id"), "toxic", "truth", "quality"
    )
    predicted, expected, is_high_quality = np.array(rows, bool).T
    # 5% of the toxic samples are low-quality texts that no longer contain any abusive word.
    assert predicted[expected & is_high_quality].mean() > 0.97
    assert predicted[expected].mean() > 0.9
    assert predicted[~expected].mean() < 0.005


def test_distinguishes_categories_regardless_of_text_length(spark, chain):
    long_text = generate_text(random.Random(2), 100_000)
    texts = [None, "", long_text, f"{long_text} BLORG2", "zapzap", "blorgish zapzap"]
    scored_df = toxicity.score_toxicity(documents(spark, texts), chain)
    assert (np.array(collect_rows(scored_df, "categories.*")) > 0.5).astype(
        int
    ).tolist() == [
        *[[0, 0, 0]] * 3,
        [1, 0, 1],
        [0, 1, 1],
        [1, 1, 1],
    ]


def test_later_classifiers_are_trained_on_out_of_fold_predictions(
    examples, monkeypatch
):
    original_fit_link, calls = toxicity._fit_link, []

    def spy_fit_link(hits, upstream_preds, labels, train_mask, cue_count):
        classifier = original_fit_link(
            hits, upstream_preds, labels, train_mask, cue_count
        )
        calls.append(
            (upstream_preds, train_mask, classifier.predict(hits, upstream_preds))
        )
        return classifier

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    toxicity.fit_classifier_chain(examples, ["rude", "toxic"], folds=4)
    _, *folds, (inputs, _, _) = calls
    assert (sum(~train_mask for _, train_mask, _ in folds) == 1).all()
    assert all(
        (inputs[~train_mask, 1] == predicted[~train_mask]).all()
        for _, train_mask, predicted in folds
    )


def test_selects_every_term_with_enough_evidence_as_cue(spark):
    rng = random.Random(3)
    abusive_words = [f"blorg{n:04}" for n in range(5000)]
    toxic_texts = [
        " ".join(rng.sample(abusive_words, len(abusive_words))) for _ in range(8)
    ]
    chain = train_toxicity_model(
        spark, toxic_texts, clean=[generate_text(rng, 60) for _ in range(200)]
    )
    assert np.isin(
        toxicity._extract_terms(pa.array(abusive_words))[1], chain.cues
    ).all()


@pytest.mark.parametrize("edited", [False, True], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_count_once(spark, edited):
    rng = random.Random(4)
    long_text = generate_text(rng, 4000, "south")
    category_terms = [
        word_list.split()[0] for word_list in toxicity.CATEGORY_WORDS.values()
    ]
    suffixes = [
        " ".join([str(n), *rng.sample(category_terms, n % 5)]) * edited
        for n in range(400)
    ]
    duplicates = [f"{long_text} {suffix}" for suffix in suffixes]
    other_toxic = [f"{generate_text(rng, 60)} zapzap" for _ in range(20)]
    chain = train_toxicity_model(
        spark,
        duplicates + other_toxic,
        clean=[generate_text(rng, 60) for _ in range(200)],
    )
    unseen_texts = [
        f"{generate_text(rng, 60)} zapzap",
        generate_text(rng, 60),
        generate_text(rng, 60, "south"),
    ]
    assert (chain.predict(pa.array(unseen_texts))[:, -1] > 0.5).tolist() == [
        True,
        False,
        False,
    ]
    assert set(chain.cues) == set(toxicity._extract_terms(pa.array(["zapzap"]))[1])


def test_duplicates_of_long_toxic_text_do_not_mask_other_toxic_terms(spark):
    rng = random.Random(5)
    duplicate_text = f"{generate_text(rng, 4000, 'south')} blorg"
    other_toxic = [
        f"{generate_text(rng, 60)} {word}"
        for word in ("blorg", "zapzap")
        for _ in range(20)
    ]
    chain = train_toxicity_model(
        spark,
        [duplicate_text] * 100 + other_toxic,
        clean=[generate_text(rng, 60) for _ in range(400)],
    )
    unseen_texts = [
        f"{generate_text(rng, 60)} zapzap",
        "blorg",
        generate_text(rng, 60, "south"),
    ]
    assert (chain.predict(pa.array(unseen_texts))[:, -1] > 0.5).tolist() == [
        True,
        True,
        False,
    ]


def test_drop_toxic_leaves_clean_rows_unchanged(spark, chain):
    rows = [
        (1, "zapzap", 0.1, "x"),
        (2, "calm", 0.9, "y"),
        (2, "calm", 0.9, "y"),
        (None,) * 4,
    ]
    docs_df = create_df(
        spark, "doc_id bigint, text string, score double, toxic string", rows
    )
    assert collect_rows(toxicity.drop_toxic(docs_df, chain)) == rows[1:]


def test_majority_vote_resolves_duplicate_labels_and_ignores_nulls(spark):
    rows = [
        (1, 0, 0),
        (1, 0, 1),
        (2, 0, 0),
        (2, 0, 0),
        (2, 0, 1),
        (3, 0, None),
        (None, 0, 1),
    ]
    assert collect_sorted_rows(
        majority_vote_labels(create_df(spark, LABELS_SCHEMA, rows), ["toxic"])
    ) == [(1, 1), (2, 0)]


def test_sample_is_bounded_and_independent_of_partitioning(examples):
    duplicated_df = examples.union(examples)
    first, second = (
        collect_sorted_rows(
            sample_labelled_docs(
                duplicated_df.repartition(n), duplicated_df, ["toxic"], 50
            )
        )
        for n in (1, 3)
    )
    assert first == second
    assert len({row[0] for row in first}) == len(first) == 50
