"""Tests for the quality classifier: held-out accuracy, word vectors and calibration."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_low_quality_text,
    generate_text,
    write_corpus,
)
from wattline.llm import quality_model
from wattline.llm.corpus import read_table
from wattline.llm.learning import sigmoid
from wattline.llm.queries import quality_scores


def test_held_out_predictions_match_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    joined_df = quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    expected, predicted = np.array(
        collect_rows(joined_df.filter("held_out"), "quality", "predicted")
    ).T
    assert all((predicted[expected == label] == label).mean() > 0.9 for label in (0, 1))


def test_scores_ignore_held_out_labels_and_other_columns(spark, tmp_path):
    rng = random.Random(1)
    labels = [int(n % 5 > 0) for n in range(400)]
    texts = [
        generate_text(rng, 80) if label else generate_low_quality_text(rng, 80, n // 5)
        for n, label in enumerate(labels)
    ]
    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(400)]
    flipped_labels = [(n, label ^ held_out[n]) for n, label in enumerate(labels)]
    leaky_docs = [
        (n, text, str(labels[n]), str(labels[n])) for n, text in enumerate(texts)
    ]
    baseline_dir = write_corpus(tmp_path / "plain", enumerate(texts), enumerate(labels))
    result = collect_sorted_rows(quality_scores(spark, baseline_dir))
    assert result == collect_sorted_rows(
        quality_scores(spark, write_corpus(tmp_path, leaky_docs, flipped_labels))
    )
    assert [(row[1], row[3]) for row in result] == list(
        zip(held_out, labels, strict=True)
    )


def test_words_with_same_context_get_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "we compute sums", None, "alone"] * 3
    vectors = quality_model.learn_word_vectors(documents(spark, texts).repartition(4))
    words = pa.array(["cat", "dog", "compute", "alone"])
    cat, dog, compute, alone = quality_model.pool(words, vectors)
    assert cat[:64] @ dog[:64] == pytest.approx(1)
    assert abs(cat[:64] @ compute[:64]) < 0.5
    assert not alone.any()
    assert (
        vectors == quality_model.learn_word_vectors(documents(spark, texts).coalesce(1))
    ).all()


def test_distinguishes_frequent_words_despite_hash_bucket_collision(spark):
    docs_df = documents(
        spark, ["the cat sleeps", "buy rare11409 now"] * 20 + ["cat", "rare11409"] * 20
    )
    labels_df = docs_df.filter("doc_id >= 40").selectExpr(
        "doc_id", "int(text = 'cat') as quality"
    )
    model = quality_model.learn_quality(docs_df, labels_df)
    scored_df = quality_model.score_quality(
        documents(spark, ["cat", "rare11409"]), model
    )
    assert collect_sorted_rows(scored_df.select("doc_id", "predicted")) == [
        (0, 1),
        (1, 0),
    ]


def test_rare_words_share_vectors_only_with_each_other(spark):
    docs_df = documents(spark, ["the cat sleeps"] * 20 + ["odd stray"])
    labels_df = docs_df.selectExpr("doc_id", "1 as quality")
    model = quality_model.learn_quality(
        docs_df, labels_df, frequent_share=0.1, buckets=1
    )
    words = pa.array(["cat", "odd", "stray"])
    frequent_vec, rare_vec, other_rare_vec = quality_model.pool(
        words, model.vectors, model.frequent
    )
    assert len(model.vectors) == 4
    assert rare_vec.any() and (rare_vec == other_rare_vec).all()
    assert abs(frequent_vec[:64] @ rare_vec[:64]) < 0.5


def test_pooling_long_text_is_independent_of_batch_size(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(1 << 15, 64)).astype(np.float32)
    text = pa.array([generate_text(random.Random(2), 1000)])
    single_batch_result = quality_model.pool(text, vectors)
    monkeypatch.setattr(quality_model, "_WORDS_POOLED_AT_ONCE", 37)
    assert np.allclose(
        quality_model.pool(text, vectors), single_batch_result, atol=1e-4
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert quality_model.fit_temperature(3 * logits, labels) == pytest.approx(
        3, rel=0.06
    )
