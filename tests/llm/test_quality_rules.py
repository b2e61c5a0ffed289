"""Tests for quality metrics and the false rejection bound of the calibrated thresholds."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, collect_rows, collect_sorted_rows
from tests.llm.corpora import LABELS_SCHEMA, LONG_TEXTS, EDGE_CASE_TEXTS, documents
from wattline.llm import quality_rules
from wattline.llm.corpus import read_table
from wattline.llm.queries import quality_verdicts

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    def tokenize(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_metrics_df(spark, rows):
    """Build a metrics DataFrame from (doc_id, lang, n_symbols) rows, with all other metrics constant."""
    metric_cols = {
        name: F.lit(1000) for rule in quality_rules.RULES.values() for name in rule
    }
    metric_cols |= {"n_symbols": F.col("n_symbols"), "base_failed": F.lit(False)}
    return create_df(
        spark, "doc_id bigint, lang string, n_symbols bigint", rows
    ).withColumns(metric_cols)


def test_counts_match_brute_force_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "é|", "\n", "a\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    repeated_phrase = " ".join("abcdefghi")
    texts += [
        f"{repeated_phrase} {' '.join(map(str, range(n_filler)))} {repeated_phrase}"
        for n_filler in (41, 42)
    ]
    texts += (
        [" ".join(map(str, range(size))) for size in (19, 20)]
        + EDGE_CASE_TEXTS
        + LONG_TEXTS
    )
    result = collect_rows(
        quality_rules.with_quality_metrics(documents(spark, texts)), *COUNT_COLUMNS
    )
    assert result == [reference_counts(text or "") for text in texts]
    assert [row[-1] for row in result[300:304]] == [True, False, True, False]


@pytest.mark.parametrize(("lost", "good"), [(0, 1), (0, 59), (3, 100), (900, 20_000)])
def test_binomial_cdf_matches_exact_value(spark, lost, good):
    numerator = sum(
        math.comb(good, count) * 19 ** (good - count) for count in range(lost + 1)
    )
    cdf_col = quality_rules.binomial_cdf(F.lit(lost), F.lit(good), 0.05)
    expected = float(Fraction(numerator, 20**good))
    assert spark.range(1).select(cdf_col).first()[0] == pytest.approx(
        expected, rel=1e-8
    )


def test_false_rejection_rate_is_within_risk_in_every_stratum(spark):
    rng = random.Random(2)
    max_symbols = {"tidy": 100, "messy": 400, None: 200}
    langs = list(max_symbols) * 3000
    # Bad documents outnumber and overlap the good ones, which pushes calibration towards strict cutoffs.
    is_good = [n % 4 == 0 for n in range(len(langs))]
    scale_factors = [
        rng.random() if good else rng.uniform(0.7, 1.3) for good in is_good
    ]
    rows = [
        (n, lang, int(max_symbols[lang] * scale_factors[n]))
        for n, lang in enumerate(langs)
    ]
    labels_df = create_df(spark, LABELS_SCHEMA, enumerate(map(int, is_good)))
    thresholds = quality_rules.calibrate_thresholds(
        make_metrics_df(spark, rows), labels_df, risk=0.1
    )

    good_df = make_metrics_df(
        spark,
        [
            (0, lang, count)
            for lang in max_symbols
            for count in range(max_symbols[lang])
        ],
    )
    verdicts_df = quality_rules.apply_thresholds(good_df, thresholds)
    rejection_rates = dict(
        collect_rows(
            verdicts_df.groupBy("lang").agg(F.avg((~F.col("kept")).cast("int")))
        )
    )
    assert max(rejection_rates.values()) <= 0.1
    assert rejection_rates["messy"] > 0
    assert max(collect_rows(thresholds.cutoffs, "p_value")) <= (0.05 / 3,)


def test_small_strata_are_pooled_and_unseen_strata_get_no_cutoff(spark):
    langs = ["large"] * 300 + ["small", "minor", "tiny"] * 50
    rows = [(n, lang, 500 * (n % 10 == 0)) for n, lang in enumerate(langs)]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(not n_symbols)) for n, _, n_symbols in rows]
    )
    thresholds = quality_rules.calibrate_thresholds(
        make_metrics_df(spark, rows), labels_df
    )
    assert [row[1] for row in collect_sorted_rows(thresholds.cutoffs)] == [
        False,
        True,
        True,
        True,
    ]

    new_df = make_metrics_df(
        spark, [(0, "large", 500), (1, "tiny", 500), (2, "tiny", 1), (3, "new", 500)]
    )
    verdicts_df = quality_rules.apply_thresholds(new_df, thresholds)
    assert [kept for _, kept in collect_sorted_rows(verdicts_df, "doc_id", "kept")] == [
        False,
        False,
        True,
        True,
    ]


def test_rejects_low_quality_and_keeps_good_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts_df = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_rows(verdicts_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
