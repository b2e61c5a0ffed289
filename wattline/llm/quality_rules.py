"""Rule-based quality filters with a statistical bound on the rejection rate of good documents.

Each rule is a ratio that is high for low-quality text. A document's *severity* is the largest
z-score among its ratios, relative to good documents. In each stratum, a grid of cutoffs is tested
on a labelled holdout set with exact binomial bounds, as in Angelopoulos et al., "Learn then Test"
(2021). Only built-in expressions are used, and only counts are shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import bind_value
from wattline.llm.arrays import drop_first, sliding_reduce, total
from wattline.llm.corpus import (
    WORD_PATTERN,
    find_all,
    null_safe_join_key,
    get_unused_column_name,
    majority_vote_labels,
    text_or_empty,
    with_struct_fields,
)
from wattline.sources.workspace import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_NGRAM_SIZE = 8

# Numerator and denominator columns of each rule.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
}

# Step n of the cutoff grid corresponds to a severity of 2 ** (n / 8).
_STEPS_PER_DOUBLING = 8
_MAX_CUTOFF_STEP = 64
_MIN_SPREAD = 0.002
_SCALING_SPLIT_MODULUS = 5


@dataclass(frozen=True)
class Thresholds:
    """Each rule's mean and standard deviation, and the `cutoff` of each certified `stratum`.

    `cutoffs` also records whether the stratum was `pooled`, its number of `good` holdout documents,
    how many good (`lost`) and bad (`caught`) ones the cutoff rejects, and the test's `p_value`.
    """

    scales: dict[str, tuple[float, float]]
    cutoffs: DataFrame
    stratified_by: str


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts used by `RULES`, and a `base_failed` flag for short or very repetitive texts.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts words covered by a repeated 8-gram. A null text has all counts 0 and is flagged.
    """

    def compute_metrics(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        tokenized = F.struct(
            find_all(text, WORD_PATTERN).alias("words"), lines.alias("lines")
        )
        return bind_value(
            tokenized, lambda tokens: _counts(text, tokens["words"], tokens["lines"])
        )

    word_count = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    metrics = with_struct_fields(docs, bind_value(text_or_empty(), compute_metrics))
    return metrics.withColumn("base_failed", (word_count < MIN_WORDS) | is_repetitive)


def calibrate_thresholds(
    metrics: DataFrame,
    labels: DataFrame,
    stratified_by: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> Thresholds:
    """Calibrate cutoffs on all documents that have a `quality` label and pass the base rules.

    With the given confidence, simultaneously across strata, each cutoff rejects at most a `risk`
    fraction of the good documents among them. A Bonferroni correction covers the strata, and the
    cutoffs within a stratum are nested, so they form a fixed-sequence test. The certified cutoff
    with the fewest holdout errors is selected, with ties going to the most lenient.

    Strata with too few good holdout documents to certify any cutoff are pooled, and the guarantee
    holds for the pool. Null is treated as a regular stratum. Duplicate rows are counted once.
    """
    ratios = [_rule_ratio(rule).alias(rule) for rule in RULES]
    passing = metrics.filter(~F.col("base_failed"))
    labelled = passing.select(
        "doc_id", null_safe_join_key(stratified_by).alias("stratum"), *ratios
    )
    labelled = labelled.distinct().join(
        majority_vote_labels(labels, ["quality"]), "doc_id"
    )
    labelled = materialize(labelled, "labelled")
    is_good = F.col("quality") == 1

    in_scaling_split = F.pmod(F.xxhash64("doc_id"), F.lit(_SCALING_SPLIT_MODULUS)) == 0
    scales = _fit_rule_scales(labelled.filter(in_scaling_split & is_good))
    severity = _worst_rule_score({rule: F.col(rule) for rule in RULES}, scales)[
        "severity"
    ]
    step_counts = (
        labelled.filter(~in_scaling_split)
        .groupBy("stratum", _first_passing_step(severity).alias("passes_from"))
        .agg(F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad"))
    )
    cutoffs = _select_certified_cutoffs(
        materialize(step_counts, "steps"), risk, 1 - confidence
    )
    return Thresholds(scales, materialize(cutoffs, "cutoffs"), stratified_by)


def apply_thresholds(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the `worst_rule`, its `severity`, the stratum's `cutoff` and a `kept` flag.

    No guarantee is possible in a stratum without a cutoff, so only the base rules apply there.
    """
    temp_name = get_unused_column_name(metrics)
    cutoffs = thresholds.cutoffs.select(
        F.struct("stratum", "step", "cutoff").alias(temp_name)
    )
    stratum_cutoff = F.col(temp_name)
    worst = _worst_rule_score(
        {rule: _rule_ratio(rule) for rule in RULES}, thresholds.scales
    )
    passes_cutoff = F.coalesce(
        _first_passing_step(worst["severity"]) <= stratum_cutoff["step"], F.lit(True)
    )
    result_columns = {
        "kept": ~F.col("base_failed") & passes_cutoff,
        "worst_rule": worst["rule"],
        "severity": worst["severity"],
        "cutoff": stratum_cutoff["cutoff"],
    }
    joined = metrics.join(
        cutoffs,
        null_safe_join_key(thresholds.stratified_by) == stratum_cutoff["stratum"],
        "left",
    )
    return joined.withColumns(result_columns).drop(temp_name)


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial P(X <= `successes`), summed in log space to avoid underflow."""

    def add_term(acc: Column, count: Column) -> Column:
        log_pmf = (
            acc[0]
            + F.log((trials - count + 1) / count)
            + math.log(probability / (1 - probability))
        )
        return F.array(
            log_pmf,
            F.greatest(log_pmf, acc[1]) + F.log1p(F.exp(-F.abs(log_pmf - acc[1]))),
        )

    log_pmf_zero = trials * math.log1p(-probability)
    counts = drop_first(F.sequence(F.lit(0), successes), 1)
    return F.exp(F.aggregate(counts, F.array(log_pmf_zero, log_pmf_zero), add_term)[1])


def _counts(text: Column, words: Column, lines: Column) -> Column:
    def count_chars(pattern: str) -> Column:
        return F.length(F.array_join(find_all(text, f"{pattern}+"), ""))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
        "n_lines": F.size(lines),
        "n_punctuation": count_chars(r"\p{P}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_doubled_words": F.size(
            F.filter(drop_first(words, 1), lambda word, index: word == words[index])
        ),
    }
    return F.struct(
        *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count words covered by repeated n-grams, found by sorting the n-grams' 64-bit hashes."""

    def filter_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, index: ngram["hash"].isin(
                F.get(sorted_ngrams, index - 1)["hash"],
                F.get(sorted_ngrams, index + 1)["hash"],
            ),
        )

    def count_covered_words(starts: Column) -> Column:
        strides = F.transform(
            drop_first(starts, 1),
            lambda start, index: F.least(
                start - starts[index], F.lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return total(strides) + REPEAT_NGRAM_SIZE

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, index: F.struct(value.alias("hash"), index.alias("at")),
        )
        starts = F.sort_array(bind_value(F.sort_array(ngrams), filter_duplicates)["at"])
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(has_repeats, bind_value(starts, count_covered_words)).otherwise(0)

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    ngram_hashes = sliding_reduce(
        word_hashes, REPEAT_NGRAM_SIZE, lambda left, right, _: F.xxhash64(left, right)
    )
    return bind_value(ngram_hashes, count_repeated_words)


def _rule_ratio(rule: str) -> Column:
    return F.coalesce(F.try_divide(*RULES[rule]), F.lit(0.0))


def _fit_rule_scales(good_docs: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each rule's mean and standard deviation, rounded so summation order has no effect."""
    moments = good_docs.agg(
        *[F.array(F.avg(rule), F.stddev_pop(rule)) for rule in RULES]
    ).first()
    return {
        rule: (round(mean or 0.0, 6), max(round(std or 0.0, 6), _MIN_SPREAD))
        for rule, (mean, std) in zip(RULES, moments, strict=True)
    }


def _worst_rule_score(
    ratios: dict[str, Column], scales: dict[str, tuple[float, float]]
) -> Column:
    z_scores = (
        F.struct(
            ((ratios[rule] - mean) / std).alias("severity"), F.lit(rule).alias("rule")
        )
        for rule, (mean, std) in scales.items()
    )
    return F.greatest(*z_scores)


def _first_passing_step(severity: Column) -> Column:
    """Return the first grid step whose cutoff is at least `severity`."""
    step = F.ceil(_STEPS_PER_DOUBLING * F.log2(F.greatest(severity, F.lit(1.0))))
    return F.least(step, F.lit(_MAX_CUTOFF_STEP + 1))


def _select_certified_cutoffs(
    step_counts: DataFrame, risk: float, alpha: float
) -> DataFrame:
    stratum_sizes = step_counts.groupBy("stratum").agg(F.sum("good").alias("good"))
    min_sample_size = math.log(alpha / max(stratum_sizes.count(), 1)) / math.log1p(
        -risk
    )
    is_pooled = F.col("good") < min_sample_size
    group = F.when(is_pooled, "pool").otherwise(F.col("stratum"))
    groups = stratum_sizes.select(
        "stratum", is_pooled.alias("pooled"), group.alias("group")
    )
    num_tests = max(groups.select("group").distinct().count(), 1)

    def count_rejected(count_column: str) -> Column:
        return F.sum(
            F.when(F.col("passes_from") > F.col("step"), F.col(count_column)).otherwise(
                0
            )
        )

    stat_columns = "step", "good", "lost", "caught", "p_value"
    best_cutoffs = (
        step_counts.join(groups, "stratum")
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(_MAX_CUTOFF_STEP))))
        .groupBy("group", "step")
        .agg(
            F.sum("good").alias("good"),
            count_rejected("good").alias("lost"),
            count_rejected("bad").alias("caught"),
        )
        .filter(F.col("lost") < risk * F.col("good"))
        .withColumn("p_value", binomial_cdf(F.col("lost"), F.col("good"), risk))
        .filter(F.col("p_value") <= alpha / num_tests)
        .groupBy("group")
        .agg(
            F.max(F.struct(F.col("caught") - F.col("lost"), *stat_columns)).alias(
                "best"
            )
        )
    )
    cutoff = F.pow(2.0, F.col("best.step") / _STEPS_PER_DOUBLING).alias("cutoff")
    return groups.join(best_cutoffs, "group").select(
        "stratum",
        "pooled",
        cutoff,
        *[F.col("best")[name].alias(name) for name in stat_columns],
    )
