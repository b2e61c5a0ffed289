"""Queries that run each text operator on a corpus directory of `documents` and `labels` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (
    bpe,
    language,
    licenses,
    minhash,
    mixing,
    pii,
    quality_model,
    quality_rules,
    toxicity,
)
from wattline.llm.corpus import in_fold, read_table
from wattline.llm.pii_labelers import ENTITY_TYPES
from wattline.plans.ranks import sort_with_row_number
from wattline.sources.workspace import materialize

# Standard mix settings: source weights (assigned round-robin), volume, and epoch limit per source.
SOURCE_WEIGHTS = [5, 2, 1]
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

# These signatures are reported wherever they match, even inside a more specific detection.
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer(spark, bpe.read_ranks())
    return tokenizer.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "lossless",
    )


def build_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix by word count, cycling `SOURCE_WEIGHTS` over sources in name order, nulls last."""
    packing = mixing.pack_documents(docs, mixing.word_count())
    ranked = sort_with_row_number(
        packing.sources, [F.asc_nulls_last("source")], "place"
    )
    weight = F.lit(SOURCE_WEIGHTS)[(F.col("place") - 1) % len(SOURCE_WEIGHTS)]
    weights = ranked.select("source", weight.alias("weight"))
    return mixing.plan_mix(
        packing,
        mixing.allocate_token_targets(packing.sources, weights, MIX_VOLUME, MAX_EPOCHS),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the standard mix uses from each document, with its source's target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).usage()


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = language.learn_languages(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.array_join("languages.lang", ",").alias("languages"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag, with its overall and per-category probabilities."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    category_scores = [
        F.col("categories")[name].alias(f"p_{name}") for name in toxicity.CATEGORY_WORDS
    ]
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "toxic", "score", *category_scores
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of its `BASE_LICENSE_PHRASES` matches."""
    signatures = licenses.load_default_signatures()
    base_rule_ids = [
        index
        for index, rule in enumerate(signatures)
        if rule.pattern in BASE_LICENSE_PHRASES
    ]
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), signatures
    ).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        _join_distinct_labels(base_matches["label"]).alias("base_labels"),
        _join_distinct_labels(F.concat(base_matches["label"], "licenses")).alias(
            "labels"
        ),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter result, using cutoffs calibrated per language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics = materialize(
        quality_rules.with_quality_metrics(docs).drop("text"), "measures"
    )
    thresholds = quality_rules.calibrate_thresholds(
        metrics, read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_rules.apply_thresholds(metrics, thresholds).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "worst_rule",
        "severity",
        "cutoff",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the validated spans."""
    docs = read_table(spark, data_dir, "documents")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return pii.find_personal_data(docs, pii.train_span_classifier(docs)).select(
        "doc_id",
        *[
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in ENTITY_TYPES
            if kind.check
        ],
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["certain"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("bigint").alias("n_spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = quality_model.score_quality(
        docs, quality_model.learn_quality(docs, labels)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
