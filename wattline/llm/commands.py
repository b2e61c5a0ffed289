"""CLI commands that run the text operators on Parquet folders.

A model is trained once and can then be applied to any number of corpora. Output folders must not
already exist, so no command can overwrite its input or an earlier result.
"""

import argparse
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wattline.cli.arguments import add_command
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
    winnowing,
)
from wattline.llm.corpus import MAX_EXAMPLES
from wattline.llm.model_files import load_model, save_model
from wattline.llm.shingles import SimilarityConfig
from wattline.session import build_session


def learn_toxicity(
    spark: SparkSession,
    docs: str,
    labels: str,
    model: str,
    *,
    max_examples: int = MAX_EXAMPLES,
) -> None:
    """Train a toxicity classifier chain on the documents with a `toxic` label, and save it."""
    input_dfs = spark.read.parquet(docs), spark.read.parquet(labels)
    save_model(spark, toxicity.learn_toxicity(*input_dfs, max_examples), model)


def drop_toxic(
    spark: SparkSession, docs: str, model: str, output: str, *, threshold: float = 0.5
) -> None:
    """Write the documents whose toxicity score is below the threshold."""
    chain = load_model(spark, toxicity.ToxicityChain, model)
    toxicity.drop_toxic(spark.read.parquet(docs), chain, threshold).write.parquet(
        output
    )


def learn_languages(spark: SparkSession, docs: str, model: str) -> None:
    """Train an n-gram language identifier on the documents with a `lang` label, and save it."""
    save_model(spark, language.learn_languages(spark.read.parquet(docs)), model)


def identify_languages(spark: SparkSession, docs: str, model: str, output: str) -> None:
    """Write the documents with their detected languages and the proportion of each."""
    fitted_model = load_model(spark, language.LanguageModel, model)
    language.identify_languages(spark.read.parquet(docs), fitted_model).write.parquet(
        output
    )


def learn_quality(
    spark: SparkSession,
    docs: str,
    labels: str,
    model: str,
    *,
    max_examples: int = MAX_EXAMPLES,
) -> None:
    """Train and save word vectors from all documents and a neural network from `quality` labels."""
    input_dfs = spark.read.parquet(docs), spark.read.parquet(labels)
    save_model(spark, quality_model.learn_quality(*input_dfs, max_examples), model)


def score_quality(spark: SparkSession, docs: str, model: str, output: str) -> None:
    """Write the documents with their predicted probability of being high quality."""
    fitted_model = load_model(spark, quality_model.QualityModel, model)
    quality_model.score_quality(spark.read.parquet(docs), fitted_model).write.parquet(
        output
    )


def apply_quality_rules(
    spark: SparkSession,
    docs: str,
    labels: str,
    output: str,
    *,
    stratified_by: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> None:
    """Write the documents with a pass/fail result, using thresholds that limit false rejections."""
    metrics_df = quality_rules.with_quality_metrics(spark.read.parquet(docs))
    labels_df = spark.read.parquet(labels)
    thresholds = quality_rules.calibrate_thresholds(
        metrics_df, labels_df, stratified_by, risk, confidence
    )
    quality_rules.apply_thresholds(metrics_df, thresholds).write.parquet(output)


def learn_personal_data(spark: SparkSession, docs: str, model: str) -> None:
    """Train a PII span classifier on the labeling functions' votes, and save it."""
    save_model(spark, pii.train_span_classifier(spark.read.parquet(docs)), model)


def redact(spark: SparkSession, docs: str, model: str, output: str) -> None:
    """Write the documents with the PII in their `text` replaced by placeholders."""
    classifier = load_model(spark, pii.SpanClassifier, model)
    pii.redact(spark.read.parquet(docs), classifier).write.parquet(output)


def scan_licenses(spark: SparkSession, docs: str, output: str) -> None:
    """Write the documents with their detected licenses and match positions."""
    scanned_df = licenses.scan_licenses(
        spark.read.parquet(docs), licenses.load_default_signatures()
    )
    scanned_df.write.parquet(output)


def fingerprint(
    spark: SparkSession, docs: str, output: str, *, k: int = 4, window: int = 4
) -> None:
    """Write the documents with fingerprints that detect any shared run of `window + k - 1` words."""
    winnowing.with_fingerprints(spark.read.parquet(docs), k, window).write.parquet(
        output
    )


def drop_near_duplicates(
    spark: SparkSession,
    docs: str,
    output: str,
    *,
    words: int = SimilarityConfig.words,
    percent: int = SimilarityConfig.percent,
) -> None:
    """Write one document from each group of near duplicates."""
    deduplicated_df = minhash.drop_near_duplicates(
        spark.read.parquet(docs), SimilarityConfig(words, percent)
    )
    deduplicated_df.write.parquet(output)


def encode(
    spark: SparkSession, docs: str, output: str, *, ranks: Path | None = None
) -> None:
    """Write the documents with their `token_ids`. The rank file is read locally on the driver."""
    vocabulary = (
        bpe.read_ranks(ranks.name, str(ranks.parent)) if ranks else bpe.read_ranks()
    )
    bpe.Tokenizer(spark, vocabulary).encode(spark.read.parquet(docs)).write.parquet(
        output
    )


def mix(
    spark: SparkSession,
    encoded: str,
    output: str,
    *,
    weights: list[str],
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_length: int = 1024,
    shard_blocks: int = 1024,
    separator: int | None = None,
    seed: int = 0,
) -> None:
    """Write shuffled shards of token blocks, mixing the sources by the given weights.

    Weights are specified as `source=weight`; unlisted sources are excluded. `separator` is a token
    id appended to each document.
    """
    source_weights = [
        (source, float(weight))
        for source, _, weight in (w.rpartition("=") for w in weights)
    ]
    docs = spark.read.parquet(encoded)
    tokens = F.col("token_ids")
    if separator is not None:
        tokens = F.array_append(tokens, separator)
    packing = mixing.pack_documents(docs, F.array_size(tokens), seed)
    weights_df = spark.createDataFrame(source_weights, "source string, weight double")
    if unknown := weights_df.join(packing.sources, "source", "left_anti").first():
        raise ValueError(f"{encoded} has no source {unknown.source!r}")
    targets = mixing.allocate_token_targets(
        packing.sources, weights_df, volume, max_epochs
    )
    mix_plan = mixing.plan_mix(packing, targets, block_length, shard_blocks, seed)
    mix_plan.write_shards(docs, tokens, output)


COMMANDS = (
    learn_toxicity,
    drop_toxic,
    learn_languages,
    identify_languages,
    learn_quality,
    score_quality,
    apply_quality_rules,
    learn_personal_data,
    redact,
    scan_licenses,
    fingerprint,
    drop_near_duplicates,
    encode,
    mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        "wattline.llm", description="Training text on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit chose"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        add_command(subparsers, command)
    arguments = vars(parser.parse_args(argv))
    run = arguments.pop("run")
    master = arguments.pop("master")
    run(build_session(master), **arguments)
