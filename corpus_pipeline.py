"""Training data pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last return the `documents` schema, updating `n_chars` whenever the text changes and
dropping any extra columns. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import bpe, minhash, pii, toxicity
from wattline.llm.corpus import DOCUMENT_COLUMNS, read_table
from wattline.llm.queries import build_standard_mix
from wattline.sources.workspace import Workspace, freeing_intermediates
from wattline.sources.writing import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus labels and drop flagged rows. Null texts are kept."""
    chain = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs.select(*DOCUMENT_COLUMNS), chain)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Texts with no words are not grouped."""
    return minhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and null texts remain null."""
    return _recompute_n_chars(pii.redact(docs, pii.train_span_classifier(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match the standard mix. Drops texts with no words."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return _recompute_n_chars(build_standard_mix(docs).documents(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and whether they decode back to the original text."""
    encoded = bpe.Tokenizer(spark, bpe.read_ranks()).round_trip(docs)
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", "lang", "source", "n_chars", n_tokens, "token_ids", "lossless"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with freeing_intermediates():
            docs = store(stage(spark, docs, sf_dir), Workspace(spark, name).path)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )
