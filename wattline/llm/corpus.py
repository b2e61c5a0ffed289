"""Helpers for reading, splitting and annotating documents and their labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.columns import evaluate_once
from wattline.session import configure
from wattline.sources.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Default limit on the number of labelled documents used to train a classifier.
MAX_EXAMPLES = 30_000

_SAMPLING_BUCKETS = 1 << 40


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from a corpus, such as `documents` or `labels`."""
    return configure(spark).read.parquet(
        f"{str(corpus_dir).rstrip('/')}/{table_name}.parquet"
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def find_all(text: Column, pattern: Column | str) -> Column:
    """Return the leftmost non-overlapping matches of a regex."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id`, cast to string, equals `fold` modulo `num_folds`.

    A null id belongs to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def null_safe_join_key(col_name: str) -> Column:
    """Build a join key that treats null as a distinct, matchable value."""
    return F.coalesce(F.concat(F.lit("="), F.col(col_name).cast("string")), F.lit(""))


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns of the same name."""
    tmp_col = get_unused_column_name(df)
    df = df.select("*", evaluate_once(struct_col).alias(tmp_col))
    return (
        df.drop(*df.schema[tmp_col].dataType.names)
        .select("*", f"{tmp_col}.*")
        .drop(tmp_col)
    )


def majority_vote_labels(labels: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Aggregate each label to 0 or 1 per document by majority vote, with ties resolving to 1.

    Null labels are ignored. Documents with a null id or no value for a label are dropped.
    """
    votes = [
        (F.avg(F.col(name).cast("int")) >= 0.5).cast("int").alias(name)
        for name in label_cols
    ]
    return labels.groupBy("doc_id").agg(*votes).dropna()


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents by id hash, returning `doc_id`, `text` and the labels.

    The limit allows the labels to be broadcast, so only the sampled texts are shuffled. If an id
    has several texts, the lexicographically greatest is used.
    """
    doc_labels = materialize(majority_vote_labels(labels, label_cols), "labels")
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_BUCKETS))
    candidates = doc_labels.filter(
        bucket
        < _SAMPLING_BUCKETS * min(1.0, 2 * max_examples / max(doc_labels.count(), 1))
    )
    sampled = F.broadcast(candidates.orderBy(bucket, "doc_id").limit(max_examples))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(sampled, "doc_id")
    return texts.groupBy("doc_id", *label_cols).agg(F.max("text").alias("text"))
