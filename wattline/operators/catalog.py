"""Storage reports built from catalog metadata for time-partitioned tables and their chunks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.sizes import format_size
from wattline.policies import COMPACT_AFTER

TABLE_KEY = ["site_id", "table_name"]

READINGS_TABLE_PREFIX = "energy_readings"


def chunk_counts(chunks: DataFrame, prefix: str = READINGS_TABLE_PREFIX) -> DataFrame:
    """Count the chunks of each table whose name starts with `prefix`, matched literally."""
    return (
        chunks.filter(F.col("table_name").startswith(prefix))
        .groupBy(*TABLE_KEY)
        .agg(F.count("*").alias("chunk_count"))
        .orderBy(*TABLE_KEY)
    )


def summarize_tables(tables: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each table's chunk counts and total size, which is null if no chunk has a size."""
    chunk_stats = chunks.groupBy(*TABLE_KEY).agg(
        F.count("*").alias("chunk_count"),
        F.count_if("is_compressed").alias("compressed_chunks"),
        F.sum("size_bytes").alias("size_bytes"),
    )
    return (
        tables.join(chunk_stats, TABLE_KEY, "left")
        .fillna({"chunk_count": 0, "compressed_chunks": 0})
        .select(
            *TABLE_KEY,
            "compression_enabled",
            "chunk_count",
            "compressed_chunks",
            (F.col("compressed_chunks") > 0).alias("any_compressed"),
            "size_bytes",
        )
        .orderBy(*TABLE_KEY)
    )


def compute_table_sizes(tables: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each table's size in bytes and human-readable units, or 0 if no chunk has a size."""
    sizes = summarize_tables(tables, chunks).fillna({"size_bytes": 0})
    return sizes.select(
        *TABLE_KEY, "size_bytes", format_size("size_bytes").alias("total_size")
    )


def filter_chunks_older_than(
    chunks: DataFrame, as_of: datetime, min_age: timedelta
) -> DataFrame:
    """Return the chunks whose time range ended at least `min_age` before `as_of`."""
    return chunks.filter(F.col("chunk_end") <= as_of - min_age)


def find_aged_chunks(
    chunks: DataFrame,
    tables: DataFrame,
    as_of: datetime,
    min_age: timedelta = COMPACT_AFTER,
) -> DataFrame:
    """Return the chunks at least `min_age` old, flagging those due for compression.

    `is_due` is true if the chunk is uncompressed and its table has compression enabled.
    """
    is_due = ~F.col("is_compressed") & F.coalesce("compression_enabled", F.lit(False))
    return (
        filter_chunks_older_than(chunks, as_of, min_age)
        .join(tables, TABLE_KEY, "left")
        .select(*chunks.columns, is_due.alias("is_due"))
    )
