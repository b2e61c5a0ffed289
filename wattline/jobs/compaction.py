"""Chunk compaction and table size reporting."""

import logging
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattline.operators.catalog import filter_chunks_older_than, compute_table_sizes
from wattline.plans.keys import union_with_label
from wattline.plans.parallel import map_concurrently
from wattline.policies import COMPACT_AFTER
from wattline.sources.csv_files import read_csv, write_csv
from wattline.sources.filesystem import Folder
from wattline.sources.time_table import TimePartitionedTable

log = logging.getLogger(__name__)

# Chunks are compacted in batches of about this size, which limits both the staging space used
# and the work lost if the job is interrupted.
WAVE_BYTES = 1024**4

_SIZE_FILE_SCHEMA = (
    "site_id bigint, table_name string, size_bytes bigint, total_size string"
)


class Catalog(NamedTuple):
    """Table and chunk metadata in the format that `operators.catalog` expects."""

    tables: DataFrame
    chunks: DataFrame


def build_catalog(tables: Sequence[TimePartitionedTable], site_id: int = 0) -> Catalog:
    """Build a catalog from the tables' file listings, naming each table after its folder."""
    chunk_sizes_by_table = {
        PurePosixPath(table.path).name: table.chunk_sizes() for table in tables
    }
    if len(chunk_sizes_by_table) < len(tables):
        raise ValueError("the tables' folders must have different names")
    site_id_col = F.lit(site_id).cast("bigint").alias("site_id")
    table_name_col = F.explode(F.lit(list(chunk_sizes_by_table))).alias("table_name")
    return Catalog(
        tables[0]
        .spark.range(1)
        .select(site_id_col, table_name_col, F.lit(True).alias("compression_enabled")),
        union_with_label(chunk_sizes_by_table, "table_name").select(site_id_col, "*"),
    )


def compact_table(
    table: TimePartitionedTable,
    as_of: datetime | None = None,
    age: timedelta = COMPACT_AFTER,
) -> list[int]:
    """Compact a table's uncompacted chunks and return their chunk numbers.

    If `as_of` is given, only chunks that ended at least `age` before it are eligible. A chunk that
    has received new rows since its last compaction is compacted again.
    """
    table.recover()
    eligible_df = table.chunk_sizes().filter(~F.col("is_compressed"))
    if horizon := table.horizon():
        eligible_df = eligible_df.filter(F.col("chunk_start") >= horizon)
    if as_of is not None:
        eligible_df = filter_chunks_older_than(eligible_df, as_of, age)
    chunks = sorted(eligible_df.select("chunk", "size_bytes").collect())
    for batch in _batch_chunks(chunks):
        table.compact(batch)
    log.info("compacted %d chunks of %s", len(chunks), table.path)
    return [chunk for chunk, _ in chunks]


def compact_tables(
    tables: Sequence[TimePartitionedTable], report_folder: str
) -> list[list[int]]:
    """Compact all chunks of the given tables, writing CSV reports of their sizes before and after.

    Returns the rewritten chunk numbers for each table. Rerunning with the same `report_folder`
    resumes the previous run and preserves its pre-compaction size report.
    """
    if not Folder(tables[0].spark, report_folder).exists("sizes_before/_SUCCESS"):
        write_csv(
            compute_table_sizes(*build_catalog(tables)), f"{report_folder}/sizes_before"
        )
    compacted_chunks = map_concurrently(tables[0].spark, compact_table, tables)
    write_csv(
        compute_table_sizes(*build_catalog(tables)), f"{report_folder}/sizes_after"
    )
    return compacted_chunks


def read_size_reports(
    spark: SparkSession, report_folder: str, run_id: int = 0
) -> DataFrame:
    """Read the size reports from `compact_tables` into the schema that `operators.measurements` expects."""
    reports_by_phase = {
        phase: read_csv(spark, f"{report_folder}/sizes_{phase}", _SIZE_FILE_SCHEMA)
        for phase in ("before", "after")
    }
    return union_with_label(reports_by_phase, "phase").select(
        F.lit(0).cast("bigint").alias("seq"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "phase",
        "table_name",
        F.col("size_bytes").cast("string").alias("total_size"),
    )


def _batch_chunks(chunks: Sequence[Row]) -> Iterator[list[int]]:
    batch, batch_bytes = [], 0
    for chunk, size_bytes in chunks:
        if batch and batch_bytes + size_bytes > WAVE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(chunk)
        batch_bytes += size_bytes
    if batch:
        yield batch
