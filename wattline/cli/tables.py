"""Commands that load and maintain the readings table and its rollups."""

import logging
from dataclasses import replace
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from wattline import schemas
from wattline.cli.arguments import resolve_as_of
from wattline.jobs import compaction, layout_study, loading, rollups
from wattline.operators.catalog import summarize_tables
from wattline.periods import DAY
from wattline.policies import COMPACT_AFTER, RESOLUTIONS, RETENTION_PERIOD
from wattline.sources.dataset import read_parquet, read_readings
from wattline.sources.time_table import TimePartitionedTable

log = logging.getLogger(__name__)

ResolutionName = Literal[*(resolution.name for resolution in RESOLUTIONS)]


def setup(
    spark: SparkSession, source: str, table: str, *, chunk_width: timedelta = DAY
) -> None:
    """Create a time-partitioned readings table from Parquet readings."""
    loading.set_up_readings(read_readings(spark, source), table, chunk_width)


def copy(
    spark: SparkSession, source: str, table: str, *, chunk_width: timedelta
) -> None:
    """Copy readings into a table with a different chunk width, skipping existing keys."""
    load = (
        loading.copy_readings
        if TimePartitionedTable.find(spark, source)
        else loading.set_up_readings
    )
    load(read_readings(spark, source), table, chunk_width)


def backfill(spark: SparkSession, source: str, table: str) -> None:
    """Backfill a table with batches of recovered readings, quarantining rows with a missing key."""
    backfill_df = read_parquet(spark, source, schemas.BACKFILL)
    loading.load_backfill(backfill_df, TimePartitionedTable.open(spark, table))


def compact_aged(
    spark: SparkSession,
    table: str,
    *,
    as_of: datetime | None = None,
    age: timedelta = COMPACT_AFTER,
) -> None:
    """Compact a table's old chunks, including those that have since received late readings."""
    compaction.compact_table(
        TimePartitionedTable.open(spark, table), resolve_as_of(as_of), age
    )


def compact_all(spark: SparkSession, tables: list[str], *, report_folder: str) -> None:
    """Compact every chunk of the given tables and record the table sizes before and after."""
    compaction.compact_tables(
        [TimePartitionedTable.open(spark, path) for path in tables], report_folder
    )


def describe(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Show the chunk count, compression state and size of the given tables."""
    opened_tables = [TimePartitionedTable.open(spark, path) for path in tables]
    return summarize_tables(*compaction.build_catalog(opened_tables)).drop("site_id")


def build_rollups(spark: SparkSession, readings: str, folder: str) -> None:
    """Build the 15-minute, hourly and daily rollups, preserving existing buckets only for expired days."""
    rollups.build_rollups(read_readings(spark, readings), folder)


def refresh_rollup(
    spark: SparkSession,
    table: str,
    folder: str,
    *,
    width: ResolutionName,
    as_of: datetime | None = None,
    start_offset: timedelta | None = None,
    end_offset: timedelta | None = None,
) -> None:
    """Recompute a rollup's recent buckets. The offsets default to its stored refresh window."""
    rollup = TimePartitionedTable.open(spark, f"{folder}/{width}")
    offsets = {"start_offset": start_offset, "end_offset": end_offset}
    overrides = {name: offset for name, offset in offsets.items() if offset is not None}
    window = replace(rollups.get_refresh_window(rollup), **overrides)
    rollups.refresh_rollup(
        TimePartitionedTable.open(spark, table), rollup, resolve_as_of(as_of), window
    )


def repair_rollup(
    spark: SparkSession,
    table: str,
    folder: str,
    *,
    width: ResolutionName,
    as_of: datetime | None = None,
) -> DataFrame:
    """Repair rollup buckets whose readings arrived too late for the refresh window."""
    rollup = TimePartitionedTable.open(spark, f"{folder}/{width}")
    return rollups.repair_drift(
        TimePartitionedTable.open(spark, table), rollup, resolve_as_of(as_of)
    )


def expire(
    spark: SparkSession,
    table: str,
    folder: str,
    *,
    as_of: datetime | None = None,
    age: timedelta = RETENTION_PERIOD,
) -> None:
    """Expire a table's old chunks once the rollups cover them, and log the folders safe to delete."""
    readings = TimePartitionedTable.open(spark, table)
    rollup_tables = list(rollups.open_rollups(spark, folder).values())
    for chunk in rollups.expire_readings(
        readings, rollup_tables, resolve_as_of(as_of), age
    ):
        log.info("expired and safe to remove: %s/%s", table, chunk)


def compare_layouts(
    spark: SparkSession, readings: str, folder: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Benchmark the standard queries on three layouts before and after compaction, and write reports."""
    layout_study.compare_layouts(
        read_readings(spark, readings), folder, resolve_as_of(as_of)
    )
    return layout_study.write_layout_reports(spark, folder)


def compare_rollups(
    spark: SparkSession,
    readings: str,
    folder: str,
    *,
    meter: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Benchmark one meter's time series query against the raw table and each rollup."""
    readings_df = read_readings(spark, readings)
    return layout_study.compare_rollups(
        readings_df, folder, meter, resolve_as_of(as_of)
    )


COMMANDS = (
    setup,
    copy,
    backfill,
    compact_aged,
    compact_all,
    describe,
    build_rollups,
    refresh_rollup,
    repair_rollup,
    expire,
    compare_layouts,
    compare_rollups,
)
