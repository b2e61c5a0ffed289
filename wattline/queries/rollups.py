"""Queries that build, refresh, repair and read the rollups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.timestamps import time_bucket
from wattline.jobs.dashboard import Dashboard
from wattline.jobs.layout_study import compare_rollups
from wattline.jobs.loading import load_backfill
from wattline.jobs.rollups import (
    build_rollups,
    expire_readings,
    read_rollups,
    refresh_rollup,
    repair_drift,
    store_with_rollups,
)
from wattline.operators.filters import filter_by_period
from wattline.operators.rollups import rollup
from wattline.operators.sql_views import run_sql
from wattline.periods import DAY, Period
from wattline.plans.keys import union_with_label
from wattline.plans.parallel import map_concurrently
from wattline.policies import DAILY, HOURLY, RESOLUTIONS
from wattline.queries.snapshot import AS_OF, DEFAULT_METER_ID
from wattline.sources.dataset import Dataset
from wattline.sources.workspace import Workspace, materialize

SIX_HOUR_OVERVIEW_SQL = """
WITH from_readings AS (
  SELECT time_bucket(INTERVAL 6 HOURS, ts) AS bucket, power FROM meter_readings
), from_rollup AS (
  SELECT time_bucket(INTERVAL 6 HOURS, bucket) AS bucket, max_power, total_energy
  FROM meter_readings_hourly
)
SELECT *
FROM (
  SELECT bucket, count(*) AS reading_count, avg(power) AS avg_power
  FROM from_readings GROUP BY bucket
) JOIN (
  SELECT bucket, count(*) AS meter_hours, max(max_power) AS max_power,
         sum(total_energy) AS total_energy
  FROM from_rollup GROUP BY bucket
) USING (bucket)
"""


def rollup_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 15-minute, hourly and daily rollups for every meter and return their rows."""
    readings = Dataset(spark, data_dir)["meter_readings"]
    rollup_tables = build_rollups(readings, Workspace(spark, "rollups").path)
    return read_rollups(rollup_tables).drop("reading_count", "power_count")


def rollup_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the rollups, load late readings and refresh each rollup within its refresh window."""
    dataset = Dataset(spark, data_dir)
    readings_table, rollup_tables = store_with_rollups(
        dataset["meter_readings"], Workspace(spark, "store").path
    )
    load_backfill(dataset["backfill_readings"], readings_table)
    map_concurrently(
        spark,
        lambda table: refresh_rollup(readings_table, table, as_of),
        rollup_tables.values(),
    )
    return read_rollups(rollup_tables).drop("reading_count", "power_count")


def rollup_drift_repair(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Repair and return the hourly buckets whose late readings missed the refresh window."""
    dataset = Dataset(spark, data_dir)
    store_dir = Workspace(spark, "store").path
    readings_table, rollup_tables = store_with_rollups(
        dataset["meter_readings"], store_dir, [HOURLY]
    )
    load_backfill(dataset["backfill_readings"], readings_table)
    repairs_df = repair_drift(readings_table, rollup_tables[HOURLY.name], as_of)

    join_keys = ["meter_id", "bucket"]
    hourly_df = (
        rollup_tables[HOURLY.name]
        .read()
        .select(*join_keys, "avg_power", "max_power", "total_energy")
    )
    return repairs_df.select(
        *join_keys, "late_rows", "was_missing", "old_avg_power"
    ).join(hourly_df, join_keys)


def readings_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Drop raw chunks older than 30 days and summarize the remaining raw and rollup data by day."""
    source_df = Dataset(spark, data_dir)["meter_readings"]
    workspace = Workspace(spark, "store")
    readings_table, rollup_tables = store_with_rollups(
        source_df, workspace.path, [HOURLY]
    )
    for chunk in expire_readings(readings_table, [rollup_tables[HOURLY.name]], as_of):
        workspace.remove(f"readings/{chunk}")

    raw_counts = (
        readings_table.read().groupBy("chunk_start").agg(F.count("*").alias("raw_rows"))
    )
    rollup_stats = (
        rollup_tables[HOURLY.name]
        .read()
        .groupBy(time_bucket(readings_table.chunk_width, "bucket").alias("chunk_start"))
        .agg(
            F.count("*").alias("rollup_rows"),
            F.max("max_power").alias("max_power"),
            F.sum("total_energy").alias("total_energy"),
        )
    )
    return rollup_stats.join(raw_counts, "chunk_start", "left").select(
        "chunk_start",
        F.col("raw_rows").isNull().alias("dropped"),
        F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
        *rollup_stats.columns[1:],
    )


def meter_series_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = DEFAULT_METER_ID,
) -> DataFrame:
    """Return one meter's power time series at three resolutions from the stored rollups."""
    dashboard = Dashboard(spark, Workspace(spark, "rollups").path, as_of)
    build_rollups(Dataset(spark, data_dir)["meter_readings"], dashboard.folder)
    series_by_resolution = {
        resolution.name: dashboard.meter_series(meter_id, resolution)
        for resolution in RESOLUTIONS
    }
    return union_with_label(series_by_resolution, "width")


def rollup_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rollups: str | None = None,
) -> DataFrame:
    """Report the lag of the hourly and daily rollups, building them if `rollups` is omitted."""
    if rollups is None:
        rollups = Workspace(spark, "rollups").path
        build_rollups(
            Dataset(spark, data_dir)["meter_readings"], rollups, [HOURLY, DAILY]
        )
    return Dashboard(spark, rollups, as_of).freshness(HOURLY, DAILY)


def dashboard_refresh_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all rollup-backed panels before and after refreshing two-day-old rollups."""
    source_df = Dataset(spark, data_dir)["meter_readings"]
    workspace = Workspace(spark, "store")
    built_at = as_of - 2 * DAY
    initial_df = filter_by_period(source_df, Period(end=built_at))
    readings_table, rollup_tables = store_with_rollups(
        initial_df, workspace.path, [HOURLY, DAILY]
    )
    readings_table.append_new(filter_by_period(source_df, Period(built_at)))

    dashboard = Dashboard(spark, workspace.child("rollups"), as_of)
    stale_df = materialize(dashboard.overview(), "stale-panels")
    map_concurrently(
        spark,
        lambda table: refresh_rollup(readings_table, table, as_of),
        rollup_tables.values(),
    )
    return union_with_label(
        {"stale": stale_df, "refreshed": dashboard.overview()}, "phase"
    )


def sql_over_views(
    spark: SparkSession, data_dir: str, statement: str = SIX_HOUR_OVERVIEW_SQL
) -> DataFrame:
    """Run ad hoc SQL over the readings and rollup views, by default a six-hourly overview."""
    readings = Dataset(spark, data_dir)["meter_readings"]
    rollup_dfs = {
        resolution.name: rollup(readings, resolution.width)
        for resolution in RESOLUTIONS
    }
    return run_sql(statement, readings, rollup_dfs)


def rollup_query_suite(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = DEFAULT_METER_ID,
) -> DataFrame:
    """Benchmark one meter's three time series queries on the stored readings and rollups."""
    readings = Dataset(spark, data_dir)["meter_readings"]
    return compare_rollups(
        readings, Workspace(spark, "rollup-study").path, meter_id, as_of
    )
