"""Query commands: scans, dashboard panels, SQL, exports and reports."""

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from wattline.cli.arguments import resolve_as_of
from wattline.cli.tables import ResolutionName
from wattline.jobs import publishing, reports
from wattline.jobs.dashboard import Dashboard
from wattline.jobs.rollups import open_rollups
from wattline.operators import analytics, panels
from wattline.operators.rollups import rollup
from wattline.operators.sql_views import READINGS_VIEW, run_sql
from wattline.periods import DAY, HOUR, WEEK, Period, trailing_period
from wattline.policies import LOCAL_ZONE, RESOLUTIONS
from wattline.queries.catalogue import discover_queries
from wattline.sources.dataset import Dataset, read_readings
from wattline.sources.time_table import TimePartitionedTable
from wattline.sources.versioned import get_latest_versions

# Panels computed from raw readings: name -> (operator, lookback window).
_LIVE_PANELS = {
    "hourly-today": (analytics.hourly_avg_today, DAY),
    "peak-periods": (analytics.peak_periods, WEEK),
    "live-kpis": (panels.live_kpis, HOUR),
    "live-traces": (panels.live_traces, HOUR),
    "live-snapshot": (panels.live_snapshot, HOUR),
}

_ROLLUP_PANELS = {
    "today-vs-yesterday": Dashboard.today_vs_yesterday,
    "day-over-day": Dashboard.day_over_day,
    "daily-energy": Dashboard.daily_energy,
    "weekly-trend": Dashboard.weekly_trend,
    "regions": Dashboard.region_monthly,
    "region-summary": Dashboard.region_summary,
    "overview": Dashboard.overview,
}

# Report name -> (job, input tables).
_REPORTS = {
    "chunk-counts": (reports.report_chunk_counts, ["chunk_catalog"]),
    "table-sizes": (reports.report_table_sizes, ["table_catalog", "chunk_catalog"]),
    "import-timings": (reports.import_timing_files, ["timing_files"]),
    "timings": (reports.report_timings, ["query_timings"]),
    "query-changes": (reports.report_query_changes, ["query_timings"]),
    "compression-impact": (
        reports.report_compression_impact,
        ["query_timings", "size_reports"],
    ),
    "storage-efficiency": (reports.report_storage_efficiency, ["size_reports"]),
}


def scan(
    spark: SparkSession,
    readings: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    meter: str | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Show the readings in a time range, scanning only the chunks that overlap it."""
    period = Period(start, end)
    return analytics.format_readings_in_period(
        read_readings(spark, readings, period), period, meter, zone
    )


def history(
    spark: SparkSession,
    readings: str,
    *,
    meter: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Show one meter's raw readings in a time range, newest first."""
    period = Period(start, end)
    return analytics.get_meter_history(
        read_readings(spark, readings, period), meter, period
    )


def live_panel(
    spark: SparkSession,
    name: Literal[*_LIVE_PANELS],
    readings: str,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Show the data for a dashboard panel, computed from recent raw readings."""
    (operator, lookback), as_of = _LIVE_PANELS[name], resolve_as_of(as_of)
    return operator(
        read_readings(spark, readings, trailing_period(as_of, lookback)), as_of
    )


def panel(
    spark: SparkSession,
    name: Literal[*_ROLLUP_PANELS],
    rollups: str,
    *,
    as_of: datetime | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Show the data for a dashboard panel, computed from materialized rollups."""
    return _ROLLUP_PANELS[name](Dashboard(spark, rollups, resolve_as_of(as_of), zone))


def series(
    spark: SparkSession,
    readings: str,
    *,
    meter: str,
    width: ResolutionName,
    rollups: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Show one meter's recent power history, using materialized rollups if --rollups is set."""
    (resolution,), as_of = [
        item for item in RESOLUTIONS if item.name == width
    ], resolve_as_of(as_of)
    if rollups:
        return Dashboard(spark, rollups, as_of).meter_series(meter, resolution)
    readings_df = read_readings(
        spark, readings, trailing_period(as_of, resolution.chart_span)
    )
    return analytics.meter_series_raw(
        readings_df, meter, resolution.width, resolution.chart_span, as_of
    )


def freshness(
    spark: SparkSession, rollups: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Show how far each materialized rollup lags behind the as-of time (default: now)."""
    rollup_tables = _open_rollups(spark, rollups)
    resolutions = [item for item in RESOLUTIONS if item.name in rollup_tables]
    return Dashboard(spark, rollups, resolve_as_of(as_of)).freshness(*resolutions)


def sql(
    spark: SparkSession,
    statement: str,
    readings: str,
    *,
    rollups: str | None = None,
    view_name: str = READINGS_VIEW,
) -> DataFrame:
    """Run SQL on the readings view and its _15min, _hourly and _daily views, with time_bucket."""
    readings_df = read_readings(spark, readings)
    return run_sql(
        statement,
        readings_df,
        _load_or_compute_rollups(readings_df, rollups),
        view_name,
    )


def export(spark: SparkSession, readings: str, folder: str) -> None:
    """Export all readings as a globally sorted CSV dataset with line numbers."""
    publishing.export_readings(read_readings(spark, readings), folder)


def report(
    spark: SparkSession, name: Literal[*_REPORTS], data_dir: str, folder: str
) -> DataFrame:
    """Write a storage or query timing report from a dataset's tables."""
    job, table_names = _REPORTS[name]
    dataset = Dataset(spark, data_dir)
    return job(*[dataset[table_name] for table_name in table_names], folder)


def query(
    spark: SparkSession, name: Literal[*discover_queries()], data_dir: str
) -> DataFrame:
    """Run a predefined query on a dataset."""
    return discover_queries()[name](spark, data_dir)


def _open_rollups(spark: SparkSession, folder: str) -> dict[str, TimePartitionedTable]:
    if not (tables := open_rollups(spark, folder)):
        raise SystemExit(f"there are no rollups in {folder}")
    return tables


def _load_or_compute_rollups(
    readings: DataFrame, folder: str | None
) -> dict[str, DataFrame]:
    """Return all three rollups, computing any that are not materialized from the readings."""
    computed = {
        resolution.name: rollup(readings, resolution.width)
        for resolution in RESOLUTIONS
    }
    materialized = _open_rollups(readings.sparkSession, folder) if folder else {}
    return computed | {
        name: get_latest_versions(table, table.read())
        for name, table in materialized.items()
    }


COMMANDS = (
    scan,
    history,
    live_panel,
    panel,
    series,
    freshness,
    sql,
    export,
    report,
    query,
)
