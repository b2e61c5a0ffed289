"""Standard analytics queries and dashboard panels.

Panels with a `rollups` parameter read the stored rollups in that directory. If it is omitted,
they first build the rollups they need.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattline.jobs.dashboard import Dashboard
from wattline.jobs.rollups import build_rollups
from wattline.operators import analytics, panels
from wattline.plans.keys import union_with_label
from wattline.policies import DAILY, HOURLY, RESOLUTIONS, Resolution
from wattline.queries.snapshot import AS_OF, DEFAULT_METER_ID
from wattline.sources.dataset import Dataset
from wattline.sources.workspace import Workspace


def hourly_avg_today(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the fleet's mean power for each hour of today."""
    return analytics.hourly_avg_today(_load_readings(spark, data_dir), as_of)


def peak_periods(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten 15-minute buckets with the highest mean power in the past week."""
    return analytics.peak_periods(_load_readings(spark, data_dir), as_of)


def monthly_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum energy values per meter and calendar month, largest first."""
    return analytics.sum_monthly_energy_per_meter(_load_readings(spark, data_dir))


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and power statistics over all readings."""
    return analytics.compute_global_stats(_load_readings(spark, data_dir))


def meter_series_raw(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = DEFAULT_METER_ID,
) -> DataFrame:
    """Compute one meter's power time series at three resolutions from raw readings."""
    return analytics.get_meter_chart_series(
        _load_readings(spark, data_dir), meter_id, RESOLUTIONS, as_of
    )


def daily_energy_raw(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sum the fleet's energy values per local day of the past week, from raw readings."""
    return analytics.daily_energy_raw(_load_readings(spark, data_dir), as_of)


def daily_energy_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rollups: str | None = None,
) -> DataFrame:
    """Sum the past week's daily energy from the hourly and daily rollups.

    The two results differ around midnight.
    """
    dashboard = Dashboard(
        spark, rollups or _build_scratch_rollups(spark, data_dir, HOURLY, DAILY), as_of
    )
    energy_by_resolution = {
        resolution.name: dashboard.daily_energy(resolution)
        for resolution in (DAILY, HOURLY)
    }
    return union_with_label(energy_by_resolution, "width").orderBy(
        "width", "local_date"
    )


def live_kpis(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute the active meter count, mean power and peak power for the last hour."""
    return panels.live_kpis(_load_readings(spark, data_dir), as_of)


def live_traces(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last hour's readings for the first five active meters."""
    return panels.live_traces(_load_readings(spark, data_dir), as_of)


def live_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest known values for the first five active meters."""
    return panels.live_snapshot(_load_readings(spark, data_dir), as_of)


def today_vs_yesterday(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rollups: str | None = None,
) -> DataFrame:
    """Compare today's and yesterday's summed energy values by local hour."""
    return Dashboard(
        spark, rollups or _build_scratch_rollups(spark, data_dir, HOURLY), as_of
    ).today_vs_yesterday()


def day_over_day(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rollups: str | None = None,
) -> DataFrame:
    """Compare today's total so far with yesterday's full-day total."""
    return Dashboard(
        spark, rollups or _build_scratch_rollups(spark, data_dir, HOURLY), as_of
    ).day_over_day()


def weekly_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rollups: str | None = None,
) -> DataFrame:
    """Return energy, mean power and peak power for each of the last seven days."""
    return Dashboard(
        spark, rollups or _build_scratch_rollups(spark, data_dir, DAILY), as_of
    ).weekly_trend()


def region_monthly(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rollups: str | None = None,
) -> DataFrame:
    """Return this month's meter count, energy, power and share of the total for each region."""
    return Dashboard(
        spark, rollups or _build_scratch_rollups(spark, data_dir, DAILY), as_of
    ).region_monthly()


def region_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rollups: str | None = None,
) -> DataFrame:
    """Return the active region count, this month's total and the highest-consuming region."""
    return Dashboard(
        spark, rollups or _build_scratch_rollups(spark, data_dir, DAILY), as_of
    ).region_summary()


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["meter_readings"]


def _build_scratch_rollups(
    spark: SparkSession, data_dir: str, *resolutions: Resolution
) -> str:
    """Build rollups in a scratch directory and return its path."""
    rollups_dir = Workspace(spark, "rollups").path
    build_rollups(_load_readings(spark, data_dir), rollups_dir, resolutions)
    return rollups_dir
