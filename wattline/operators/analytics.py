"""Standard queries for fleet load and individual meters."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.timestamps import (
    local_date,
    start_of_month,
    time_bucket,
    to_local_timestamp,
)
from wattline.operators.filters import having, filter_by_meter, filter_by_period
from wattline.operators.rollups import rollup
from wattline.periods import (
    HOUR,
    QUARTER_HOUR,
    WEEK,
    Period,
    since_midnight,
    trailing_period,
)
from wattline.plans.ranks import in_time_order
from wattline.policies import LOCAL_ZONE, Resolution
from wattline.schemas import READING_COLUMNS


def hourly_avg_today(
    readings: DataFrame, as_of: datetime, zone: str = "UTC"
) -> DataFrame:
    """Compute the fleet's mean power for each hour since midnight, weighting readings equally."""
    return (
        filter_by_period(readings, since_midnight(as_of, zone))
        .groupBy(time_bucket(HOUR, "ts").alias("hour_start"))
        .agg(F.avg("power").alias("avg_power"))
        .transform(in_time_order, "hour_start")
    )


def peak_periods(
    readings: DataFrame, as_of: datetime, count: int = 10, span: timedelta = WEEK
) -> DataFrame:
    """Return the 15-minute buckets with the highest mean power, ranked from 1.

    Buckets whose power values are all null rank first, to surface the missing data.
    """
    sort_order = [F.desc_nulls_first("avg_power"), F.asc("period_start")]
    return (
        filter_by_period(readings, trailing_period(as_of, span))
        .groupBy(time_bucket(QUARTER_HOUR, "ts").alias("period_start"))
        .agg(F.avg("power").alias("avg_power"))
        .orderBy(*sort_order)
        .limit(count)
        .withColumn("peak_rank", F.row_number().over(Window.orderBy(*sort_order)))
    )


def sum_monthly_energy_per_meter(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Sum energy values per meter and calendar month, sorted by month and descending total."""
    return (
        readings.groupBy("meter_id", start_of_month("ts", zone).alias("month_start"))
        .agg(F.sum("energy").alias("total_energy"))
        .orderBy("month_start", F.desc_nulls_first("total_energy"), "meter_id")
    )


def compute_global_stats(readings: DataFrame) -> DataFrame:
    """Return a single row with the reading count and the mean, maximum and minimum power."""
    return readings.agg(
        F.count("*").alias("row_count"),
        F.avg("power").alias("avg_power"),
        F.max("power").alias("max_power"),
        F.min("power").alias("min_power"),
    )


def meter_series_raw(
    readings: DataFrame,
    meter_id: str,
    width: timedelta,
    span: timedelta,
    as_of: datetime,
) -> DataFrame:
    """Return one meter's mean power per time bucket, computed from raw readings.

    The first bucket may be partial, as it only includes readings within `span`.
    """
    recent_readings = filter_by_period(
        filter_by_meter(readings, meter_id), trailing_period(as_of, span)
    )
    return in_time_order(
        rollup(recent_readings, width).select("meter_id", "bucket", "avg_power"),
        "bucket",
    )


def get_meter_chart_series(
    readings: DataFrame,
    meter_id: str,
    resolutions: Sequence[Resolution],
    as_of: datetime,
) -> DataFrame:
    """Return one meter's mean power series at several resolutions in a single scan.

    Rows are sorted finest resolution first, and the `width` column holds the resolution name.
    """
    periods = {
        resolution: trailing_period(as_of, resolution.chart_span)
        for resolution in resolutions
    }
    bucket_structs = [
        F.struct(
            F.lit(resolution.width).alias("step"),
            F.lit(resolution.name).alias("width"),
            F.when(
                F.col("ts") >= period.start, time_bucket(resolution.width, "ts")
            ).alias("bucket"),
        )
        for resolution, period in periods.items()
    ]
    scan_period = Period(min(period.start for period in periods.values()))
    return (
        filter_by_period(filter_by_meter(readings, meter_id), scan_period)
        .select("meter_id", "power", F.inline(F.array(*bucket_structs)))
        .transform(having, "bucket")
        .groupBy("step", "width", "meter_id", "bucket")
        .agg(F.avg("power").alias("avg_power"))
        .transform(in_time_order, "step", "bucket")
        .drop("step")
    )


def get_meter_history(readings: DataFrame, meter_id: str, period: Period) -> DataFrame:
    """Return one meter's raw readings for a period, newest first."""
    meter_readings = filter_by_period(filter_by_meter(readings, meter_id), period)
    return meter_readings.select(*READING_COLUMNS).orderBy(F.desc("ts"))


def get_meter_series_from_rollup(
    rollup_df: DataFrame, meter_id: str, span: timedelta, as_of: datetime
) -> DataFrame:
    """Return one meter's mean power per time bucket, read from a rollup.

    Unlike `meter_series_raw`, this omits the partial bucket at the start of `span`.
    """
    recent_buckets = filter_by_period(
        filter_by_meter(rollup_df, meter_id), trailing_period(as_of, span), "bucket"
    )
    series = recent_buckets.select("meter_id", "bucket", "avg_power")
    return series.repartition("meter_id").sortWithinPartitions("bucket")


def daily_energy_raw(
    readings: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Sum the fleet's energy values per local day over the past week, from raw readings."""
    return (
        filter_by_period(readings, trailing_period(as_of, WEEK))
        .groupBy(local_date("ts", zone).alias("local_date"))
        .agg(F.sum("energy").alias("total_energy"))
        .select(
            F.col("local_date").cast("timestamp_ntz").alias("day_start"), "total_energy"
        )
        .transform(in_time_order, "day_start")
    )


def daily_energy_rollup(
    rollup_df: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Sum the fleet's energy values per local day over the past week, from a rollup.

    Each bucket is attributed entirely to the local date on which it starts.
    """
    return (
        filter_by_period(rollup_df, trailing_period(as_of, WEEK), "bucket")
        .groupBy(local_date("bucket", zone).alias("local_date"))
        .agg(F.sum("total_energy").alias("total_energy"))
        .transform(in_time_order, "local_date")
    )


def format_readings_in_period(
    readings: DataFrame,
    period: Period,
    meter_id: str | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Format a period's readings for display, adding local time and unit-suffixed column names."""
    return filter_by_period(filter_by_meter(readings, meter_id), period).select(
        "meter_id",
        "ts",
        to_local_timestamp("ts", zone).alias("local_time"),
        F.col("power").alias("power_w"),
        F.col("energy").alias("energy_kwh"),
    )
