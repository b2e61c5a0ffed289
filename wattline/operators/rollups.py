"""Per-meter time-bucket aggregates."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.labels import lag_status
from wattline.functions.numbers import rounded_integer_quotient
from wattline.functions.timestamps import to_micros, micros_between, time_bucket
from wattline.operators.filters import having
from wattline.periods import HOUR
from wattline.plans.keys import union_with_label


def rollup(readings: DataFrame, width: timedelta) -> DataFrame:
    """Compute reading count, average and peak power, and total energy per meter and UTC bucket.

    `total_energy` sums the energy values as stored, so it represents consumption only for
    per-interval values. For cumulative registers, see `consumption.daily_consumption`.
    """
    return readings.groupBy("meter_id", time_bucket(width, "ts").alias("bucket")).agg(
        F.count("*").alias("reading_count"),
        F.avg("power").alias("avg_power"),
        F.max("power").alias("max_power"),
        F.sum("energy").alias("total_energy"),
        F.count("power").alias("power_count"),
    )


def combine(rolled_up: DataFrame, width: timedelta) -> DataFrame:
    """Re-aggregate rollup rows into buckets of `width`, which must be a multiple of their width.

    Averages are weighted by `power_count`, so the result is still an average over raw readings.
    """
    power_sum = F.sum(F.col("avg_power") * F.col("power_count"))
    return rolled_up.groupBy(
        "meter_id", time_bucket(width, "bucket").alias("bucket")
    ).agg(
        F.sum("reading_count").alias("reading_count"),
        F.try_divide(power_sum, F.sum("power_count")).alias("avg_power"),
        F.max("max_power").alias("max_power"),
        F.sum("total_energy").alias("total_energy"),
        F.sum("power_count").alias("power_count"),
    )


def aggregate_hourly_power(readings: DataFrame) -> DataFrame:
    """Compute `avg_power` for each meter and hourly `bucket` that has a power reading.

    The result has at most one row per meter and hour regardless of reporting frequency, so it is
    safe to use with windows partitioned only by meter.
    """
    return rollup(having(readings, "power"), HOUR).select(
        "meter_id", "bucket", "avg_power"
    )


def find_stale_buckets(stored_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the recomputed rollup rows that have a higher reading count than the stored rollup."""
    old_df = stored_df.select(
        "meter_id",
        "bucket",
        F.col("reading_count").alias("old_count"),
        F.col("avg_power").alias("old_avg_power"),
    )
    return (
        current_df.join(old_df, ["meter_id", "bucket"], "left")
        .withColumns(
            {
                "late_rows": F.col("reading_count") - F.coalesce("old_count", F.lit(0)),
                "was_missing": F.col("old_count").isNull(),
            }
        )
        .filter(F.col("late_rows") > 0)
        .drop("old_count")
    )


def rollup_freshness(rollups: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Return the latest bucket start, lag in hours and freshness status of each rollup."""
    last_bucket = F.max("bucket").alias("last_bucket")
    latest_buckets = {name: df.agg(last_bucket) for name, df in rollups.items()}
    lag_micros = micros_between("last_bucket", F.lit(as_of))
    return (
        union_with_label(latest_buckets, "width")
        .withColumn(
            "lag_hours", rounded_integer_quotient(lag_micros, F.lit(to_micros(HOUR)), 1)
        )
        .withColumn("status", lag_status("lag_hours"))
    )
