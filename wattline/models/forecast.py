"""Day-ahead forecasts of each meter's hourly power."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.columns import latest_non_null
from wattline.functions.timestamps import (
    bucket_number,
    bucket_start,
    hour_of_day,
    is_weekend,
)
from wattline.operators.filters import filter_by_period
from wattline.operators.rollups import aggregate_hourly_power
from wattline.periods import DAY, HOUR, WEEK, Period, midnight


def forecast_load(
    readings: DataFrame,
    target_date: date,
    min_history_hours: int = 72,
    profile_lookback: timedelta = 4 * WEEK,
    level_lookback: timedelta = 3 * DAY,
) -> DataFrame:
    """Forecast hourly power for the 24 hours of a UTC day, using only earlier readings.

    Each forecast is the meter's median for that hour and day type (weekday or weekend), scaled
    by the ratio of recent power to its own medians. Medians are robust to spikes, and the
    scaling tracks weather and level shifts. The output also includes the actual power and a
    naive baseline: the latest earlier value for the same hour of day.

    Only meters with at least `min_history_hours` of history and data on the previous day are
    included.
    """
    day_start = midnight(target_date, "UTC")

    def trailing_power(lookback: timedelta) -> Column:
        return F.when(F.col("bucket") >= day_start - lookback, F.col("past"))

    hourly_power = (
        aggregate_hourly_power(filter_by_period(readings, Period(end=day_start + DAY)))
        .repartition("meter_id")
        .select(
            "meter_id",
            "bucket",
            hour_of_day("bucket").alias("hour"),
            (is_weekend("bucket") == is_weekend(F.lit(day_start))).alias(
                "is_like_target"
            ),
            F.when(F.col("bucket") < day_start, F.col("avg_power")).alias("past"),
            F.when(F.col("bucket") >= day_start, F.col("avg_power")).alias("actual"),
        )
    )
    seasonal_window = Window.partitionBy("meter_id", "hour", "is_like_target")
    level_ratio = F.when(
        F.col("typical") > 0, trailing_power(level_lookback) / F.col("typical")
    )
    hourly_stats = (
        hourly_power.withColumn(
            "typical", F.median(trailing_power(profile_lookback)).over(seasonal_window)
        )
        .withColumn("level", F.median(level_ratio).over(Window.partitionBy("meter_id")))
        .groupBy("meter_id", "hour")
        .agg(
            F.count("past").alias("history_hours"),
            F.avg(trailing_power(DAY)).alias("day_before"),
            latest_non_null("typical", "is_like_target").alias("typical"),
            F.coalesce(F.max("level"), F.lit(1.0)).alias("level"),
            F.max("actual").alias("actual"),
            latest_non_null("past", "bucket").alias("naive"),
        )
    )

    power_struct = F.struct(
        (F.col("typical") * F.col("level")).alias("forecast"), "actual", "naive"
    )
    meter_stats = hourly_stats.groupBy("meter_id").agg(
        F.sum("history_hours").alias("history_hours"),
        F.avg("day_before").alias("day_before"),
        F.map_from_entries(F.collect_list(F.struct("hour", power_struct))).alias(
            "slots"
        ),
    )
    hour_values = F.try_element_at("slots", "hour")
    return (
        meter_stats.filter(
            (F.col("history_hours") >= min_history_hours) & F.isnotnull("day_before")
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            "meter_id",
            bucket_start(
                HOUR, bucket_number(HOUR, F.lit(day_start)) + F.col("hour")
            ).alias("bucket"),
            F.coalesce(hour_values["forecast"], "day_before").alias("forecast_power"),
            hour_values["actual"].alias("actual_power"),
            hour_values["naive"].alias("naive_power"),
        )
    )
