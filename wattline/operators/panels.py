"""Queries for the dashboard's live, daily, weekly and regional panels.

The panels sum energy values and divide by 1000. The resulting "kWh" is actual consumption only if
meters report watt-hours per interval; `operators.consumption` handles cumulative registers.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.columns import latest_non_null
from wattline.functions.labels import region_label, meter_region
from wattline.functions.numbers import percent_of, rounded_mean
from wattline.functions.timestamps import local_date, hour_of_day
from wattline.operators.filters import filter_by_period
from wattline.periods import (
    HOUR,
    MICROSECOND,
    WEEK,
    Period,
    local_day,
    local_month,
    trailing_period,
)
from wattline.plans.ranks import in_time_order
from wattline.policies import LOCAL_ZONE

_TIME_SERIES_COLUMNS = ("power", "voltage", "energy")


def live_kpis(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the last hour's active meter count and mean and peak power."""
    return filter_by_period(readings, trailing_period(as_of, HOUR)).agg(
        F.count_distinct("meter_id").alias("active_meters"),
        rounded_mean("power", 2).alias("avg_power"),
        F.round(F.max("power"), 2).alias("peak_power"),
    )


def get_first_meter_ids(readings: DataFrame, count: int) -> DataFrame:
    """Return the first `count` distinct meter ids in ascending order."""
    return readings.select("meter_id").distinct().orderBy("meter_id").limit(count)


def live_traces(readings: DataFrame, as_of: datetime, meters: int = 5) -> DataFrame:
    """Return the last hour's readings for the first `meters` active meters, oldest first."""
    return _select_meter_time_series(readings, as_of, meters).orderBy("ts", "meter_id")


def get_latest_values(readings: DataFrame) -> DataFrame:
    """Return each meter's reading count, last timestamp and latest non-null values.

    The values are power, voltage and energy. This is a plain aggregation, so it also works on a
    stream with out-of-order readings.
    """
    return readings.groupBy("meter_id").agg(
        F.count("*").alias("reading_count"),
        F.max("ts").alias("last_ts"),
        *[latest_non_null(name, "ts").alias(name) for name in _TIME_SERIES_COLUMNS],
    )


def live_snapshot(readings: DataFrame, as_of: datetime, meters: int = 5) -> DataFrame:
    """Return the latest values from the last hour for the meters shown by `live_traces`."""
    return get_latest_values(_select_meter_time_series(readings, as_of, meters)).drop(
        "reading_count"
    )


def today_vs_yesterday(
    hourly: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Sum energy per local hour for today and yesterday, using 0 where a day has no value."""
    return (
        _get_today_and_yesterday_energy(hourly, as_of, zone)
        .groupBy(hour_of_day("bucket", zone).alias("local_hour"))
        .agg(
            _sum_or_zero("today").alias("today_energy"),
            _sum_or_zero("yesterday").alias("yesterday_energy"),
        )
        .transform(in_time_order, "local_hour")
    )


def day_over_day(
    hourly: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return one row comparing today's energy so far with yesterday's full-day total."""
    pct_change = percent_of(
        F.col("today_kwh") - F.col("yesterday_kwh"), "yesterday_kwh"
    )
    return (
        _get_today_and_yesterday_energy(hourly, as_of, zone)
        .agg(
            (_sum_or_zero("today") / 1000).alias("today_kwh"),
            (_sum_or_zero("yesterday") / 1000).alias("yesterday_kwh"),
        )
        .withColumn("delta_pct", F.coalesce(pct_change, F.lit(0.0)))
    )


def weekly_trend(
    daily: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute energy, mean power and peak power for each day of the past week."""
    return (
        filter_by_period(daily, trailing_period(as_of, WEEK), "bucket")
        .groupBy(local_date("bucket", zone).alias("local_date"))
        .agg(*load_aggregates())
        .transform(in_time_order, "local_date")
    )


def region_monthly(
    daily: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute this month's meter count, energy, power and share of total energy per region."""
    regions = (
        filter_by_period(daily, local_month(as_of, zone), "bucket")
        .groupBy(meter_region())
        .agg(F.count_distinct("meter_id").alias("meter_count"), *load_aggregates())
    )
    # Region codes are one character, so this unpartitioned window stays small at any fleet size.
    grand_total_kwh = F.sum("total_kwh").over(Window.partitionBy())
    return regions.select(
        "region",
        region_label("region").alias("region_label"),
        *regions.columns[1:],
        percent_of("total_kwh", grand_total_kwh).alias("share_pct"),
    ).orderBy("region")


def region_summary(
    daily: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return one row with this month's region count, total energy and top-consuming region.

    Ties are broken by the lowest region code.
    """
    regions = (
        filter_by_period(daily, local_month(as_of, zone), "bucket")
        .groupBy(meter_region())
        .agg(*load_aggregates())
    )
    kwh = F.col("total_kwh")
    top_region = F.min_by("region", F.when(kwh.isNotNull(), F.struct(-kwh, "region")))
    return regions.agg(
        F.count("*").alias("region_count"),
        (_sum_or_zero("total_kwh") / 1000).alias("total_mwh"),
        region_label(top_region).alias("top_region"),
        F.max(kwh).alias("top_region_kwh"),
    )


def summarize_daily_by_region(
    daily: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute this month's meter count, reading count, energy and power per region and UTC day."""
    return (
        filter_by_period(daily, local_month(as_of, zone), "bucket")
        .groupBy(meter_region(), local_date("bucket").alias("utc_date"))
        .agg(
            F.count("*").alias("meter_count"),
            F.sum("reading_count").alias("reading_count"),
            *load_aggregates(),
        )
    )


def load_aggregates() -> list[Column]:
    """Return load aggregates over rollup rows. Mean power is an unweighted mean of bucket means."""
    return [
        (F.sum("total_energy") / 1000).alias("total_kwh"),
        F.avg("avg_power").alias("avg_power_w"),
        F.max("max_power").alias("peak_power_w"),
    ]


def _select_meter_time_series(
    readings: DataFrame, as_of: datetime, meters: int
) -> DataFrame:
    recent = filter_by_period(readings, trailing_period(as_of, HOUR))
    selected = recent.join(
        F.broadcast(get_first_meter_ids(recent, meters)), "meter_id", "left_semi"
    )
    return selected.select("ts", "meter_id", *_TIME_SERIES_COLUMNS)


def _get_today_and_yesterday_energy(
    hourly: DataFrame, as_of: datetime, zone: str
) -> DataFrame:
    """Return buckets since the start of yesterday, with their energy in `today` or `yesterday`."""
    period = Period(local_day(as_of, zone, days_back=1).start, as_of + MICROSECOND)
    is_today = F.col("bucket") >= local_day(as_of, zone).start
    return filter_by_period(hourly, period, "bucket").select(
        "bucket",
        F.when(is_today, F.col("total_energy")).alias("today"),
        F.when(~is_today, F.col("total_energy")).alias("yesterday"),
    )


def _sum_or_zero(column_name: str) -> Column:
    return F.coalesce(F.sum(column_name), F.lit(0.0))
