"""Meter inventory and reporting health: reading gaps, staleness and active meter counts."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.labels import lag_status, meter_region
from wattline.functions.numbers import div
from wattline.functions.timestamps import (
    local_date,
    hours_between,
    micros_between,
    seconds_between,
)
from wattline.operators.filters import filter_by_period
from wattline.operators.schedule import reading_interval_micros
from wattline.periods import MICROSECOND, Period
from wattline.plans.keys import compute_key_presence
from wattline.plans.series import SlicedSeries

# Sketches have 2**14 registers: at most 16 kB each, for a standard error under 1%.
HLL_LG_CONFIG_K = 14


def known_meters(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the meter ids found in any of the tables, sorted, with a presence flag per table."""
    return compute_key_presence(tables, "meter_id").orderBy("meter_id")


def reading_gaps(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Find consecutive readings of a meter that are more than 1.5 reading intervals apart."""
    series = SlicedSeries.by_time(readings.select("meter_id", "ts", "energy"))
    with_previous = series.with_previous(
        "ts", "energy", lookup=meters.select("meter_id", "interval_s")
    )
    gap = micros_between("previous.ts", "ts")
    interval = reading_interval_micros()
    return with_previous.rows.filter(2 * gap > 3 * interval).select(
        "meter_id",
        F.col("previous.ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        seconds_between("previous.ts", "ts").alias("gap_seconds"),
        (div(2 * gap + interval, 2 * interval) - 1).alias("missed_readings"),
        (F.col("energy") - F.col("previous.energy")).alias("energy_change"),
    )


def silent_meters(meters: DataFrame, readings: DataFrame, as_of: datetime) -> DataFrame:
    """Classify meters by the time since their last reading.

    Includes meters in service and unlisted meters that have reported.
    """
    last_seen = (
        filter_by_period(readings, Period(end=as_of + MICROSECOND))
        .groupBy("meter_id")
        .agg(F.max("ts").alias("last_ts"))
    )
    listed_meters = meters.select(
        "meter_id", "removed_at", F.lit(True).alias("is_listed")
    )
    lag = hours_between("last_ts", F.lit(as_of))
    return (
        listed_meters.join(last_seen, "meter_id", "full")
        .filter(F.col("removed_at").isNull() | (F.col("removed_at") > as_of))
        .select(
            "meter_id",
            F.col("is_listed").isNotNull().alias("is_listed"),
            "last_ts",
            lag.alias("lag_hours"),
            F.when(lag.isNull(), "never").otherwise(lag_status(lag)).alias("status"),
        )
    )


def build_daily_meter_sketches(readings: DataFrame) -> DataFrame:
    """Compute the reading count and a HyperLogLog sketch of active meters per region and UTC day."""
    return readings.groupBy(meter_region(), local_date("ts").alias("utc_date")).agg(
        F.count("*").alias("reading_count"),
        F.hll_sketch_agg("meter_id", HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_active_meters(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct meter counts from `build_daily_meter_sketches`."""
    week_window = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("utc_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "region",
        "utc_date",
        "reading_count",
        F.hll_sketch_estimate("sketch").alias("day_meters"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "week_meters"
        ),
    )
