"""Actual consumption and billing reads derived from the cumulative kWh register."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.timestamps import (
    local_date,
    hours_between,
    to_micros,
    micros_between,
    add_duration,
    start_of_date,
)
from wattline.operators.energy import kilowatt_hours
from wattline.operators.filters import having, filter_by_period
from wattline.periods import HOUR, MICROSECOND, MINUTE, Period, midnight
from wattline.plans.series import SlicedSeries
from wattline.policies import LOCAL_ZONE

# Power cannot be estimated reliably across longer gaps between readings.
MAX_AUDITED_INTERVAL = 65 * MINUTE


def daily_consumption(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute kWh consumed per meter and local day from register deltas.

    Each delta is attributed to the day of its later reading. A decrease in the register is
    treated as a reset to zero.
    """
    register_readings = having(readings, "energy").select("meter_id", "ts", "energy")
    reading_pairs = having(
        SlicedSeries.by_time(register_readings).with_previous("energy").rows, "previous"
    )
    was_reset = F.col("energy") < F.col("previous.energy")
    consumed_kwh = F.when(was_reset, F.col("energy")).otherwise(
        F.col("energy") - F.col("previous.energy")
    )
    return reading_pairs.groupBy(
        "meter_id", local_date("ts", zone).alias("local_date")
    ).agg(
        F.sum(consumed_kwh).alias("consumed_kwh"),
        F.count("*").alias("step_count"),
        F.count_if(was_reset).alias("reset_count"),
    )


def with_energy_deltas(reading_pairs: DataFrame) -> DataFrame:
    """Add the kWh since the `previous` reading, as measured by the register and implied by power.

    `register_kwh` and `implied_kwh` are null for gaps longer than `MAX_AUDITED_INTERVAL`,
    register resets and missing values.
    """
    register_delta = F.col("energy") - F.col("previous.energy")
    is_valid = (
        (micros_between("previous.ts", "ts") <= to_micros(MAX_AUDITED_INTERVAL))
        & (register_delta >= 0)
        & F.col("power").isNotNull()
    )
    implied_kwh = kilowatt_hours(
        F.greatest("power", F.lit(0.0)), hours_between("previous.ts", "ts")
    )
    return reading_pairs.withColumns(
        {
            "register_kwh": F.when(is_valid, register_delta),
            "implied_kwh": F.when(is_valid, implied_kwh),
        }
    )


def register_audit(
    readings: DataFrame, min_ratio: float = 0.9, max_ratio: float = 1.1
) -> DataFrame:
    """Compute each meter's ratio of register to power-implied energy and flag it if out of range."""
    series = SlicedSeries.by_time(readings.select("meter_id", "ts", "power", "energy"))
    deltas = with_energy_deltas(series.with_previous("ts", "energy").rows)
    return (
        having(deltas, "register_kwh")
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("pair_count"),
            F.sum("register_kwh").alias("register_kwh"),
            F.sum("implied_kwh").alias("implied_kwh"),
        )
        .withColumn("ratio", F.try_divide("register_kwh", "implied_kwh"))
        .withColumn("is_suspect", ~F.col("ratio").between(min_ratio, max_ratio))
        .fillna({"is_suspect": False})
    )


def midnight_register(
    readings: DataFrame,
    first_date: date,
    last_date: date,
    zone: str = LOCAL_ZONE,
    stale_after: timedelta = 2 * HOUR,
) -> DataFrame:
    """Return billing reads: each meter's latest register value as of every local midnight.

    Readings are first reduced to the latest one per midnight cutoff, so the window that
    forward-fills days without readings processes at most one row per meter and date.
    """
    register_readings = filter_by_period(
        having(readings, "energy"), Period(end=midnight(last_date, zone) + MICROSECOND)
    )
    next_midnight = F.date_add(local_date(add_duration("ts", -MICROSECOND), zone), 1)
    latest_reads = register_readings.groupBy(
        "meter_id", F.greatest(next_midnight, F.lit(first_date)).alias("valid_from")
    ).agg(F.max("ts").alias("read_ts"), F.max_by("energy", "ts").alias("energy"))

    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("meter_id").orderBy("valid_from")
    )
    validity_ranges = latest_reads.withColumn(
        "valid_to", F.coalesce(F.date_sub(next_valid_from, 1), F.lit(last_date))
    )
    age_micros = micros_between("read_ts", start_of_date("local_date", zone))
    return validity_ranges.withColumn(
        "local_date", F.explode(F.sequence("valid_from", "valid_to"))
    ).select(
        "meter_id",
        "local_date",
        "read_ts",
        "energy",
        (age_micros >= to_micros(stale_after)).alias("is_stale"),
    )
