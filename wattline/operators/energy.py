"""Derive the values a meter does not measure directly: amperage and the cumulative kWh register.

A *register state* is a DataFrame with one row per `meter_id`, holding the cumulative energy in
kWh (`register`) and the timestamp it has been accumulated up to (`clock`). Both are nullable.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.columns import ColumnOrName, column
from wattline.functions.numbers import rounded_quotient
from wattline.functions.timestamps import hours_between
from wattline.operators.filters import having
from wattline.plans.keys import get_first_row_per_key
from wattline.plans.series import SlicedSeries
from wattline.schemas import READING_COLUMNS, READING_KEY

# Number of decimal places that meters use to display and publish these measures.
AMPERAGE_DECIMALS = 2
ENERGY_DECIMALS = 4


def amperage(power: ColumnOrName, voltage: ColumnOrName) -> Column:
    """Return power / voltage at the published precision; null if either is null or voltage is 0."""
    return rounded_quotient(power, voltage, AMPERAGE_DECIMALS)


def kilowatt_hours(watts: ColumnOrName, hours: ColumnOrName) -> Column:
    """Return the energy in kWh consumed at constant power over the given hours."""
    return column(watts) / 1000 * column(hours)


def round_energy(energy: ColumnOrName) -> Column:
    """Round a register value to the published precision."""
    return F.rint(column(energy) * 10**ENERGY_DECIMALS) / 10**ENERGY_DECIMALS


def get_latest_energy(readings: DataFrame) -> DataFrame:
    """Return the timestamp and energy of each meter's latest reading, even if the energy is null."""
    return readings.groupBy("meter_id").agg(
        F.max("ts").alias("last_ts"), F.max_by("energy", "ts").alias("energy")
    )


def get_initial_registers(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Build the initial register state from each meter's latest non-null energy, or its baseline."""
    latest_energy = get_latest_energy(having(readings, "energy"))
    return latest_energy.join(meters, "meter_id", "full").select(
        "meter_id",
        F.coalesce("energy", "baseline_energy").alias("register"),
        F.lit(None).cast("timestamp").alias("clock"),
    )


def advance_registers(
    samples: SlicedSeries, state: DataFrame, not_before: datetime | None = None
) -> DataFrame:
    """Add `is_late` and `energy`, the unrounded register after the sample, to each power sample.

    A sample newer than its meter's `clock` adds its power times the elapsed time to the register,
    then advances `clock`. Any other sample is late and leaves the state unchanged. Null power
    adds 0. `not_before` is a lower bound on `clock`; if `clock` is still null, a meter's first
    sample only initializes it.
    """
    lower_bound = F.lit(not_before).cast("timestamp")
    high_water_mark = F.greatest("_latest", "clock", lower_bound)
    is_late = F.coalesce(F.col("ts") <= high_water_mark, F.lit(False))
    energy_delta = F.when(
        ~is_late, kilowatt_hours("power", hours_between(high_water_mark, "ts"))
    )

    with_state = samples.with_running(
        maxima={"_latest": F.col("ts")}, own_row=False, lookup=state
    )
    accumulated = with_state.with_running(sums={"_counted": energy_delta})
    energy = F.coalesce("register", F.lit(0.0)) + F.col("_counted")
    return accumulated.rows.select(
        *samples.columns, is_late.alias("is_late"), energy.alias("energy")
    )


def cumulative_energy(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Recompute the register at each reading from power alone, starting at the meter's baseline.

    With readings in time order, each slice depends on earlier slices only through its offset:
    the register value at its first reading.
    """

    def energy_since(previous_ts: Column) -> Column:
        return F.zeroifnull(kilowatt_hours("power", hours_between(previous_ts, "ts")))

    series = SlicedSeries.by_time(readings.select("meter_id", "ts", "power"))
    within_slice = series.within_slice
    across_slices = series.across_slices
    deltas = series.rows.withColumn(
        "step", energy_since(F.lag("ts").over(within_slice))
    )
    offset_delta = F.zeroifnull(F.lag("inner").over(across_slices)) + energy_since(
        F.lag("last_ts").over(across_slices)
    )
    offset = F.zeroifnull("baseline_energy") + F.sum("before").over(across_slices)
    slice_offsets = (
        deltas.groupBy(*series.slice_key)
        .agg(
            F.min("ts").alias("ts"),
            F.min_by("power", "ts").alias("power"),
            F.max("ts").alias("last_ts"),
            F.sum("step").alias("inner"),
        )
        .withColumn("before", offset_delta)
        .join(meters, "meter_id", "left")
        .select(*series.slice_key, offset.alias("opening"))
    )
    running_window = within_slice.rowsBetween(Window.unboundedPreceding, 0)
    return (
        deltas.withColumn("counted", F.sum("step").over(running_window))
        .join(slice_offsets.hint("merge"), series.slice_key)
        .select("meter_id", "ts", (F.col("opening") + F.col("counted")).alias("energy"))
        .withColumn("energy_rounded", round_energy("energy"))
    )


def resume_readings(
    samples: DataFrame, state: DataFrame, restart_at: datetime
) -> DataFrame:
    """Build complete readings from the power samples around a restart. Downtime adds no energy.

    Samples are deduplicated by meter and timestamp, keeping the first to arrive.
    """
    series = SlicedSeries.by_time(samples).transform(
        lambda df: get_first_row_per_key(df, READING_KEY, "sample_id")
    )
    return (
        advance_registers(series, state, not_before=restart_at)
        .withColumn("amperage", amperage("power", "voltage"))
        .select(*READING_COLUMNS)
    )
