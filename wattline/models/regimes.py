"""Change point detection for sustained load shifts, such as from a new tenant or appliance.

Power is adjusted for daily seasonality and weather, then compared on an asinh scale, which is
logarithmic for typical loads but also handles zero and negative (export) values. Every stage
after the first aggregation operates on one row per meter and hour.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numbers import floor_div, percent_of
from wattline.functions.timestamps import (
    local_date,
    hour_of_day,
    is_weekend,
    to_micros,
    micros_between,
    time_bucket,
)
from wattline.operators.filters import having
from wattline.periods import HOUR, WEEK
from wattline.plans.keys import union_by_name
from wattline.sources.workspace import materialize

# Observed hours compared on each side of a candidate change point, and the minimum per side.
COMPARISON_WINDOW_HOURS = 168
MIN_HOURS = 48

# Minimum fraction of days on each side that must be closer to that side's level than the other's.
MIN_AGREEMENT = 0.75

# A meter importing or exporting less than this is idle, and is excluded from the seasonality
# and weather estimates.
IDLE_WATTS = 10.0

_DAY_TYPES = {"weekday": False, "weekend": True}


def detect_load_regime_changes(
    readings: DataFrame, min_factor: float = 1.25, revert_within: timedelta = 4 * WEEK
) -> DataFrame:
    """Return one row per sustained rise or fall in a meter's load by at least `min_factor`.

    `changed_at` is the first hour at the new level. `usual_before_w` and `usual_after_w` are the
    typical power at the old and new levels, and may be zero or negative. `change_pct` is the
    percentage change between them, or null if the meter was previously idle. `weather_meters` is
    the number of meters used to estimate the weather effect for that hour. Changes that revert
    within `revert_within`, such as holidays, are not reported.
    """
    min_shift = math.log(min_factor)
    levels = materialize(
        _remove_fleet_effect(_remove_daily_seasonality(readings)), "load-levels"
    )
    changes = _filter_sustained_shifts(
        _select_strongest_shifts(_with_level_shifts(levels), min_shift), levels
    )

    old_level = F.coalesce("old_weekday", "old_weekend")
    before = _level_to_watts(old_level)
    after = _level_to_watts(old_level + F.col("shift"))
    change_pct = F.when(
        F.abs(before) >= IDLE_WATTS, percent_of(after - before, F.abs(before))
    )
    return _drop_reverted_changes(changes, min_shift, revert_within).select(
        "meter_id",
        "changed_at",
        F.when(F.col("shift") > 0, "up").otherwise("down").alias("direction"),
        before.alias("usual_before_w"),
        after.alias("usual_after_w"),
        "weather_meters",
        change_pct.alias("change_pct"),
    )


def _watts_to_level(watts: Column) -> Column:
    return F.asinh(watts / IDLE_WATTS)


def _level_to_watts(level: Column) -> Column:
    return IDLE_WATTS * F.sinh(level)


def _drop_reverted_changes(
    changes: DataFrame, min_shift: float, revert_within: timedelta
) -> DataFrame:
    """Drop each reverted change along with its reversal, pairing them in chronological order."""
    meter_window = Window.partitionBy("meter_id").orderBy("changed_at")
    gap_micros = micros_between(F.lag("changed_at").over(meter_window), "changed_at")
    shift = F.col("shift")
    previous_shift = F.lag("shift").over(meter_window)
    # Larger shifts are measured less precisely, so the tolerance scales with the shift.
    cancels_out = F.abs(shift + previous_shift) < F.greatest(
        F.lit(min_shift), F.abs(previous_shift) / 5
    )
    is_reversal = F.coalesce(
        (gap_micros <= to_micros(revert_within)) & cancels_out, F.lit(False)
    )
    chain_start = F.max(F.when(~F.col("undoes"), F.col("number"))).over(meter_window)
    is_pair_end = (F.col("number") - chain_start) % 2 == 1
    return (
        changes.withColumns(
            {"undoes": is_reversal, "number": F.row_number().over(meter_window)}
        )
        .withColumn(
            "is_paired", is_pair_end | F.lead("undoes", 1, False).over(meter_window)
        )
        .filter(~F.col("is_paired"))
    )


def _remove_daily_seasonality(readings: DataFrame) -> DataFrame:
    """Return hourly `watts` with each meter's daily seasonality divided out.

    Seasonality is estimated relative to each day's mean, so level shifts do not bias it.
    `movement` is the log deviation from the meter's median load, or null when it is idle.
    """
    hourly_power = (
        having(readings, "power")
        .groupBy("meter_id", time_bucket(HOUR, "ts").alias("bucket"))
        .agg(_level_to_watts(F.avg(_watts_to_level(F.col("power")))).alias("watts"))
        .repartition("meter_id")
    )
    log_load = F.when(F.abs("watts") >= IDLE_WATTS, F.log(F.abs("watts")))
    day_window = Window.partitionBy("meter_id", local_date("bucket"))
    hour_window = Window.partitionBy("meter_id", hour_of_day("bucket"))
    seasonal_factor = F.exp(F.zeroifnull(F.median("in_day").over(hour_window)))
    return (
        hourly_power.withColumn("in_day", log_load - F.avg(log_load).over(day_window))
        .withColumn("watts", F.try_divide("watts", seasonal_factor))
        .withColumn(
            "movement",
            log_load - F.median(log_load).over(Window.partitionBy("meter_id")),
        )
    )


def _remove_fleet_effect(hourly_power: DataFrame) -> DataFrame:
    """Return hourly levels with the fleet-wide effect removed, numbered per meter as `hour_no`.

    The fleet effect (`weather`) is the hourly median of the meters' `movement` values plus one
    zero pseudo-observation. With an even count, the median closest to zero is used. A single
    meter therefore cannot produce a fleet effect on its own, regardless of fleet size.
    """
    hourly_power = materialize(
        hourly_power.select("meter_id", "bucket", "watts", "movement"), "shaped-load"
    )
    zero_rows = (
        hourly_power.select("bucket").distinct().withColumn("movement", F.lit(0.0))
    )
    lower, upper = (
        sign * F.percentile_approx(sign * F.col("movement"), 0.5) for sign in (1, -1)
    )
    fleet_effect = (
        union_by_name([having(hourly_power, "movement"), zero_rows])
        .groupBy("bucket")
        .agg(
            F.exp(F.greatest(lower, F.least(upper, F.lit(0.0)))).alias("weather"),
            F.count("meter_id").alias("weather_meters"),
        )
    )
    return hourly_power.join(fleet_effect, "bucket").select(
        "meter_id",
        "bucket",
        F.row_number()
        .over(Window.partitionBy("meter_id").orderBy("bucket"))
        .alias("hour_no"),
        is_weekend("bucket").alias("is_weekend"),
        _watts_to_level(F.try_divide("watts", "weather")).alias("level"),
        "weather_meters",
    )


def _with_level_shifts(levels: DataFrame) -> DataFrame:
    """Add the `shift` in mean level between the week before each hour and the week starting at it.

    Weekdays and weekends are compared separately. `weight` is the effective sample size, and
    `old_weekday` and `old_weekend` are the mean levels before the shift.
    """
    meter_window = Window.partitionBy("meter_id").orderBy("hour_no")
    increments = {}
    for day_type, weekend_flag in _DAY_TYPES.items():
        is_day_type = F.col("is_weekend") == weekend_flag
        increments[f"{day_type}_hours"] = is_day_type.cast("double")
        increments[f"{day_type}_sum"] = F.when(is_day_type, F.col("level")).otherwise(
            0.0
        )
    running_totals = levels.withColumns(
        {
            name: F.sum(increment).over(meter_window)
            for name, increment in increments.items()
        }
    )

    def trailing_sum(name: str) -> Column:
        return F.lag(name, 1, 0).over(meter_window) - F.lag(
            name, COMPARISON_WINDOW_HOURS + 1, 0
        ).over(meter_window)

    def leading_sum(name: str) -> Column:
        full_window = meter_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        end_total = F.coalesce(
            F.lead(name, COMPARISON_WINDOW_HOURS - 1).over(meter_window),
            F.last(name).over(full_window),
        )
        return end_total - F.lag(name, 1, 0).over(meter_window)

    stat_columns = {}
    for day_type in _DAY_TYPES:
        n_before = trailing_sum(f"{day_type}_hours")
        n_after = leading_sum(f"{day_type}_hours")
        stat_columns[f"old_{day_type}"] = F.try_divide(
            trailing_sum(f"{day_type}_sum"), n_before
        )
        stat_columns[f"new_{day_type}"] = F.try_divide(
            leading_sum(f"{day_type}_sum"), n_after
        )
        stat_columns[f"{day_type}_weight"] = (
            n_before * n_after / F.greatest(n_before + n_after, F.lit(1))
        )
    window_stats = running_totals.withColumns(stat_columns)

    weight = sum(F.col(f"{day_type}_weight") for day_type in _DAY_TYPES)
    weighted_shift = sum(
        F.col(f"{day_type}_weight")
        * F.zeroifnull(F.col(f"new_{day_type}") - F.col(f"old_{day_type}"))
        for day_type in _DAY_TYPES
    )
    return window_stats.withColumns(
        {"weight": weight, "shift": F.try_divide(weighted_shift, weight)}
    )


def _select_strongest_shifts(shifts: DataFrame, min_shift: float) -> DataFrame:
    """Select candidate change points by non-maximum suppression.

    A shift is kept if its magnitude is at least `min_shift` and it has the highest `evidence`
    score among same-direction shifts within one comparison window on either side.
    """

    def old_level(day_type: str) -> Column:
        return F.coalesce(f"old_{day_type}", F.col(f"new_{day_type}") - F.col("shift"))

    suppression_window = (
        Window.partitionBy("meter_id", F.signum("shift"))
        .orderBy("hour_no")
        .rangeBetween(-COMPARISON_WINDOW_HOURS, COMPARISON_WINDOW_HOURS)
    )
    return (
        shifts.filter(F.abs("shift") >= min_shift)
        .withColumn("evidence", F.abs("shift") * F.sqrt("weight"))
        .withColumn(
            "best_hour_no", F.max_by("hour_no", "evidence").over(suppression_window)
        )
        .filter(F.col("hour_no") == F.col("best_hour_no"))
        .select(
            "meter_id",
            F.col("bucket").alias("changed_at"),
            "best_hour_no",
            "shift",
            "weather_meters",
            *[old_level(day_type).alias(f"old_{day_type}") for day_type in _DAY_TYPES],
        )
    )


def _filter_sustained_shifts(candidates: DataFrame, levels: DataFrame) -> DataFrame:
    """Keep candidates that persist across days, rejecting those caused by spikes or outlier days."""
    offset = F.col("hour_no") - F.col("best_hour_no")
    old_level = F.when(F.col("is_weekend"), F.col("old_weekend")).otherwise(
        F.col("old_weekday")
    )
    shift_fraction = (F.col("level") - old_level) / F.col("shift")
    is_after = F.col("day") >= 0
    matches_side = (F.col("progress") > 0.5) == is_after
    return (
        candidates.join(levels.drop("weather_meters"), "meter_id")
        .filter(offset.between(-COMPARISON_WINDOW_HOURS, COMPARISON_WINDOW_HOURS - 1))
        .groupBy(*candidates.columns, floor_div(offset, 24).alias("day"))
        .agg(F.median(shift_fraction).alias("progress"), F.count("*").alias("hours"))
        .groupBy(*candidates.columns)
        .agg(
            (
                _is_side_consistent(is_after, matches_side)
                & _is_side_consistent(~is_after, matches_side)
            ).alias("holds")
        )
        .filter("holds")
    )


def _is_side_consistent(is_on_side: Column, matches_side: Column) -> Column:
    total_hours = F.sum(F.when(is_on_side, F.col("hours")))
    matching_hours = F.sum(F.when(is_on_side & matches_side, F.col("hours")))
    return (total_hours >= MIN_HOURS) & (matching_hours >= MIN_AGREEMENT * total_hours)
