"""Completeness checks that compare expected meter readings with those received.

A *tick* is an expected reading time: the period start plus a multiple of the meter's reporting
interval, while the meter is in service. A *slot* is the interval from one tick to the next, and
is filled if it contains a reading with non-null power.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.numbers import ceil_div, div, percent_of, bit_mask
from wattline.functions.timestamps import (
    local_date,
    to_micros,
    micros_between,
    start_of_date,
)
from wattline.operators.filters import having, filter_by_period
from wattline.periods import SECOND, Period
from wattline.plans.parallel import repartition_small_scan
from wattline.policies import DEFAULT_INTERVAL_S

_METER_DAY_KEY = ["meter_id", "utc_date"]
_TICKS_PER_WORD = 64


def reading_interval_micros() -> Column:
    """Return the reporting interval in microseconds: `interval_s` if positive, else the default."""
    seconds = F.when(F.col("interval_s") > 0, F.col("interval_s")).otherwise(
        DEFAULT_INTERVAL_S
    )
    return seconds.cast("bigint") * to_micros(SECOND)


def reading_grid(meters: DataFrame, period: Period) -> DataFrame:
    """Generate one row per meter and expected reading time, with `ts` and `tick_no`."""
    ticks_df = _get_daily_tick_ranges(
        repartition_small_scan(meters, "meter_id"), period
    ).withColumn("tick", F.explode(F.sequence("first_tick", "last_tick")))
    return _ticks_to_grid(ticks_df, period)


def daily_completeness(
    meters: DataFrame, readings: DataFrame, period: Period
) -> DataFrame:
    """Count the expected and filled slots per UTC day for each meter in `meters`."""
    expected_df = _get_daily_tick_ranges(meters, period).select(
        *_METER_DAY_KEY,
        (F.col("last_tick") - F.col("first_tick") + 1).alias("expected_slots"),
    )
    filled_df = (
        _build_filled_slot_bitmaps(meters, readings, period)
        .groupBy(*_METER_DAY_KEY)
        .agg(F.sum(F.bit_count("bits")).alias("filled_slots"))
    )
    return (
        expected_df.join(filled_df, _METER_DAY_KEY, "left")
        .fillna({"filled_slots": 0})
        .withColumn("completeness_pct", percent_of("filled_slots", "expected_slots"))
    )


def missing_readings(
    meters: DataFrame, readings: DataFrame, period: Period
) -> DataFrame:
    """Return the `reading_grid` rows whose slots are unfilled and need a backfill."""
    word_indices = F.sequence(
        div("first_tick", _TICKS_PER_WORD), div("last_tick", _TICKS_PER_WORD)
    )
    first_tick_in_word = F.col("word") * _TICKS_PER_WORD
    ticks_in_word = F.sequence(
        F.greatest("first_tick", first_tick_in_word),
        F.least("last_tick", first_tick_in_word + (_TICKS_PER_WORD - 1)),
    )
    missing_df = (
        _get_daily_tick_ranges(repartition_small_scan(meters, "meter_id"), period)
        .withColumn("word", F.explode(word_indices))
        .join(
            _build_filled_slot_bitmaps(meters, readings, period),
            [*_METER_DAY_KEY, "word"],
            "left",
        )
        .withColumn("tick", F.explode(ticks_in_word))
        .filter(F.zeroifnull("bits").bitwiseAND(_tick_bit()) == 0)
    )
    return _ticks_to_grid(missing_df, period)


def _get_service_spans(meters: DataFrame, period: Period) -> DataFrame:
    """Return each active meter's interval (`step`) and service span, clipped to the period."""
    spans_df = meters.select(
        "meter_id",
        reading_interval_micros().alias("step"),
        F.greatest("installed_at", F.lit(period.start)).alias("since"),
        F.least("removed_at", F.lit(period.end)).alias("until"),
    )
    return spans_df.filter(F.col("since") < F.col("until"))


def _get_daily_tick_ranges(meters: DataFrame, period: Period) -> DataFrame:
    """Return the first and last tick number per meter and `utc_date`, for days that have ticks."""

    def first_tick_at_or_after(ts: Column) -> Column:
        return ceil_div(micros_between(F.lit(period.start), ts), F.col("step"))

    meter_days_df = _get_service_spans(meters, period).withColumn(
        "utc_date", F.explode(F.sequence(local_date("since"), local_date("until")))
    )
    day_start = start_of_date("utc_date")
    day_end = start_of_date(F.date_add("utc_date", 1))
    return meter_days_df.select(
        *_METER_DAY_KEY,
        "step",
        first_tick_at_or_after(F.greatest("since", day_start)).alias("first_tick"),
        (first_tick_at_or_after(F.least("until", day_end)) - 1).alias("last_tick"),
    ).filter(F.col("first_tick") <= F.col("last_tick"))


def _build_filled_slot_bitmaps(
    meters: DataFrame, readings: DataFrame, period: Period
) -> DataFrame:
    """Encode filled slots as bitmaps (`bits`), 64 slots per `word`, to reduce shuffle size."""
    slot_start = _tick_time(period)
    return (
        filter_by_period(having(readings, "power"), Period(period.start))
        .join(_get_service_spans(meters, period), "meter_id")
        .withColumn(
            "tick", div(micros_between(F.lit(period.start), "ts"), F.col("step"))
        )
        .filter((slot_start >= F.col("since")) & (slot_start < F.col("until")))
        .withColumns(
            {"utc_date": local_date(slot_start), "word": div("tick", _TICKS_PER_WORD)}
        )
        .groupBy(*_METER_DAY_KEY, "word")
        .agg(F.bit_or(_tick_bit()).alias("bits"))
    )


def _ticks_to_grid(ticks_df: DataFrame, period: Period) -> DataFrame:
    return ticks_df.select(
        "meter_id",
        _tick_time(period).alias("ts"),
        F.col("tick").cast("int").alias("tick_no"),
    )


def _tick_time(period: Period) -> Column:
    return F.timestamp_micros(
        F.unix_micros(F.lit(period.start)) + F.col("tick") * F.col("step")
    )


def _tick_bit() -> Column:
    return bit_mask(F.col("tick") % _TICKS_PER_WORD)
