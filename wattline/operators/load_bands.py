"""Expected power and energy consumption for a household's five time-of-day load bands."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.timestamps import (
    bucket_number,
    bucket_start,
    hour_of_day,
    hours_between,
    add_duration,
    start_of_month,
)
from wattline.operators.energy import kilowatt_hours
from wattline.operators.filters import having
from wattline.periods import HOUR, MICROSECOND
from wattline.plans.series import SlicedSeries

# Household base load and the noise tolerance around each band's range, in watts.
BASE_LOAD_W = 500
NOISE_W = 50


@dataclass(frozen=True)
class LoadBand:
    """A range of UTC hours with its expected load bounds, as multiples of the base load."""

    name: str
    hours: range
    mult_lo: float
    mult_hi: float

    @property
    def lowest_w(self) -> int:
        """Minimum expected power in the band, in watts."""
        return round(BASE_LOAD_W * self.mult_lo) - NOISE_W

    @property
    def highest_w(self) -> int:
        """Maximum expected power in the band, in watts."""
        return round(BASE_LOAD_W * self.mult_hi) + NOISE_W


# Ordered by hour of day.
LOAD_BANDS = (
    LoadBand("night", range(0, 5), 0.2, 0.4),
    LoadBand("morning", range(5, 10), 0.8, 1.5),
    LoadBand("day", range(10, 17), 0.5, 0.9),
    LoadBand("evening", range(17, 22), 1.2, 2.0),
    LoadBand("late", range(22, 24), 0.4, 0.7),
)


def load_band_tags(readings: DataFrame) -> DataFrame:
    """Tag each reading with its band and whether power is 'below', 'within' or 'above' its range."""
    power = F.col("power")
    range_status = (
        F.when(
            power < _lookup_band_attribute("ts", lambda band: band.lowest_w), "below"
        )
        .when(
            power > _lookup_band_attribute("ts", lambda band: band.highest_w), "above"
        )
        .when(power.isNotNull(), "within")
    )
    return readings.select(
        "meter_id",
        "ts",
        _lookup_band_attribute("ts", lambda band: band.name).alias("band"),
        _lookup_band_attribute("ts", lambda band: band.mult_lo).alias("mult_lo"),
        _lookup_band_attribute("ts", lambda band: band.mult_hi).alias("mult_hi"),
        range_status.alias("verdict"),
    )


def band_consumption(readings: DataFrame, max_lookback: timedelta = HOUR) -> DataFrame:
    """Compute covered hours and kWh per meter, UTC month and band, for time-of-use tariffs.

    A reading's power applies to the interval since the previous reading, capped at `max_lookback`.
    Bands and months change on the hour, so intervals are split at hour boundaries.
    """
    series = SlicedSeries.by_time(
        readings.select("meter_id", "ts", "power")
    ).with_previous("ts")
    intervals = having(series.rows, "previous", "power").withColumn(
        "since", F.greatest("previous.ts", add_duration("ts", -max_lookback))
    )
    hour_buckets = F.sequence(
        bucket_number(HOUR, "since"),
        bucket_number(HOUR, add_duration("ts", -MICROSECOND)),
    )
    segments = intervals.withColumn("hour", F.explode(hour_buckets)).withColumn(
        "hour_start", bucket_start(HOUR, F.col("hour"))
    )
    hours = hours_between(
        F.greatest("since", "hour_start"),
        F.least("ts", add_duration("hour_start", HOUR)),
    )
    return segments.groupBy(
        "meter_id",
        start_of_month("hour_start").alias("month_start"),
        _lookup_band_attribute("hour_start", lambda band: band.name).alias("band"),
    ).agg(
        F.sum(hours).alias("covered_hours"),
        F.sum(kilowatt_hours("power", hours)).alias("kwh"),
    )


def _lookup_band_attribute(
    time_column: str, get_attribute: Callable[[LoadBand], object]
) -> Column:
    values_by_hour = [get_attribute(band) for band in LOAD_BANDS for _ in band.hours]
    return F.lit(values_by_hour)[hour_of_day(time_column)]
