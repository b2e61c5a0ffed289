"""Rolling statistics over a trailing time window, computed at every reading.

A sliding window frame would be re-aggregated for every row, which is quadratic for a high-volume
meter. Instead, time is split into buckets one window wide. A reading's window is then a prefix
(head) of its own bucket plus a suffix (tail) of the previous one, and both are running aggregates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.numbers import div
from wattline.functions.timestamps import bucket_number, to_micros
from wattline.periods import DAY, HOUR
from wattline.plans.crowds import find_skewed_groups
from wattline.plans.keys import broadcast_if_small
from wattline.plans.series import SlicedSeries

_BUCKET_KEY = ["meter_id", "bucket_no"]


def rolling_power(readings: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """Compute the meter's power count, mean and peak over the trailing `duration` at each reading."""
    replicated = _replicate_to_next_bucket(readings, duration)
    skewed_groups = find_skewed_groups(
        readings, ["meter_id", bucket_number(max(duration, DAY), "ts").alias("day")]
    )
    if skewed_groups is None:
        return _compute_window_stats(
            SlicedSeries.unsliced(replicated, _BUCKET_KEY, "place"), duration
        )

    skewed_meters = broadcast_if_small(skewed_groups.select("meter_id"))
    unskewed = SlicedSeries.unsliced(
        replicated.join(skewed_meters, "meter_id", "left_anti"), _BUCKET_KEY, "place"
    )
    skewed = SlicedSeries.by_number(
        replicated.join(skewed_meters, "meter_id", "left_semi"), _BUCKET_KEY, "place"
    )
    return _compute_window_stats(unskewed, duration).unionByName(
        _compute_window_stats(skewed, duration)
    )


def _replicate_to_next_bucket(readings: DataFrame, duration: timedelta) -> DataFrame:
    """Emit each reading twice: in its own bucket and in the next one.

    The sort key `place` is twice the reading's offset within its bucket, plus 1 for the copy.
    """
    offset = F.pmod(F.unix_micros("ts"), F.lit(to_micros(duration)))
    return readings.withColumn("ahead", F.explode(F.lit([0, 1]))).select(
        "meter_id",
        (bucket_number(duration, "ts") + F.col("ahead")).alias("bucket_no"),
        (2 * offset + F.col("ahead")).alias("place"),
        "power",
    )


def _compute_window_stats(series: SlicedSeries, duration: timedelta) -> DataFrame:
    def with_running_stats(
        series: SlicedSeries, prefix: str, condition: Column
    ) -> SlicedSeries:
        power = F.when(condition, F.col("power"))
        sums = {
            f"{prefix}_sum": power,
            f"{prefix}_count": power.isNotNull().cast("int"),
        }
        return series.with_running(sums, maxima={f"{prefix}_peak": power})

    is_original = F.col("place") % 2 == 0
    with_stats = with_running_stats(
        with_running_stats(series, "head", is_original).descending(),
        "tail",
        ~is_original,
    )
    count = F.col("head_count") + F.col("tail_count")
    return with_stats.rows.filter(is_original).select(
        "meter_id",
        F.timestamp_micros(
            F.col("bucket_no") * to_micros(duration) + div("place", 2)
        ).alias("ts"),
        count.alias("power_count"),
        F.try_divide(F.col("head_sum") + F.col("tail_sum"), count).alias("avg_power"),
        F.greatest("head_peak", "tail_peak").alias("peak_power"),
    )
