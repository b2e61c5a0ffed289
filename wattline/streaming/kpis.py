"""Streaming KPIs over a one-hour window that slides every 15 minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.numbers import bit_mask
from wattline.functions.timestamps import bucket_number, bucket_start
from wattline.periods import DAY, QUARTER_HOUR
from wattline.plans.keys import union_by_name
from wattline.plans.parallel import cached
from wattline.sources.time_table import TimePartitionedTable
from wattline.sources.versioned import VersionedTable
from wattline.streaming.job import StreamJob

_QUARTERS_PER_WINDOW = 4

# At one bit per window, half a day of windows fits into a bigint.
_WINDOWS_PER_MASK = 48
_MASK_KEY = ["meter_id", "first_window"]


class LiveKpiJob(StreamJob):
    """Compute reading count, exact active meter count, and mean and peak power per sliding hour.

    An exact distinct count with unbounded lateness must track which meters appeared in each window.
    The `presence` table stores this as bitmasks, with one bit per meter and window. A batch writes
    only the masks that gain a bit and adds those bits to the counts in the KPI table, which has
    one row per window.
    """

    caches_batches = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        presence_table = TimePartitionedTable(
            spark,
            f"{folder}/presence",
            schema="meter_id string, first_window timestamp, windows bigint",
            key=_MASK_KEY,
            time_column="first_window",
            chunk_width=DAY,
        )
        self.presence = VersionedTable(presence_table)
        self.figures = TimePartitionedTable(
            spark,
            f"{folder}/figures",
            schema=(
                "window_start timestamp, reading_count bigint, active_meters bigint, "
                "power_count bigint, power_sum double, peak_power double"
            ),
            key=("window_start",),
            time_column="window_start",
            chunk_width=DAY,
        ).create()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(_build_presence_masks(batch)) as batch_masks:
            previous_masks = self.presence.earlier(
                batch_masks, batch_id
            ).withColumnRenamed("windows", "earlier")
            previous_bits = F.zeroifnull("earlier")
            new_bits = F.col("windows").bitwiseAND(F.bitwise_not(previous_bits))
            delta_masks = batch_masks.join(
                previous_masks, _MASK_KEY, "left"
            ).withColumn("windows", new_bits)
            delta_masks = delta_masks.filter(F.col("windows") != 0)
            self.presence.put(
                delta_masks.withColumn("windows", F.col("windows") + previous_bits),
                batch_id,
            )
            with cached(
                _merge_window_aggregates(
                    _aggregate_window_totals(batch), _count_active_meters(delta_masks)
                )
            ) as totals:
                partitions = self.figures.footprint(totals).chunks
                self.figures.rewrite(
                    partitions,
                    lambda existing: _merge_window_aggregates(existing, totals),
                    batch_id,
                )

    def result(self) -> DataFrame:
        return self.figures.read().select(
            "window_start",
            "reading_count",
            "active_meters",
            F.try_divide("power_sum", "power_count").alias("avg_power"),
            "peak_power",
        )


def _aggregate_window_totals(readings: DataFrame) -> DataFrame:
    """Aggregate readings per quarter hour, then explode to one row per containing window."""
    quarter = F.col("quarter")
    windows = F.sequence(quarter - (_QUARTERS_PER_WINDOW - 1), quarter)
    return (
        readings.groupBy(bucket_number(QUARTER_HOUR, "ts").alias("quarter"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count("power").alias("power_count"),
            F.sum("power").alias("power_sum"),
            F.max("power").alias("peak_power"),
        )
        .withColumn("window", F.explode(windows))
        .withColumn("window_start", bucket_start(QUARTER_HOUR, F.col("window")))
    )


def _build_presence_masks(readings: DataFrame) -> DataFrame:
    quarter = bucket_number(QUARTER_HOUR, "ts")
    windows = F.array(*[quarter - offset for offset in range(_QUARTERS_PER_WINDOW)])
    bit_position = F.pmod("window", F.lit(_WINDOWS_PER_MASK))
    window_bits = readings.withColumn("window", F.explode(windows)).select(
        "meter_id",
        bucket_start(QUARTER_HOUR, F.col("window") - bit_position).alias(
            "first_window"
        ),
        bit_mask(bit_position).alias("windows"),
    )
    return window_bits.groupBy(*_MASK_KEY).agg(F.bit_or("windows").alias("windows"))


def _count_active_meters(masks: DataFrame) -> DataFrame:
    """Count meters per distinct mask, then explode each mask into one row per set bit."""
    bit_positions = F.sequence(F.lit(0), F.lit(_WINDOWS_PER_MASK - 1))
    window = bucket_number(QUARTER_HOUR, "first_window") + F.col("position")
    return (
        masks.groupBy("first_window", "windows")
        .agg(F.count("*").alias("active_meters"))
        .withColumn("position", F.explode(bit_positions))
        .filter(F.bit_get("windows", "position") == 1)
        .select(
            bucket_start(QUARTER_HOUR, window).alias("window_start"), "active_meters"
        )
    )


def _merge_window_aggregates(*aggregates: DataFrame) -> DataFrame:
    sum_columns = ("reading_count", "active_meters", "power_count", "power_sum")
    return (
        union_by_name(aggregates)
        .groupBy("window_start")
        .agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            F.max("peak_power").alias("peak_power"),
        )
    )
