"""Sorting, row numbering and exact percentiles without sorting a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.numbers import div
from wattline.plans.series import SlicedSeries
from wattline.sources.workspace import checkpoint, materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1

# Part files have five-digit numbers; with more partitions their names would not sort in order.
_MAX_SORTED_PARTITIONS = 100_000


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, percentiles: range
) -> DataFrame:
    """Compute exact percentiles of the non-null values, with one row per key and integer `percent`.

    Uses the nearest-rank method: the rank is percent * `value_count` / 100, rounded up and at
    least 1. Values are counted first, so only distinct values need to be sorted.
    """
    value_counts_df = materialize(
        df.filter(value.isNotNull()).groupBy(*keys, value.alias("value")).count(),
        "value-counts",
    )
    totals_df = value_counts_df.groupBy(*keys).agg(F.sum("count").alias("value_count"))
    series = SlicedSeries.by_number(value_counts_df, keys, "value")
    cumulative_df = series.with_running(
        sums={"reached": F.col("count")}, lookup=totals_df
    ).rows

    count_below = F.col("reached") - F.col("count")
    total_count = F.col("value_count")
    first_pct = F.when(count_below == 0, 0).otherwise(
        div(100 * count_below, total_count) + 1
    )
    first_pct = F.greatest(first_pct, F.lit(percentiles[0])).cast("int")
    last_pct = F.least(
        div(100 * F.col("reached"), total_count), F.lit(percentiles[-1])
    ).cast("int")
    return cumulative_df.filter(first_pct <= last_pct).select(
        *keys,
        F.explode(F.sequence(first_pct, last_pct)).alias("percent"),
        "value",
        "value_count",
    )


def in_time_order(per_bucket: DataFrame, *time_columns: str) -> DataFrame:
    """Sort an aggregate that has one row per time bucket.

    The row count depends on the time range, not the number of meters. Sorting in a single
    partition avoids the sampling job and extra shuffle of a distributed sort.
    """
    return per_bucket.coalesce(1).sortWithinPartitions(*time_columns)


def sort_with_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort the rows and add a 1-based row number as the leading column `output_col`.

    The sorted partitions are checkpointed, so numbering is deterministic across task retries.
    Only one count per partition is collected to the driver.
    """
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_SORTED_PARTITIONS
    ):
        sorted_df = df.repartitionByRange(_MAX_SORTED_PARTITIONS, *order)
        sorted_df = sorted_df.sortWithinPartitions(*order)
    else:
        sorted_df = df.orderBy(*order)
    sorted_df = checkpoint(sorted_df)

    row_counts = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    partition_sizes = (
        row_counts.get(partition, 0) for partition in range(max(row_counts, default=0))
    )
    partition_offsets = F.lit(list(accumulate(partition_sizes, initial=1)))
    index_in_partition = F.monotonically_increasing_id().bitwiseAND(
        _ROW_IN_PARTITION_MASK
    )
    return sorted_df.select(
        (partition_offsets[F.spark_partition_id()] + index_in_partition).alias(
            output_col
        ),
        "*",
    )
