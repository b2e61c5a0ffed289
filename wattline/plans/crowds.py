"""Skew detection: find groups that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.columns import ColumnOrName
from wattline.sources.workspace import materialize

ROWS_PER_GROUP_KEY = "spark.wattline.rowsPerGroup"
DEFAULT_ROWS_PER_GROUP = 100_000


def get_max_rows_per_group(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(ROWS_PER_GROUP_KEY, str(DEFAULT_ROWS_PER_GROUP)))


def find_skewed_groups(
    df: DataFrame, group_cols: Sequence[ColumnOrName], *aggregates: Column
) -> DataFrame | None:
    """Materialize the groups that exceed the row limit, with `row_count` and any `aggregates`.

    Returns None if no group exceeds the limit.
    """
    group_sizes_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), *aggregates
    )
    oversized_df = group_sizes_df.filter(
        F.col("row_count") > get_max_rows_per_group(df.sparkSession)
    )
    skewed_df = materialize(oversized_df, "crowds")
    return None if skewed_df.isEmpty() else skewed_df
