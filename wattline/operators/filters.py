"""Row filters that can be pushed down to the Parquet scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.periods import Period


def filter_by_period(
    rows: DataFrame, period: Period, time_column: str = "ts"
) -> DataFrame:
    """Return the rows whose timestamp falls within the period.

    Rows read from a `TimePartitionedTable` include their chunk's bounds. Filtering on those too
    enables partition pruning, which Spark cannot infer from the time column alone.
    """
    has_chunk_bounds = {"chunk_start", "chunk_end"} <= set(rows.columns)
    if period.start is not None:
        rows = rows.filter(F.col(time_column) >= period.start)
        if has_chunk_bounds:
            rows = rows.filter(F.col("chunk_end") > period.start)
    if period.end is not None:
        rows = rows.filter(F.col(time_column) < period.end)
        if has_chunk_bounds:
            rows = rows.filter(F.col("chunk_start") < period.end)
    return rows


def filter_by_meter(rows: DataFrame, meter_id: str | None) -> DataFrame:
    """Return the rows that match `meter_id` exactly, or all rows if it is None."""
    return rows if meter_id is None else rows.filter(F.col("meter_id") == meter_id)


def having(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    for name in columns:
        rows = rows.filter(F.col(name).isNotNull())
    return rows
