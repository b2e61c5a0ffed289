"""Gaps-and-islands detection of runs of consecutive rows with the same value."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattline.functions.timestamps import to_micros, micros_between
from wattline.plans.parallel import repartition_by_row_count
from wattline.plans.series import SlicedSeries

Combiners = Mapping[str, Callable[[str], Column]]


def find_runs(
    series: SlicedSeries,
    label_col: str,
    keep: Column,
    max_gap: timedelta | None = None,
    measures: Combiners | None = None,
) -> DataFrame:
    """Return one row per run of equal, non-null `label_col` with rows at most `max_gap` apart.

    The output has the keys, the label, `run_start`, `run_end`, `row_count` and the `measures`.
    Each measure's aggregate function must also be able to merge its own partial results, as sum,
    min and max do. Only runs that satisfy the `keep` predicate are returned.

    Runs are first detected within each slice. Only a slice's first and last runs can cross a
    slice boundary, so only those two are merged across the slices of a key.
    """
    agg_funcs = {
        "run_start": F.min,
        "run_end": F.max,
        "row_count": F.sum,
        **(measures or {}),
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def continues_run(window: WindowSpec) -> Column:
        same_label = F.col(label_col) == F.lag(label_col).over(window)
        if max_gap is None:
            return same_label
        gap = micros_between(F.lag("run_end").over(window), "run_start")
        return same_label & (gap <= to_micros(max_gap))

    slice_window = series.within_slice
    ts = F.col(series.order)
    row_count = series.rows.count() if series.slices else 0
    df = repartition_by_row_count(series.rows, series.slice_key, row_count)
    df = df.withColumns({"run_start": ts, "run_end": ts, "row_count": F.lit(1)})
    df = df.withColumns(
        {
            "_continues": continues_run(slice_window),
            "_at_edge": F.lag(ts).over(slice_window).isNull()
            | F.lead(ts).over(slice_window).isNull(),
        }
    )
    # Complete single-row runs can be filtered before the aggregation, which avoids a group each.
    is_linked = F.col("_continues") | F.lead("_continues").over(slice_window)
    partial_runs = (
        _assign_run_ids(df, slice_window)
        .withColumn("_is_linked", is_linked)
        .filter(F.col("_is_linked") | F.col("_at_edge") | keep)
        .groupBy(*series.slice_key, "_run", label_col)
        .agg(*agg_exprs, F.bool_or("_at_edge").alias("_at_edge"))
        .filter(F.col("_at_edge") | keep)
    )

    # Interior runs are already complete, so they stay partitioned by slice and are not merged.
    slice_id = F.struct(*series.slice_key)
    interior_slice_id = F.when(~F.col("_at_edge"), slice_id)
    merge_window = Window.partitionBy(*series.keys, "_home").orderBy("run_start")
    crosses_slices = slice_id != F.lag(slice_id).over(merge_window)
    partial_runs = partial_runs.withColumn("_home", interior_slice_id)
    partial_runs = repartition_by_row_count(
        partial_runs, [*series.keys, "_home"], row_count
    )
    partial_runs = partial_runs.withColumn(
        "_continues", crosses_slices & continues_run(merge_window)
    )
    return (
        _assign_run_ids(partial_runs, merge_window)
        .groupBy(*series.keys, "_home", "_run", label_col)
        .agg(*agg_exprs)
        .filter(keep)
        .drop("_home", "_run")
    )


def _assign_run_ids(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add a `_run` ID that increments at each row where `_continues` is false or null."""
    starts_run = ~F.coalesce("_continues", F.lit(False))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_run", F.count_if(starts_run).over(running_window))
