"""Skew-resistant window computations over ordered per-key data.

A window partitioned by meter would process the largest meter's entire history in one task.
A `SlicedSeries` splits each key's rows into consecutive *slices* instead. Windows run within a
slice, and values from earlier slices are carried over through a summary with one row per slice.

A slice is a fixed block, such as a day. A skewed block is split further into equal-width
buckets, sized for its densest range, so slices stay small as the data grows.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattline.functions.timestamps import bucket_number
from wattline.periods import DAY
from wattline.plans.crowds import find_skewed_groups, get_max_rows_per_group
from wattline.plans.keys import broadcast_if_small
from wattline.sources.workspace import materialize

# Number of equal-width histogram bins used to measure a skewed block's row density.
_NUM_SLICE_RANGES = 4096


class _CarrySpec(NamedTuple):
    """Expressions that merge a within-slice value with one carried over from earlier slices."""

    inside: Column
    summary: Column
    carried: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class SlicedSeries:
    """An ordered per-key series partitioned into slices.

    `keys` must be non-null, and `order` must be non-null and unique per key. The `slices` columns
    increase with `order`. If there are none, each key is a single slice.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: str
    slices: tuple[str, ...] = ()
    direction: Callable[[str], Column] = F.asc

    @classmethod
    def by_time(
        cls, df: DataFrame, keys: Sequence[str] = ("meter_id",), ts_col: str = "ts"
    ) -> Self:
        """Create a series ordered by timestamp, with one block per UTC day."""
        blocked_df = df.withColumn("_block", bucket_number(DAY, ts_col))
        return cls(blocked_df, tuple(keys), ts_col, ("_block",))._cut_crowds(
            F.unix_micros(ts_col)
        )

    @classmethod
    def by_number(cls, df: DataFrame, keys: Sequence[str], order_col: str) -> Self:
        """Create a series ordered by a numeric or time column, for keys that are usually small.

        It is sliced only if a key is skewed, using blocks that double in width away from zero.
        """
        if find_skewed_groups(df, keys) is None:
            return cls.unsliced(df, keys, order_col)
        value = F.col(order_col).cast("double")
        blocked_df = df.withColumn(
            "_block", F.floor(F.signum(value) * F.log2(1 + F.abs(value)))
        )
        return cls(blocked_df, tuple(keys), order_col, ("_block",))._cut_crowds(value)

    @classmethod
    def unsliced(cls, df: DataFrame, keys: Sequence[str], order_col: str) -> Self:
        """Create a series with one slice per key, for keys that are known to have few rows."""
        return cls(df, tuple(keys), order_col)

    @property
    def columns(self) -> list[str]:
        """The column names, excluding the slice columns."""
        return [name for name in self.rows.columns if name not in self.slices]

    @property
    def slice_key(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.keys, *self.slices]

    @property
    def within_slice(self) -> WindowSpec:
        """The ordered window over the rows of one slice."""
        return Window.partitionBy(*self.slice_key).orderBy(self.direction(self.order))

    @property
    def across_slices(self) -> WindowSpec:
        """The ordered window over a summary with one row per slice."""
        return Window.partitionBy(*self.keys).orderBy(*map(self.direction, self.slices))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply `func` to filter rows or add columns, preserving the slices."""
        return replace(self, rows=func(self.rows))

    def descending(self) -> Self:
        """Return the same series in descending order."""
        return replace(self, direction=F.desc)

    def with_previous(self, *columns: str, lookup: DataFrame | None = None) -> Self:
        """Add `previous`: a struct of the preceding row's columns, null in a key's first row.

        `lookup`, here and in `with_running`, must have at most one row per key. It is joined to
        the slice summary, which avoids a separate skewed join against all rows.
        """
        last_value_by = F.max_by if self.direction is F.asc else F.min_by
        spec = _CarrySpec(
            inside=F.lag(F.struct(*columns)).over(self.within_slice),
            summary=F.struct(
                *[last_value_by(name, self.order).alias(name) for name in columns]
            ),
            carried=lambda summary_col: F.lag(summary_col).over(self.across_slices),
            merge=F.coalesce,
        )
        return self._with_carries({"previous": spec}, lookup)

    def with_running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        own_row: bool = True,
        lookup: DataFrame | None = None,
    ) -> Self:
        """Add running sums and maxima, including the current row unless `own_row` is false.

        Nulls are ignored. If there are no values, a sum is 0 and a maximum is null.
        """
        running_window = self.within_slice.rowsBetween(
            Window.unboundedPreceding, 0 if own_row else -1
        )
        prior_slices_window = self.across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )

        def build_sum_spec(value: Column) -> _CarrySpec:
            return _CarrySpec(
                inside=F.coalesce(F.sum(value).over(running_window), F.lit(0)),
                summary=F.sum(value),
                carried=lambda summary_col: F.coalesce(
                    F.sum(summary_col).over(prior_slices_window), F.lit(0)
                ),
                merge=operator.add,
            )

        def build_max_spec(value: Column) -> _CarrySpec:
            return _CarrySpec(
                inside=F.max(value).over(running_window),
                summary=F.max(value),
                carried=lambda summary_col: F.max(summary_col).over(
                    prior_slices_window
                ),
                merge=F.greatest,
            )

        specs = {name: build_sum_spec(value) for name, value in (sums or {}).items()}
        specs |= {name: build_max_spec(value) for name, value in (maxima or {}).items()}
        return self._with_carries(specs, lookup)

    def _with_carries(
        self, specs: Mapping[str, _CarrySpec], lookup: DataFrame | None
    ) -> Self:
        def join_lookup(df: DataFrame) -> DataFrame:
            return df if lookup is None else df.join(lookup, list(self.keys), "left")

        within_slice_exprs = {name: spec.inside for name, spec in specs.items()}
        if not self.slices:
            return replace(
                self, rows=join_lookup(self.rows).withColumns(within_slice_exprs)
            )

        summary_df = self.rows.groupBy(*self.slice_key).agg(
            *[spec.summary.alias(name) for name, spec in specs.items()]
        )
        carry_struct = F.struct(
            *[spec.carried(name).alias(name) for name, spec in specs.items()]
        )
        carry_df = join_lookup(
            summary_df.select(*self.slice_key, carry_struct.alias("_carried"))
        )
        merged_exprs = {
            name: spec.merge(F.col(name), F.col("_carried")[name])
            for name, spec in specs.items()
        }
        # The window already partitions and sorts the rows as a sort-merge join requires.
        joined_df = self.rows.withColumns(within_slice_exprs).join(
            carry_df.hint("merge"), self.slice_key
        )
        return replace(self, rows=joined_df.withColumns(merged_exprs).drop("_carried"))

    def _cut_crowds(self, order_value: Column) -> Self:
        """Split skewed slices into equal-width buckets of `order_value`, the numeric sort key."""
        key_cols = self.slice_key
        bounds = F.min(order_value).alias("_low"), F.max(order_value).alias("_high")
        if (skewed_slices := find_skewed_groups(self.rows, key_cols, *bounds)) is None:
            return self

        def assign_bucket(num_buckets: Column | int) -> Column:
            return F.width_bucket(order_value, "_low", "_high", num_buckets)

        required_buckets = (
            F.max("_rows")
            * _NUM_SLICE_RANGES
            / get_max_rows_per_group(self.rows.sparkSession)
        )
        split_plan = materialize(
            self.rows.join(broadcast_if_small(skewed_slices), key_cols)
            .groupBy(*key_cols, "_low", "_high", assign_bucket(_NUM_SLICE_RANGES))
            .agg(F.count("*").alias("_rows"))
            .groupBy(*key_cols, "_low", "_high")
            .agg(F.ceil(required_buckets).alias("_pieces")),
            "cuts",
        )
        bucket_id = F.coalesce(assign_bucket(F.col("_pieces")), F.lit(0)).alias(
            "_piece"
        )
        split_df = self.rows.join(
            broadcast_if_small(split_plan), key_cols, "left"
        ).select(*self.rows.columns, bucket_id)
        return replace(self, rows=split_df, slices=(*self.slices, "_piece"))
