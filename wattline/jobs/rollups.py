"""Build and refresh materialized rollups, and expire the underlying raw readings."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline import schemas
from wattline.jobs.loading import copy_readings, get_or_create_readings_table
from wattline.operators.filters import filter_by_period
from wattline.operators.rollups import combine, rollup, find_stale_buckets
from wattline.periods import EPOCH, SECOND, Period, ceil_to, floor_to
from wattline.plans.keys import union_by_name, union_with_label
from wattline.plans.parallel import map_concurrently
from wattline.policies import RESOLUTIONS, RETENTION_PERIOD, RefreshWindow, Resolution
from wattline.sources.filesystem import Folder
from wattline.sources.time_table import TimePartitionedTable
from wattline.sources.workspace import materialize

_FINALIZED_FOLDER = "_sealed"


def get_rollup_table(
    spark: SparkSession, folder: str, resolution: Resolution
) -> TimePartitionedTable:
    """Return a resolution's rollup table, with its bucket width and refresh window as properties."""
    return TimePartitionedTable(
        spark,
        f"{folder}/{resolution.name}",
        schema=schemas.ROLLUP,
        key=("meter_id", "bucket"),
        time_column="bucket",
        chunk_width=resolution.chunk_width,
        properties={
            "bucket_seconds": resolution.width // SECOND,
            "refresh_start_offset_seconds": resolution.refresh.start_offset // SECOND,
            "refresh_end_offset_seconds": resolution.refresh.end_offset // SECOND,
        },
    )


def get_bucket_width(table: TimePartitionedTable) -> timedelta:
    """Return the bucket width from a rollup table's properties."""
    return table.properties["bucket_seconds"] * SECOND


def get_refresh_window(table: TimePartitionedTable) -> RefreshWindow:
    """Return the refresh window from a rollup table's properties."""
    return RefreshWindow(
        table.properties["refresh_start_offset_seconds"] * SECOND,
        table.properties["refresh_end_offset_seconds"] * SECOND,
    )


def open_rollups(spark: SparkSession, folder: str) -> dict[str, TimePartitionedTable]:
    """Open the existing rollup tables under a folder, keyed by resolution name."""
    tables = {
        resolution.name: get_rollup_table(spark, folder, resolution)
        for resolution in RESOLUTIONS
    }
    return {
        name: TimePartitionedTable.open(spark, t.path)
        for name, t in tables.items()
        if t.exists()
    }


def read_rollups(tables: Mapping[str, TimePartitionedTable]) -> DataFrame:
    """Union several rollup tables, with each table's name in the `width` column."""
    dfs_by_name = {
        name: table.read().select(*table.columns) for name, table in tables.items()
    }
    return union_with_label(dfs_by_name, "width")


def build_rollups(
    readings: DataFrame | TimePartitionedTable,
    folder: str,
    resolutions: Sequence[Resolution] = RESOLUTIONS,
) -> dict[str, TimePartitionedTable]:
    """Build rollups, including open buckets, in a single scan of all readings.

    Existing rollups stay readable until the new ones are complete. They are then fully replaced,
    except for buckets whose raw readings have expired and so cannot be recomputed. A stored table
    is aggregated one meter range at a time to avoid a shuffle.
    """
    spark = (
        readings.spark
        if isinstance(readings, TimePartitionedTable)
        else readings.sparkSession
    )
    finest, *coarser = sorted(resolutions, key=lambda resolution: resolution.width)
    if any(resolution.width % finest.width for resolution in coarser):
        raise ValueError("every width must be a multiple of the finest")

    def build_table(
        resolution: Resolution,
        source: DataFrame | TimePartitionedTable,
        operator: Callable[[DataFrame, timedelta], DataFrame],
    ) -> TimePartitionedTable:
        table = get_rollup_table(spark, folder, resolution)
        aggregate = partial(operator, width=resolution.width)
        if is_table := isinstance(source, TimePartitionedTable):
            parts = source.aggregated_for(table, aggregate, Period())
        else:
            parts = [aggregate(source)]
        if finalized_until := _get_finalized_until(table):
            finalized_df = filter_by_period(
                table.read(Period(end=finalized_until)),
                Period(end=finalized_until),
                "bucket",
            )
            parts = chain(
                [finalized_df],
                (
                    filter_by_period(df, Period(finalized_until), "bucket")
                    for df in parts
                ),
            )
        return (
            table.overwrite_in_parts(parts)
            if is_table
            else table.overwrite(union_by_name(parts))
        )

    def build_from_base(resolution: Resolution) -> tuple[str, TimePartitionedTable]:
        return resolution.name, build_table(resolution, base_table, combine)

    base_table = build_table(finest, readings, rollup)
    return {finest.name: base_table} | dict(
        map_concurrently(spark, build_from_base, coarser)
    )


def store_with_rollups(
    readings: DataFrame, folder: str, resolutions: Sequence[Resolution] = RESOLUTIONS
) -> tuple[TimePartitionedTable, dict[str, TimePartitionedTable]]:
    """Copy readings to `<folder>/readings`, and build their rollups in `<folder>/rollups`."""
    table = get_or_create_readings_table(readings.sparkSession, f"{folder}/readings")
    with table.as_sole_writer():
        table.recover()
        is_new = not (table.stored_chunks() or table.horizon())
        copy_readings(readings, table.path)
        # Aggregate from the table only if it is new; an existing one may not match the input.
        return table, build_rollups(
            table if is_new else readings, f"{folder}/rollups", resolutions
        )


def refresh_rollup(
    readings: TimePartitionedTable,
    table: TimePartitionedTable,
    as_of: datetime,
    window: RefreshWindow | None = None,
) -> None:
    """Recompute the buckets fully inside a window, which defaults to the table's refresh window.

    Only raw and rollup chunks that overlap the window are read. Buckets outside the window, and
    those whose raw readings have expired, are left unchanged.
    """
    width = get_bucket_width(table)
    requested_period = (window or get_refresh_window(table)).whole_buckets(as_of, width)
    period = _unexpired(requested_period, readings, width)
    if period.start >= period.end:
        return

    refreshed_parts = readings.aggregated_for(
        table, lambda df: rollup(filter_by_period(df, period), width), period
    )
    in_period = (F.col("bucket") >= period.start) & (F.col("bucket") < period.end)
    table.replace_where(table.chunks_overlapping(period), in_period, refreshed_parts)


def repair_rollup(
    readings: TimePartitionedTable, table: TimePartitionedTable, before: datetime
) -> DataFrame:
    """Recompute and upsert the buckets that start before a cutoff and have late-arriving readings.

    A bucket is stale if its reading count is lower than the raw table's. Returns the repaired
    buckets with `late_rows`, `was_missing` and `old_avg_power`.
    """
    width = get_bucket_width(table)
    period = _unexpired(Period(end=ceil_to(before, width)), readings, width)
    recomputed_df = rollup(filter_by_period(readings.read(period), period), width)
    stale_df = find_stale_buckets(
        filter_by_period(table.read(period), period, "bucket"), recomputed_df
    )
    repairs_df = materialize(stale_df, "repairs")
    table.upsert(repairs_df)
    return repairs_df


def repair_drift(
    readings: TimePartitionedTable, table: TimePartitionedTable, as_of: datetime
) -> DataFrame:
    """Repair stale buckets that are older than the rollup's refresh window."""
    return repair_rollup(
        readings, table, as_of - get_refresh_window(table).start_offset
    )


def expire_readings(
    readings: TimePartitionedTable,
    rollups: Sequence[TimePartitionedTable],
    as_of: datetime,
    age: timedelta = RETENTION_PERIOD,
) -> list[str]:
    """Expire raw chunks that ended at least `age` ago, after bringing their rollups up to date.

    Returns the folder names of the expired chunks, which the table's owner can then delete.
    """
    if not rollups:
        raise ValueError(
            "raw readings may expire only once a rollup keeps their history"
        )
    horizon = floor_to(as_of - age, readings.chunk_width)
    with readings.as_sole_writer():
        for table in rollups:
            repair_rollup(readings, table, horizon)
            finalized_epoch_seconds = (
                ceil_to(horizon, get_bucket_width(table)) - EPOCH
            ) // SECOND
            Folder(table.spark, table.path).make_folder(
                f"{_FINALIZED_FOLDER}/{finalized_epoch_seconds}"
            )
        return readings.expire(horizon)


def _get_finalized_until(table: TimePartitionedTable) -> datetime | None:
    """Return the cutoff before which buckets can no longer be recomputed from raw readings."""
    cutoffs = [
        int(name)
        for name in Folder(table.spark, table.path).names_in(_FINALIZED_FOLDER)
    ]
    return EPOCH + max(cutoffs) * SECOND if cutoffs else None


def _unexpired(
    period: Period, readings: TimePartitionedTable, width: timedelta
) -> Period:
    """Clip a period to the buckets that still have all their raw readings."""
    if not (horizon := readings.horizon()):
        return period
    first_complete_bucket = ceil_to(horizon, width)
    return Period(
        max(period.start or first_complete_bucket, first_complete_bucket), period.end
    )
