"""Loading, copying, compacting, scanning and exporting the readings table."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.jobs import full_flow
from wattline.jobs.compaction import compact_table, compact_tables, read_size_reports
from wattline.jobs.layout_study import compare_layouts
from wattline.jobs.loading import (
    copy_readings,
    copy_to_layouts,
    load_backfill,
    set_up_readings,
)
from wattline.jobs.publishing import export_readings, read_export
from wattline.operators.analytics import get_meter_history, format_readings_in_period
from wattline.operators.filters import filter_by_period
from wattline.operators.measurements import compute_storage_efficiency
from wattline.periods import DAY, Period, local_day, trailing_period
from wattline.plans.keys import union_with_label
from wattline.plans.parallel import map_concurrently, repartition_small_scan
from wattline.policies import LAYOUTS, LOCAL_ZONE, Layout
from wattline.queries.snapshot import AS_OF, DEFAULT_METER_ID
from wattline.sources.dataset import Dataset
from wattline.sources.feeds import FeedReplay
from wattline.sources.time_table import TimePartitionedTable
from wattline.sources.workspace import Workspace, materialize

EARLIER_COPY_AT = datetime(2024, 1, 20, 10, 0, tzinfo=UTC)


def readings_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the day-partitioned readings table and return summary statistics per chunk."""
    source_df = Dataset(spark, data_dir)["meter_readings"]
    table = set_up_readings(source_df, Workspace(spark, "readings").path)
    return (
        table.read()
        .groupBy("chunk_start", "chunk_end")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("meter_id").alias("meter_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("power").alias("power_sum"),
        )
    )


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backfill into the readings table and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    table = copy_readings(dataset["meter_readings"], Workspace(spark, "readings").path)
    files_before = table.listing()
    load_backfill(dataset["backfill_readings"], table)
    return table.read_added_since(files_before)


def relayout_copy(
    spark: SparkSession, data_dir: str, earlier_copy_at: datetime = EARLIER_COPY_AT
) -> DataFrame:
    """Resume a partial copy into the 3-hour and 1-week layouts and summarize their chunks."""
    readings = Dataset(spark, data_dir)["meter_readings"]
    workspace = Workspace(spark, "layouts")

    def copy_incrementally(layout: Layout) -> tuple[str, DataFrame]:
        path = workspace.child(layout.table_name)
        initial_readings = filter_by_period(readings, Period(end=earlier_copy_at))
        files_before = copy_readings(
            initial_readings, path, layout.chunk_width
        ).listing()
        table = copy_readings(readings, path, layout.chunk_width)
        return layout.name, _summarize_chunks_with_added_rows(
            table,
            _count_added_rows_per_chunk(table, files_before),
            F.count_distinct("meter_id").alias("meter_count"),
            F.sum("power").alias("power_sum"),
        )

    target_layouts = [layout for layout in LAYOUTS if layout.chunk_width != DAY]
    return union_with_label(
        dict(map_concurrently(spark, copy_incrementally, target_layouts)), "layout"
    )


def compact_all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all three layouts twice to show that compaction is idempotent and lossless."""
    readings = Dataset(spark, data_dir)["meter_readings"]
    workspace = Workspace(spark, "layouts")
    tables = copy_to_layouts(readings, workspace.child("tables"))
    first_run = compact_tables(list(tables.values()), workspace.child("reports"))
    second_run = compact_tables(list(tables.values()), workspace.child("reports"))

    stats_by_layout = {}
    for (layout, table), *runs in zip(
        tables.items(), first_run, second_run, strict=True
    ):
        times_compacted = sum(
            _is_in_chunks(compacted).cast("int") for compacted in runs
        )
        stats_by_layout[layout] = (
            table.read()
            .groupBy("chunk_start")
            .agg(
                times_compacted.alias("times_compacted"),
                F.count("*").alias("row_count"),
                F.max("ts").alias("newest_ts"),
                F.count("power").alias("power_count"),
                F.sum("energy").alias("energy_sum"),
            )
        )
    return union_with_label(stats_by_layout, "layout")


def compaction_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the storage that compaction saves on this dataset in each of the three layouts."""
    readings = Dataset(spark, data_dir)["meter_readings"]
    workspace = Workspace(spark, "layouts")
    tables = copy_to_layouts(readings, workspace.child("tables"))
    compact_tables(list(tables.values()), workspace.child("reports"))
    return compute_storage_efficiency(
        read_size_reports(spark, workspace.child("reports"))
    ).drop("run_id")


def compact_aged_chunks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the compaction policy two days before `as_of` and at `as_of`, backfilling in between.

    Report which runs compacted each chunk. The second run recompacts chunks the backfill modified.
    """
    dataset = Dataset(spark, data_dir)
    table = copy_readings(dataset["meter_readings"], Workspace(spark, "readings").path)
    first_run = compact_table(table, as_of - 2 * DAY)
    files_before = table.listing()
    load_backfill(dataset["backfill_readings"], table)
    added_counts = materialize(
        _count_added_rows_per_chunk(table, files_before), "added-rows"
    )
    second_run = compact_table(table, as_of)
    return _summarize_chunks_with_added_rows(table, added_counts).withColumns(
        {"first_run": _is_in_chunks(first_run), "second_run": _is_in_chunks(second_run)}
    )


def layout_query_suite(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Benchmark the four standard queries on three layouts, before and after compaction."""
    readings = Dataset(spark, data_dir)["meter_readings"]
    return compare_layouts(readings, Workspace(spark, "layout-study").path, as_of)


def scan_time_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Read the previous local day from each layout, pruning chunks outside that range."""
    readings = Dataset(spark, data_dir)["meter_readings"]
    tables = copy_to_layouts(readings, Workspace(spark, "layouts").path)
    yesterday = local_day(as_of, LOCAL_ZONE, days_back=1)
    scans = {
        name: format_readings_in_period(table.read(yesterday), yesterday)
        for name, table in tables.items()
    }
    return union_with_label(scans, "layout")


def meter_history_lookup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = DEFAULT_METER_ID,
) -> DataFrame:
    """Return one meter's last 30 days of readings from a compacted, then backfilled, table."""
    dataset = Dataset(spark, data_dir)
    table = copy_readings(dataset["meter_readings"], Workspace(spark, "readings").path)
    compact_table(table, as_of)
    load_backfill(dataset["backfill_readings"], table)
    period = trailing_period(as_of, 30 * DAY)
    return get_meter_history(table.read(period), meter_id, period)


def readings_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all readings as sorted, numbered CSV and read the export back."""
    readings = Dataset(spark, data_dir)["meter_readings"]
    export_path = Workspace(spark, "export").path
    export_readings(readings, export_path)
    return read_export(spark, export_path)


def ingest_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest history, backfill and the live feed, and return this month's daily regional metrics."""
    dataset = Dataset(spark, data_dir)
    messages = repartition_small_scan(dataset["meter_messages"], "message_id")
    feed = FeedReplay(messages, F.col("message_id"), parts=1).deliver().stream
    store_path = Workspace(spark, "store").path
    return full_flow.ingest_to_dashboard(
        dataset["meter_readings"], dataset["backfill_readings"], feed, store_path, as_of
    )


def _is_in_chunks(chunks: Collection[int]) -> Column:
    return F.unix_seconds("chunk_start").isin(*chunks)


def _count_added_rows_per_chunk(
    table: TimePartitionedTable, files_before: DataFrame
) -> DataFrame:
    chunk_start = F.timestamp_seconds(table.chunk_of_row()).alias("chunk_start")
    added_df = table.read_added_since(files_before)
    return added_df.groupBy(chunk_start).agg(F.count("*").alias("added_rows"))


def _summarize_chunks_with_added_rows(
    table: TimePartitionedTable, added_counts: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the total row count, added row count and any extra aggregates for each chunk."""
    chunk_stats = (
        table.read()
        .groupBy("chunk_start")
        .agg(F.count("*").alias("row_count"), *extra_aggs)
    )
    return chunk_stats.join(added_counts, "chunk_start", "left").select(
        "chunk_start",
        "row_count",
        F.coalesce("added_rows", F.lit(0)).alias("added_rows"),
        *chunk_stats.columns[2:],
    )
