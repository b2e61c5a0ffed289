"""Cost tests for the jobs: shuffle volume, bytes written and rows per task."""

import os
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import list_data_files, readings, settings, collect_sorted_rows
from tests.costs import measured
from tests.interruptions import stop_during_overwrite
from wattline import schemas
from wattline.jobs import loading
from wattline.jobs.compaction import compact_table
from wattline.jobs.rollups import (
    get_bucket_width,
    build_rollups,
    refresh_rollup,
    store_with_rollups,
)
from wattline.operators import quality
from wattline.operators.rollups import rollup
from wattline.periods import DAY, EPOCH, HOUR, MICROSECOND
from wattline.plans import keys, parallel, pieces
from wattline.policies import DAILY, HOURLY, QUARTER_HOURLY
from wattline.sources import tables, time_table

ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
METERS, ROW_COUNT = 200, 200 * 192


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    """Return two days of synthetic readings, one per meter every 15 minutes."""
    path = str(tmp_path_factory.mktemp("fleet") / "readings")
    spark.range(ROW_COUNT, numPartitions=1).select(
        (F.col("id") % METERS).cast("string").alias("meter_id"),
        F.timestamp_seconds(F.floor(F.col("id") / METERS) * 900).alias("ts"),
        *[
            F.round(F.rand(seed) * 9, 2).alias(name)
            for seed, name in enumerate(schemas.MEASURES)
        ],
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def small_files(monkeypatch):
    """Lower the minimum rows per file so that the fleet data can be written without a shuffle."""
    monkeypatch.setattr(time_table, "_LEAST_ROWS_PER_FILE", 1000)


def has_same_rows(table, expected_df):
    return collect_sorted_rows(
        table.read(), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_three_layouts_share_one_shuffle(spark, fleet, tmp_path):
    with measured(spark) as metrics:
        layouts = loading.copy_to_layouts(fleet, str(tmp_path))
    assert ROW_COUNT <= metrics.shuffled_rows < 1.1 * ROW_COUNT
    assert list(layouts) == ["3h", "1day", "1week"]
    assert all(has_same_rows(table, fleet) for table in layouts.values())


@pytest.mark.parametrize(("most_ranges", "shuffles"), [(64, 0), (1, 1)])
def test_compaction_range_partitions_chunks_by_key(
    spark, fleet, tmp_path, monkeypatch, most_ranges, shuffles
):
    monkeypatch.setattr(pieces, "_MOST_RANGES", most_ranges)
    monkeypatch.setattr(pieces, "_PIECES_PER_JOB", 2)
    table = loading.copy_readings(fleet, str(tmp_path))
    with settings(spark, {ADVISORY_SIZE_KEY: "100k"}), measured(spark) as metrics:
        compact_table(table)
    assert metrics.shuffled_rows == pytest.approx(shuffles * ROW_COUNT, abs=100)
    assert has_same_rows(table, fleet)

    files = [
        pq.ParquetFile(file).read()
        for file in list_data_files(table)
        if "chunk=0" in file.parts
    ]
    key_ranges = sorted(
        sorted((row["meter_id"], row["ts"]) for row in f.to_pylist()) for f in files
    )
    assert len(key_ranges) > 2
    assert all(lower[-1] < upper[0] for lower, upper in pairwise(key_ranges))


def test_compaction_reuses_range_bounds_from_layout_copy(spark, fleet, tmp_path):
    with settings(spark, {ADVISORY_SIZE_KEY: "200k"}):
        layouts = loading.copy_to_layouts(fleet, str(tmp_path))
        with measured(spark) as metrics:
            ((_, chunk_df),) = layouts["1week"].pieces([0])
        assert metrics.rows_read == 0
        compact_table(layouts["1week"])
    assert len(list_data_files(layouts["1week"])) == chunk_df.rdd.getNumPartitions() > 2
    assert all(has_same_rows(table, fleet) for table in layouts.values())


def test_range_bounds_are_recomputed_after_append_without_data_loss(
    spark, fleet, tmp_path
):
    outliers_df = readings(
        spark, [("", EPOCH), ("~", EPOCH + HOUR), ("~", EPOCH + HOUR)]
    )
    table = loading.get_or_create_readings_table(spark, str(tmp_path))
    with settings(spark, {ADVISORY_SIZE_KEY: "200k"}):
        assert not list(table.pieces([0]))
        for df in (fleet, outliers_df):
            table.append(df)
            with measured(spark) as metrics:
                list(table.pieces([0]))
            assert metrics.rows_read > 0
        compact_table(table)
    assert has_same_rows(table, fleet.union(outliers_df))


def test_conflict_detection_does_not_shuffle_stored_readings(spark, fleet, monkeypatch):
    monkeypatch.setattr(parallel, "_ROWS_PER_TASK", 100)
    backfill_df = fleet.filter("meter_id = '7'").withColumns(
        {"batch_id": F.lit(1), "power": F.lit(-1.0)}
    )
    backfill_df = spark.createDataFrame(backfill_df.toArrow())
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        conflicts_df = quality.backfill_conflicts(backfill_df, fleet)
        actual = collect_sorted_rows(
            conflicts_df, "meter_id", "ts", "is_stored", "version_count"
        )
    assert actual == [
        (*key, True, 2) for key in collect_sorted_rows(backfill_df, "meter_id", "ts")
    ]
    assert metrics.shuffled_rows < ROW_COUNT / 5


def test_compaction_splits_skewed_meter_without_shuffle(spark, fleet, tmp_path):
    unique_ts = F.timestamp_seconds(
        F.unix_seconds("ts") + F.col("meter_id").cast("int")
    )
    skewed_df = fleet.withColumn("ts", unique_ts).withColumn("meter_id", F.lit("hot"))
    table = loading.copy_readings(skewed_df, str(tmp_path))
    with settings(spark, {ADVISORY_SIZE_KEY: "150k"}), measured(spark) as metrics:
        assert compact_table(table) == [0, 86_400]
        assert compact_table(table) == []
    assert metrics.shuffled_rows < 100
    assert (
        max(pq.read_metadata(file).num_rows for file in list_data_files(table))
        < ROW_COUNT / 4
    )
    assert has_same_rows(table, skewed_df)


def test_compaction_backup_is_no_larger_than_compacted_output(spark, fleet, tmp_path):
    table = loading.copy_readings(fleet, str(tmp_path))
    with measured(spark) as metrics:
        compact_table(table)
    compacted_bytes = sum(file.stat().st_size for file in list_data_files(table))
    assert metrics.written_bytes == compacted_bytes


@pytest.fixture
def failing_links(monkeypatch):
    """Simulate a file system where hard links fail for all but the first day's files."""
    original_link = os.link

    def link_first_chunk_only(source, target):
        if "chunk=0" not in source.parts:
            raise PermissionError(source)
        original_link(source, target)

    monkeypatch.setattr(os, "link", link_first_chunk_only)


def test_compacting_three_layouts_writes_only_their_new_files(spark, fleet, tmp_path):
    layouts = list(loading.copy_to_layouts(fleet, str(tmp_path / "my tables")).values())
    with measured(spark) as metrics:
        for table in layouts:
            compact_table(table)
    assert metrics.written_bytes == sum(
        file.stat().st_size for file in tmp_path.rglob("*.parquet")
    )
    assert all(has_same_rows(table, fleet) for table in layouts)


@pytest.mark.usefixtures("failing_links")
def test_compaction_without_hard_links_writes_small_backup(spark, fleet, tmp_path):
    table = loading.copy_readings(fleet, str(tmp_path))
    with measured(spark) as metrics:
        compact_table(table)
    compacted_bytes = sum(file.stat().st_size for file in list_data_files(table))
    assert compacted_bytes < metrics.written_bytes < 2.1 * compacted_bytes


@pytest.mark.usefixtures("failing_links")
def test_interrupted_compaction_without_hard_links_loses_no_rows(fleet, tmp_path):
    table = loading.copy_readings(fleet, str(tmp_path))
    with stop_during_overwrite():
        compact_table(table)
    assert has_same_rows(table, fleet)
    assert compact_table(table) == [0, 86_400]
    assert has_same_rows(table, fleet)


@pytest.mark.parametrize(("min_readings", "runs"), [(6, 1), (1, ROW_COUNT - 191)])
def test_stuck_meter_detection_limits_rows_per_task(
    spark, fleet, monkeypatch, min_readings, runs
):
    monkeypatch.setattr(parallel, "_ROWS_PER_TASK", 2000)
    power = F.when(F.col("meter_id") == "7", 5.0).otherwise(F.unix_seconds("ts"))
    with measured(spark) as metrics:
        stuck_df = quality.stuck_meters(fleet.withColumn("power", power), min_readings)
        actual = collect_sorted_rows(stuck_df, "reading_count", "meter_id")
    assert (len(actual), actual[-1]) == (runs, (192, "7"))
    assert metrics.most_rows_per_task <= 2000


def test_large_backfill_does_not_shuffle_stored_keys(
    spark, fleet, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_BROADCAST_BYTES", 0)
    table = loading.copy_readings(fleet.filter("meter_id != '99'"), str(tmp_path))
    backfill_df = fleet.filter("meter_id IN ('0', '99')").withColumn(
        "batch_id", F.lit(1)
    )
    backfill_df = spark.createDataFrame(backfill_df.toArrow())
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        loading.load_backfill(backfill_df, table)
    assert metrics.shuffled_rows < ROW_COUNT / 5
    assert has_same_rows(table, fleet)


@pytest.mark.parametrize("broadcast_bytes", [0, tables._BROADCAST_BYTES])
def test_backfill_deduplicates_only_once(
    spark, fleet, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "_BROADCAST_BYTES", broadcast_bytes)
    table = loading.copy_readings(fleet.filter("meter_id = '7'"), str(tmp_path))
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        loading.load_backfill(fleet.withColumn("batch_id", F.lit(1)), table)
    # Expect one shuffle to deduplicate and one to repartition by chunk.
    assert metrics.shuffled_rows < 2.2 * ROW_COUNT
    assert has_same_rows(table, fleet)


@pytest.mark.usefixtures("small_files")
def test_store_with_rollups_does_not_shuffle_readings(
    spark, fleet, tmp_path, monkeypatch
):
    monkeypatch.setattr(time_table, "_MOST_ROWS_TO_SORT", 1000)
    with measured(spark) as metrics:
        table, rollups = store_with_rollups(fleet, str(tmp_path), [DAILY])
    assert metrics.shuffled_rows < ROW_COUNT / 5
    assert has_same_rows(table, fleet)
    assert (
        collect_sorted_rows(rollups["daily"].read(), "reading_count")
        == [(96,)] * 2 * METERS
    )


@pytest.mark.usefixtures("small_files")
def test_partition_within_one_chunk_is_sorted_in_bounded_slices(
    spark, fleet, tmp_path, monkeypatch
):
    monkeypatch.setattr(time_table, "_MOST_ROWS_TO_SORT", 12_000)
    with measured(spark) as metrics:
        layouts = loading.copy_to_layouts(fleet, str(tmp_path))
    assert metrics.shuffled_rows < 100
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_data_files(layouts["1week"])
        )
        <= 12_000
    )
    assert all(has_same_rows(table, fleet) for table in layouts.values())


def test_range_partition_id_handles_small_numeric_bounds(fleet):
    epoch_df = fleet.filter(F.unix_seconds("ts") == 0)
    partition_id = pieces.range_partition_id(epoch_df, schemas.READING_KEY, 4).alias(
        "number"
    )
    assert collect_sorted_rows(epoch_df.groupBy(partition_id).count()) == [
        (n, METERS // 4) for n in range(4)
    ]


def is_rollup_of(table, readings_df):
    expected_df = rollup(readings_df, get_bucket_width(table))
    actual, expected = (
        collect_sorted_rows(df, *expected_df.columns)
        for df in (table.read(), expected_df)
    )
    keys_match = [row[:2] for row in actual] == [row[:2] for row in expected]
    return keys_match and np.allclose(
        [r[2:] for r in actual], [r[2:] for r in expected], 1e-12, 0
    )


@pytest.mark.usefixtures("small_files")
def test_rollups_are_built_and_refreshed_without_shuffle(
    spark, fleet, tmp_path, monkeypatch
):
    monkeypatch.setattr(pieces, "_LEAST_BYTES_TO_CUT", 300_000)
    monkeypatch.setattr(pieces, "_PIECES_PER_JOB", 2)
    on_time_df = fleet.filter("power < 8")
    with measured(spark) as build_metrics:
        table, rollups = store_with_rollups(on_time_df, str(tmp_path))
    assert build_metrics.shuffled_rows < 100
    assert all(
        is_rollup_of(rollup_table, on_time_df) for rollup_table in rollups.values()
    )

    table.append_new(fleet.filter("power >= 8"))
    with measured(spark) as refresh_metrics:
        for rollup_table in rollups.values():
            refresh_rollup(table, rollup_table, EPOCH + 3 * DAY)
    assert refresh_metrics.shuffled_rows < 100
    assert all(is_rollup_of(rollup_table, fleet) for rollup_table in rollups.values())


def test_coarser_rollups_are_built_from_finest_rollup(fleet, tmp_path, monkeypatch):
    original_overwrite = tables.KeyedTable.overwrite_in_parts
    reads_finest = {}

    def overwrite_spy(table, parts):
        parts = list(parts)
        reads_finest[get_bucket_width(table)] = {
            "/15min/" in f for df in parts for f in df.inputFiles()
        }
        return original_overwrite(table, parts)

    monkeypatch.setattr(tables.KeyedTable, "overwrite_in_parts", overwrite_spy)
    build_rollups(fleet, str(tmp_path))
    assert reads_finest == {QUARTER_HOURLY.width: {False}, HOUR: {True}, DAY: {True}}


def test_rollup_of_skewed_meter_falls_back_to_shuffle(
    spark, fleet, tmp_path, monkeypatch
):
    monkeypatch.setattr(pieces, "_MOST_BYTES_TO_AGGREGATE", 100_000)
    unique_ts = F.timestamp_seconds(
        F.unix_seconds("ts") + F.col("meter_id").cast("int")
    )
    skewed_df = fleet.withColumn("ts", unique_ts).withColumn("meter_id", F.lit("hot"))
    table = loading.copy_readings(skewed_df, str(tmp_path / "readings"))
    with measured(spark) as metrics:
        rollups = build_rollups(table, str(tmp_path / "rollups"), [HOURLY])
    assert 48 <= metrics.shuffled_rows < 200
    assert is_rollup_of(rollups["hourly"], skewed_df)


def test_rollup_after_interrupted_compaction_does_not_double_count(
    fleet, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        pieces, "_packed", lambda sizes, _: [[chunk_id] for chunk_id in sizes]
    )
    table = loading.copy_readings(fleet, str(tmp_path / "readings"), 8 * HOUR)
    with stop_during_overwrite():
        compact_table(table)
    rollups = build_rollups(table, str(tmp_path / "rollups"), [QUARTER_HOURLY])
    assert is_rollup_of(rollups["15min"], fleet)


def test_incremental_copy_shuffles_only_keys_of_stored_rows(spark, fleet, tmp_path):
    with measured(spark) as initial_metrics:
        loading.copy_readings(fleet.filter("meter_id != '7'"), str(tmp_path))
    with pytest.MonkeyPatch.context() as patch, settings(spark, NO_BROADCAST_CONF):
        patch.setattr(tables, "_BROADCAST_BYTES", 0)
        with measured(spark) as incremental_metrics:
            table = loading.copy_readings(fleet, str(tmp_path))
    assert incremental_metrics.shuffled_bytes < 0.8 * initial_metrics.shuffled_bytes
    assert has_same_rows(table, fleet)


@pytest.mark.parametrize("width", [3 * HOUR, 7 * DAY])
def test_incremental_copy_reads_only_required_time_ranges(
    spark, fleet, tmp_path, width
):
    fleet.write.option("maxRecordsPerFile", ROW_COUNT // 16).parquet(
        str(tmp_path / "source")
    )
    source_df = spark.read.parquet(str(tmp_path / "source"))
    path = str(tmp_path / "table")
    loading.copy_readings(source_df.filter(F.unix_seconds("ts") < 86_400), path, width)
    with measured(spark) as metrics:
        table = loading.copy_readings(source_df, path, width)
    assert metrics.rows_read <= 3 * ROW_COUNT
    assert has_same_rows(table, fleet)


def test_incremental_copy_fills_gaps_extends_both_ends_and_keeps_stored_rows(
    spark, tmp_path
):
    latest_ts, path = EPOCH + HOUR, str(tmp_path)
    stored_rows = [("a", EPOCH - HOUR, 1.0), ("a", latest_ts, None)]
    timestamps = [
        EPOCH - 2 * DAY,
        EPOCH - DAY,
        EPOCH,
        latest_ts + MICROSECOND,
        EPOCH + DAY,
    ]
    duplicate_rows = [("", latest_ts, 3.0), ("", latest_ts + HOUR, None)] * 2
    new_rows = [("a", ts, 2.0) for ts in timestamps] + duplicate_rows
    loading.copy_readings(readings(spark, stored_rows), path)
    source_rows = new_rows + [(*row[:2], 9.0) for row in stored_rows]
    for rows in (source_rows, source_rows, []):
        table = loading.copy_readings(readings(spark, rows), path)
        assert has_same_rows(table, readings(spark, stored_rows + new_rows))


def test_incremental_copy_reloads_truncated_last_chunk(spark, tmp_path):
    df = readings(
        spark, [("a", EPOCH + HOUR), ("a", EPOCH + DAY), ("a", EPOCH + DAY + HOUR)]
    )
    table = loading.copy_readings(df, str(tmp_path))
    table.rewrite([86_400], lambda stored_df: stored_df.limit(0), may_empty=True)
    assert has_same_rows(loading.copy_readings(df, table.path), df)


@pytest.mark.usefixtures("small_files")
@pytest.mark.parametrize("column", schemas.READING_KEY)
@pytest.mark.parametrize("second", [0, 86_400])
def test_incremental_copy_rejects_null_key(fleet, tmp_path, column, second):
    first_day_df = fleet.filter(F.unix_seconds("ts") < 86_400)
    table = loading.copy_readings(first_day_df, str(tmp_path))
    keep_key = (F.col("meter_id") != "7") | (F.unix_seconds("ts") != second)
    with pytest.raises(Exception, match="has no"):
        loading.copy_readings(
            fleet.withColumn(column, F.when(keep_key, F.col(column))), table.path
        )
    assert has_same_rows(table, first_day_df)


@pytest.mark.usefixtures("small_files")
def test_setup_shuffles_full_rows_only_for_duplicates(
    spark, fleet, tmp_path, monkeypatch
):
    source_df = fleet.union(fleet.filter("meter_id = '7'"))
    with measured(spark) as broadcast_metrics:
        table = loading.set_up_readings(source_df, str(tmp_path / "few"))
    assert has_same_rows(table, fleet)

    monkeypatch.setattr(keys, "_MOST_BROADCAST_ROWS", 1)
    with measured(spark) as shuffle_metrics:
        table = loading.set_up_readings(source_df, str(tmp_path / "many"))
    assert has_same_rows(table, fleet)
    assert broadcast_metrics.shuffled_bytes < shuffle_metrics.shuffled_bytes / 3
