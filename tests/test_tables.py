"""Tests for loading, copying, compacting and exporting the readings table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    parse_utc,
    read_csv_lines,
    list_data_files,
    create_df,
    readings,
    collect_rows,
    settings,
    collect_sorted_rows,
    write_parquet,
)
from tests.interruptions import stop_during_overwrite
from wattline import schemas
from wattline.jobs import compaction
from wattline.jobs.compaction import compact_table, compact_tables, read_size_reports
from wattline.jobs.loading import (
    copy_readings,
    load_backfill,
    read_rejected_backfill,
    set_up_readings,
)
from wattline.jobs.publishing import export_readings
from wattline.operators.analytics import get_meter_history
from wattline.periods import DAY, EPOCH, HOUR, QUARTER_HOUR, WEEK, Period
from wattline.queries.storage import compaction_savings
from wattline.sources import tables, workspace
from wattline.sources.time_table import TimePartitionedTable
from wattline.sources.workspace import Workspace
from wattline.sources.writing import store

ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
START = parse_utc("2024-01-01")
ROWS = [(meter, START + 8 * n * HOUR, float(n)) for meter in "ab" for n in range(9)]
DAYS = [int((START + n * DAY).timestamp()) for n in range(3)]


@pytest.fixture
def table(spark, tmp_path):
    return copy_readings(readings(spark, ROWS), str(tmp_path / "readings"))


def stored(table):
    return collect_sorted_rows(table.read(), "meter_id", "ts", "power")


def test_setup_deduplicates_by_key_and_is_idempotent(spark, tmp_path):
    source_df = readings(spark, [*ROWS, *ROWS, ("a", START, 7.0)])
    table = set_up_readings(source_df, str(tmp_path))
    files = list_data_files(table)
    assert stored(table) == ROWS
    assert table.stored_chunks() == DAYS
    assert list_data_files(set_up_readings(source_df, str(tmp_path))) == files


@pytest.mark.parametrize("row", [(None, START), ("a", None)])
def test_setup_rejects_null_key(spark, tmp_path, row):
    with pytest.raises(Exception, match="has no"):
        set_up_readings(readings(spark, [*ROWS, row]), str(tmp_path))
    assert stored(TimePartitionedTable.open(spark, str(tmp_path))) == []


def test_table_is_readable_as_plain_parquet(spark, table):
    assert (
        collect_sorted_rows(spark.read.parquet(table.path), "meter_id", "ts", "power")
        == ROWS
    )


def test_table_creation_rejects_directory_with_unrelated_files(spark, tmp_path):
    write_parquet(tmp_path / "source.parquet", schemas.READINGS, ROWS)
    with pytest.raises(FileExistsError, match="other files"):
        copy_readings(readings(spark, ROWS), str(tmp_path))


def test_rewrite_is_idempotent_per_batch_and_rejects_older_batch_id(table):
    def increment_power(batch_id):
        table.rewrite(
            DAYS, lambda df: df.withColumn("power", F.col("power") + 1), batch_id
        )

    increment_power(batch_id=5)
    increment_power(batch_id=5)
    with pytest.raises(ValueError, match="checkpoint"):
        increment_power(batch_id=0)
    assert stored(table) == [(meter, ts, power + 1) for meter, ts, power in ROWS]


def test_chunk_width_is_persisted_and_immutable(spark, table):
    assert TimePartitionedTable.open(spark, table.path).chunk_width == DAY
    with pytest.raises(ValueError, match="different table"):
        copy_readings(readings(spark, ROWS), table.path, WEEK)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_append_skips_existing_keys_with_or_without_broadcast(
    spark, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "_BROADCAST_BYTES", broadcast_bytes)
    table.append_new(readings(spark, [("a", START, 99.0), ("c", START, 1.0)]))
    assert stored(table) == [*ROWS, ("c", START, 1.0)]


def test_backfill_quarantines_invalid_rows_and_preserves_existing_files(spark, table):
    rows = [
        (2, "c", START, 1.0),
        (1, "c", START, 9.0),
        (1, "c", START, None),
        (1, "a", START, 5.0),
    ]
    backfill_df = create_df(
        spark, schemas.BACKFILL, [*rows, (1, None, START), *[(2, "c", None)] * 2]
    )
    files = list_data_files(table)
    listing = table.listing()
    for _ in range(2):
        load_backfill(backfill_df, table)
        assert files < list_data_files(table)
        assert collect_rows(table.read_added_since(listing), "meter_id", "power") == [
            ("c", None)
        ]
        assert collect_sorted_rows(
            read_rejected_backfill(table), "batch_id", "reason"
        ) == [
            (1, "missing meter_id"),
            (2, "missing ts"),
            (2, "missing ts"),
        ]


def test_append_ignores_uncommitted_files_from_killed_load(spark, table):
    new_row_df = readings(spark, [("c", START, 1.0)])
    orphaned_task_dir = Path(table.path, "_temporary/0/task_killed", f"chunk={DAYS[0]}")
    write_parquet(
        orphaned_task_dir / "part-0.parquet", schemas.READINGS, collect_rows(new_row_df)
    )
    table.append_new(new_row_df)
    assert stored(table) == [*ROWS, ("c", START, 1.0)]


def test_large_chunk_is_written_by_multiple_tasks(spark, tmp_path):
    single_day_df = spark.range(50_000, numPartitions=8).select(
        F.lit("hot").alias("meter_id"),
        F.timestamp_seconds("id").alias("ts"),
        *[F.rand(1).alias(name) for name in schemas.MEASURES],
    )
    with settings(spark, {ADVISORY_SIZE_KEY: "200k"}):
        table = copy_readings(single_day_df, str(tmp_path))
    assert table.stored_chunks() == [0]
    assert len(list_data_files(table)) > 2


def test_compaction_selects_only_old_chunks_with_uncompacted_data(spark, table):
    as_of = START + 3 * DAY
    latest_chunk_files = {
        file for file in list_data_files(table) if f"chunk={DAYS[2]}" in file.parts
    }
    assert compact_table(table, as_of) == DAYS[:2]
    assert compact_table(table, as_of) == []
    assert latest_chunk_files < list_data_files(table)

    table.append_new(readings(spark, [("c", START, 1.0), ("a", START + DAY, 99.0)]))
    assert stored(table) == [*ROWS, ("c", START, 1.0)]
    assert compact_table(table, as_of) == DAYS[:1]
    assert stored(table) == [*ROWS, ("c", START, 1.0)]


def test_compacted_files_are_compressed_and_sorted_newest_first(table):
    compact_table(table)
    files = list(Path(table.path).rglob("*.parquet"))
    assert len(files) == len(DAYS)
    for file in map(pq.ParquetFile, files):
        timestamps = file.read()["ts"].to_pylist()
        assert timestamps == sorted(timestamps, reverse=True)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_compaction_enables_data_skipping_for_meter_history(spark, tmp_path):
    readings_df = spark.range(400 * 288).select(
        (F.col("id") % 400).cast("string").alias("meter_id"),
        F.timestamp_seconds(F.floor(F.col("id") / 400) * 900).alias("ts"),
        *[F.rand(1).alias(name) for name in schemas.MEASURES],
    )
    table = copy_readings(readings_df, str(tmp_path))
    with settings(
        spark, {"spark.sql.shuffle.partitions": "60", ADVISORY_SIZE_KEY: "128k"}
    ):
        compact_table(table)
    history_df = get_meter_history(table.read(), "123", Period())
    assert collect_rows(history_df, "ts") == [
        (EPOCH + n * QUARTER_HOUR,) for n in reversed(range(288))
    ]

    row_groups = [
        pq.read_metadata(file).row_group(0) for file in list_data_files(table)
    ]
    group_stats = [(group.column(0).statistics, group.num_rows) for group in row_groups]
    assert (
        sum(
            num_rows
            for stats, num_rows in group_stats
            if stats.min <= "123" <= stats.max
        )
        < 400 * 288 / 3
    )


def test_single_late_row_does_not_trigger_rewrite_of_large_chunk(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "_FILE_COST", 1)
    monkeypatch.setattr(tables, "_LEAST_COST_TO_FOLD", 0)
    table.append_new(readings(spark, [("c", START, 1.0)]))
    files = list_data_files(table)
    table.fold(DAYS)
    assert list_data_files(table) == files


def test_interrupted_compaction_resumes_without_data_loss(table, monkeypatch):
    monkeypatch.setattr(compaction, "WAVE_BYTES", 1)
    with stop_during_overwrite():
        compact_table(table)
    assert stored(table) == ROWS
    assert compact_table(table) == DAYS
    assert stored(table) == ROWS


def test_append_skips_existing_keys_after_interrupted_compaction(spark, table):
    with stop_during_overwrite():
        compact_table(table)
    table.append_new(readings(spark, [("a", START, 99.0), ("c", START, 1.0)]))
    compact_table(table)
    assert stored(table) == [*ROWS, ("c", START, 1.0)]


def test_size_reports_match_disk_usage_after_rerun(spark, table, tmp_path):
    def get_size_on_disk():
        return str(
            sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))
        )

    size_before = get_size_on_disk()
    for _ in range(2):
        compact_tables([table], str(tmp_path / "reports"))
    sizes_df = read_size_reports(spark, str(tmp_path / "reports"))
    assert collect_sorted_rows(sizes_df, "phase", "table_name", "total_size") == [
        ("after", "readings", get_size_on_disk()),
        ("before", "readings", size_before),
    ]


def test_compaction_saves_space_in_every_layout(spark, data_root):
    savings = collect_rows(
        compaction_savings(spark, str(data_root / "sf0.01")), "compression_ratio"
    )
    assert len(savings) == 3
    assert all(ratio > 1 for (ratio,) in savings)


def test_export_is_sorted_across_files(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_readings(readings(spark, ROWS), str(tmp_path))
    header, *records = read_csv_lines(tmp_path)
    assert len(list(tmp_path.glob("*.csv"))) > 2
    assert header == "line_no,meter_id,ts,power,voltage,amperage,frequency,energy"
    assert records[0] == "1,a,2024-01-03T16:00:00.000000Z,8.0,,,,"
    assert [int(record.split(",")[0]) for record in records] == list(
        range(1, len(ROWS) + 1)
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_readings(readings(spark, ROWS), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("inside", ["", f"/chunk={DAYS[0]}"])
def test_export_does_not_overwrite_table(spark, table, inside):
    with pytest.raises(FileExistsError, match="not an earlier output"):
        export_readings(readings(spark, ROWS), table.path + inside)
    with pytest.raises(FileExistsError, match="not an earlier output"):
        store(readings(spark, ROWS), table.path)
    assert stored(table) == ROWS


def test_export_cleans_up_temporary_files(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    export_readings(readings(spark, ROWS), str(tmp_path))
    assert set(checkpoint_dir.rglob("part-*")) <= files_before


def test_workspace_is_under_checkpoint_dir(spark):
    assert Workspace(spark, "test").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_workspace_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda _: False)
    monkeypatch.setattr(workspace, "_shared_folder", lambda _: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Workspace(spark, "test")


def test_workspace_remove_rejects_path_traversal(spark):
    with pytest.raises(ValueError, match="outside"):
        Workspace(spark, "test").remove("inner/../..")
