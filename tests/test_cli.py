"""End-to-end CLI tests, from argument parsing to stored tables and output files."""

import csv

import pytest

from tests.builders import parse_utc, read_csv_lines, make_payload, write_parquet
from wattline import schemas
from wattline.cli import main
from wattline.periods import DAY, HOUR

NOON = parse_utc("2024-01-30 12:00")
AS_OF_OPTION = "--as-of 2024-01-30T14:20+02:00"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and optionally returns one column of its output.

    `@` in the command expands to a temporary directory containing small input datasets.
    """
    history = [
        ("1", NOON - 40 * DAY, 1.0),
        ("1", NOON - 2 * HOUR, 2.0, *[None] * 3, 7.0),
    ]
    write_parquet(tmp_path / "history", schemas.READINGS, history)
    write_parquet(
        tmp_path / "recovered", schemas.BACKFILL, [(1, "1", NOON - HOUR, 3.0)]
    )
    write_parquet(tmp_path / "meters", schemas.METERS, [("1",)])
    write_parquet(
        tmp_path / "samples/0", schemas.POWER_SAMPLES, [(1, "1", NOON + HOUR, 1000.0)]
    )
    message = (1, NOON, "energy/meters/2", make_payload("2", NOON, 4.0))
    write_parquet(tmp_path / "feed/0", schemas.MESSAGES, [message])

    def run_command(command, column=None):
        arguments = next(
            csv.reader([command.replace("@", f"{tmp_path}/")], delimiter=" ")
        )
        main(["--output", str(tmp_path / "result"), *arguments])
        return column and [
            row[column] for row in csv.DictReader(read_csv_lines(tmp_path / "result"))
        ]

    return run_command


def test_table_lifecycle(run, tmp_path):
    run("setup @history @table --chunk-width 1d")
    run("build-rollups @table @rollups")
    run("backfill @recovered @table")
    run("ingest @feed @table @ingest --drain")
    run("copy @table @narrow --chunk-width 3h")
    assert run("scan @narrow --start 2024-01-30T11:00 --meter 1", "power_w") == ["3.0"]

    series_command = (
        f"series @table --meter 1 --width hourly --rollups @rollups {AS_OF_OPTION}"
    )
    run(f"refresh-rollup @table @rollups --width hourly --end-offset 1h {AS_OF_OPTION}")
    assert run(series_command, "avg_power") == ["2.0"]
    run(f"refresh-rollup @table @rollups --width hourly {AS_OF_OPTION}")
    assert run(series_command, "avg_power") == ["2.0", "3.0"]
    assert (
        run(f"repair-rollup @table @rollups --width hourly {AS_OF_OPTION}", "bucket")
        == []
    )
    assert sorted(run(f"freshness @rollups {AS_OF_OPTION}", "status")) == [
        "danger",
        "ok",
        "warn",
    ]
    assert run(f"live-panel live-kpis @table {AS_OF_OPTION}", "peak_power") == ["4.0"]
    assert run(f"panel weekly-trend @rollups {AS_OF_OPTION}", "peak_power_w") == ["2.0"]
    assert run("history @table --meter 1 --start 2024-01-01", "power") == ["3.0", "2.0"]
    assert run('sql "SELECT count(*) AS n FROM meter_readings_daily" @table', "n") == [
        "3"
    ]

    run(f"compact-aged @table {AS_OF_OPTION}")
    run("compact-all @narrow --report-folder @sizes")
    assert run("describe @narrow @table", "compressed_chunks") == ["3", "1"]

    run(f"expire @table @rollups {AS_OF_OPTION}")
    run("export @table @export")
    assert len(read_csv_lines(tmp_path / "export")) == 1 + 3
    run("build-rollups @table @rollups")
    daily_count_command = (
        'sql "SELECT count(*) AS n FROM meter_readings_daily" @table --rollups @rollups'
    )
    assert run(daily_count_command, "n") == ["3"]


def test_deduplicates_rows_from_plain_parquet(run, tmp_path):
    write_parquet(tmp_path / "twice", schemas.READINGS, [("9", NOON, 1.0)] * 2)
    run("copy @twice @table --chunk-width 3h")
    run(f"flow @twice @recovered @feed @store {AS_OF_OPTION}")
    for table in ("table", "store/readings"):
        assert run(f"history @{table} --meter 9", "power") == ["1.0"]


def test_streaming_and_publish_commands(run, tmp_path):
    counts = run(
        f"flow @history @recovered @feed @store {AS_OF_OPTION}", "reading_count"
    )
    assert sorted(counts) == ["1", "2"]
    assert run("stream sessions @feed @sessions --drain", "meter_id") == ["2"]
    restart_option = "--restart-at 2024-01-30T12:00"
    registers_command = f"stream-registers @samples @history @meters @registers {restart_option} --drain"
    assert run(registers_command, "energy") == ["8.0"]
    assert run("stream-alerts @samples @history @alerts --drain", "z_score") == []
    run(f"resume-publisher @samples @history @meters @sent {restart_option}")
    run("publish @history @sent")
    run("ingest @sent @received @subscriber --drain")
    assert run("history @received --meter 1", "power") == ["1000.0", "2.0", "1.0"]
    run("ingest @sent @other @other-subscriber --drain --topics energy/meters/2")
    assert run("scan @other", "power_w") == []
    run(f"publish-to-store @samples @other @meters @live {restart_option}")
    assert run("scan @other", "power_w") == ["1000.0"]
    assert run("replay-quarantine @subscriber/quarantine @received", "outcome") == []
    run("stream rollups @feed @kept --drain")
    assert run(f"panel regions @kept/rollups {AS_OF_OPTION}", "peak_power_w") == ["4.0"]


def test_reports_and_predefined_queries(run, odd_dir, tmp_path):
    assert len(run(f"query peak_periods {odd_dir}", "peak_rank")) == 10
    sizes = run(f"report table-sizes {odd_dir} @reports", "total_size")
    assert len(read_csv_lines(tmp_path / "reports/table_sizes")) == 1 + len(sizes)

    assert (
        len(
            run(
                f"compare-rollups @history @study --meter 1 {AS_OF_OPTION}",
                "result_rows",
            )
        )
        == 6
    )
    header, first_row, *_ = read_csv_lines(tmp_path / "study/timings/rollups.csv")
    assert header == "query_description,execution_time_ms"
    assert first_row.startswith("15min - raw,")


def test_compare_layouts_writes_timings_and_reports(run, tmp_path):
    sections = run(f"compare-layouts @history @study {AS_OF_OPTION}", "section")
    assert sorted(sections) == ["compression_ratio"] * 3 + ["performance"] * 12
    header, *_ = read_csv_lines(tmp_path / "study/timings/compressed_3h.csv")
    assert header == "query_name,execution_time_ms"
    changes = read_csv_lines(tmp_path / "study/reports/query_changes")[1:]
    assert [line.split(",")[1] for line in changes] == ["Q1", "Q2", "Q3", "Q4"]


def test_rejects_invalid_duration(capsys):
    with pytest.raises(SystemExit):
        main(["setup", "source", "table", "--chunk-width", "soon"])
    assert "--chunk-width" in capsys.readouterr().err
