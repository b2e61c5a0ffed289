"""Tests for report job output. All malformed lines are synthetic."""

from tests.builders import (
    parse_utc,
    read_csv_lines,
    create_df,
    collect_rows,
    collect_sorted_rows,
)
from wattline import schemas
from wattline.jobs import reports
from wattline.policies import LAYOUTS
from wattline.sources.csv_files import read_csv

DAILY, WEEKLY = "1-day chunks", "1-week chunks"


def make_timings_df(spark, *timings):
    return create_df(
        spark,
        schemas.QUERY_TIMINGS,
        [(seq, 1, *timing) for seq, timing in enumerate(timings)],
    )


def chunks(spark, *table_names):
    time_range = parse_utc("2024-01-01"), parse_utc("2024-01-02")
    rows = [
        (i, 1, name, *time_range, 10240, False) for i, name in enumerate(table_names)
    ]
    return create_df(spark, schemas.CHUNK_CATALOG, rows)


def test_report_overwrites_previous_output(spark, tmp_path):
    reports.report_chunk_counts(chunks(spark, "energy_readings"), str(tmp_path))
    reports.report_chunk_counts(
        chunks(spark, *["energy_readings_ü"] * 2), str(tmp_path)
    )
    assert read_csv_lines(tmp_path / "chunk_counts") == [
        "site_id,table_name,chunk_count",
        "1,energy_readings_ü,2",
    ]


def test_report_warns_and_skips_write_when_no_table_matches(spark, tmp_path, caplog):
    assert reports.report_chunk_counts(chunks(spark, "other"), str(tmp_path)).isEmpty()
    assert "no report was written" in caplog.text
    assert not list(tmp_path.iterdir())


def test_timing_report_uses_two_decimals_and_lists_missing_layouts(
    spark, tmp_path, caplog
):
    timings_df = make_timings_df(
        spark,
        ("before", DAILY, "Query 10", 1234.5),
        ("before", DAILY, "Query 9", 3.0),
        ("before", WEEKLY, "Query 9", 0.0),
        *[("after", layout.label, "Query 9", 0.1) for layout in LAYOUTS],
    )
    reports.report_timings(timings_df, str(tmp_path))
    header, *before_lines = read_csv_lines(tmp_path / "query_times/phase=before")
    assert header == "run_id,query_no,ms_3h,ms_1day,ms_1week"
    assert before_lines == ["1,9,,3.00,", "1,10,,1234.50,"]
    assert read_csv_lines(tmp_path / "query_times/phase=after") == [
        header,
        "1,9,0.10,0.10,0.10",
    ]
    assert read_csv_lines(tmp_path / "missing_layouts")[1:] == [
        "1,before,3-hour chunks"
    ]
    assert "missing layouts" in caplog.text


def test_reports_sort_changes_by_query_and_list_unpaired_measurements(spark, tmp_path):
    timings_df = make_timings_df(
        spark,
        *[("before", DAILY, name, 2.0) for name in ("Query 10", "Query 9", "Query 1")],
        ("after", DAILY, "Query 10", 3.0),
        ("after", DAILY, "Query 9", None),
    )
    reports.report_query_changes(timings_df, str(tmp_path))
    reports.report_compression_impact(
        timings_df, create_df(spark, schemas.SIZE_REPORTS, []), str(tmp_path)
    )
    assert read_csv_lines(tmp_path / "query_changes")[1:] == ["1,Q9,,,", "1,Q10,,50.0,"]
    assert read_csv_lines(tmp_path / "compression_impact")[1:] == [
        "1,performance,1-day chunks,Query 10,2.0,3.0,50.0,,,",
        "1,performance,1-day chunks,Query 9,2.0,,,,,",
    ]
    assert sorted(read_csv_lines(tmp_path / "unpaired_measurements")[1:]) == [
        "size missing or unusable,1,1-day chunks,",
        "timed in one phase only,1,1-day chunks,Query 1",
    ]


def test_import_quarantines_malformed_lines_and_lists_skipped_files(spark, tmp_path):
    files = [
        (1, 1, "readings_3h.csv", 'header\r\n"a, ""b""",1.5\r\n\r\nc,soon\r\n'),
        (2, 1, "readings_3h.csv", "header\r\n\r\n"),
        (3, 1, "notes.txt", "header\nd,1"),
    ]
    reports.import_timing_files(
        create_df(spark, schemas.TIMING_FILES, files), str(tmp_path)
    )
    valid_df = spark.read.parquet(str(tmp_path / "timings"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_rows(valid_df, "line_no", "query_name", "execution_time_ms") == [
        (2, 'a, "b"', 1.5)
    ]
    assert collect_rows(quarantined_df, "line_no", "line") == [(4, "c,soon")]
    assert sorted(read_csv_lines(tmp_path / "skipped_files")[1:]) == [
        "2,1,readings_3h.csv,empty",
        "3,1,notes.txt,unknown name",
    ]


def test_read_csv_supports_crlf_line_endings(spark, tmp_path):
    (tmp_path / "times.csv").write_bytes(
        b"query_name,execution_time_ms\r\na,1.5\r\nb,\r\n"
    )
    timings_df = read_csv(spark, str(tmp_path), schemas.TIMING_LINE, line_end="\r\n")
    assert collect_sorted_rows(timings_df) == [("a", 1.5), ("b", None)]
