"""CSV reports on storage and query times. Each job overwrites its output and returns its rows."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators import catalog, measurements
from wattline.operators.timing_files import skipped_files, parse_timing_files
from wattline.plans.keys import union_by_name
from wattline.plans.parallel import run_concurrently
from wattline.policies import LAYOUTS
from wattline.sources.csv_files import read_csv, write_csv
from wattline.sources.writing import store

log = logging.getLogger(__name__)


def report_chunk_counts(
    chunks: DataFrame, folder: str, prefix: str = catalog.READINGS_TABLE_PREFIX
) -> DataFrame:
    """Report the chunk count of each readings table. If no table matches, warn and write nothing."""
    report = catalog.chunk_counts(chunks, prefix)
    if report.isEmpty():
        log.warning("no table named %s... has chunks, so no report was written", prefix)
    else:
        write_csv(report, f"{folder}/chunk_counts")
    return report


def report_table_sizes(tables: DataFrame, chunks: DataFrame, folder: str) -> DataFrame:
    """Report each table's size in bytes and in human-readable units."""
    report = catalog.compute_table_sizes(tables, chunks)
    write_csv(report, f"{folder}/table_sizes")
    return report


def report_timings(timings: DataFrame, folder: str) -> DataFrame:
    """Report query times pivoted by layout, with the output partitioned by phase."""
    report = measurements.pivot_timings(timings)
    timing_columns = [_format_two_decimals(f"ms_{layout.name}") for layout in LAYOUTS]
    key_columns = ["phase", "run_id", "query_no"]
    formatted_df = report.select(*key_columns, *timing_columns).orderBy(*key_columns)
    run_concurrently(
        timings.sparkSession,
        lambda: write_csv(
            formatted_df, f"{folder}/query_times", partition_by=["phase"]
        ),
        lambda: _write_skipped_records(
            measurements.missing_layouts(timings), folder, "missing_layouts"
        ),
    )
    return report


def report_compression_impact(
    timings: DataFrame, sizes: DataFrame, folder: str
) -> DataFrame:
    """Report query time changes and compression ratios, and list unpaired measurements."""
    report = measurements.compression_impact(timings, sizes)
    sorted_df = report.orderBy("run_id", F.desc("section"), "layout", "query_name")
    unpaired_df = measurements.unpaired_measurements(timings, sizes)
    run_concurrently(
        timings.sparkSession,
        lambda: write_csv(sorted_df, f"{folder}/compression_impact"),
        lambda: _write_skipped_records(unpaired_df, folder, "unpaired_measurements"),
    )
    return report


def report_storage_efficiency(sizes: DataFrame, folder: str) -> DataFrame:
    """Report the space saved by compression, and return the report as read back from CSV."""
    report = measurements.compute_storage_efficiency(sizes)
    path = f"{folder}/storage_efficiency"
    write_csv(report.orderBy("run_id", "layout"), path)
    return read_csv(sizes.sparkSession, path, report.schema)


def report_query_changes(timings: DataFrame, folder: str) -> DataFrame:
    """Report the percentage change in each query's time after compression, per layout."""
    report = measurements.pivot_timing_changes(timings)
    write_csv(report, f"{folder}/query_changes")
    return report


def import_timing_files(files: DataFrame, folder: str) -> DataFrame:
    """Parse timing files into a `timings` table and a `quarantine` table of malformed lines.

    Returns the union of both tables.
    """
    lines = parse_timing_files(files)
    valid_df = lines.filter("is_valid").drop("line")
    malformed_df = lines.filter(~F.col("is_valid")).drop(
        "query_name", "execution_time_ms"
    )
    *stored_dfs, _ = run_concurrently(
        files.sparkSession,
        lambda: store(valid_df, f"{folder}/timings"),
        lambda: store(malformed_df, f"{folder}/quarantine"),
        lambda: _write_skipped_records(skipped_files(files), folder, "skipped_files"),
    )
    return union_by_name(stored_dfs).drop("line")


def _write_skipped_records(skipped_df: DataFrame, folder: str, name: str) -> None:
    """Write skipped records alongside the report, and log a warning if there are any."""
    path = f"{folder}/{name}"
    write_csv(skipped_df, path)
    if not read_csv(skipped_df.sparkSession, path, skipped_df.schema).isEmpty():
        log.warning("there are %s; see %s", name.replace("_", " "), path)


def _format_two_decimals(column_name: str) -> Column:
    return F.when(
        F.col(column_name).isNotNull(), F.format_string("%.2f", column_name)
    ).alias(column_name)
