"""Benchmark the effect of chunk layouts, compaction and rollups on the standard queries."""

import time
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.jobs import reports
from wattline.jobs.compaction import compact_tables, read_size_reports
from wattline.jobs.loading import copy_to_layouts
from wattline.jobs.rollups import store_with_rollups
from wattline.operators import analytics
from wattline.operators.measurements import RAW_SUFFIX, ROLLUP_SUFFIX
from wattline.policies import RESOLUTIONS, TIMING_FILE_PREFIXES
from wattline.schemas import TIMING_LINE
from wattline.sources.csv_files import read_timing_files, write_csv
from wattline.sources.dataset import read_parquet
from wattline.sources.filesystem import Folder
from wattline.sources.writing import overwrite, build_fast_writer

# Benchmark queries used to compare layouts. Each takes the readings and an as-of timestamp.
STANDARD_QUERIES = {
    "Query 1: mean load by hour": analytics.hourly_avg_today,
    "Query 2: busiest quarter hours": analytics.peak_periods,
    "Query 3: meter totals by month": lambda readings, _: analytics.sum_monthly_energy_per_meter(
        readings
    ),
    "Query 4: whole table": lambda readings, _: analytics.compute_global_stats(
        readings
    ),
}


def compare_layouts(readings: DataFrame, folder: str, as_of: datetime) -> DataFrame:
    """Write the readings in every layout and time the standard queries before and after compaction.

    Returns `result_rows` and `value_sum` for each query, which match across layouts and phases.
    """
    spark = readings.sparkSession
    tables = copy_to_layouts(readings, f"{folder}/tables")

    def run_phase(phase: str) -> None:
        for layout, table in tables.items():
            layout_df = table.read()
            queries = {
                name: query(layout_df, as_of)
                for name, query in STANDARD_QUERIES.items()
            }
            timings = _time_queries(
                queries, f"{folder}/answers/layout={layout}/phase={phase}"
            )
            file_name = f"{TIMING_FILE_PREFIXES[phase]}{layout}.csv"
            write_csv(
                _create_single_partition_df(spark, timings, TIMING_LINE),
                f"{folder}/timings/{file_name}",
            )

    run_phase("before")
    compact_tables(list(tables.values()), folder)
    run_phase("after")

    expected_keys = product(
        tables, TIMING_FILE_PREFIXES, range(1, len(STANDARD_QUERIES) + 1)
    )
    return _summarize_results(
        spark,
        f"{folder}/answers",
        "layout string, phase string, query_no int",
        expected_keys,
    )


def write_layout_reports(
    spark: SparkSession, folder: str, run_id: int = 0
) -> DataFrame:
    """Write all reports from the timing and size files that `compare_layouts` wrote to a folder.

    Returns the detailed report of compaction's impact on query times and table sizes.
    """
    reports_folder = f"{folder}/reports"
    files = read_timing_files(spark, f"{folder}/timings", run_id)
    lines = reports.import_timing_files(files, reports_folder)
    timings = lines.filter("is_valid").withColumnRenamed("line_no", "seq")
    sizes = read_size_reports(spark, folder, run_id)
    reports.report_timings(timings, reports_folder)
    reports.report_query_changes(timings, reports_folder)
    reports.report_storage_efficiency(sizes, reports_folder)
    return reports.report_compression_impact(timings, sizes, reports_folder)


def compare_rollups(
    readings: DataFrame, folder: str, meter_id: str, as_of: datetime
) -> DataFrame:
    """Write the readings and their rollups, and time one meter's three series against both.

    Returns `result_rows` and `value_sum` for each query. A raw series also includes the partial
    bucket at the start of its time range.
    """
    spark = readings.sparkSession
    table, rollups = store_with_rollups(readings, folder)
    queries = {}
    for resolution in RESOLUTIONS:
        queries[resolution.name + RAW_SUFFIX] = analytics.meter_series_raw(
            table.read(), meter_id, resolution.width, resolution.chart_span, as_of
        )
        queries[resolution.name + ROLLUP_SUFFIX] = (
            analytics.get_meter_series_from_rollup(
                rollups[resolution.name].read(), meter_id, resolution.chart_span, as_of
            )
        )
    timings = _time_queries(queries, f"{folder}/series")
    timings_df = _create_single_partition_df(
        spark, timings, "query_description string, execution_time_ms double"
    )
    write_csv(timings_df, f"{folder}/timings/rollups.csv")

    expected_keys = [(query_no,) for query_no in range(1, len(queries) + 1)]
    description = F.element_at(F.lit(list(queries)), F.col("query_no")).alias(
        "query_description"
    )
    summary_df = _summarize_results(
        spark, f"{folder}/series", "query_no int", expected_keys
    )
    return summary_df.select(description, "result_rows", "value_sum")


def _time_queries(
    queries: Mapping[str, DataFrame], results_folder: str
) -> list[tuple[str, float]]:
    """Write each query's full result sequentially and return (name, elapsed milliseconds) pairs."""
    timings = []
    for query_no, (name, result_df) in enumerate(queries.items(), start=1):
        destination = Folder(
            result_df.sparkSession, f"{results_folder}/query_no={query_no}"
        )
        start_time = time.perf_counter()
        overwrite(build_fast_writer(result_df), destination)
        timings.append((name, round(1000 * (time.perf_counter() - start_time), 2)))
    return timings


def _summarize_results(
    spark: SparkSession,
    results_folder: str,
    key_schema: str,
    expected_keys: Iterable[Sequence],
) -> DataFrame:
    """Return the row count and summed power or energy of each stored result, even if empty."""
    keys_df = _create_single_partition_df(spark, expected_keys, key_schema)
    schema = f"avg_power double, total_energy double, {key_schema}"
    grouped_results = read_parquet(spark, results_folder, schema).groupBy(
        *keys_df.columns
    )
    summary_df = grouped_results.agg(
        F.count("*").alias("result_rows"),
        F.sum(F.coalesce("avg_power", "total_energy")).alias("value_sum"),
    )
    return keys_df.join(summary_df, keys_df.columns, "left").fillna({"result_rows": 0})


def _create_single_partition_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a small number of rows, preserving their order."""
    structs = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    typed_structs = structs.cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_structs))
