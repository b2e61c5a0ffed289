"""Reports on storage, compression and measured query times."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattline.jobs import reports
from wattline.operators import catalog, measurements
from wattline.queries.snapshot import AS_OF
from wattline.sources.dataset import Dataset
from wattline.sources.workspace import Workspace


def chunk_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the chunk count of each readings table per installation."""
    return reports.report_chunk_counts(
        Dataset(spark, data_dir)["chunk_catalog"], _folder(spark)
    )


def table_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's size in bytes and in human-readable units."""
    dataset = Dataset(spark, data_dir)
    return reports.report_table_sizes(
        dataset["table_catalog"], dataset["chunk_catalog"], _folder(spark)
    )


def table_summary_sized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize chunk count, compression state and size per table, even if it has no chunks."""
    dataset = Dataset(spark, data_dir)
    return catalog.summarize_tables(dataset["table_catalog"], dataset["chunk_catalog"])


def aged_chunk_list(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List chunks older than 24 hours, flagging those still due for compression."""
    dataset = Dataset(spark, data_dir)
    return catalog.find_aged_chunks(
        dataset["chunk_catalog"], dataset["table_catalog"], as_of
    )


def timing_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import raw timing files into a typed table, quarantining malformed lines."""
    return reports.import_timing_files(
        Dataset(spark, data_dir)["timing_files"], _folder(spark)
    )


def timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report query times per run and phase, pivoted by the three layouts."""
    return reports.report_timings(
        Dataset(spark, data_dir)["query_timings"], _folder(spark)
    )


def compression_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each query's change in runtime and each layout's compression ratio in one table."""
    dataset = Dataset(spark, data_dir)
    return reports.report_compression_impact(
        dataset["query_timings"], dataset["size_reports"], _folder(spark)
    )


def storage_efficiency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the space saved by compression per run and layout."""
    sizes = Dataset(spark, data_dir)["size_reports"]
    return reports.report_storage_efficiency(sizes, _folder(spark))


def query_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percent change in each query's runtime after compression, pivoted by layout."""
    return reports.report_query_changes(
        Dataset(spark, data_dir)["query_timings"], _folder(spark)
    )


def rollup_speedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rollup's query speedup over the raw table for every run."""
    return measurements.compute_rollup_speedup(
        Dataset(spark, data_dir)["rollup_timings"]
    )


def full_scan_by_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-scan time of each compressed layout in each run."""
    return measurements.get_first_match_per_layout(
        Dataset(spark, data_dir)["query_timings"]
    )


def _folder(spark: SparkSession) -> str:
    return Workspace(spark, "reports").path
