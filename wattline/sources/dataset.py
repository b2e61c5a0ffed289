"""Readers that load a deployment's input tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from wattline import schemas
from wattline.periods import Period
from wattline.session import configure
from wattline.sources.time_table import TimePartitionedTable

TABLE_SCHEMAS = {
    "meter_readings": schemas.READINGS,
    "meter_messages": schemas.MESSAGES,
    "backfill_readings": schemas.BACKFILL,
    "power_samples": schemas.POWER_SAMPLES,
    "meters": schemas.METERS,
    "query_timings": schemas.QUERY_TIMINGS,
    "timing_files": schemas.TIMING_FILES,
    "rollup_timings": schemas.ROLLUP_TIMINGS,
    "size_reports": schemas.SIZE_REPORTS,
    "table_catalog": schemas.TABLE_CATALOG,
    "chunk_catalog": schemas.CHUNK_CATALOG,
}


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_readings(
    spark: SparkSession, path: str, period: Period | None = None
) -> DataFrame:
    """Load readings from a time-partitioned table or plain Parquet.

    `period` is only used for partition pruning, so the result may include rows outside it.
    """
    table = TimePartitionedTable.find(spark, path)
    return table.read(period) if table else read_parquet(spark, path, schemas.READINGS)


class Dataset:
    """A directory of input tables, each stored as a `<name>.parquet` file or directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = configure(spark)
        self._folder = str(data_dir).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return read_parquet(
            self._spark, f"{self._folder}/{name}.parquet", TABLE_SCHEMAS[name]
        )
