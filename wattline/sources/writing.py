"""Wrappers around Spark's save modes that add the safeguards each mode needs."""

import re
import secrets
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from wattline.sources.filesystem import Folder

_PARTITION_DIR_PATTERN = re.compile(r"\w+=")

# Marker files, checksums and staging directories that Spark leaves alongside data files.
_SPARK_ARTIFACT_PATTERN = re.compile(
    r"_SUCCESS$|_temporary$|\.spark-staging-|\..*\.crc$"
)


def build_fast_writer(df: DataFrame) -> DataFrameWriter:
    """Build a Parquet writer tuned for speed: Snappy, with no dictionary encoding for doubles."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in double_cols
    }
    return df.write.format("parquet").options(compression="snappy", **encoding_options)


def build_high_compression_writer(df: DataFrame) -> DataFrameWriter:
    """Build a Parquet writer tuned for size, for backups that are rarely read."""
    delta_encoding_options = {"parquet.writer.version": "v2"}
    return df.write.format("parquet").options(
        compression="zstd", **delta_encoding_options
    )


def append(writer: DataFrameWriter, path: str) -> None:
    """Append files to a directory.

    Hadoop commits every completed task it finds under the job's attempt ID, including those left
    by a killed job. A random attempt ID keeps this write from committing that orphaned output.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    writer.option("mapreduce.job.application.attempt.id", attempt_id).mode(
        "append"
    ).save(path)


def overwrite_partitions(writer: DataFrameWriter, path: str) -> None:
    """Overwrite only the partitions present in the written data (dynamic partition overwrite)."""
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(path)


def overwrite(
    writer: DataFrameWriter, folder: Folder, extension: str = "parquet"
) -> None:
    """Overwrite a previous output of the same format.

    Raises FileExistsError if the directory contains anything else, such as table metadata.
    """
    if unexpected_entry := next(_find_unexpected_entries(folder, extension), None):
        raise FileExistsError(
            f"{folder.path} is not an earlier output: it holds {unexpected_entry}"
        )
    writer.option("partitionOverwriteMode", "static").mode("overwrite").save(
        folder.path
    )


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a Parquet output and return a DataFrame that reads it back."""
    spark = df.sparkSession
    overwrite(build_fast_writer(df).partitionBy(*partition_by), Folder(spark, path))
    return spark.read.schema(df.schema).parquet(path)


def _find_unexpected_entries(
    folder: Folder, extension: str, prefix: str = ""
) -> Iterator[str]:
    for name in folder.names_in(prefix):
        is_data_file = name.startswith("part-") and name.endswith(f".{extension}")
        if _PARTITION_DIR_PATTERN.match(name) and folder.is_folder(prefix + name):
            yield from _find_unexpected_entries(folder, extension, f"{prefix}{name}/")
        elif not (is_data_file or _SPARK_ARTIFACT_PATTERN.match(name)):
            yield prefix + name
