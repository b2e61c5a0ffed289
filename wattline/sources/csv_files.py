"""Lossless reading and writing of UTF-8 CSV files with a header row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.sources.filesystem import Folder
from wattline.sources.writing import overwrite

# Escape quotes by doubling them, as in RFC 4180. There is no other escape character.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Preserve whitespace, write timestamps in UTC with microseconds, and write nulls as empty fields.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    **QUOTE_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a directory of CSV files. Sort order is preserved across files in name order."""
    writer = df.write.format("csv").partitionBy(*partition_by)
    writer = writer.options(
        **_CSV_OPTIONS, timestampFormat=_TIMESTAMP_FORMAT, lineSep="\n"
    )
    overwrite(writer, Folder(df.sparkSession, path), "csv")


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType, line_end: str = "\n"
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed record."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, lineSep=line_end)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def read_timing_files(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    """Read each CSV file under a directory as a single row, for `operators.timing_files`.

    For Spark part files, `file_name` is the name of the parent directory.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv")
    file_path = F.col("_metadata.file_path")
    return reader.text(path, wholetext=True).select(
        F.xxhash64(file_path).alias("file_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.regexp_extract(file_path, r"([^/]+)(?:/part-[^/]+)?$", 1).alias("file_name"),
        F.col("value").alias("file_text"),
    )
