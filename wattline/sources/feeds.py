"""Streaming Parquet file sources, and replay of stored tables through them."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline import schemas
from wattline.sources.workspace import Workspace
from wattline.sources.writing import build_fast_writer

_SPLIT_QUANTILE_ERROR = 0.01

# Seconds since this epoch (in 2020) fit in the upper 32 bits of a message ID until 2088.
_BASE_MTIME_SECONDS = 1_600_000_000


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_messages(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a message feed. Only the `topic` and `payload` columns are required.

    A missing `received_at` defaults to the file's modification time. A missing `message_id` gets a
    deterministic ID that increases with that time (in seconds) and the row's index in the file.
    """
    metadata = F.col("_metadata")
    modified_at = metadata["file_modification_time"]
    row_offset = (
        F.pmod(F.xxhash64(metadata["file_path"]), F.lit(2**31)) + metadata["row_index"]
    )
    seconds_since_base = F.unix_seconds(modified_at) - _BASE_MTIME_SECONDS
    return read_feed(spark, folder, schemas.MESSAGES, files_per_batch).withColumns(
        {
            "message_id": F.coalesce(
                "message_id", seconds_since_base * 2**32 + row_offset
            ),
            "received_at": F.coalesce("received_at", modified_at),
        }
    )


class FeedReplay:
    """Replays a DataFrame as a file stream, in parts. `stream` reads the parts delivered so far.

    Rows are range-partitioned on the numeric `arrival_order` into parts of roughly equal size,
    delivered in ascending order. Each part has one file per input partition. Its files become
    visible atomically, so micro-batches never see parts out of order.
    """

    def __init__(self, rows: DataFrame, arrival_order: Column, parts: int):
        probabilities = [part_index / parts for part_index in range(1, parts)]
        order_key = arrival_order.cast("double")
        order_keys_df = rows.select(order_key.alias("arrival"))
        boundaries = (
            order_keys_df.approxQuantile(
                "arrival", probabilities, _SPLIT_QUANTILE_ERROR
            )
            if probabilities
            else []
        )
        part_index = sum(
            ((order_key > boundary).cast("int") for boundary in boundaries), F.lit(0)
        )

        self._feed = Workspace(rows.sparkSession, "feed")
        self._delivered = 0
        writer = build_fast_writer(rows.withColumn("part", part_index))
        writer.partitionBy("part").save(self._feed.child("waiting"))
        self._feed.make_folder("arrived")
        self.stream = read_feed(
            rows.sparkSession, self._feed.child("arrived"), rows.schema
        )

    def deliver(self) -> Self:
        """Move the next part into the stream's source directory."""
        pending_dir = f"waiting/part={self._delivered}"
        if self._feed.exists(pending_dir):
            self._feed.rename(pending_dir, f"arrived/{self._delivered}")
        self._delivered += 1
        return self

    def close(self) -> None:
        """Delete the feed's files."""
        self._feed.remove()
