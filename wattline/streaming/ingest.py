"""Streaming ingestion from the message feed into the readings table."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from wattline import schemas
from wattline.functions.topics import METER_SUBSCRIPTION
from wattline.jobs.compaction import compact_table
from wattline.operators.messages import (
    decode_messages,
    get_rejected_messages,
    filter_by_topic,
    get_valid_readings,
    with_arrival_metadata,
    clear_decoded_payloads,
)
from wattline.periods import DAY, floor_to
from wattline.plans.keys import get_first_row_per_key
from wattline.plans.parallel import run_concurrently
from wattline.sources import writing
from wattline.sources.filesystem import Folder
from wattline.sources.time_table import TimePartitionedTable
from wattline.streaming.job import StreamJob

_RECEIVED_KEYS_FOLDER = "offers"


class IngestJob(StreamJob):
    """Append new readings to a table and write rejected messages to a `quarantine` table.

    Readings are deduplicated against the target table, so the job needs no watermark or unbounded
    streaming state. Each reading is stored once, however late it or its duplicates arrive.

    The job holds the table's lease only while it writes, so backfills can run between batches.
    If `compact_after` is set, it also merges the small files written by each batch and applies the
    compaction policy whenever another time partition reaches that age.
    """

    def __init__(
        self,
        readings: TimePartitionedTable,
        folder: str,
        compact_after: timedelta | None = None,
        topic_filter: str = METER_SUBSCRIPTION,
    ):
        super().__init__(readings.spark, folder)
        self.readings = readings
        self.compact_after = compact_after
        self.topic_filter = topic_filter
        self._compacted_up_to: datetime | None = None
        self.quarantine = TimePartitionedTable(
            self.spark,
            f"{folder}/quarantine",
            schema=f"{schemas.MESSAGES}, reason string",
            key=("message_id", "received_at"),
            time_column="received_at",
            chunk_width=DAY,
        ).create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = with_arrival_metadata(filter_by_topic(stream, self.topic_filter))
        return clear_decoded_payloads(decode_messages(messages))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        valid_readings = get_valid_readings(batch)
        footprint = self.readings.footprint(valid_readings)
        deduplicated = get_first_row_per_key(
            valid_readings, schemas.READING_KEY, "message_id"
        )
        run_concurrently(
            self.spark,
            lambda: self.readings.append_new(
                deduplicated, footprint, offers=valid_readings
            ),
            lambda: self._set_aside(get_rejected_messages(batch)),
        )
        if self.compact_after is not None:
            self.readings.fold(footprint.chunks)
            self._compact_if_due(datetime.now(UTC))

    def result(self) -> DataFrame:
        return self.readings.read().select(*schemas.READING_COLUMNS)

    def _set_aside(self, messages: DataFrame) -> None:
        footprint = self.quarantine.footprint(messages)
        if footprint.chunks:
            self.quarantine.append_new(messages.distinct(), footprint, offers=messages)
            self.quarantine.fold(footprint.chunks)

    def _compact_if_due(self, now: datetime) -> None:
        cutoff = floor_to(now - self.compact_after, self.readings.chunk_width)
        if cutoff != self._compacted_up_to:
            compact_table(self.readings, now, self.compact_after)
            self._compacted_up_to = cutoff


class AuditedIngestJob(IngestJob):
    """Ingest job that also records received keys, so audits need not decode the feed again."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(batch, batch_id)
        keys = get_valid_readings(batch).select(*schemas.READING_KEY)
        writing.append(
            writing.build_fast_writer(keys), f"{self.folder}/{_RECEIVED_KEYS_FOLDER}"
        )

    def offered_keys(self) -> DataFrame:
        """Return the key of every valid message received, stored or not. Keys may repeat."""
        job_folder = Folder(self.spark, self.folder)
        job_folder.make_folder(_RECEIVED_KEYS_FOLDER)
        received_keys = self.spark.read.schema(self.readings.schema).parquet(
            job_folder.child(_RECEIVED_KEYS_FOLDER)
        )
        return received_keys.select(*schemas.READING_KEY)
