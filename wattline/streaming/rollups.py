"""Incremental updates of the three rollups directly from the message feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattline.functions.timestamps import to_micros, micros_between, time_bucket
from wattline.functions.topics import METER_SUBSCRIPTION
from wattline.jobs.rollups import get_rollup_table
from wattline.operators.messages import (
    decode_messages,
    filter_by_topic,
    get_valid_readings,
    with_arrival_metadata,
)
from wattline.operators.rollups import combine, rollup
from wattline.periods import DAY
from wattline.plans.keys import get_first_row_per_key, union_with_label
from wattline.plans.parallel import cached, run_concurrently
from wattline.policies import RESOLUTIONS, Resolution
from wattline.schemas import READING_KEY
from wattline.sources.time_table import TimePartitionedTable
from wattline.sources.versioned import VersionedTable
from wattline.streaming.job import StreamJob


class LiveRollupJob(StreamJob):
    """Aggregate the first delivery of each reading into the rollups, writing only changed buckets.

    A rollup includes a reading if its bucket was within the rollup's refresh window when the
    message arrived. With a watermark, one meter's clock skew could make all other meters late.
    """

    def __init__(
        self, spark: SparkSession, folder: str, topic_filter: str = METER_SUBSCRIPTION
    ):
        super().__init__(spark, folder)
        self.topic_filter = topic_filter
        key_schema = "meter_id string, ts timestamp"
        self.seen = VersionedTable(
            TimePartitionedTable(
                spark, f"{folder}/seen", key_schema, READING_KEY, "ts", DAY
            )
        )
        self.rollups = {
            resolution.name: VersionedTable(
                get_rollup_table(spark, f"{folder}/rollups", resolution)
            )
            for resolution in RESOLUTIONS
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = with_arrival_metadata(filter_by_topic(stream, self.topic_filter))
        readings = get_valid_readings(decode_messages(messages))
        return readings.select(
            "message_id", "received_at", *READING_KEY, "power", "energy"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = get_first_row_per_key(batch, READING_KEY, "message_id")
        seen_keys = self.seen.earlier(batch, batch_id)
        with cached(
            deduplicated.join(seen_keys, list(READING_KEY), "left_anti")
        ) as new_readings:
            update_tasks = [
                partial(self._add, new_readings, batch_id, resolution)
                for resolution in RESOLUTIONS
            ]
            run_concurrently(
                self.spark,
                partial(self.seen.put, new_readings, batch_id),
                *update_tasks,
            )

    def result(self) -> DataFrame:
        return union_with_label(
            {name: table.read() for name, table in self.rollups.items()}, "width"
        )

    def _add(self, readings: DataFrame, batch_id: int, resolution: Resolution) -> None:
        table = self.rollups[resolution.name]
        width = resolution.width
        bucket_age = micros_between(time_bucket(width, "ts"), "received_at")
        eligible_readings = readings.filter(
            bucket_age <= to_micros(resolution.refresh.start_offset)
        )
        affected_keys = eligible_readings.select(
            "meter_id", time_bucket(width, "ts").alias("bucket")
        )
        partial_aggregates = table.earlier(affected_keys, batch_id).unionByName(
            rollup(eligible_readings, width)
        )
        table.put(combine(partial_aggregates, width), batch_id)
