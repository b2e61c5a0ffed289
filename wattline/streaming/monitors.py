"""Latest meter values and feed health metrics, built on Spark's native streaming aggregation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.payloads import STATUS_OK
from wattline.functions.timestamps import to_micros, micros_between, time_bucket
from wattline.functions.topics import METER_SUBSCRIPTION
from wattline.operators.messages import (
    decode_messages,
    filter_by_topic,
    with_arrival_metadata,
)
from wattline.operators.panels import get_latest_values
from wattline.periods import DAY, MINUTE, QUARTER_HOUR, SECOND, WEEK
from wattline.sources.tables import ShardedTable
from wattline.sources.time_table import TimePartitionedTable
from wattline.sources.versioned import VersionedTable
from wattline.streaming.job import DEFAULT_SHARDS, StreamJob


class LatestSnapshotJob(StreamJob):
    """Maintain a table of each meter's latest values from readings that may arrive out of order.

    The state is one row per meter, so no watermark is needed and late readings are never dropped.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, shards: int = DEFAULT_SHARDS):
        super().__init__(spark, folder)
        schema = (
            "meter_id string, reading_count bigint, last_ts timestamp, "
            "power double, voltage double, energy double"
        )
        table = ShardedTable(spark, f"{folder}/snapshot", schema, ("meter_id",), shards)
        self.snapshot = VersionedTable(table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_values(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.snapshot.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.snapshot.read()


class LatenessMonitorJob(StreamJob):
    """Track message volume, malformed payloads and delays per quarter hour of arrival time.

    The state is one row per quarter hour regardless of traffic, so windows are never closed.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = 5 * MINUTE,
        too_late_after: timedelta = 3 * DAY,
        topic_filter: str = METER_SUBSCRIPTION,
    ):
        super().__init__(spark, folder)
        self.late_after = late_after
        self.too_late_after = too_late_after
        self.topic_filter = topic_filter
        self.counts = TimePartitionedTable(
            spark,
            f"{folder}/counts",
            schema=(
                "window_start timestamp, message_count bigint, malformed bigint, ahead bigint, "
                "on_time bigint, late bigint, too_late bigint, max_delay_s double"
            ),
            key=("window_start",),
            time_column="window_start",
            chunk_width=WEEK,
        ).create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = micros_between("ts", "received_at")
        late_threshold = to_micros(self.late_after)
        too_late_threshold = to_micros(self.too_late_after)
        return (
            decode_messages(
                with_arrival_metadata(filter_by_topic(stream, self.topic_filter))
            )
            .groupBy(time_bucket(QUARTER_HOUR, "received_at").alias("window_start"))
            .agg(
                F.count("*").alias("message_count"),
                F.count_if(F.col("status") != STATUS_OK).alias("malformed"),
                F.count_if(delay < 0).alias("ahead"),
                F.count_if(delay.between(0, late_threshold)).alias("on_time"),
                F.count_if(
                    (delay > late_threshold) & (delay <= too_late_threshold)
                ).alias("late"),
                F.count_if(delay > too_late_threshold).alias("too_late"),
                (F.max(delay) / to_micros(SECOND)).alias("max_delay_s"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch)

    def result(self) -> DataFrame:
        return self.counts.read().select(*self.counts.columns)
