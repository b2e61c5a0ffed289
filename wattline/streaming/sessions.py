"""Sessionization of each meter's online activity by message arrival time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.timestamps import (
    bucket_number,
    to_micros,
    micros_between,
    time_bucket,
)
from wattline.functions.topics import meter_id_from_topic
from wattline.operators.filters import having
from wattline.periods import DAY, HOUR
from wattline.plans.keys import union_by_name
from wattline.sources.time_table import TimePartitionedTable
from wattline.sources.versioned import VersionedTable
from wattline.streaming.job import StreamJob


class MeterSessionJob(StreamJob):
    """Maintain a table of open and closed sessions. Inactivity longer than `gap` ends a session.

    Spark's session windows emit a session only after the watermark closes it, and then drop late
    messages. This job instead stores one row per meter and day with that day's sessions, and a
    batch writes only the rows that it changes. Sessions that span midnight are merged on read.
    """

    caches_batches = False

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = 2 * HOUR):
        super().__init__(spark, folder)
        self.gap = gap
        session_schema = (
            "session_start timestamp, session_end timestamp, message_count bigint"
        )
        schema = (
            f"meter_id string, day timestamp, stretches array<struct<{session_schema}>>"
        )
        table = TimePartitionedTable(
            spark, f"{folder}/sessions", schema, ("meter_id", "day"), "day", DAY
        )
        self.days = VersionedTable(table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrivals = stream.select(
            meter_id_from_topic("topic").alias("meter_id"), "received_at"
        )
        return having(arrivals, "meter_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.withColumn("day", time_bucket(DAY, "received_at"))
        # Pre-aggregate: all messages within one gap-wide bucket belong to the same session.
        partial_sessions = arrivals.groupBy(
            "meter_id", "day", bucket_number(self.gap, "received_at")
        ).agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            F.count("*").alias("message_count"),
        )
        previous_sessions = _explode_daily_sessions(
            self.days.earlier(arrivals, batch_id)
        )
        merged = merge_sessions(
            union_by_name([previous_sessions, partial_sessions]),
            self.gap,
            ["meter_id", "day"],
        )
        session_list = F.collect_list(
            F.struct("session_start", "session_end", "message_count")
        )
        self.days.put(
            merged.groupBy("meter_id", "day").agg(session_list.alias("stretches")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return merge_sessions(
            _explode_daily_sessions(self.days.read()), self.gap, ["meter_id"]
        )


def merge_sessions(
    sessions: DataFrame, gap: timedelta, key_columns: Sequence[str]
) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most `gap` apart."""
    window_spec = Window.partitionBy(*key_columns).orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "starts_anew",
            micros_between(max_previous_end, "session_start") > to_micros(gap),
        )
        .withColumn("session_no", F.count_if("starts_anew").over(window_spec))
        .groupBy(*key_columns, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("message_count").alias("message_count"),
        )
        .drop("session_no")
    )


def _explode_daily_sessions(daily_sessions: DataFrame) -> DataFrame:
    return daily_sessions.select("meter_id", "day", F.inline("stretches"))
