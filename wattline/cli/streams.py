"""Commands that consume or produce a feed (a directory of incoming Parquet files)."""

import signal
import threading
from datetime import datetime, timedelta
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from wattline import schemas
from wattline.cli.arguments import resolve_as_of
from wattline.functions.topics import METER_SUBSCRIPTION
from wattline.jobs import full_flow, publishing, replay
from wattline.jobs.loading import get_or_create_readings_table
from wattline.operators.energy import get_initial_registers
from wattline.sources.dataset import read_parquet, read_readings
from wattline.sources.feeds import read_feed, read_messages
from wattline.sources.time_table import TimePartitionedTable
from wattline.streaming.alerts import LoadAlertJob
from wattline.streaming.chatty_topics import FrequentTopicsJob
from wattline.streaming.ingest import IngestJob
from wattline.streaming.job import DEFAULT_SHARDS, TRIGGER_INTERVAL, StreamJob
from wattline.streaming.kpis import LiveKpiJob
from wattline.streaming.monitors import LatenessMonitorJob, LatestSnapshotJob
from wattline.streaming.registers import LiveRegisterJob
from wattline.streaming.rollups import LiveRollupJob
from wattline.streaming.sessions import MeterSessionJob

_MESSAGE_JOBS = ("rollups", "sessions", "lateness", "chatty-topics")
_READING_JOBS = ("snapshot", "kpis")


def ingest(
    spark: SparkSession,
    feed: str,
    table: str,
    folder: str,
    *,
    drain: bool = False,
    every: timedelta = TRIGGER_INTERVAL,
    files_per_batch: int | None = None,
    compact_after: timedelta | None = None,
    topics: str = METER_SUBSCRIPTION,
) -> None:
    """Ingest readings from a message feed; `folder` holds the checkpoint and quarantine table."""
    readings = TimePartitionedTable.find(spark, table) or get_or_create_readings_table(
        spark, table
    )
    job = IngestJob(readings, folder, compact_after, topics)
    _run_streaming_job(job, read_messages(spark, feed, files_per_batch), drain, every)


def stream(
    spark: SparkSession,
    job: Literal[*_MESSAGE_JOBS, *_READING_JOBS],
    feed: str,
    folder: str,
    *,
    drain: bool = False,
    every: timedelta = TRIGGER_INTERVAL,
    files_per_batch: int | None = None,
    topics: str = METER_SUBSCRIPTION,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Run a streaming job on a feed of readings (snapshot, kpis) or messages (all other jobs).

    --topics applies only to the rollups and lateness jobs, and --shards only to the snapshot job.
    """
    job_factories = {
        "rollups": partial(LiveRollupJob, topic_filter=topics),
        "sessions": MeterSessionJob,
        "lateness": partial(LatenessMonitorJob, topic_filter=topics),
        "chatty-topics": FrequentTopicsJob,
        "snapshot": partial(LatestSnapshotJob, shards=shards),
        "kpis": LiveKpiJob,
    }
    if job in _READING_JOBS:
        stream_df = read_feed(spark, feed, schemas.READINGS, files_per_batch)
    else:
        stream_df = read_messages(spark, feed, files_per_batch)
    return _run_streaming_job(
        job_factories[job](spark, folder), stream_df, drain, every
    )


def stream_registers(
    spark: SparkSession,
    feed: str,
    readings: str,
    meters: str,
    folder: str,
    *,
    restart_at: datetime,
    drain: bool = False,
    every: timedelta = TRIGGER_INTERVAL,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Update each meter's cumulative kWh register from a feed of power samples."""
    meters_df = read_parquet(spark, meters, schemas.METERS)
    initial_state_df = get_initial_registers(read_readings(spark, readings), meters_df)
    job = LiveRegisterJob(initial_state_df, folder, restart_at, shards)
    return _run_streaming_job(
        job, read_feed(spark, feed, schemas.POWER_SAMPLES), drain, every
    )


def stream_alerts(
    spark: SparkSession,
    feed: str,
    readings: str,
    folder: str,
    *,
    drain: bool = False,
    every: timedelta = TRIGGER_INTERVAL,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Write an alert for each power sample that is an outlier against its meter's baseline load."""
    job = LoadAlertJob(read_readings(spark, readings), folder, shards=shards)
    return _run_streaming_job(
        job, read_feed(spark, feed, schemas.POWER_SAMPLES), drain, every
    )


def flow(
    spark: SparkSession,
    history: str,
    backfill: str,
    feed: str,
    folder: str,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load history and backfill, drain the feed, build rollups and show regional metrics."""
    return full_flow.ingest_to_dashboard(
        read_readings(spark, history),
        read_parquet(spark, backfill, schemas.BACKFILL),
        read_messages(spark, feed),
        folder,
        resolve_as_of(as_of),
    )


def publish(spark: SparkSession, readings: str, folder: str) -> None:
    """Serialize stored readings as broker messages."""
    publishing.publish(read_readings(spark, readings), folder)


def resume_publisher(
    spark: SparkSession,
    samples: str,
    readings: str,
    meters: str,
    folder: str,
    *,
    restart_at: datetime,
) -> None:
    """Publish full readings from power samples, resuming each register from its stored value."""
    publishing.resume_publisher(
        read_parquet(spark, samples, schemas.POWER_SAMPLES),
        read_readings(spark, readings),
        read_parquet(spark, meters, schemas.METERS),
        restart_at,
        folder,
    )


def publish_to_store(
    spark: SparkSession,
    samples: str,
    table: str,
    meters: str,
    folder: str,
    *,
    restart_at: datetime,
    topics: str = METER_SUBSCRIPTION,
) -> None:
    """Publish full readings from power samples and ingest them into the table."""
    full_flow.publish_to_store(
        read_parquet(spark, samples, schemas.POWER_SAMPLES),
        read_parquet(spark, meters, schemas.METERS),
        restart_at,
        TimePartitionedTable.open(spark, table),
        folder,
        topics,
    )


def replay_quarantine(spark: SparkSession, quarantine: str, table: str) -> DataFrame:
    """Recover readings from quarantined messages using lenient parsing."""
    tables = TimePartitionedTable.open(spark, quarantine), TimePartitionedTable.open(
        spark, table
    )
    return replay.replay_quarantine(*tables).drop("payload")


def _run_streaming_job(
    job: StreamJob, feed: DataFrame, drain: bool, every: timedelta
) -> DataFrame:
    """Run the job until the feed is drained if `drain` is set, else until SIGINT or SIGTERM."""
    if drain:
        return job.drain(feed).result()
    shutdown = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: shutdown.set())
    return job.run_until(feed, shutdown, every).result()


COMMANDS = (
    ingest,
    stream,
    stream_registers,
    stream_alerts,
    flow,
    publish,
    resume_publisher,
    publish_to_store,
    replay_quarantine,
)
