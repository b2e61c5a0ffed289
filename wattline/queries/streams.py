"""Queries that run the streaming jobs on replays of the stored tables.

A replay is split into several deliveries. The job stops after each and resumes from its checkpoint.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.jobs import full_flow
from wattline.jobs.loading import copy_readings, load_backfill
from wattline.jobs.replay import replay_quarantine
from wattline.operators.energy import get_initial_registers
from wattline.operators.messages import (
    decode_messages,
    filter_by_topic,
    get_valid_readings,
)
from wattline.plans.keys import union_by_name, union_with_label
from wattline.plans.parallel import repartition_small_scan
from wattline.queries.snapshot import RESTART_AT
from wattline.schemas import MEASURES, READING_COLUMNS, READING_KEY
from wattline.sources.dataset import Dataset
from wattline.sources.workspace import Workspace
from wattline.streaming.alerts import LoadAlertJob
from wattline.streaming.chatty_topics import FrequentTopicsJob
from wattline.streaming.ingest import AuditedIngestJob, IngestJob
from wattline.streaming.kpis import LiveKpiJob
from wattline.streaming.monitors import LatenessMonitorJob, LatestSnapshotJob
from wattline.streaming.registers import LiveRegisterJob
from wattline.streaming.rollups import LiveRollupJob
from wattline.streaming.sessions import MeterSessionJob


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message feed into the readings table and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "store")
    table = copy_readings(dataset["meter_readings"], workspace.child("readings"))
    files_before = table.listing()
    messages = repartition_small_scan(dataset["meter_messages"], "message_id")
    IngestJob(table, workspace.child("ingest")).replay(messages, F.col("message_id"))
    return table.read_added_since(files_before)


def publish_to_store(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Publish the readings after a restart, consume them and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "store")
    table = copy_readings(dataset["meter_readings"], workspace.child("readings"))
    files_before = table.listing()
    samples = dataset["power_samples"]
    meters = dataset["meters"]
    full_flow.publish_to_store(
        samples, meters, restart_at, table, workspace.child("live")
    )
    return table.read_added_since(files_before)


def backfill_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, a backfill and its retry concurrently on one table; return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "store")
    table = copy_readings(dataset["meter_readings"], workspace.child("readings"))
    files_before = table.listing()
    messages = repartition_small_scan(dataset["meter_messages"], "message_id")
    backfill = dataset["backfill_readings"]
    backfill_tasks = [partial(load_backfill, backfill, table)] * 2
    ingest_job = AuditedIngestJob(table, workspace.child("ingest"))
    ingest_job.replay_beside(messages, F.col("message_id"), backfill_tasks)

    # Messages with a null ID cannot be ordered for replay, but their keys still count as feed input.
    null_id_messages = messages.filter(F.col("message_id").isNull())
    feed = union_by_name(
        [
            ingest_job.offered_keys(),
            get_valid_readings(decode_messages(filter_by_topic(null_id_messages))),
        ]
    )
    inputs_by_source = {"feed": feed, "backfill": backfill}
    source_label = F.when(F.min("by") == F.max("by"), F.min("by")).otherwise("both")
    return (
        union_with_label(inputs_by_source, "by")
        .groupBy(*READING_KEY)
        .agg(source_label.alias("offered_by"))
        .join(table.read_added_since(files_before), list(READING_KEY), "right")
        .select(*READING_KEY, "offered_by", *MEASURES)
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, then repair the quarantined messages and store the recovered readings."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "store")
    table = copy_readings(dataset["meter_readings"], workspace.child("readings"))
    ingest_job = IngestJob(table, workspace.child("ingest"))
    ingest_job.replay(
        repartition_small_scan(dataset["meter_messages"], "message_id"),
        F.col("message_id"),
        deliveries=1,
    )
    outcomes = replay_quarantine(ingest_job.quarantine, table)
    return outcomes.select("message_id", "outcome", *READING_COLUMNS)


def stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the three rollups directly from the feed, including late-arriving readings."""
    messages = repartition_small_scan(
        Dataset(spark, data_dir)["meter_messages"], "message_id"
    )
    job = LiveRollupJob(spark, Workspace(spark, "live-rollups").path)
    return job.replay(messages, F.col("message_id")).result().drop("power_count")


def stream_cumulative_energy(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Accumulate each meter's energy from streamed samples, starting from its stored register."""
    dataset = Dataset(spark, data_dir)
    initial_state = get_initial_registers(dataset["meter_readings"], dataset["meters"])
    job = LiveRegisterJob(
        initial_state, Workspace(spark, "live-registers").path, restart_at
    )
    return job.replay(dataset["power_samples"], F.col("sample_id")).result()


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known values for each meter from a stream of out-of-order readings."""
    readings = Dataset(spark, data_dir)["meter_readings"].drop("amperage", "frequency")
    job = LatestSnapshotJob(spark, Workspace(spark, "latest-snapshot").path)
    return job.replay(readings, F.xxhash64("meter_id", "ts")).result()


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs from streamed readings over a one-hour window that slides every 15 minutes."""
    readings = Dataset(spark, data_dir)["meter_readings"].select(
        "meter_id", "ts", "power"
    )
    job = LiveKpiJob(spark, Workspace(spark, "live-kpis").path)
    return job.replay(readings, F.unix_seconds("ts")).result()


def stream_meter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each meter's online sessions from its message arrival times."""
    messages = Dataset(spark, data_dir)["meter_messages"].drop("payload")
    job = MeterSessionJob(spark, Workspace(spark, "sessions").path)
    return job.replay(messages, F.col("message_id")).result()


def stream_lateness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, invalid payloads and delivery latency per 15-minute window."""
    messages = repartition_small_scan(
        Dataset(spark, data_dir)["meter_messages"], "message_id"
    )
    job = LatenessMonitorJob(spark, Workspace(spark, "lateness").path)
    return job.replay(messages, F.col("message_id")).result()


def stream_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed power samples that are outliers against their meter's hourly baseline."""
    dataset = Dataset(spark, data_dir)
    job = LoadAlertJob(dataset["meter_readings"], Workspace(spark, "load-alerts").path)
    return job.replay(dataset["power_samples"], F.col("sample_id")).result()


def approx_chatty_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter topics (at least 1% of the feed) without counting every topic."""
    messages = Dataset(spark, data_dir)["meter_messages"].select("message_id", "topic")
    job = FrequentTopicsJob(spark, Workspace(spark, "chatty-topics").path)
    return job.replay(messages, F.col("message_id")).result()
