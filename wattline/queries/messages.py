"""Queries that publish, decode and audit broker messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattline.functions.topics import METER_SUBSCRIPTION, meter_topic
from wattline.jobs.loading import decode_archive
from wattline.jobs.publishing import publish, resume_publisher
from wattline.operators import messages, quality
from wattline.plans.parallel import repartition_small_scan
from wattline.queries.snapshot import RESTART_AT
from wattline.schemas import OUTGOING_MESSAGES, READING_COLUMNS, READING_KEY
from wattline.sources.dataset import Dataset, read_parquet
from wattline.sources.workspace import Workspace

SUBSCRIPTIONS = (
    METER_SUBSCRIPTION,
    "energy/meters/+",
    "energy/+/+/status",
    "+/meters/#",
    "#",
)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all readings as broker messages so that history can be replayed."""
    readings = Dataset(spark, data_dir)["meter_readings"]
    outbox_dir = Workspace(spark, "outbox").path
    publish(repartition_small_scan(readings, *READING_KEY), outbox_dir)
    return messages.format_messages(read_parquet(spark, outbox_dir, OUTGOING_MESSAGES))


def publisher_resume(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Resume each meter's register after a restart, derive amperage and publish the readings."""
    dataset = Dataset(spark, data_dir)
    published_df = resume_publisher(
        dataset["power_samples"],
        dataset["meter_readings"],
        dataset["meters"],
        restart_at,
        Workspace(spark, "outbox").path,
    )
    return published_df.select(meter_topic("meter_id").alias("topic"), *READING_COLUMNS)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed reading, or report its rejection reason."""
    archive = Dataset(spark, data_dir)["meter_messages"]
    decoded_df = decode_archive(
        repartition_small_scan(archive, "message_id"), Workspace(spark, "decoded").path
    )
    return decoded_df.select("message_id", "status", *READING_COLUMNS)


def topic_filter_counts(
    spark: SparkSession, data_dir: str, topic_filters: Sequence[str] = SUBSCRIPTIONS
) -> DataFrame:
    """Compute the traffic that each wildcard topic filter would match."""
    return messages.topic_filter_counts(
        Dataset(spark, data_dir)["meter_messages"], topic_filters
    )


def message_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion outcomes of delivered messages by arrival hour."""
    dataset = Dataset(spark, data_dir)
    archive = repartition_small_scan(dataset["meter_messages"], "message_id")
    return quality.message_outcome_audit(archive, dataset["meter_readings"])
