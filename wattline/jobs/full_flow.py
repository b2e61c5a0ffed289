"""End-to-end pipelines that chain several jobs: sources to dashboard, and meters to storage."""

from datetime import datetime

from pyspark.sql import DataFrame

from wattline.functions.topics import METER_SUBSCRIPTION
from wattline.jobs.loading import load_backfill, set_up_readings
from wattline.jobs.publishing import resume_publisher
from wattline.jobs.rollups import build_rollups
from wattline.operators.panels import summarize_daily_by_region
from wattline.policies import DAILY
from wattline.sources.feeds import read_messages
from wattline.sources.filesystem import Folder
from wattline.sources.time_table import TimePartitionedTable
from wattline.sources.workspace import freeing_intermediates
from wattline.streaming.ingest import IngestJob


def ingest_to_dashboard(
    history: DataFrame,
    backfill: DataFrame,
    messages: DataFrame,
    folder: str,
    as_of: datetime,
) -> DataFrame:
    """Load readings from three sources, build the daily rollup and return this month's regional metrics.

    `messages` is a stream, and all of its available data is processed. Duplicate keys keep the row
    from the first source loaded. Every stage skips data that is already stored, so the pipeline is
    safe to rerun after an interruption.
    """
    readings = set_up_readings(history, f"{folder}/readings")
    load_backfill(backfill, readings)
    IngestJob(readings, f"{folder}/ingest").drain(messages)
    rollups = build_rollups(readings.read(), f"{folder}/rollups", [DAILY])
    return summarize_daily_by_region(rollups[DAILY.name].read(), as_of)


def publish_to_store(
    samples: DataFrame,
    meters: DataFrame,
    restart_at: datetime,
    readings: TimePartitionedTable,
    folder: str,
    topic_filter: str = METER_SUBSCRIPTION,
    deliveries: int = 3,
) -> None:
    """Publish readings derived from power samples, and ingest those that match `topic_filter`.

    Messages are staged in an outbox and moved to the feed in `deliveries` batches. The subscriber
    stops after each batch and resumes from its checkpoint. The pipeline is safe to rerun after an
    interruption: it does not republish, because the stored register values may have advanced.
    """
    work_dir = Folder(readings.spark, folder)
    if not work_dir.exists("outbox/_SUCCESS"):
        with freeing_intermediates():
            resume_publisher(
                samples, readings.read(), meters, restart_at, work_dir.child("outbox")
            )
    work_dir.make_folder("feed")
    feed_df = read_messages(readings.spark, work_dir.child("feed"))
    pending_files = [
        name for name in work_dir.names_in("outbox") if name.startswith("part-")
    ]
    for batch_index in range(deliveries):
        for name in pending_files[batch_index::deliveries]:
            work_dir.rename(f"outbox/{name}", f"feed/{name}")
        IngestJob(readings, work_dir.child("ingest"), topic_filter=topic_filter).drain(
            feed_df
        )
