"""Streaming anomaly alerts for power samples that deviate from a meter's baseline load."""

from pyspark.sql import DataFrame

from wattline.functions.timestamps import hour_of_day
from wattline.models.baselines import (
    GROUP_KEY,
    LOAD_BASELINE_SCHEMA,
    detect_anomalous_samples,
    compute_load_baseline,
)
from wattline.periods import DAY
from wattline.plans.keys import get_first_row_per_key
from wattline.plans.parallel import cached
from wattline.schemas import READING_KEY
from wattline.sources.tables import ShardedTable
from wattline.sources.time_table import TimePartitionedTable
from wattline.streaming.job import DEFAULT_SHARDS, StreamJob


class LoadAlertJob(StreamJob):
    """Checks the first sample per meter and timestamp against stored baselines, even if late.

    Baselines are computed from `history_df` on the job's first run and are not updated afterwards.
    """

    caches_batches = False

    def __init__(
        self,
        history_df: DataFrame,
        folder: str,
        threshold: float = 4.0,
        shards: int = DEFAULT_SHARDS,
    ):
        super().__init__(history_df.sparkSession, folder)
        self.threshold = threshold
        self.baselines = ShardedTable(
            self.spark, f"{folder}/baselines", LOAD_BASELINE_SCHEMA, GROUP_KEY, shards
        )
        if not self.baselines.exists():
            self.baselines.overwrite(compute_load_baseline(history_df))
        self.seen = TimePartitionedTable(
            self.spark,
            f"{folder}/seen",
            schema="meter_id string, ts timestamp",
            key=READING_KEY,
            time_column="ts",
            chunk_width=DAY,
        ).create()
        self.alerts = TimePartitionedTable(
            self.spark,
            f"{folder}/alerts",
            schema=(
                "sample_id bigint, meter_id string, ts timestamp, "
                "power double, usual_power double, z_score double"
            ),
            key=READING_KEY,
            time_column="ts",
            chunk_width=DAY,
        ).create()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("sample_id", "meter_id", "ts", "power")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        footprint = self.seen.footprint(batch_df)
        deduplicated_df = get_first_row_per_key(batch_df, READING_KEY, "sample_id")
        baselines_df = self.baselines.matching(
            batch_df.withColumn("hour_of_day", hour_of_day("ts"))
        )
        with cached(self.seen.absent(deduplicated_df, footprint)) as unseen_df:
            # Write alerts first: a sample marked as seen is never reprocessed.
            self.alerts.append_new(
                detect_anomalous_samples(unseen_df, baselines_df, self.threshold),
                footprint,
            )
            self.seen.append(unseen_df)
        self.alerts.fold(footprint.chunks)
        self.seen.fold(footprint.chunks)

    def result(self) -> DataFrame:
        return self.alerts.read().select(*self.alerts.columns)
