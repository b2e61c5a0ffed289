"""Streaming computation of each meter's cumulative kWh register from power samples."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.energy import advance_registers, round_energy
from wattline.periods import DAY
from wattline.plans.keys import union_by_name
from wattline.plans.parallel import cached
from wattline.plans.series import SlicedSeries
from wattline.sources.tables import ShardedTable
from wattline.sources.time_table import TimePartitionedTable
from wattline.sources.versioned import VersionedTable
from wattline.streaming.job import DEFAULT_SHARDS, StreamJob


class LiveRegisterJob(StreamJob):
    """Store each sample with its resulting register value, and persist registers across batches.

    State is kept in a table because per-key streaming state would send all of a high-volume
    meter's rows in a batch through a single task. `initial_state` applies only to the first run.
    """

    caches_batches = False

    def __init__(
        self,
        initial_state: DataFrame,
        folder: str,
        restart_at: datetime,
        shards: int = DEFAULT_SHARDS,
    ):
        super().__init__(initial_state.sparkSession, folder)
        self.restart_at = restart_at
        schema = "meter_id string, register double, clock timestamp"
        state_table = ShardedTable(
            self.spark, f"{folder}/state", schema, ("meter_id",), shards
        )
        self.state = VersionedTable(state_table, initial_state)
        self.samples = TimePartitionedTable(
            self.spark,
            f"{folder}/samples",
            schema=(
                "sample_id bigint, meter_id string, ts timestamp, is_late boolean, energy double"
            ),
            key=("sample_id", "ts"),
            time_column="ts",
            chunk_width=DAY,
        ).create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("sample_id", "meter_id", "ts", "power")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        series = SlicedSeries.by_number(batch, ["meter_id"], "sample_id")
        previous_state = self.state.earlier(batch, batch_id)
        footprint = self.samples.footprint(batch)
        with cached(
            advance_registers(series, previous_state, self.restart_at)
        ) as energy_samples:
            self.samples.append_new(energy_samples, footprint)
            self.state.put(
                _update_register_state(previous_state, energy_samples), batch_id
            )
        self.samples.fold(footprint.chunks)

    def result(self) -> DataFrame:
        rounded_energy = round_energy("energy").alias("energy_rounded")
        return self.samples.read().select(*self.samples.columns, rounded_energy)


def _update_register_state(
    previous_state: DataFrame, energy_samples: DataFrame
) -> DataFrame:
    return (
        union_by_name([previous_state, energy_samples])
        .groupBy("meter_id")
        .agg(
            F.coalesce(F.max_by("energy", "sample_id"), F.max("register")).alias(
                "register"
            ),
            F.max(F.coalesce("ts", "clock")).alias("clock"),
        )
    )
