"""Base class for streaming jobs, providing checkpointing, triggers and graceful shutdown."""

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import closing, nullcontext
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattline.periods import SECOND
from wattline.plans.parallel import cached, run_concurrently
from wattline.sources.feeds import FeedReplay
from wattline.sources.workspace import freeing_intermediates

TRIGGER_INTERVAL = 2 * SECOND

# A batch reads only the shards that contain its meters. Allow about a million meters per shard.
DEFAULT_SHARDS = 4


class StreamJob(ABC):
    """A streaming query that keeps its checkpoint and tables in one folder on shared storage.

    On restart, Spark reprocesses the last uncommitted micro-batch. Every `store` implementation
    is idempotent, so the retry neither loses nor duplicates data.
    """

    output_mode = "append"

    # Caching pays off when `prepare` decodes or aggregates; otherwise rereading is faster.
    caches_batches = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each output micro-batch is passed to `store`."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has stored so far."""

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval, it stops once caught up."""
        return self._writer(stream, every).start()

    def drain(self, stream: DataFrame) -> Self:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()
        return self

    def run_until(
        self,
        stream: DataFrame,
        shutdown_event: threading.Event,
        every: timedelta = TRIGGER_INTERVAL,
    ) -> Self:
        """Run until `shutdown_event` is set, then process any pending data."""
        query = self.start(stream, every)
        try:
            while not shutdown_event.is_set() and not query.awaitTermination(timeout=1):
                continue
            _await_current_batch(query)
        finally:
            query.stop()
        return self.drain(stream)

    def replay(self, df: DataFrame, arrival_order: Column, deliveries: int = 3) -> Self:
        """Replay stored rows in `arrival_order`, resuming from the checkpoint for each delivery."""
        with closing(FeedReplay(df, arrival_order, deliveries)) as feed:
            writer = self._writer(feed.stream)
            for _ in range(deliveries):
                feed.deliver()
                writer.start().awaitTermination()
        return self

    def replay_beside(
        self,
        df: DataFrame,
        arrival_order: Column,
        concurrent_jobs: Sequence[Callable[[], None]],
    ) -> Self:
        """Replay stored rows as three batches of one run, with `concurrent_jobs` during the second."""
        with closing(FeedReplay(df, arrival_order, parts=3)) as feed:
            query = self.start(feed.stream, every=timedelta(0))

            def process_next_batch() -> None:
                feed.deliver()
                query.processAllAvailable()

            try:
                process_next_batch()
                run_concurrently(self.spark, process_next_batch, *concurrent_jobs)
                process_next_batch()
            finally:
                query.stop()
            # A trigger that listed the feed just before a delivery can wrongly report no new data.
            return self.drain(feed.stream)

    def _writer(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> DataStreamWriter:
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._process)
        )
        if every is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{every.total_seconds()} seconds")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with freeing_intermediates(), (
            cached(batch) if self.caches_batches else nullcontext()
        ):
            self.store(batch, batch_id)


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for the in-flight micro-batch, so that stopping the query does not discard its work."""

    def get_last_progress_ts() -> str | None:
        progress = query.lastProgress
        return None if progress is None else progress["timestamp"]

    initial_ts = get_last_progress_ts()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_progress_ts() == initial_ts
    ):
        time.sleep(0.1)
