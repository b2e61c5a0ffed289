"""Helpers for collecting I/O and shuffle metrics from Spark stages."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class CostMetrics:
    rows_read: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0
    most_rows_per_task: float = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[CostMetrics]:
    """Yield metrics for the block's jobs, populated on exit. Rows per task count shuffle reads."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    prior_job_ids = get_job_ids()
    metrics = CostMetrics()
    yield metrics
    for stage_id in {
        n
        for job_id in get_job_ids() - prior_job_ids
        for n in tracker.getJobInfo(job_id).stageIds
    }:
        if not tracker.getStageInfo(stage_id):
            continue
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.written_bytes += stage.outputBytes()
        rows_per_task = stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        metrics.most_rows_per_task = max(metrics.most_rows_per_task, rows_per_task)
