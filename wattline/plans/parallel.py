"""Parallelism helpers: run independent jobs concurrently and give each job enough partitions."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from math import ceil
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import wattline
from wattline.sources.workspace import Workspace

_MAX_CONCURRENT_JOBS = 8

# Sorting or aggregating this many narrow rows uses about 100-200 MB of memory per task.
_ROWS_PER_TASK = 1_000_000

_LIBRARY_ARCHIVE_NAME = "wattline-library.zip"
_ship_library_lock = threading.Lock()


def run_concurrently[R](spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent Spark actions concurrently, waiting for all before raising any error."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run a Spark action for each item concurrently and return the results in input order."""
    return run_concurrently(spark, *[partial(action, item) for item in items])


def repartition_small_scan(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A small scan may fit in just a few well-compressed row groups, which limits parallelism. Large
    scans already have more partitions than cores and are returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, *unique_key)
        if rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key, scaling the partition count with `row_count`. Small inputs are unchanged.

    By default, Spark sizes tasks by compressed bytes and never splits a shuffle partition.
    """
    if row_count <= _ROWS_PER_TASK:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        num_cores * ceil(row_count / _ROWS_PER_TASK / num_cores), *key
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions in the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in the executors' Python workers, once per application."""
    package_dir = Path(wattline.__file__).parent
    sc = spark.sparkContext
    with _ship_library_lock:
        # A package imported from an archive was submitted with the job, so executors already have it.
        if not package_dir.is_dir() or any(
            path.endswith(_LIBRARY_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        workspace = Workspace(spark, "library")
        workspace.write_bytes(_LIBRARY_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(workspace.uri(_LIBRARY_ARCHIVE_NAME))
