"""Scratch directories on shared storage. These are the only paths that the library deletes."""

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from pathlib import Path, PurePosixPath

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from wattline.session import is_local
from wattline.sources.filesystem import Folder
from wattline.sources.writing import build_fast_writer

_intermediates: ContextVar[list["_OwnFolder"]] = ContextVar("intermediates")


class _OwnFolder(Folder):
    """A directory created by this run, and therefore safe to delete."""

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the whole directory if no name is given."""
        if ".." in PurePosixPath(name).parts:
            raise ValueError(f"{name!r} lies outside the workspace")
        self._fs.delete(self._resolve(name), True)
        if not name:
            _pending_cleanup.discard(self)


_pending_cleanup: set[_OwnFolder] = set()


class Workspace(_OwnFolder):
    """A new, uniquely named scratch directory owned by its creator.

    By default it is placed in the cluster's shared checkpoint directory, so its contents survive
    executor loss, and it is deleted at process exit. If `parent` is given, it is placed there
    instead and must be removed explicitly.
    """

    def __init__(self, spark: SparkSession, purpose: str, parent: str | None = None):
        name = f"wattline-{purpose}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent or get_scratch_root(spark)}/{name}")
        if parent is None:
            _pending_cleanup.add(self)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Only a single-machine session may leave that unset, and then gets a temporary folder.
    """
    if shared_dir := _shared_folder(spark):
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(_get_local_scratch_dir().name).as_uri()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to scratch Parquet and read them back, truncating the lineage."""
    spark = rows.sparkSession
    path = _register_intermediate(Workspace(spark, purpose)).path
    build_fast_writer(rows).save(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve the exact partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(rows.sparkSession))
    checkpointed_df = rows.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    _register_intermediate(_OwnFolder(rows.sparkSession, checkpoint_path))
    return checkpointed_df


@contextmanager
def freeing_intermediates() -> Iterator[None]:
    """On exit, delete the data that this thread materialized or checkpointed inside the block."""
    created_folders: list[_OwnFolder] = []
    token = _intermediates.set(created_folders)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in created_folders:
            folder.remove()


def _register_intermediate(folder: _OwnFolder) -> _OwnFolder:
    _pending_cleanup.add(folder)
    _intermediates.get([]).append(folder)
    return folder


@atexit.register
def _cleanup_remaining_folders() -> None:
    # The JVM may already have shut down.
    with suppress(Py4JError, ConnectionError):
        for folder in list(_pending_cleanup):
            folder.remove()


def _shared_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wattline-", ignore_cleanup_errors=True)
