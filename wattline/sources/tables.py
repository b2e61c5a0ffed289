"""Keyed tables stored as plain partitioned Parquet.

A table is a directory of `chunk=<n>` partitions that any Spark job can read. Inserts use an
anti-join and an append. Updates use a dynamic partition overwrite from a staged copy.
A lease serializes concurrent writers.
"""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import batched, chain
from operator import and_, or_
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.plans.keys import apply_bloom_filter
from wattline.sources import writing
from wattline.sources.filesystem import Folder
from wattline.sources.lease import sole_writer
from wattline.sources.staging import STAGING_FOLDER, StagedChange
from wattline.sources.workspace import Workspace, materialize

log = logging.getLogger(__name__)

METADATA_FILE = "_table.json"
_LAST_BATCH_FILE = "_last_batch"
_MERGED_FOLDER = "_folded"

# Broadcast threshold for keys, and the estimated per-key overhead on top of its string bytes.
_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_KEY = 48

# With this many shuffle partitions, chunks rarely collide, so they can be coalesced evenly.
_MIN_WRITE_SLOTS = 256

# Key ranges of adjacent chunks are merged to keep a scan filter within this many ranges.
_MAX_KEY_RANGES = 16

# Estimated cost of opening a file, expressed in bytes read.
_FILE_COST = 1024 * 1024
_LEAST_COST_TO_FOLD = 32 * _FILE_COST


@dataclass(frozen=True)
class KeyFootprint:
    """Key statistics for a DataFrame: the chunks it touches and the estimated size of its keys.

    `in_key_range` is a predicate that matches all of those keys and enables page skipping.
    """

    chunks: list[int]
    key_bytes: int
    in_key_range: Column

    @property
    def is_small(self) -> bool:
        """Whether the keys fit within the broadcast threshold."""
        return self.key_bytes <= _BROADCAST_BYTES

    @property
    def most_keys(self) -> int:
        """An upper bound on the number of keys."""
        return self.key_bytes // _BYTES_PER_KEY

    def broadcast_if_small(self, keys_df: DataFrame) -> DataFrame:
        """Broadcast the measured keys, or a subset of them, if they fit within the threshold."""
        return F.broadcast(keys_df) if self.is_small else keys_df


@dataclass(frozen=True)
class KeyedTable(ABC):
    """A table with one row per `key`, partitioned into chunks derived from that key."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]

    @abstractmethod
    def chunk_of_row(self) -> Column:
        """Return the expression that computes a row's chunk ID."""

    def description(self) -> dict:
        """Return the table metadata stored alongside the data."""
        return {"schema": self.schema, "key": list(self.key)}

    @cached_property
    def columns(self) -> list[str]:
        """The column names in the table schema."""
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether a fully written table exists at the path."""
        return bool(self._folder.read_text(METADATA_FILE))

    def create(self) -> Self:
        """Create the table if it does not exist; otherwise validate its layout and keep its data."""
        metadata_json = self._folder.read_text(METADATA_FILE)
        if not metadata_json:
            if self._folder.any_match("[!_.]*"):
                raise FileExistsError(
                    f"{self.path} holds other files, so no table was created"
                )
            self._record_description()
        elif _get_layout(json.loads(metadata_json)) != _get_layout(self.description()):
            raise ValueError(
                f"{self.path} already holds a different table: {metadata_json}"
            )
        return self

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self._scan().select(*self.columns)

    def read_chunks(self, chunks: Collection[int]) -> DataFrame:
        """Read the given chunks without listing any others. For use by the table's writer."""
        self.recover()
        return self._read_paths(self._chunk_paths(chunks))

    def listing(self) -> DataFrame:
        """Snapshot the `path` of every data file, for later use with `read_added_since`."""
        return materialize(self._files().select("path"), "listing")

    def read_added_since(self, previous_listing: DataFrame) -> DataFrame:
        """Read the rows appended since a `listing`. Only new paths are collected to the driver."""
        new_files_df = (
            self._files().select("path").join(previous_listing, "path", "left_anti")
        )
        return self._read_paths(sorted(path for (path,) in new_files_df.collect()))

    def as_sole_writer(self) -> AbstractContextManager[None]:
        """Hold the exclusive write lease for a block. Write methods acquire it automatically."""
        return sole_writer(self._folder)

    def footprint(self, rows: DataFrame) -> KeyFootprint:
        """Compute key statistics for `rows`. Collects one row per chunk to the driver."""
        key_types = {name: dtype for name, dtype in rows.dtypes if name in self.key}
        string_cols = [name for name, dtype in key_types.items() if dtype == "string"]
        key_cols = [
            F.unix_micros(name) if key_types[name] == "timestamp" else name
            for name in key_types
        ]
        stats_df = rows.groupBy(self.chunk_of_row().alias("chunk")).agg(
            F.sum(sum(map(F.octet_length, string_cols), F.lit(_BYTES_PER_KEY))).alias(
                "key_bytes"
            ),
            F.struct(*map(F.min, key_cols)).alias("lowest"),
            F.struct(*map(F.max, key_cols)).alias("highest"),
        )
        chunk_stats = stats_df.collect()
        if any(None in row for row in chunk_stats):
            raise ValueError(self._null_key_message)
        chunk_stats.sort()

        def build_range_filter(group: Sequence[Row], index: int, name: str) -> Column:
            bounds = min(r.lowest[index] for r in group), max(
                r.highest[index] for r in group
            )
            if key_types[name] == "timestamp":
                bounds = [F.timestamp_micros(F.lit(bound)) for bound in bounds]
            return F.col(name).between(*bounds)

        range_filters = (
            reduce(
                and_,
                [
                    build_range_filter(group, index, name)
                    for index, name in enumerate(key_types)
                ],
            )
            for group in batched(chunk_stats, 1 + len(chunk_stats) // _MAX_KEY_RANGES)
        )
        return KeyFootprint(
            [row.chunk for row in chunk_stats],
            sum(row.key_bytes for row in chunk_stats),
            reduce(or_, range_filters, F.lit(False)),
        )

    def matching(
        self, rows: DataFrame, footprint: KeyFootprint | None = None
    ) -> DataFrame:
        """Return stored rows whose key is in `rows`, scanning only their chunks and key ranges.

        Here and in the methods below, pass a precomputed `footprint` of `rows`, or of a superset,
        to avoid recomputing it.
        """
        footprint = footprint or self.footprint(rows)
        keys_df = footprint.broadcast_if_small(rows.select(*self.key))
        return self._read_around(footprint).join(keys_df, list(self.key), "left_semi")

    def absent(
        self,
        rows: DataFrame,
        footprint: KeyFootprint | None = None,
        offers: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows whose key is not yet in the table.

        Here and in the methods below, `offers` holds the candidates from which `rows` was selected.
        If given, it supplies the lookup keys, which avoids evaluating `rows` twice. The footprint
        must then cover `offers`.
        """
        keys_df = (rows if offers is None else offers).select(*self.key)
        footprint = footprint or self.footprint(keys_df)
        if footprint.is_small:
            # Filter down to the few matches first to avoid shuffling the stored keys.
            existing_df = F.broadcast(
                self.matching(keys_df, footprint).select(*self.key)
            )
        else:
            existing_df = apply_bloom_filter(
                self._read_around(footprint), keys_df, footprint.most_keys
            )
        return rows.join(existing_df, list(self.key), "left_anti")

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance by chunk: a small chunk goes to one task, a large one is split across many."""
        num_partitions = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), _MIN_WRITE_SLOTS
        )
        return (
            self._with_chunk(self._keyed(rows))
            .hint("rebalance", num_partitions, "chunk")
            .drop("chunk")
        )

    def append_new(
        self,
        rows: DataFrame,
        footprint: KeyFootprint | None = None,
        offers: DataFrame | None = None,
    ) -> None:
        """Insert rows, skipping keys that already exist. Keys must be unique and non-null."""
        with self.as_sole_writer():
            self.recover()
            if self._folder.any_match("chunk=*"):
                rows = self.absent(rows, footprint, offers)
            self.append(rows)

    def append(self, rows: DataFrame, gathered: bool = False) -> None:
        """Append rows whose keys are known not to be in the table (see `absent`).

        Set `gathered` to skip the shuffle if the rows are already partitioned by chunk.
        """
        with self.as_sole_writer():
            self.recover()
            rows = self._keyed(rows) if gathered else self.gather(rows)
            writing.append(self._writer(rows), self.path)

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing stored rows with the same key. Keys must be unique and non-null."""
        footprint = self.footprint(rows)
        keys_df = footprint.broadcast_if_small(rows.select(*self.key))

        def merge(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(keys_df, list(self.key), "left_anti")
            return unchanged_df.unionByName(rows.select(*self.columns))

        self.rewrite(footprint.chunks, merge)

    def overwrite(self, rows: DataFrame) -> Self:
        """Overwrite the whole table. Readers see the old table, or none, until the write completes."""
        return self.overwrite_in_parts([self.gather(rows)])

    def overwrite_in_parts(self, parts: Iterable[DataFrame]) -> Self:
        """Like `overwrite`, but run one job per part. Parts must already be partitioned by chunk."""
        parts = map(self._keyed, parts)
        if not self.exists():
            writing.overwrite(
                self._writer(next(parts, self._read_paths([]))), self._folder
            )
            for part_df in parts:
                writing.append(self._writer(part_df), self.path)
        else:
            with self.create().as_sole_writer():
                self.recover()
                self._replace(
                    self.stored_chunks(), self._filling(parts), may_empty=True
                )
        self._record_description()
        return self

    def rewrite(
        self,
        chunks: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        may_empty: bool = False,
    ) -> None:
        """Rewrite chunks by applying `transform` to their rows. All-or-nothing if interrupted.

        The output rows must belong to those chunks. Pass a streaming `batch_id` if the transform
        must not be applied twice, and set `may_empty` if it can leave a chunk empty.
        """
        with self.as_sole_writer():
            if chunks and (batch_id is None or not self._has_applied(batch_id)):
                df = self.gather(transform(self.read_chunks(chunks)))
                self._replace(
                    chunks, self._filling([df]), batch_id=batch_id, may_empty=may_empty
                )

    def replace_where(
        self, chunks: Collection[int], condition: Column, parts: Iterable[DataFrame]
    ) -> None:
        """Like `rewrite`, but replace the rows matching `condition` with `parts`, without a shuffle.

        A chunk that would become empty is left unchanged.
        """
        with self.as_sole_writer():
            if chunks:
                unchanged_df = self.read_chunks(chunks).filter(
                    ~condition.eqNullSafe(True)
                )
                self._replace(
                    chunks,
                    self._filling(chain([unchanged_df], map(self._keyed, parts))),
                )

    def fold(
        self,
        chunks: Collection[int],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Merge small files in those of the given chunks whose read cost appends have doubled.

        This threshold keeps the rewrite cost proportional to the appends, regardless of chunk size.
        """

        def needs_merge(chunk: int) -> bool:
            file_count, size = self._folder.contents(f"chunk={chunk}")
            if (
                excess_cost := size + file_count * _FILE_COST - _LEAST_COST_TO_FOLD
            ) <= 0:
                return False
            if not (
                baseline_cost := self._folder.read_text(f"{_MERGED_FOLDER}/{chunk}")
            ):
                self._folder.write_text(
                    f"{_MERGED_FOLDER}/{chunk}", baseline_cost := str(size)
                )
            return excess_cost > 2 * int(baseline_cost)

        to_merge = [
            chunk
            for chunk in chunks
            if self._folder.exists(f"chunk={chunk}") and needs_merge(chunk)
        ]
        if to_merge:
            self.rewrite(to_merge, transform)
        for chunk in to_merge:
            file_count, size = self._folder.contents(f"chunk={chunk}")
            self._folder.write_text(
                f"{_MERGED_FOLDER}/{chunk}", str(size + file_count * _FILE_COST)
            )

    def stored_chunks(self) -> list[int]:
        """Return the sorted IDs of the chunks that have a partition directory."""
        names = [
            name for name in self._folder.names_in("") if name.startswith("chunk=")
        ]
        return sorted(int(name.removeprefix("chunk=")) for name in names)

    def note_batch(self, batch_id: int) -> None:
        """Record the stream's latest batch ID. Raises if it is lower than the last one recorded."""
        if not self._has_applied(batch_id):
            self._folder.write_text(_LAST_BATCH_FILE, str(batch_id))

    def recover(self) -> None:
        """Apply staged changes left by an interrupted run. For use by the table's writer."""
        if not StagedChange.pending_in(self._folder):
            return
        with self.as_sole_writer():
            for change in StagedChange.pending_in(self._folder):
                self._apply(change, self._writer)
                log.warning(
                    "finished an interrupted write; %s can be removed",
                    change.folder.path,
                )

    def _has_applied(self, batch_id: int) -> bool:
        self.recover()
        last_batch_id = int(self._folder.read_text(_LAST_BATCH_FILE) or -1)
        if last_batch_id > batch_id:
            raise ValueError(
                f"{self.path} is ahead of its stream; was the checkpoint reset?"
            )
        return last_batch_id == batch_id

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _null_key_message(self) -> str:
        return f"a row for {self.path} has no {' or no '.join(self.key)}"

    def _replace(
        self,
        chunks: Collection[int],
        write_staged: Callable[[StagedChange], None],
        writer_factory: Callable[[DataFrame], DataFrameWriter] | None = None,
        batch_id: int | None = None,
        may_empty: bool = False,
    ) -> None:
        staging_dir = Workspace(
            self.spark, "change", parent=self._folder.child(STAGING_FOLDER)
        )
        change = StagedChange(
            staging_dir, sorted(chunks), emptied=[], batch_id=batch_id
        )
        write_staged(change)
        if may_empty:
            non_empty = set(self.footprint(self._read_paths([change.rows_path])).chunks)
            affected = sorted(non_empty.union(chunks))
            emptied = sorted(set(chunks) - non_empty)
            change = replace(change, chunks=affected, emptied=emptied)
        change.announce()
        self._apply(change, writer_factory or self._writer)
        staging_dir.remove()

    def _filling(self, parts: Iterable[DataFrame]) -> Callable[[StagedChange], None]:
        """Return a callback that writes all parts to a staged change."""

        def write_staged(change: StagedChange) -> None:
            Folder(self.spark, change.rows_path).make_folder("")
            for part_df in parts:
                writing.append(writing.build_fast_writer(part_df), change.rows_path)

        return write_staged

    def _apply(
        self,
        change: StagedChange,
        writer_factory: Callable[[DataFrame], DataFrameWriter],
    ) -> None:
        writing.overwrite_partitions(
            writer_factory(self._read_paths([change.rows_path])), self.path
        )
        for path in self._chunk_paths(change.emptied):
            writing.overwrite(
                writing.build_fast_writer(self._read_paths([])),
                Folder(self.spark, path),
            )
        if change.batch_id is not None:
            self._folder.write_text(_LAST_BATCH_FILE, str(change.batch_id))
        change.mark_applied()

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Build a writer that sorts by key, so a single-meter filter can skip most Parquet pages."""
        return writing.build_fast_writer(self._sorted(rows, self.key)).partitionBy(
            "chunk"
        )

    def _keyed(self, rows: DataFrame) -> DataFrame:
        null_key_error = F.raise_error(self._null_key_message)
        return rows.withColumns(
            {name: F.coalesce(name, null_key_error) for name in self.key}
        )

    def _sorted(self, rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        return self._with_chunk(rows).sortWithinPartitions("chunk", *order)

    def _with_chunk(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.columns, self.chunk_of_row().alias("chunk"))

    def _scan(self, chunks: Collection[int] | None = None) -> DataFrame:
        """Read the given chunks with their `chunk` column. Pending changes may add other chunks."""
        paths = [self.path] if chunks is None else self._chunk_paths(chunks)
        schema = f"{self.schema}, chunk bigint"
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*paths) if paths else self._with_chunk(self._read_paths([]))
        for change in StagedChange.pending_in(self._folder):
            staged_df = self._with_chunk(self._read_paths([change.rows_path]))
            df = df.filter(~F.col("chunk").isin(change.chunks)).unionByName(staged_df)
        return df

    def _read_around(self, footprint: KeyFootprint) -> DataFrame:
        return self.read_chunks(footprint.chunks).filter(footprint.in_key_range)

    def _files(self) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        return reader.load(self.path, pathGlobFilter="*.parquet")

    def _chunk_paths(self, chunks: Collection[int]) -> list[str]:
        names = [f"chunk={chunk}" for chunk in chunks]
        return [self._folder.child(name) for name in names if self._folder.exists(name)]

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _record_description(self) -> None:
        self._folder.write_text(METADATA_FILE, json.dumps(self.description()))


@dataclass(frozen=True)
class ShardedTable(KeyedTable):
    """A table that is hash-partitioned by key rather than partitioned by time."""

    shards: int

    def chunk_of_row(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.shards))

    def description(self) -> dict:
        return super().description() | {"shards": self.shards}


def _get_layout(description: dict) -> dict:
    """Return the metadata fields that cannot change while the table contains data."""
    return {name: value for name, value in description.items() if name != "properties"}
