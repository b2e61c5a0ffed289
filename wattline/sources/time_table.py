"""Keyed tables that are partitioned by time."""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import cached_property, reduce
from math import ceil, inf, lcm
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from wattline.functions.timestamps import bucket_number
from wattline.periods import EPOCH, SECOND, Period, ceil_to, floor_to
from wattline.plans.keys import semi_join_keys
from wattline.plans.parallel import repartition_by_row_count
from wattline.plans.pieces import (
    KnownBounds,
    aggregate_in_batches,
    range_partition_id,
    read_in_batches,
)
from wattline.sources.filesystem import Folder
from wattline.sources.staging import StagedChange
from wattline.sources.tables import METADATA_FILE, KeyedTable
from wattline.sources.workspace import freeing_intermediates, materialize
from wattline.sources.writing import build_high_compression_writer

_RETENTION_CUTOFF_FOLDER = "_horizon"
_TOO_OLD_FOLDER = "_rejected/too_old"

# Only compaction uses this codec. Spark includes the codec in each file name, so file names
# alone show whether a chunk is compacted.
_COMPACTION_CODEC = "zstd"

# A bulk copy skips the shuffle if its output files would average at least this many rows.
_LEAST_ROWS_PER_FILE = 50_000

# When the shuffle is skipped, larger partitions are read in several passes, one split per pass.
_MOST_ROWS_TO_SORT = 3_000_000

# Beyond this many passes over a partition, it is cheaper to let the sort spill to disk.
_MAX_SPLITS = 16


@dataclass(frozen=True)
class TimePartitionedTable(KeyedTable):
    """A table of half-open, epoch-aligned time chunks, identified by their start in epoch seconds."""

    time_column: str
    chunk_width: timedelta
    properties: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.chunk_width < SECOND or self.chunk_width % SECOND:
            raise ValueError(
                f"a chunk must be whole seconds wide, not {self.chunk_width}"
            )

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Self | None:
        """Load the table at `path` from its metadata, or return None if it does not exist."""
        if not (metadata_json := Folder(spark, path).read_text(METADATA_FILE)):
            return None
        metadata = json.loads(metadata_json)
        width = metadata.pop("chunk_seconds") * SECOND
        return cls(spark, path, chunk_width=width, **metadata)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load the table at `path`, raising FileNotFoundError if it does not exist."""
        if not (table := cls.find(spark, path)):
            raise FileNotFoundError(f"there is no complete table at {path}")
        return table

    def description(self) -> dict:
        return super().description() | {
            "time_column": self.time_column,
            "chunk_seconds": self._chunk_seconds,
            "properties": self.properties,
        }

    def chunk_of_row(self) -> Column:
        return bucket_number(self.chunk_width, self.time_column) * self._chunk_seconds

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the unexpired rows, adding `chunk_start` and `chunk_end` columns.

        `operators.filters.filter_by_period` uses those columns for partition pruning. If `period`
        is given, only the chunks that overlap it are listed and read.
        """
        return self._unexpired(
            None if period is None else self.chunks_overlapping(period)
        )

    def chunks_overlapping(self, period: Period) -> Collection[int]:
        """Return the chunk IDs that overlap a period, limited to stored ones if it is unbounded."""
        start, end = self._chunk_range(period)
        if period.start and period.end:
            return range(start, end, self._chunk_seconds)
        return [chunk for chunk in self.stored_chunks() if start <= chunk < end]

    def read_newest_chunk(self) -> DataFrame:
        """Read the latest non-empty chunk without listing the files of older chunks."""
        for chunk in reversed(self.stored_chunks()):
            start = EPOCH + chunk * SECOND
            if not (df := self.read(Period(start, start + SECOND))).isEmpty():
                return df
        return self.read()

    def pieces(self, chunks: Collection[int]) -> Iterator[tuple[list[int], DataFrame]]:
        """Yield batches of (chunk IDs, rows partitioned by chunk). For use by the table's writer."""
        self.recover()
        existing_chunks = set(self.stored_chunks()).intersection(chunks)
        sizes = {
            chunk: self._folder.contents(f"chunk={chunk}")[1]
            for chunk in existing_chunks
        }
        return read_in_batches(
            self.spark,
            sizes,
            self.read_chunks,
            self.key,
            self._row_counts,
            self._known_bounds,
        )

    def aggregated_for(
        self, target: Self, aggregate: Callable[[DataFrame], DataFrame], period: Period
    ) -> Iterator[DataFrame]:
        """Aggregate the chunks that overlap `period`, yielding batches partitioned for `target`.

        Each group must fall within one chunk of `target` and have one value of the first key column.
        """
        span_seconds = lcm(self._chunk_seconds, target._chunk_seconds)
        chunks_by_span = defaultdict(list)
        staged_chunks = [
            n for change in StagedChange.pending_in(self._folder) for n in change.chunks
        ]
        start, end = self._chunk_range(period)
        for chunk in sorted({*staged_chunks, *self.stored_chunks()}):
            if start <= chunk < end:
                chunks_by_span[chunk // span_seconds].append(chunk)

        def get_chunk_size(chunk: int) -> int:
            name = f"chunk={chunk}"
            return self._folder.contents(name)[1] if self._folder.exists(name) else 0

        def read_spans(span_ids: list[int]) -> DataFrame:
            chunks = [
                chunk for span_id in span_ids for chunk in chunks_by_span[span_id]
            ]
            # Every scan includes all chunks of a pending change, so filter out the extra ones.
            in_chunk_range = F.unix_seconds("chunk_start").between(
                chunks[0], chunks[-1]
            )
            return self._unexpired(chunks).filter(in_chunk_range)

        sizes = {
            span_id: sum(map(get_chunk_size, chunks))
            for span_id, chunks in chunks_by_span.items()
        }
        return aggregate_in_batches(
            self.spark, sizes, read_spans, self.key[0], aggregate, target.gather
        )

    def copy_in(self, rows: DataFrame) -> None:
        """Like `append_new`, but for bulk loading whole tables, where rescanning beats shuffling."""
        with self.as_sole_writer(), freeing_intermediates():
            self.recover()
            if existing_chunks := self.stored_chunks():
                in_stored_range = self._in_stored_span(existing_chunks)
                outside_stored_range = (
                    ~in_stored_range | F.col(self.time_column).isNull()
                )
                missing_df = self.gather(
                    self._absent_by_keys(rows.filter(in_stored_range))
                )
                rows = self._gathered_if_scattered(
                    rows.filter(outside_stored_range)
                ).unionByName(missing_df)
            else:
                rows = self._gathered_if_scattered(rows)
            self.append(rows, gathered=True)

    def append(self, rows: DataFrame, gathered: bool = False) -> None:
        """Append rows. Those in expired chunks would never be read, so they go to `too_old`."""
        with self.as_sole_writer():
            if retention_cutoff := self.horizon():
                is_expired = (F.col(self.time_column) < retention_cutoff).eqNullSafe(
                    True
                )
                reason = F.lit(
                    f"before the retention horizon of {retention_cutoff.isoformat()}"
                )
                expired_df = rows.filter(is_expired).withColumn("reason", reason)
                self.too_old.create().append_new(expired_df)
                rows = rows.filter(~is_expired)
            super().append(rows, gathered)

    @property
    def too_old(self) -> Self:
        """The quarantine table for rows that arrived after their chunk expired, with a `reason`."""
        path = self._folder.child(_TOO_OLD_FOLDER)
        return replace(self, path=path, schema=f"{self.schema}, reason string")

    def chunk_sizes(self) -> DataFrame:
        """Return each `chunk` with its bounds, `size_bytes` and `is_compressed`. Opens no files."""
        chunk = F.regexp_extract("path", r"/chunk=(-?[0-9]+)/[^/]+$", 1).cast("bigint")
        is_compacted = F.col("path").endswith(f".{_COMPACTION_CODEC}.parquet")
        return (
            self._files()
            .groupBy(chunk.alias("chunk"))
            .agg(
                F.sum("length").alias("size_bytes"),
                F.every(is_compacted).alias("is_compressed"),
            )
            .select("chunk", *self._chunk_bounds(), "size_bytes", "is_compressed")
        )

    def compact(self, chunks: Collection[int]) -> None:
        """Rewrite chunks with higher compression, one key range per file, sorted newest first.

        A single-meter filter can then use file statistics to skip all other key ranges.
        """
        with self.as_sole_writer():
            for batch_chunks, batch_df in self.pieces(chunks):
                self._compact_pieces(batch_chunks, batch_df)
            self._known_bounds.clear()

    def horizon(self) -> datetime | None:
        """Return the retention cutoff before which chunks have expired, or None if none is set."""
        cutoffs = [
            int(name) for name in self._folder.names_in(_RETENTION_CUTOFF_FOLDER)
        ]
        return EPOCH + max(cutoffs) * SECOND if cutoffs else None

    def expire(self, cutoff: datetime) -> list[str]:
        """Atomically soft-delete the chunks that end at or before `cutoff`.

        Returns their directory names. The directories remain until the table's owner deletes them.
        """
        cutoff_seconds = _to_epoch_seconds(floor_to(cutoff, self.chunk_width))
        self._folder.make_folder(f"{_RETENTION_CUTOFF_FOLDER}/{cutoff_seconds}")
        return [
            f"chunk={chunk}" for chunk in self.stored_chunks() if chunk < cutoff_seconds
        ]

    @property
    def _chunk_seconds(self) -> int:
        return self.chunk_width // SECOND

    @cached_property
    def _known_bounds(self) -> KnownBounds:
        """The range boundaries computed by `pieces`, cached until compaction replaces the files."""
        return {}

    def _row_counts(self, chunks: Collection[int]) -> dict[int, int]:
        return dict(self._scan(chunks).groupBy("chunk").count().collect())

    def _chunk_range(self, period: Period) -> tuple[float, float]:
        start = (
            _to_epoch_seconds(floor_to(period.start, self.chunk_width))
            if period.start
            else -inf
        )
        end = (
            _to_epoch_seconds(ceil_to(period.end, self.chunk_width))
            if period.end
            else inf
        )
        return start, end

    def _unexpired(self, chunks: Collection[int] | None) -> DataFrame:
        df = self._scan(chunks).select(*self.columns, *self._chunk_bounds())
        retention_cutoff = self.horizon()
        return (
            df.filter(F.col("chunk_start") >= retention_cutoff)
            if retention_cutoff
            else df
        )

    def _in_stored_span(self, existing_chunks: Sequence[int]) -> Column:
        """Build a predicate for times from the first chunk's start to the latest stored row.

        The time column is compared directly so that predicate pushdown can skip row groups.
        """
        start, end = (
            F.timestamp_seconds(F.lit(chunk))
            for chunk in (existing_chunks[0], existing_chunks[-1])
        )
        time_col = F.col(self.time_column)
        (max_micros,) = (
            self.read_chunks(existing_chunks[-1:])
            .agg(F.unix_micros(F.max(time_col)))
            .first()
        )
        # A rewrite may have left the last chunk empty.
        return time_col.between(
            start, end if max_micros is None else F.timestamp_micros(F.lit(max_micros))
        )

    def _absent_by_keys(self, rows: DataFrame) -> DataFrame:
        """Like `absent`, but shuffle only the keys. Suited to input that is mostly already stored.

        Full rows are read only for the ranges that contain missing keys.
        """
        footprint = self.footprint(rows)
        key_cols = list(self.key)
        incoming_keys_df, existing_keys_df = (
            repartition_by_row_count(
                df.select(*key_cols), key_cols, footprint.most_keys
            )
            for df in (self._keyed(rows), self._read_around(footprint))
        )
        missing_keys_df = materialize(
            incoming_keys_df.join(existing_keys_df, key_cols, "left_anti"),
            "absent-keys",
        )
        missing_footprint = self.footprint(missing_keys_df)
        return semi_join_keys(
            rows.filter(missing_footprint.in_key_range),
            missing_keys_df,
            missing_footprint.most_keys,
        )

    def _gathered_if_scattered(self, rows: DataFrame) -> DataFrame:
        """Shuffle only if a scan of the time column shows the write would produce small files."""
        bucket_id = F.coalesce(
            bucket_number(self.chunk_width, self.time_column), F.lit(0)
        )
        task_buckets_df = rows.select(
            F.spark_partition_id().alias("task"), bucket_id.alias("number")
        )
        row_count, file_count, max_task_rows, max_file_rows = (
            task_buckets_df.groupBy("task", "number")
            .count()
            .groupBy("task")
            .agg(
                F.sum("count").alias("rows"),
                F.count("*").alias("files"),
                F.max("count").alias("largest"),
            )
            .agg(F.sum("rows"), F.sum("files"), F.max("rows"), F.max("largest"))
            .first()
        )
        if not row_count or row_count < file_count * _LEAST_ROWS_PER_FILE:
            return self.gather(rows)
        num_splits = min(ceil(max_task_rows / _MOST_ROWS_TO_SORT), _MAX_SPLITS)
        if max_file_rows > _MOST_ROWS_TO_SORT:
            # In a time-ordered source one chunk can fill a partition, so also split by key range.
            bucket_id += range_partition_id(rows, self.key, num_splits, row_count)
        splits = [
            rows.filter(F.pmod(bucket_id, F.lit(num_splits)) == i)
            for i in range(num_splits)
        ]
        return reduce(DataFrame.union, splits).select(*self.columns)

    def _compact_pieces(self, chunks: Collection[int], pieces: DataFrame) -> None:
        """Compact one batch. Old files outlive the write, so only recovery reads the backup."""

        def stage_backup(change: StagedChange) -> None:
            if not change.try_link_rows(self._chunk_paths(chunks)):
                build_high_compression_writer(self.read_chunks(chunks)).save(
                    change.rows_path
                )

        writer = self._compacting_writer(pieces)
        self._replace(chunks, stage_backup, lambda _: writer)

    def _compacting_writer(self, pieces: DataFrame) -> DataFrameWriter:
        other_key_cols = [name for name in self.key if name != self.time_column]
        chunked_df = self._with_chunk(pieces)
        sorted_df = chunked_df.sortWithinPartitions(
            "chunk", F.desc(self.time_column), *other_key_cols
        )
        writer = sorted_df.write.format("parquet").option(
            "compression", _COMPACTION_CODEC
        )
        return writer.partitionBy("chunk")

    def _chunk_bounds(self) -> tuple[Column, Column]:
        return (
            F.timestamp_seconds("chunk").alias("chunk_start"),
            F.timestamp_seconds(F.col("chunk") + self._chunk_seconds).alias(
                "chunk_end"
            ),
        )


def _to_epoch_seconds(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // SECOND
