"""Read stored chunks without a shuffle so that each partition holds whole chunks or one key range.

Files are sorted by key, so a pushed-down range filter skips the pages of other ranges.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Chunks below this size are not split just to increase parallelism.
_LEAST_BYTES_TO_CUT = 4 * 1024 * 1024

# Each range opens every file in its chunk, so a shuffle is cheaper beyond this many ranges.
_MOST_RANGES = 64

# Each split is a separate scan, and query planning gets slow with more scans than this.
_PIECES_PER_JOB = 128

_SAMPLES_PER_RANGE = 200

# Aggregation state for a split of this size fits in a few hundred MB, even at high cardinality.
_MOST_BYTES_TO_AGGREGATE = 32 * 1024 * 1024

# Cache of range bounds, keyed by (chunk, size, number of ranges). Any bounds, even stale ones,
# yield every row exactly once.
type KnownBounds = dict[tuple[int, int, int], list[Row]]


def read_in_batches(
    spark: SparkSession,
    sizes: Mapping[int, int],
    read: Callable[[list[int]], DataFrame],
    key: Sequence[str],
    count_rows: Callable[[list[int]], Mapping[int, int]],
    known: KnownBounds,
) -> Iterator[tuple[list[int], DataFrame]]:
    """Yield (chunk ids, DataFrame) batches for all chunks in `sizes`, a map of chunk id to bytes.

    Each partition is capped at roughly Spark's advisory partition size. A chunk is counted and
    sampled only if its range bounds are missing from the `known` cache, which is updated in place.
    """
    advisory_bytes = _get_advisory_partition_bytes(spark)
    target_bytes = min(
        advisory_bytes, sum(sizes.values()) / spark.sparkContext.defaultParallelism
    )
    max_split_bytes = min(advisory_bytes, max(target_bytes, _LEAST_BYTES_TO_CUT))
    range_counts = {
        chunk: ceil(size / max_split_bytes) for chunk, size in sizes.items()
    }
    cache_keys = {
        chunk: (chunk, size, range_counts[chunk]) for chunk, size in sizes.items()
    }
    if uncached_chunks := [
        n
        for n in sizes
        if 1 < range_counts[n] <= _MOST_RANGES and cache_keys[n] not in known
    ]:
        for chunk, row_count in count_rows(uncached_chunks).items():
            known[cache_keys[chunk]] = _sample_range_bounds(
                read([chunk]), key, range_counts[chunk], row_count
            )

    batch_chunks, splits = [], []
    for chunk_group in _packed(sizes, target_bytes):
        batch_chunks += chunk_group
        # A chunk that is large enough to be split is always alone in its group.
        first_chunk = chunk_group[0]
        splits += _split_into_key_ranges(
            read(chunk_group),
            key,
            range_counts[first_chunk],
            known.get(cache_keys[first_chunk], []),
        )
        if len(splits) >= _PIECES_PER_JOB:
            yield batch_chunks, _union_as_partitions(splits)
            batch_chunks, splits = [], []
    if batch_chunks:
        yield batch_chunks, _union_as_partitions(splits)


def aggregate_in_batches(
    spark: SparkSession,
    sizes: Mapping[int, int],
    read: Callable[[list[int]], DataFrame],
    column: str,
    aggregate: Callable[[DataFrame], DataFrame],
    gather: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Apply `aggregate` in batches to all chunks in `sizes`, a map of chunk id to bytes.

    Each group must fall within one chunk and have a single value of the leading key `column`, so
    that groups never span partitions. A chunk that is too large or too skewed to split this way
    falls back to a shuffle aggregation, whose result is passed to `gather`.
    """
    bytes_per_core = sum(sizes.values()) / spark.sparkContext.defaultParallelism
    max_split_bytes = min(
        max(bytes_per_core, _LEAST_BYTES_TO_CUT), _MOST_BYTES_TO_AGGREGATE
    )
    results = []
    for chunk_group in _packed(sizes, max_split_bytes):
        df = read(chunk_group)
        splits = _split_on_value_boundaries(
            df, column, ceil(sum(map(sizes.get, chunk_group)) / max_split_bytes)
        )
        results += [aggregate(split_df) for split_df in splits] or [
            gather(aggregate(df))
        ]
        if len(results) >= _PIECES_PER_JOB:
            yield _union_as_partitions(results)
            results = []
    if results:
        yield _union_as_partitions(results)


def range_partition_id(
    rows: DataFrame, key: Sequence[str], count: int, row_count: int | None = None
) -> Column:
    """Return a non-null column that assigns each row to one of `count` roughly equal key ranges."""
    row_key = _comparable_struct(_normalize_key_columns(rows, key))
    bounds = _sample_range_bounds(rows.dropna(subset=list(key)), key, count, row_count)
    return sum(
        (F.when(row_key >= _struct_literal(bound), 1).otherwise(0) for bound in bounds),
        F.lit(0),
    )


def _packed(sizes: Mapping[int, int], max_bytes: float) -> Iterator[list[int]]:
    chunk_group, group_bytes = [], 0
    for chunk, size in sorted(sizes.items()):
        if chunk_group and group_bytes + size > max_bytes:
            yield chunk_group
            chunk_group, group_bytes = [], 0
        chunk_group.append(chunk)
        group_bytes += size
    if chunk_group:
        yield chunk_group


def _split_into_key_ranges(
    rows: DataFrame, key: Sequence[str], count: int, bounds: Sequence[Row]
) -> list[DataFrame]:
    """Split rows with non-null keys into `count` ranges at `bounds`, or by shuffle if too many."""
    if count <= 1:
        return [rows.coalesce(1)]
    if count > _MOST_RANGES:
        return [rows.repartitionByRange(count, *key)]
    return _split_at_bounds(rows, key, bounds)


def _split_on_value_boundaries(
    rows: DataFrame, column: str, count: int
) -> list[DataFrame]:
    """Split into roughly equal ranges that keep equal values together, or return [] if unable to."""
    if count <= 1:
        return [rows.coalesce(1)]
    if count > _MOST_RANGES:
        return []
    bounds = _sample_range_bounds(rows, [column], count)
    return _split_at_bounds(rows, [column], bounds) if len(bounds) == count - 1 else []


def _normalize_key_columns(rows: DataFrame, key: Sequence[str]) -> list[Column]:
    dtypes = dict(rows.dtypes)
    return [
        F.unix_micros(name) if dtypes[name] == "timestamp" else F.col(name)
        for name in key
    ]


def _sample_range_bounds(
    rows: DataFrame, key: Sequence[str], count: int, row_count: int | None = None
) -> list[Row]:
    """Estimate the bounds of roughly equal ranges from a sample. Pass `row_count` to skip a scan."""
    fraction = min(1.0, count * _SAMPLES_PER_RANGE / max(row_count or rows.count(), 1))
    sample = sorted(
        rows.select(*_normalize_key_columns(rows, key))
        .sample(fraction, seed=0)
        .collect()
    )
    return sorted({sample[len(sample) * n // count] for n in range(1, count) if sample})


def _split_at_bounds(
    rows: DataFrame, key: Sequence[str], bounds: Sequence[Row]
) -> list[DataFrame]:
    key_cols = _normalize_key_columns(rows, key)
    splits = []
    # Only the leading-column predicate is pushed down; the full-key one also splits a skewed meter.
    for lower, upper in pairwise([None, *bounds, None]):
        split_df = rows
        if lower:
            split_df = split_df.filter(
                (key_cols[0] >= lower[0])
                & (_comparable_struct(key_cols) >= _struct_literal(lower))
            )
        if upper:
            split_df = split_df.filter(
                (key_cols[0] <= upper[0])
                & (_comparable_struct(key_cols) < _struct_literal(upper))
            )
        splits.append(split_df.coalesce(1))
    return splits


def _struct_literal(values: Sequence) -> Column:
    return _comparable_struct([F.lit(value) for value in values])


def _comparable_struct(fields: Sequence[Column]) -> Column:
    """Build a struct with positional field names, as Spark only widens types if the names match."""
    return F.struct(*[field.alias(f"field_{n}") for n, field in enumerate(fields)])


def _union_as_partitions(pieces: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames while preserving their partitions.

    A union of only single-partition inputs would run as one task; an empty input prevents that.
    """
    spark = pieces[0].sparkSession
    empty_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), pieces[0].schema)
    return reduce(DataFrame.union, pieces, empty_df)


def _get_advisory_partition_bytes(spark: SparkSession) -> int:
    setting = spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY, None) or "64m"
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
