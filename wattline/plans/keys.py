"""Deduplication and key-set operations. Duplicates are combined before full rows are shuffled."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.plans.parallel import repartition_by_row_count
from wattline.sources.workspace import materialize

_MOST_BROADCAST_ROWS = 1_000_000

# Split-block Bloom filter with one row per block. A key sets one bit per 64-bit word of its block.
_BLOOM_WORD_COLUMNS = ("_word_0", "_word_1", "_word_2", "_word_3")
_KEYS_PER_BLOCK = 20


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return F.broadcast(rows) if rows.count() <= _MOST_BROADCAST_ROWS else rows


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key_count: int
) -> DataFrame:
    """Keep the rows that match `keys_df`, plus about 1% false positives, without shuffling them.

    The broadcast Bloom filter is capped in size, so false positives rise beyond 20 million keys.
    """
    num_blocks = min(1 + key_count // _KEYS_PER_BLOCK, _MOST_BROADCAST_ROWS)
    common_types = rows.select(*keys_df.columns).union(keys_df).dtypes
    key_hash = F.xxhash64(*[F.col(name).cast(dtype) for name, dtype in common_types])
    block_index = (
        F.shiftrightunsigned("_digest", 6 * len(_BLOOM_WORD_COLUMNS)) % num_blocks
    )
    bit_masks = {
        word: F.expr(f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))")
        for n, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    bloom_df = (
        keys_df.select(key_hash.alias("_digest"))
        .groupBy(block_index.alias("_block_no"))
        .agg(*[F.bit_or(mask).alias(word) for word, mask in bit_masks.items()])
    )
    bit_checks = [F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()]
    join_condition = reduce(and_, bit_checks, block_index == F.col("_block_no"))
    hashed_df = rows.withColumn("_digest", key_hash)
    return hashed_df.join(F.broadcast(bloom_df), join_condition, "left_semi").drop(
        "_digest"
    )


def semi_join_keys(
    rows: DataFrame, keys_df: DataFrame, max_keys: int | None = None
) -> DataFrame:
    """Semi-join `rows` with `keys_df`, prefiltering with a Bloom filter to minimize the shuffle.

    Pass `max_keys`, an upper bound on the number of keys, to avoid counting them.
    """
    key = keys_df.columns
    key_count = keys_df.count() if max_keys is None else max_keys
    candidates_df = repartition_by_row_count(
        apply_bloom_filter(rows, keys_df, key_count), key, key_count
    )
    return candidates_df.join(
        repartition_by_row_count(keys_df.distinct(), key, key_count), key, "left_semi"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name as the leading column `label_col`."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def get_min_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order` values for each key, with nulls sorted first."""
    return (
        rows.groupBy(*key)
        .agg(F.min(F.struct(*order)).alias("row"))
        .select(*key, "row.*")
    )


def get_first_row_per_key(
    rows: DataFrame, key: Sequence[str], sequence_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `sequence_col`. Other columns break ties."""
    tiebreak_cols = [name for name in rows.columns if name not in (*key, sequence_col)]
    return get_min_row_per_key(rows, key, [sequence_col, *tiebreak_cols])


def find_duplicate_key_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the `xxhash64` of each duplicate key as `_digest`, or None if too many to broadcast.

    Only the hashes are shuffled. A hash collision can occasionally flag unique keys as duplicates.
    """
    hashes_df = rows.select(F.xxhash64(*key).alias("_digest"))
    counts_df = (
        repartition_by_row_count(hashes_df, ["_digest"], rows.count())
        .groupBy("_digest")
        .count()
    )
    duplicates_df = materialize(
        counts_df.filter(F.col("count") > 1).select("_digest"), "repeated-keys"
    )
    return (
        F.broadcast(duplicates_df)
        if duplicates_df.count() <= _MOST_BROADCAST_ROWS
        else None
    )


def materialize_group_aggregates(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Compute and materialize per-key aggregates for joining back to skewed data.

    Adaptive query execution cannot split a skewed partition when a join reads directly from an
    aggregation, but it can when the join reads from a table.
    """
    return materialize(rows.groupBy(key).agg(*aggregates), "lookup")


def compute_key_presence(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return each distinct non-null key, with one flag per table for whether it occurs there."""
    labeled_keys_df = union_with_label(
        {name: df.select(key) for name, df in tables.items()}, "table"
    )
    presence_flags = [F.bool_or(F.col("table") == name).alias(name) for name in tables]
    return (
        labeled_keys_df.filter(F.col(key).isNotNull()).groupBy(key).agg(*presence_flags)
    )
