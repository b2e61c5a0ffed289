"""Weighted mixing of sources into shuffled shards of fixed-length token blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output
shard samples how many of its slots each source fills. A pseudorandom permutation maps a source's
n-th slot to a block, so blocks are sampled without replacement within an epoch. Only sizes and
offsets go through a Spark shuffle until the tokens themselves are requested.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.columns import bind_value
from wattline.functions.numbers import ceil_div, div
from wattline.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    find_all,
    null_safe_join_key,
    get_unused_column_name,
    text_or_empty,
)
from wattline.llm.tokens import splitmix64
from wattline.llm.workers import prepare_workers
from wattline.sources.workspace import materialize

# Each source is sorted within hash buckets: the minimum bucket count and approximate maximum size.
_MIN_BUCKETS = 1024
_DOCUMENTS_PER_BUCKET = 100_000

# Number of consecutive shards whose per-source counts are sampled in one task.
_SHARDS_PER_GROUP = 64
_FEISTEL_ROUNDS = 4


def word_count() -> Column:
    """Return the number of words in a document, or 0 if its text is null."""
    return F.size(find_all(text_or_empty(), WORD_PATTERN)).cast("bigint")


@dataclass(frozen=True)
class Packing:
    """The position of each document in its source's token stream.

    `layout` has `doc_id`, `doc_key`, `stream`, `offset` and `size` per input row, and `sources`
    has `source`, `stream` and `source_size`. Null is treated as a distinct source.
    """

    layout: DataFrame
    sources: DataFrame


def pack_documents(docs: DataFrame, size: Column, seed: int = 0) -> Packing:
    """Assign each document an offset in its source's stream, given its `size` in tokens.

    A null size counts as 0. Duplicate rows are all included.
    """
    doc_sizes = docs.select(
        "doc_id",
        "source",
        null_safe_join_key("source").alias("stream"),
        _document_key().alias("doc_key"),
        F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    num_buckets = max(_MIN_BUCKETS, doc_sizes.count() // _DOCUMENTS_PER_BUCKET)
    sort_key = F.xxhash64("doc_key", F.lit(seed))
    doc_sizes = doc_sizes.withColumn("lane", F.pmod(sort_key, F.lit(num_buckets)))

    def sum_preceding_sizes(
        partition_cols: list[str], *order_cols: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    bucket_offsets = (
        doc_sizes.groupBy("stream", "lane")
        .agg(F.sum("size").alias("size"))
        .select(
            "stream",
            "lane",
            sum_preceding_sizes(["stream"], "lane").alias("lane_start"),
        )
    )
    offset = F.col("lane_start") + sum_preceding_sizes(
        ["stream", "lane"], sort_key, "doc_key", "size"
    )
    layout = doc_sizes.join(bucket_offsets, ["stream", "lane"]).select(
        "doc_id", "doc_key", "stream", offset.alias("offset"), "size"
    )
    sources = doc_sizes.groupBy("source", "stream").agg(
        F.sum("size").alias("source_size")
    )
    return Packing(materialize(layout, "layout"), materialize(sources, "sources"))


def allocate_token_targets(
    sources: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add each source's token `target`: its share, by `weight`, of `volume` times the total size.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed until
    no source exceeds its cap. Multiple weights for the same source are summed, and a source
    without a positive weight gets a target of 0.
    """
    source_weights = weights.groupBy(null_safe_join_key("source").alias("stream"))
    source_weights = source_weights.agg(
        F.sum("weight").cast("double").alias("weight")
    ).filter("weight > 0")
    weighted = materialize(
        sources.join(source_weights, "stream", "left").fillna({"weight": 0}), "weights"
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)

    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight > cap
        num_capped, remaining_tokens, uncapped_weight = weighted.agg(
            F.count_if(is_capped),
            F.sum("source_size") * volume - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return weighted.withColumn(
                "target", F.least(weight * tokens_per_weight, cap)
            )
        tokens_per_weight = remaining_tokens / uncapped_weight
        prev_num_capped = num_capped


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document token spans to output shards.

    `spans` has one row per document span in a block: `shard`, `slot` and `place` give its output
    position, and `doc_id`, `epoch`, `start` and `length` identify its tokens.
    """

    layout: DataFrame
    targets: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `size` and tokens `taken`, with its source's size and `target`."""
        join_keys = ["stream", "offset", "size"]
        token_usage = self.spans.groupBy(*join_keys).agg(F.sum("length").alias("taken"))
        return (
            self.layout.join(token_usage, join_keys, "left")
            .join(self.targets, "stream")
            .select("doc_id", "size", "source_size", "target", "taken", "source")
            .fillna({"taken": 0})
        )

    def blocks(self, docs: DataFrame, tokens: Column) -> DataFrame:
        """Assemble the `tokens` of every `shard` and `slot` from the documents that were packed."""
        doc_tokens = docs.select(
            _document_key().alias("doc_key"), tokens.alias("tokens")
        )
        span_tokens = F.slice("tokens", F.col("start") + 1, F.col("length")).alias(
            "tokens"
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("place", span_tokens)))
        return (
            self.spans.join(doc_tokens.dropDuplicates(["doc_key"]), "doc_key")
            .groupBy("shard", "slot")
            .agg(F.flatten(sorted_spans["tokens"]).alias("tokens"))
        )

    def write_shards(self, docs: DataFrame, tokens: Column, path: str) -> None:
        """Write the `blocks` to a new directory, as one Parquet file per shard sorted by slot."""
        by_shard = self.blocks(docs, tokens).repartition("shard")
        by_shard.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled document and epoch. Requires documents packed by word count.

        Each text is reduced to the words sampled in that epoch, preserving their whitespace.
        """
        doc_spans = self.spans.groupBy("doc_key", "offset", "size", "epoch").agg(
            F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"),
            (F.sum("length") == F.col("size")).alias("is_whole"),
        )
        key_col = get_unused_column_name(docs)
        keyed_docs = docs.withColumn(key_col, _document_key()).dropDuplicates([key_col])
        selection = F.col(f"{key_col}use")
        doc_spans = doc_spans.select(
            F.col("doc_key").alias(key_col), F.struct("*").alias(f"{key_col}use")
        )

        def extract_spans(words: Column) -> Column:
            span_words = F.transform(
                selection["spans"],
                lambda span: F.slice(words, span["start"] + 1, span["length"]),
            )
            return F.array_join(F.flatten(span_words), "")

        partial_text = bind_value(
            find_all(text_or_empty(), f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
            extract_spans,
        )
        text = F.when(selection["is_whole"], F.col("text")).otherwise(partial_text)
        return (
            keyed_docs.join(doc_spans, key_col)
            .withColumn("text", text)
            .drop(key_col, f"{key_col}use")
        )


def plan_mix(
    packing: Packing,
    targets: DataFrame,
    block_length: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan shards of about `shard_blocks` blocks that meet each source's target to the nearest token.

    `targets` comes from `allocate_token_targets`. Only the last block of a source's epoch or target
    may be partial. The result depends on the input rows and the seed, not on the partitioning.
    """
    block_size = F.lit(block_length)
    doc_end = F.col("offset") + F.col("size")
    block_ids = F.sequence(div("offset", block_size), div(doc_end - 1, block_size))
    doc_blocks = packing.layout.filter("size > 0").withColumn(
        "block", F.explode(block_ids)
    )

    block_start = F.col("block") * block_size
    span_start = F.greatest("offset", block_start)
    span_end = F.least(doc_end, block_start + F.col("filled"))
    # Force a sort-merge join: Spark would estimate the slots' size from the much smaller sources
    # table and broadcast them.
    slots = _assign_slots(targets, block_length, shard_blocks, seed).hint("merge")
    spans = (
        doc_blocks.join(slots, ["stream", "block"])
        .withColumns(
            {
                "place": (span_start - block_start).cast("int"),
                "start": (span_start - F.col("offset")).cast("int"),
                "length": (span_end - span_start).cast("int"),
            }
        )
        .filter("length > 0")
    )
    return MixPlan(packing.layout, targets, spans)


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of `range(size)` selected by its uint64 key.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in
    range. Out-of-range indexes are returned unchanged.
    """
    result = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(result < sizes)
    while pending.size:
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(splitmix64(keys[pending] + round_idx) ^ right) & mask
            )
        result[pending] = (left << bits) | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids."""
    return F.struct(
        "doc_id", F.xxhash64(null_safe_join_key("source"), "text").alias("content")
    )


def _assign_slots(
    targets: DataFrame, block_length: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each `shard` and `slot` a `stream`, `epoch`, `block` and token count (`filled`)."""
    size = F.col("source_size")
    tokens = F.floor(F.col("target") + 0.5)
    quota = div(tokens, size) * ceil_div(size, block_length) + ceil_div(
        tokens % size, block_length
    )
    quotas = targets.filter(tokens > 0).select(
        "stream",
        "source_size",
        tokens.alias("tokens"),
        quota.alias("quota"),
        F.xxhash64("stream", F.lit(seed)).alias("key"),
    )
    total_slots = quotas.agg(F.sum("quota")).first()[0] or 1
    num_groups = -(-total_slots // (shard_blocks * _SHARDS_PER_GROUP))

    # Spread each source's slots evenly across shard groups. Small sources skip most groups.
    num_parts = F.least("quota", F.lit(num_groups))
    part = F.col("part")
    allocations = quotas.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_parts - 1))
    ).withColumns(
        {
            "stretch": (
                div(part * num_groups, num_parts) + F.pmod("key", F.lit(num_groups))
            )
            % num_groups,
            "first": div(part * F.col("quota"), num_parts),
            "stop": div((part + 1) * F.col("quota"), num_parts),
        }
    )

    def fill_group(group: pa.Table) -> pa.Table:
        return _fill_shard_group(
            group.sort_by("stream"), block_length, shard_blocks, seed
        )

    prepare_workers(targets.sparkSession)
    schema = "shard bigint, slot bigint, stream string, epoch bigint, block bigint, filled bigint"
    return allocations.groupBy("stretch").applyInArrow(fill_group, schema)


def _fill_shard_group(
    allocations: pa.Table, block_length: int, shard_blocks: int, seed: int
) -> pa.Table:
    group_id = allocations["stretch"][0].as_py()
    rng = np.random.default_rng([seed, group_id])
    cursor = allocations["first"].to_numpy()
    stop = allocations["stop"].to_numpy()
    total_slots = int((stop - cursor).sum())
    num_shards = min(-(-total_slots // shard_blocks), _SHARDS_PER_GROUP)

    assignments = []
    for shard, num_slots in enumerate(
        np.diff(np.arange(num_shards + 1) * total_slots // num_shards)
    ):
        counts = _sample_capped_multinomial(rng, num_slots, stop - cursor)
        source_idx = np.repeat(np.arange(len(counts)), counts)
        sample_idx = (
            np.arange(num_slots) + (cursor + counts - np.cumsum(counts))[source_idx]
        )
        assignments.append(
            [
                np.full(num_slots, shard),
                rng.permutation(num_slots),
                source_idx,
                sample_idx,
            ]
        )
        cursor = cursor + counts

    shard, slot, source_idx, sample_idx = np.hstack(assignments)
    size, tokens, key = (
        allocations[name].to_numpy()[source_idx]
        for name in ("source_size", "tokens", "key")
    )
    epoch, block_idx = np.divmod(sample_idx, -(-size // block_length))
    remaining_in_epoch = (
        np.minimum(size, tokens - epoch * size) - block_idx * block_length
    )
    return pa.table(
        {
            "shard": group_id * _SHARDS_PER_GROUP + shard,
            "slot": slot,
            "stream": allocations["stream"].take(source_idx),
            "epoch": epoch,
            "block": permute(
                block_idx,
                size // block_length,
                splitmix64((key ^ epoch).view(np.uint64)),
            ),
            "filled": np.minimum(remaining_in_epoch, block_length),
        }
    )


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, capacity: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to `capacity`, resampling any draws that exceed it."""
    counts = np.zeros_like(capacity)
    while (unfilled := num_slots - counts.sum()) > 0:
        available = capacity - counts
        counts += np.minimum(
            rng.multinomial(unfilled, available / available.sum()), available
        )
    return counts
