"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Documents are indexed by (coordinate, value). Near-duplicates collide on at least T coordinates,
so the join works as follows:

1. Deduplicate identical shingle sets, and use a short signature to filter out documents with too
   few collisions. Full signatures and shingle sets are computed only for the remaining documents.
2. Apply prefix filtering (Chaudhuri et al., 2006): each document skips its T - 1 longest posting
   lists. Every near-duplicate pair still shares a prefix list, and boilerplate is rarely in one.
3. Merge lists with the same most central document, their *pivot*, into a *candidate group*.
4. Compare each pivot with its group: count collisions over all coordinates, and verify pairs with
   at least T on their full shingle sets. This resolves a cluster of any size in one pass.
5. Prune members that share too few shingles with all other components combined. This bound has
   no false negatives, and avoids pairwise comparison of pages generated from the same template.
6. Compare members that are still in different components as in step 4, in tiles of bounded size.
   Pairs within a component are skipped, since they cannot change it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.numbers import ceil_div, div
from wattline.llm.corpus import get_unused_column_name
from wattline.llm.shingles import SKETCH_SCHEMA, SimilarityConfig
from wattline.llm.workers import apply_text_kernel
from wattline.plans.components import connected_components
from wattline.plans.keys import broadcast_if_small, materialize_group_aggregates
from wattline.sources.workspace import materialize

DEFAULT_SIMILARITY = SimilarityConfig()

_POSTING_KEY_COLUMNS = ["coordinate", "value"]

# Fixed overhead added to each document's shingle count, so blocks are bounded in rows and bytes.
_ROW_WEIGHT = 1000


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_weight: int = 500_000,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle size
    forms one shingle; a text that is null or has no words matches nothing. `component_id` is the
    smallest id in the component, and `kept` marks that id. Rows with the same id share a component,
    linked through any of their texts. Rows with a null id match nothing and are kept, with a null
    `component_id`.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = apply_text_kernel(texts, similarity.sketch, SKETCH_SCHEMA).drop("text")
    sketches = materialize(sketches, "sketches")
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    canonical_aggs = F.min("doc_id").alias("doc_id"), F.any_value("signature").alias(
        "signature"
    )
    canonical_docs = materialize(
        valid_sketches.groupBy("digest").agg(*canonical_aggs), "originals"
    )
    exact_matches = valid_sketches.join(
        canonical_docs.select("digest", F.col("doc_id").alias("root")), "digest"
    )

    sets = _get_candidate_sets(texts, canonical_docs, similarity)
    groups = _build_candidate_groups(
        sets, similarity.least_collisions(similarity.coordinates)
    )
    pivot_candidates = groups.withColumns(
        {"root": F.col("doc_id"), "is_prober": F.col("doc_id") == F.col("pivot")}
    )
    components = connected_components(
        _compare(pivot_candidates, sets, similarity, block_weight)
    )
    unresolved = _filter_by_similarity_bound(
        _get_unresolved_groups(groups, components), sets, similarity.percent
    )
    extra_edges = _compare(unresolved, sets, similarity, block_weight)
    roots = connected_components(
        components.union(extra_edges).union(exact_matches.select("doc_id", "root"))
    )

    return sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by smallest text."""
    id_counts = near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    duplicates = id_counts.filter(
        F.col("doc_id").isNotNull() & (~F.col("kept") | (F.col("count") > 1))
    )
    duplicates = materialize(duplicates, "duplicates")
    key_col = get_unused_column_name(docs)

    def join_on_ids(ids: DataFrame, how: str) -> DataFrame:
        join_keys = broadcast_if_small(ids.select(F.col("doc_id").alias(key_col)))
        return docs.join(join_keys, F.col("doc_id") == F.col(key_col), how)

    repeated_by_id = join_on_ids(duplicates.filter("kept"), "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = repeated_by_id.agg(
        F.min_by(F.struct("*"), F.struct("text")).alias("row")
    ).select("row.*")
    return join_on_ids(duplicates, "left_anti").union(deduplicated)


def _get_shared_postings(signatures: DataFrame) -> DataFrame:
    """Return the postings of lists with more than one document, with each list's `length`."""
    postings = signatures.select(
        "*", F.posexplode("signature").alias(*_POSTING_KEY_COLUMNS)
    ).drop("signature")
    lengths = (
        postings.groupBy(*_POSTING_KEY_COLUMNS)
        .agg(F.count("*").alias("length"))
        .filter("length > 1")
    )
    return postings.join(materialize(lengths, "lists"), _POSTING_KEY_COLUMNS)


def _get_candidate_sets(
    texts: DataFrame, canonical_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute full signatures and shingle sets for documents that pass the collision prefilter."""
    collisions = (
        _get_shared_postings(canonical_docs.select("doc_id", "signature"))
        .groupBy("doc_id")
        .count()
    )
    candidates = collisions.filter(
        F.col("count") >= similarity.least_collisions(similarity.screening)
    )
    candidate_ids = broadcast_if_small(
        materialize(candidates.select("doc_id"), "promising")
    )
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    sets = apply_text_kernel(
        candidate_texts, similarity.describe, f"{SKETCH_SCHEMA}, shingles array<bigint>"
    )
    return materialize(sets.filter("n_shingles > 0").drop("text"), "sets")


def _build_candidate_groups(sets: DataFrame, min_collisions: int) -> DataFrame:
    """Return the `pivot`, `doc_id` and `weight` of every group member, including the pivot."""
    lists = F.col("lists")
    centrality = F.aggregate(
        lists["length"], F.lit(0.0), lambda acc, length: acc + F.log(length)
    )
    pivot_rank = F.struct(centrality, -F.col("n_shingles"), "doc_id").alias("standing")
    prefixes = (
        _get_shared_postings(sets.drop("shingles"))
        .groupBy("doc_id", "digest", "n_shingles")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("length", *_POSTING_KEY_COLUMNS))
            ).alias("lists")
        )
        .filter(F.size(lists) >= min_collisions)
        .select("doc_id", "n_shingles", pivot_rank, "lists")
        .select("*", F.inline(F.slice(lists, 1, F.size(lists) - min_collisions + 1)))
    )
    prefixes = materialize(prefixes.drop("lists", "length"), "prefixes")
    pivots = prefixes.groupBy(*_POSTING_KEY_COLUMNS).agg(
        F.max("standing")["doc_id"].alias("pivot"), F.count("*").alias("length")
    )
    members = (
        prefixes.join(
            materialize(pivots.filter("length > 1"), "pivots"), _POSTING_KEY_COLUMNS
        )
        .groupBy("pivot", "doc_id")
        .agg((F.max("n_shingles") + _ROW_WEIGHT).alias("weight"))
    )
    return materialize(members, "circles")


def _get_unresolved_groups(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-pivot members of groups that span multiple components.

    Members outside the component with the largest total weight form the probe side (`is_prober`).
    """
    members = (
        groups.filter(F.col("doc_id") != F.col("pivot"))
        .join(components.toDF("doc_id", "root"), "doc_id", "left")
        .withColumn("root", F.coalesce("root", "doc_id"))
    )
    unresolved_groups = (
        members.groupBy("pivot", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct("weight", "root"))["root"].alias("main"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    members = members.join(materialize(unresolved_groups, "divided"), "pivot")
    return materialize(
        members.withColumn("is_prober", F.col("root") != F.col("main")), "open"
    )


def _filter_by_similarity_bound(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Keep members whose Jaccard similarity to another component in their group could reach `percent`.

    The intersection of such a pair is at most the member's `shared` count. The other document adds
    to the union at least its own unshared shingles, and at least its size minus the intersection.
    """
    size = F.col("n_shingles")
    shared = F.col("shared")
    member_stats = members.join(
        _count_cross_component_shingles(members, sets), "doc_id"
    )
    min_aggs = F.min(size - shared).alias("least_unshared"), F.min(size).alias(
        "least_size"
    )
    min_union_size = size + F.greatest("least_unshared", F.col("least_size") - shared)
    candidates = member_stats.join(
        materialize_group_aggregates(member_stats, "pivot", *min_aggs), "pivot"
    ).filter(100 * shared >= percent * min_union_size)
    return materialize(candidates.select(*members.columns).distinct(), "reachable")


def _count_cross_component_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Count how many of each member's `n_shingles` are `shared` with other components."""
    roots = materialize(members.select("doc_id", "root").distinct(), "roots")
    postings = sets.join(broadcast_if_small(roots), "doc_id").select(
        "doc_id", "root", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("are_several")
    )
    shared_shingles = materialize(
        shingle_flags.filter("are_several").select("shingle"), "spanning"
    )
    shared_postings = postings.join(
        broadcast_if_small(shared_shingles), "shingle", "left_semi"
    )
    counts = shared_postings.groupBy("doc_id", "n_shingles").agg(
        F.count("*").alias("shared")
    )
    return materialize(counts, "shared")


def _compare(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Compare each group's probe side with its members and return the near-duplicate edges.

    Each group is tiled into a grid, with one row per probe block and one column per member block.
    """

    def count_blocks(weight: Column) -> Column:
        return ceil_div(F.sum(weight), block_weight)

    grids = members.groupBy("pivot").agg(
        count_blocks(F.when(F.col("is_prober"), F.col("weight"))).alias("rows"),
        count_blocks(F.col("weight")).alias("columns"),
    )
    width, tile = F.col("columns"), F.col("tile")
    row = F.pmod(F.xxhash64("doc_id"), "rows")
    column = F.pmod(F.xxhash64("doc_id"), width)
    target_tiles = F.sequence(column, F.col("rows") * width - 1, width)
    probe_tiles = F.sequence(row * width, (row + 1) * width - 1)
    tiles = F.when(
        F.col("is_prober"), F.array_union(target_tiles, probe_tiles)
    ).otherwise(target_tiles)
    return (
        members.join(materialize(grids.filter("rows > 0"), "grids"), "pivot")
        .withColumn("tile", F.explode(tiles))
        .withColumn("is_probe", F.col("is_prober") & (div(tile, width) == row))
        .withColumn("is_target", tile % width == column)
        .join(sets.drop("digest"), "doc_id")
        .groupBy("pivot", "tile")
        .applyInArrow(lambda table: similarity.link(table), "node bigint, root bigint")
    )
