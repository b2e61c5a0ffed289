"""Approximate nearest neighbour search with measured recall.

Points are sorted by their nearest random pivots (a permutation-prefix ordering; Esuli, 2012),
and each is compared with nearby points in that ordering. The cost per point is constant
regardless of local density, even with millions of identical points. Orderings with new pivots
are added until recall is sufficient, measured against an exact search for a sample of probes.
"""

import itertools
import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.plans.parallel import ship_library
from wattline.sources.workspace import materialize

log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "id string, peer string, distance double"

_ORDERINGS_PER_PASS = 4
_MAX_PIVOTS = 1024
_PREFIX_LENGTH = 6
_BLOCKS_PER_TASK = 32
_NUM_PROBES = 400
_DISTANCE_TOLERANCE = 1e-9

# Early stopping: the search has stalled if recall gains less than the minimum over this many passes.
_EARLY_STOPPING_PASSES = 5
_MIN_RECALL_GAIN = 0.002


def find_nearest_neighbours(
    points: DataFrame,
    count: int,
    target_recall: float = 0.97,
    min_recall: float = 0.9,
    block_size: int = 256,
) -> DataFrame:
    """Find `count` approximate neighbours (`peer`) per `id`, with exact `distance` and `rank`.

    `points` must have a unique string `id` and an array `vector`, and is scanned several times.
    Recall is the fraction of peers no farther away than the true k-th nearest neighbour. Passes
    continue until recall reaches `target_recall` or stalls. Raises RuntimeError only if it stalls
    below `min_recall`.
    """
    if (num_points := points.count()) < 2:
        return points.sparkSession.createDataFrame([], f"{_CANDIDATE_SCHEMA}, rank int")
    ship_library(points.sparkSession)
    radii_df = materialize(_compute_exact_knn_radii(points, count), "probe-radii")
    neighbours_df = None
    recalls = [0.0] * _EARLY_STOPPING_PASSES
    for pass_index in itertools.count():
        candidates_df = _generate_candidates(
            _sort_by_pivots(points, num_points, block_size, pass_index),
            count,
            block_size,
        )
        if neighbours_df is not None:
            candidates_df = candidates_df.unionByName(neighbours_df.drop("rank"))
        neighbours_df = materialize(_select_top_k(candidates_df, count), "neighbours")
        recalls.append(_estimate_recall(neighbours_df, radii_df))
        log.info(
            "neighbour search pass %d: %.1f%% accurate",
            pass_index + 1,
            100 * recalls[-1],
        )
        has_stalled = (
            recalls[-1] - recalls[-1 - _EARLY_STOPPING_PASSES] < _MIN_RECALL_GAIN
        )
        if has_stalled and recalls[-1] < min_recall:
            raise RuntimeError(
                f"neighbour search stalled at an accuracy of {recalls[-1]:.3f}"
            )
        has_converged = has_stalled or recalls[-1] >= target_recall
        if has_converged and neighbours_df.count() == num_points * min(
            count, num_points - 1
        ):
            return neighbours_df


def _sample_points(points: DataFrame, sample_size: int, seed: int) -> pd.DataFrame:
    return points.orderBy(F.xxhash64("id", F.lit(seed))).limit(sample_size).toPandas()


def _sort_by_pivots(
    points: DataFrame, num_points: int, block_size: int, seed: int
) -> DataFrame:
    """Replicate each point per `order` and sort so points in the same pivot cell are adjacent."""
    pivots_per_order = min(_MAX_PIVOTS, max(_PREFIX_LENGTH, num_points // block_size))
    pivots = _to_matrix(
        _sample_points(points, pivots_per_order * _ORDERINGS_PER_PASS, seed)
    )
    pivot_sets = np.array_split(pivots, min(_ORDERINGS_PER_PASS, len(pivots)))
    assigned_df = points.mapInPandas(
        partial(_assign_pivot_cells, pivot_sets=pivot_sets),
        "id string, vector array<double>, order int, cell bigint",
    )
    num_blocks = math.ceil(num_points * len(pivot_sets) / block_size)
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_blocks / _BLOCKS_PER_TASK),
        min(num_cores, num_blocks // 4),
        len(pivot_sets),
    )
    sort_cols = ["order", "cell", "id"]
    return assigned_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)


def _generate_candidates(
    sorted_df: DataFrame, count: int, block_size: int
) -> DataFrame:
    search_fn = partial(_search_blocks, count=count, block_size=block_size)
    return sorted_df.mapInPandas(search_fn, _CANDIDATE_SCHEMA)


def _select_top_k(candidates_df: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy("distance", "peer")
    return (
        candidates_df.repartition("id")
        .groupBy("id", "peer")
        .agg(F.min("distance").alias("distance"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= count)
    )


def _compute_exact_knn_radii(points: DataFrame, count: int) -> DataFrame:
    """Compute the exact distance to the k-th nearest neighbour for a fixed-size probe sample."""
    search_fn = partial(
        _search_probes, probes=_sample_points(points, _NUM_PROBES, seed=-1), count=count
    )
    rank_window = Window.partitionBy("id").orderBy("distance")
    return (
        points.mapInPandas(search_fn, _CANDIDATE_SCHEMA)
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= count)
        .groupBy("id")
        .agg(F.max("distance").alias("radius"))
    )


def _estimate_recall(neighbours_df: DataFrame, radii_df: DataFrame) -> float:
    is_within_radius = F.col("distance") <= F.col("radius") + _DISTANCE_TOLERANCE
    return (
        neighbours_df.join(F.broadcast(radii_df), "id")
        .agg(F.avg(is_within_radius.cast("int")))
        .first()[0]
        or 0.0
    )


def _to_matrix(points: pd.DataFrame) -> np.ndarray:
    return np.array(points["vector"].tolist(), dtype=float)


def _shifted_squared_distances(
    queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute squared distances minus each query's squared norm, which preserves the ranking."""
    return (candidates**2).sum(axis=1) - 2 * queries @ candidates.T


def _assign_pivot_cells(
    batches: Iterator[pd.DataFrame], pivot_sets: list[np.ndarray]
) -> Iterator[pd.DataFrame]:
    for points in batches:
        vectors = _to_matrix(points)
        for order, pivots in enumerate(pivot_sets):
            prefix = np.argsort(_shifted_squared_distances(vectors, pivots), axis=1)[
                :, :_PREFIX_LENGTH
            ]
            cell = prefix @ _MAX_PIVOTS ** np.arange(prefix.shape[1])[::-1]
            yield points.assign(order=order, cell=cell)


def _search_blocks(
    batches: Iterator[pd.DataFrame], count: int, block_size: int
) -> Iterator[pd.DataFrame]:
    """Compare each block of a sorted partition with itself and half a block on either side."""
    pdfs = list(batches)
    overlap = block_size // 2
    for _, points in pd.concat(pdfs).groupby("order") if pdfs else ():
        for start in range(0, len(points), block_size):
            end = start + block_size
            candidates = points.iloc[max(0, start - overlap) : end + overlap]
            yield _brute_force_knn(points.iloc[start:end], candidates, count)


def _search_probes(
    batches: Iterator[pd.DataFrame], probes: pd.DataFrame, count: int
) -> Iterator[pd.DataFrame]:
    for points in batches:
        yield _brute_force_knn(probes, points, count)


def _brute_force_knn(
    queries: pd.DataFrame, candidates: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Find each query's nearest candidates, taking one extra because a query may match itself."""
    query_vectors = _to_matrix(queries)
    candidate_vectors = _to_matrix(candidates)
    k = min(count + 1, len(candidates))
    nearest_indices = np.argpartition(
        _shifted_squared_distances(query_vectors, candidate_vectors), k - 1, axis=1
    )[:, :k]
    pairs = pd.DataFrame(
        {
            "id": queries["id"].to_numpy().repeat(k),
            "peer": candidates["id"].to_numpy()[nearest_indices].ravel(),
            "distance": np.linalg.norm(
                query_vectors[:, None] - candidate_vectors[nearest_indices], axis=2
            ).ravel(),
        }
    )
    return pairs[pairs["id"] != pairs["peer"]]
