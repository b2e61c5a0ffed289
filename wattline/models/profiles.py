"""Daily load profiles, with nearest-neighbour search and k-means consumer segmentation."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.timestamps import hour_of_day
from wattline.operators.filters import having
from wattline.plans.neighbours import find_nearest_neighbours
from wattline.plans.parallel import map_concurrently
from wattline.sources.workspace import materialize

HOURS = range(24)


def build_load_profiles(readings: DataFrame) -> DataFrame:
    """Return each meter's L2-normalized mean power by UTC hour of day, and its `peak_hour`.

    Meters with a missing hour of day or an all-zero profile are excluded.
    """
    sorted_by_hour = F.array_sort(F.collect_list(F.struct("hour", "mean")))
    means = F.col("means")
    return (
        having(readings, "power")
        .groupBy("meter_id", hour_of_day("ts").alias("hour"))
        .agg(F.avg("power").alias("mean"))
        .groupBy("meter_id")
        .agg(
            sorted_by_hour["mean"].alias("means"),
            F.sqrt(F.sum(F.col("mean") ** 2)).alias("length"),
        )
        .filter((F.size(means) == len(HOURS)) & (F.col("length") > 0))
        .select(
            "meter_id",
            F.transform(means, lambda mean: mean / F.col("length")).alias("profile"),
            (F.array_position(means, F.array_max(means)) - 1)
            .cast("int")
            .alias("peak_hour"),
        )
    )


def find_similar_meters(readings: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find the nearest neighbours by load profile for each meter that has a profile."""
    vectors = build_load_profiles(readings).select(
        F.col("meter_id").alias("id"), F.col("profile").alias("vector")
    )
    return find_nearest_neighbours(
        materialize(vectors, "profiles"), num_neighbours
    ).select(
        F.col("id").alias("meter_id"),
        F.col("rank").alias("peer_rank"),
        F.col("peer").alias("peer_id"),
        "distance",
    )


def cluster_load_profiles(
    readings: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return the load profiles with a `cluster_id` from the lowest-cost k-means run."""
    profiles = materialize(build_load_profiles(readings), "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    return (
        _fit_best_kmeans(features_df, num_clusters, num_runs)
        .transform(features_df)
        .drop("features")
    )


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute the `meter_count` and centroid (`mean_profile`) of each cluster."""
    return assignments.groupBy("cluster_id").agg(
        F.count("*").alias("meter_count"),
        F.array(*[F.avg(F.col("profile")[hour]) for hour in HOURS]).alias(
            "mean_profile"
        ),
    )


def compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return each meter's cluster, peak hour and Euclidean distance to its cluster centroid."""
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "meter_id",
        "cluster_id",
        "peak_hour",
        _euclidean_distance("profile", "mean_profile").alias("distance"),
    )


def _fit_best_kmeans(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # The default solver fails if there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            predictionCol="cluster_id", k=num_clusters, maxIter=100, solver="row"
        )
        return kmeans.setSeed(seed).fit(profiles)

    models = map_concurrently(profiles.sparkSession, fit, range(num_runs))
    return min(models, key=lambda model: model.summary.trainingCost)


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = F.zip_with(left_col, right_col, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
