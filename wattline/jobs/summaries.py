"""Persist compact fleet summaries for later use: sketches and cluster profiles."""

from pyspark.sql import DataFrame

from wattline.models.profiles import (
    compute_centroid_distances,
    compute_centroids,
    cluster_load_profiles,
)
from wattline.operators.fleet import build_daily_meter_sketches
from wattline.sources.writing import overwrite_partitions, build_fast_writer, store


def store_meter_sketches(readings: DataFrame, path: str) -> DataFrame:
    """Write daily active-meter sketches, and return the sketches of all stored days.

    The input must cover whole days. Only their partitions are overwritten, so a daily run needs
    to read only the new day.
    """
    sketches = build_daily_meter_sketches(readings)
    writer = build_fast_writer(sketches.hint("rebalance", "utc_date")).partitionBy(
        "utc_date"
    )
    overwrite_partitions(writer, path)
    return readings.sparkSession.read.schema(sketches.schema).parquet(path)


def store_load_clusters(
    readings: DataFrame, path: str, num_clusters: int = 5
) -> DataFrame:
    """Write the load profile centroids, and return each meter's cluster and centroid distance."""
    assignments = cluster_load_profiles(readings, num_clusters)
    return compute_centroid_distances(
        assignments, store(compute_centroids(assignments), path)
    )
