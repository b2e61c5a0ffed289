"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length. Neighbours are processed with an aggregation
and a join, so a node's adjacency list is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.plans.keys import materialize_group_aggregates
from wattline.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node id in its connected component.

    `edges` must have two columns of node ids. Nodes that are their own root are omitted.
    """
    src, dst = edges.columns
    edges_df = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        edges_df = materialize(
            edges_df.filter(F.col("node") != F.col("root")).distinct(), "components"
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check convergence: every node that has a smaller neighbour must have degree 1."""
    grouped_edges = _symmetrize_edges(edges).groupBy("centre")
    degrees_df = grouped_edges.agg(
        F.min("neighbour").alias("smallest"), F.count("*").alias("degree")
    )
    return degrees_df.filter(
        (F.col("smallest") < F.col("centre")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbour_df = materialize_group_aggregates(edges, "node", F.min("root")).toDF(
        "centre", "smallest"
    )
    return (
        edges.withColumnRenamed("root", "centre")
        .join(min_neighbour_df, "centre", "left")
        .select("node", F.coalesce("smallest", "centre").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = materialize_group_aggregates(
        edges, "node", F.min("root").alias("smallest")
    )
    neighbours_df = edges.join(min_neighbour_df, "node").select("root", "smallest")
    return neighbours_df.union(min_neighbour_df).toDF("node", "root")
