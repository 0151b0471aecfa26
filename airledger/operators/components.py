"""Connected components of a graph represented as an edge DataFrame.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). The edge count never grows, and a chain of n nodes takes about log n iterations. Neighbours are
aggregated to their minimum and never collected into a list, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import skew_aware_join
from airledger.sources.scratch import checkpoint_and_release_shuffles


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same type. Direction, duplicates and self-loops are ignored.
    """
    directed_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    while True:
        directed_edges = checkpoint_and_release_shuffles(
            directed_edges.filter(F.col("node") != F.col("root")).distinct()
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour. Edges point from larger to smaller nodes, so local minima are omitted."""
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_aware_join(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return skew_aware_join(edges, _min_neighbours(edges), ["node"]).select(
        source_node.alias("node"), F.col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.min("end") == 0) & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
