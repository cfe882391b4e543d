"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
grows, and the number of iterations is logarithmic in path length. Neighbourhoods are only aggregated to their minimum,
so the edges of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import lookup
from waybill.sources.scratch import materialize, release


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node id in its component. Roots have no row of their own.

    ``raw_edges`` has two columns of node ids. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    oriented_edges = raw_edges.select(
        F.greatest(*raw_edges.columns).alias("high"),
        F.least(*raw_edges.columns).alias("low"),
    )
    edges = materialize(oriented_edges.filter("high != low").distinct(), "edges")
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)), "edges")
        release(previous_edges)
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if it has one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other lower neighbours to the node's minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, _min_neighbours(edges), "high")
        .select(new_high, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
            "node", "is_high"
        )
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("is_high").alias("has_lower")
    )
    return degrees.filter("has_lower AND degree > 1").isEmpty()
