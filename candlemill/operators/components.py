"""Connected components of an undirected graph.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Alternating
large-star and small-star steps turn every component into a star centred on its minimum node. They
converge in a polylogarithmic number of iterations regardless of graph diameter, and never collect
a component into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.skew import join_lookup
from candlemill.sources.scratch import truncate_lineage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, returned as ``lower``.

    ``edges`` has the same two columns, with ``lower`` less than ``node``. The result has no row for
    a component's minimum node.
    """
    edges = edges.select("node", "lower")
    while True:
        edges = truncate_lineage(_large_star(edges))
        if _is_star_forest(edges):
            return edges
        edges = truncate_lineage(_small_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    joined = join_lookup(
        edges, min_neighbours.withColumnRenamed("node", "lower"), ["lower"], "left"
    )
    return joined.select(
        "node", F.coalesce("lowest", "lower").alias("lower")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    other_edges = join_lookup(edges, min_neighbours, ["node"]).filter(
        F.col("lower") != F.col("lowest")
    )
    return (
        min_neighbours.union(other_edges.select("lower", "lowest"))
        .toDF("node", "lower")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("lower", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.filter("is_upper = 1 AND n > 1").isEmpty()
