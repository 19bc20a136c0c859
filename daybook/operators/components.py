"""Connected components by alternating large-star and small-star passes.

Every edge points from a node to a smaller one. Each pass redirects edges towards the smallest
neighbour without increasing the edge count, until each component is a star around its smallest
node. Even a long chain converges in a logarithmic number of passes. See Kiveris et al., "Connected
components in MapReduce and beyond", SoCC 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join
from daybook.session import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node in its ``component``.

    Nodes that have only self-loops are omitted.
    """
    non_loops = edges.filter(F.col("a") != F.col("b"))
    links = non_loops.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    )
    with scratch_tables(edges.sparkSession, "links") as store:
        links = store(links.distinct())
        while not _is_star_forest(links):
            links = store(_small_star(store(_large_star(links))))
        roots = links.select(F.col("component").alias("node"), "component").distinct()
        return materialize(links.unionByName(roots), "components")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "component")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def _min_targets(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its target points to, if any."""
    next_hops = _min_targets(edges).withColumnRenamed("node", "component")
    joined = lookup_join(edges, next_hops, "component", "left")
    return joined.select("node", F.coalesce("least", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other targets to its smallest target."""
    joined = lookup_join(edges, _min_targets(edges), "node")
    source_node = F.coalesce(F.nullif("component", "least"), "node")
    return joined.select(
        source_node.alias("node"), F.col("least").alias("component")
    ).distinct()
