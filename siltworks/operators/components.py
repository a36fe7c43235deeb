"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is polylogarithmic in the number of nodes, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.operators.joins import join_on
from siltworks.scratch import spool


def connected_components(df: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Return ``(node_col, group)`` for nodes transitively connected by shared ``link_col`` values.

    ``group`` is the smallest node in the component; that node has no row of its own. Each node
    is connected to the smallest node sharing its link, so a link with n nodes yields n - 1 edges.
    """
    pairs = df.select(node_col, link_col).dropna()
    min_nodes = pairs.groupBy(link_col).agg(F.min(node_col).alias("low"))
    edges = join_on(pairs, min_nodes, [link_col]).select(
        F.col(node_col).alias("high"), "low"
    )
    edges = spool(edges.filter("high > low").distinct())
    while not is_star_forest(edges):
        edges = spool(_small_star(large_star(edges)))
    return edges.select(F.col("high").alias(node_col), F.col("low").alias("group"))


def is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    nodes = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = nodes.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return degrees.filter("leaf AND degree > 1").isEmpty()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = join_on(edges, min_neighbours, ["low"], "left")
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_on(edges, _smallest_neighbours(edges), ["high"])
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
