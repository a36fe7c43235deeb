"""Cluster duplicates by computing the connected components of the duplicate graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.tasks import Columns, map_groups
from siltworks.operators.components import is_star_forest, large_star
from siltworks.operators.joins import join_on
from siltworks.scratch import Workspace, compact_partitions

EDGE_SCHEMA = "high long, low long"
EDGES_PER_GROUP = 1_000_000


def with_connected_components(
    df: DataFrame,
    id_column: str,
    input_edges: DataFrame,
    steps: Workspace,
    links_per_group: int = EDGES_PER_GROUP,
) -> DataFrame:
    """Add ``component_id``: the smallest ID reachable through ``input_edges(high, low)``.

    Each iteration hash-partitions the edges by their higher endpoint into groups of bounded size,
    which spreads out large components, and contracts each group in memory. A large-star step then
    merges the results across groups, until every edge points directly to the smallest ID.
    """
    edges = input_edges.select("high", "low").filter("high > low")
    while True:
        edges = steps.spool(compact_partitions(edges.distinct()))
        num_groups = edges.count() // links_per_group + 1
        grouped_edges = edges.withColumn(
            "group", F.pmod(F.xxhash64("high"), F.lit(num_groups))
        )
        edges = steps.spool(
            compact_partitions(
                map_groups(grouped_edges, ["group"], _contract_edges, EDGE_SCHEMA)
            )
        )
        if num_groups == 1 or is_star_forest(edges):
            break
        edges = large_star(edges)
    components_df = edges.select(
        F.col("high").alias(id_column), F.col("low").alias("component_id")
    )
    joined_df = join_on(df, components_df, [id_column], "left")
    return joined_df.withColumn("component_id", F.coalesce("component_id", id_column))


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Return one edge from each non-root ID to the smallest ID in its connected component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = ids != ids[parents]
    return {"high": ids[is_non_root], "low": ids[parents][is_non_root]}


def _contract_edges(edges: pa.Table) -> Columns:
    return spanning_edges(edges["high"].to_numpy(), edges["low"].to_numpy())
