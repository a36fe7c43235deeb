"""Traverse token-linked chains of any length, such as paginated API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.operators.joins import join_on
from siltworks.scratch import materialize, spool

SHORT_CHAIN_THRESHOLD = 256


def walk_chains(
    links: DataFrame,
    keys: Sequence[str],
    token_col: str,
    next_token_col: str,
    short_chain_threshold: int = SHORT_CHAIN_THRESHOLD,
) -> DataFrame:
    """Return the links reachable from each key's null-token link by following ``next_token_col``.

    ``links`` must have one row per key and token. Adds a zero-based ``position`` and a
    ``stop_reason``, which is set only on a chain's last link: ``end`` if it has no next token,
    ``loop`` if the next token was already visited, or ``unanswered`` if no link has that token.

    Keys with at most ``short_chain_threshold`` links are collected into an array and traversed in
    one row. Longer chains use pointer-doubling joins, so no single task has to hold an entire one.
    """
    links = materialize(links)
    long_keys = (
        links.groupBy(*keys)
        .count()
        .filter(F.col("count") > short_chain_threshold)
        .drop("count")
    )
    if long_keys.isEmpty():
        visited_df = _walk_in_arrays(links, keys, token_col, next_token_col)
    else:
        short_chains, long_chains = (
            join_on(links, long_keys, keys, how) for how in ("anti", "semi")
        )
        visited_df = _walk_in_arrays(
            short_chains, keys, token_col, next_token_col
        ).unionByName(
            _walk_by_pointer_doubling(long_chains, keys, token_col, next_token_col)
        )
    stop_reason = (
        F.when(F.col(next_token_col).isNull(), "end")
        .when(F.col("_continues"), "loop")
        .otherwise("unanswered")
    )
    return visited_df.select(
        *links.columns,
        "position",
        F.when(F.col("_is_last"), stop_reason).alias("stop_reason"),
    )


def _walk_in_arrays(
    links: DataFrame, keys: Sequence[str], token_col: str, next_token_col: str
) -> DataFrame:
    """Collect each key's links into an array and traverse the chain by index."""
    value_cols = [name for name in links.columns if name not in (*keys, token_col)]
    # Sorting puts the null token, the head of the chain, at index 1.
    grouped_df = (
        links.groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(token_col, *value_cols))).alias(
                "_links"
            )
        )
        .withColumn("_tokens", F.col("_links")[token_col])
        .filter("_tokens[0] IS NULL")
    )
    successors = F.transform(
        F.col("_links")[next_token_col],
        lambda token: F.nullif(
            F.array_position("_tokens", token).cast("int"), F.lit(0)
        ),
    )

    def extend_path(path: Column, _: Column) -> Column:
        successor = F.element_at("_successors", F.element_at(path, -1))
        is_unvisited = ~F.array_contains(path, successor)
        return F.when(is_unvisited, F.array_append(path, successor)).otherwise(path)

    visited_df = (
        grouped_df.withColumn("_successors", successors)
        .withColumn(
            "_path",
            F.aggregate("_successors", F.lit([1]).cast("array<int>"), extend_path),
        )
        .select(*keys, F.inline(F.transform("_path", _path_entry)))
    )
    return visited_df.select(*keys, "_link.*", "position", "_is_last", "_continues")


def _path_entry(index: Column, position: Column) -> Column:
    return F.struct(
        F.element_at("_links", index).alias("_link"),
        position.alias("position"),
        (position == F.size("_path") - 1).alias("_is_last"),
        F.element_at("_successors", index).isNotNull().alias("_continues"),
    )


def _walk_by_pointer_doubling(
    links: DataFrame, keys: Sequence[str], token_col: str, next_token_col: str
) -> DataFrame:
    """Traverse the first 2, 4, 8, ... links of every chain until no more are reachable."""
    nodes = spool(links.withColumn("_node", F.monotonically_increasing_id()))
    targets = nodes.filter(F.col(token_col).isNotNull()).select(
        *keys, F.col(token_col).alias(next_token_col), F.col("_node").alias("_to")
    )
    successors = spool(
        join_on(nodes, targets, [*keys, next_token_col]).select("_node", "_to")
    )

    visited_df = nodes.filter(F.col(token_col).isNull()).select(
        "_node", F.lit(0).alias("position")
    )
    pointers, stride = successors, 1
    while True:
        frontier = join_on(visited_df, pointers, ["_node"]).select(
            F.col("_to").alias("_node"), (F.col("position") + stride).alias("position")
        )
        visited_df = spool(
            visited_df.union(frontier)
            .groupBy("_node")
            .agg(F.min("position").alias("position"))
        )
        stride *= 2
        if visited_df.filter(F.col("position") == stride - 1).isEmpty():
            break
        next_hops = pointers.selectExpr("_node AS _to", "_to AS _beyond")
        pointers = spool(
            join_on(pointers, next_hops, ["_to"]).selectExpr("_node", "_beyond AS _to")
        )

    next_positions = visited_df.selectExpr("_node AS _to", "position AS _next_position")
    result_df = join_on(nodes, visited_df, ["_node"])
    result_df = join_on(
        result_df, join_on(successors, next_positions, ["_to"]), ["_node"], "left"
    )
    return result_df.select(
        *links.columns,
        "position",
        F.expr("NOT _next_position <=> position + 1").alias("_is_last"),
        F.col("_to").isNotNull().alias("_continues"),
    )
