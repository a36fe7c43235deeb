"""Pairwise comparison within arbitrarily large buckets, using tasks of bounded size.

Input rows have a ``bucket``, a ``member`` id unique within that bucket, and a ``load``: the
fraction of a block's capacity the member uses. A bucket with a total load above 1 is
hash-partitioned into blocks, and a *tile* consists of one or two blocks. Pairs are generated only
inside the task that processes a tile and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.operators.joins import join_on
from siltworks.scratch import Workspace, compact_partitions

TILE_KEY = ("bucket", "first_block", "second_block")


def covering_tiles(members: DataFrame, steps: Workspace) -> DataFrame:
    """Replicate ``members`` into tiles that cover each pair in a bucket once, adding ``block``.

    Members with the same non-null ``clique`` need not be compared. A bucket's largest clique gets
    dedicated blocks that are never paired with each other, so its cost is linear in its size.
    """
    load, clique = F.col("load"), F.col("clique")
    clique_loads = members.groupBy("bucket", "clique").agg(F.sum(load).alias("load"))
    bucket_loads = clique_loads.groupBy("bucket").agg(
        F.sum(load).alias("load"),
        F.max(F.when(clique.isNotNull(), F.struct(load, clique))).alias("largest"),
    )
    largest_clique_load = F.coalesce("largest.load", F.lit(0))
    oversized_df = bucket_loads.filter(load > 1).select(
        "bucket",
        F.col("largest.clique").alias("settled"),
        F.ceil(load - largest_clique_load).alias("open_blocks"),
        F.ceil(largest_clique_load).alias("settled_blocks"),
    )
    plan_df = join_on(
        members, steps.spool(compact_partitions(oversized_df)), ["bucket"], "left"
    )
    plan_df = plan_df.fillna({"open_blocks": 1, "settled_blocks": 0})

    other_blocks = F.col("open_blocks")
    clique_blocks = F.col("settled_blocks")
    in_largest_clique = clique == F.col("settled")
    block = F.when(in_largest_clique, other_blocks + _block(clique_blocks)).otherwise(
        _block(other_blocks)
    )
    num_tiles = F.when(in_largest_clique, other_blocks).otherwise(
        other_blocks + clique_blocks
    )
    replicated_df = plan_df.filter(other_blocks > 0).select(
        *members.columns,
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("partner"),
    )
    return _assign_tile(replicated_df, "block", "partner").drop("partner")


def compare_in_buckets(
    members: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
    assign_cliques: Callable[[DataFrame, DataFrame], DataFrame],
    steps: Workspace,
) -> DataFrame:
    """Run ``compare`` on tiled rows and return all matches, when cliques are not known up front.

    The first pass compares members within each block and against the member whose id equals the
    bucket id. This fully covers single-block buckets. For oversized buckets,
    ``assign_cliques(members, matches)`` derives cliques from those matches, and may also drop
    members that cannot match any other. A second pass then covers all remaining pairs.
    """
    block_counts = members.groupBy("bucket").agg(F.ceil(F.sum("load")).alias("blocks"))
    oversized_df = steps.spool(compact_partitions(block_counts.filter("blocks > 1")))
    blocks = F.coalesce("blocks", F.lit(1))
    is_representative = F.col("member") == F.col("bucket")
    block_ids = F.when(is_representative, F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(_block(blocks))
    )
    plan_df = join_on(members, oversized_df, ["bucket"], "left")
    block_members = plan_df.select(
        *members.columns,
        F.explode(block_ids).alias("block"),
        F.lit(None).cast("long").alias("clique"),
    )
    matches = steps.spool(compare(_assign_tile(block_members, "block", "block")))
    if oversized_df.isEmpty():
        return matches
    remaining_df = assign_cliques(
        join_on(members, oversized_df, ["bucket"], "semi"), matches
    )
    tiles = covering_tiles(steps.spool(compact_partitions(remaining_df)), steps)
    return matches.unionByName(steps.spool(compare(tiles)))


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "member"), blocks)


def _assign_tile(df: DataFrame, *blocks: str) -> DataFrame:
    return df.withColumns(
        {"first_block": F.least(*blocks), "second_block": F.greatest(*blocks)}
    )
