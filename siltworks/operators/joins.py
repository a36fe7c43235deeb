"""Equi-joins compatible with Spark's skew join optimization, and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = True,
) -> DataFrame:
    """Join on ``keys``, returning the left columns in order, then the right non-key columns.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. If ``nulls_match`` is false, null keys
    never match, and their rows are salted so that they do not all land in one partition.

    Adaptive query execution splits a hot key only when both sides come directly from a shuffle,
    which is not the case if one was just grouped by the join keys. A null-safe comparison forces
    a shuffle on both sides, so it is used in either mode. Spark's size check decides whether to
    broadcast the right side instead.
    """
    if not nulls_match:
        has_null = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
        salted_left = left.withColumn(
            "_spread", F.when(has_null, F.xxhash64("*")).otherwise(0)
        )
        valid_right = right.dropna(subset=list(keys)).withColumn(
            "_spread", has_null.cast("long")
        )
        return join_on(salted_left, valid_right, [*keys, "_spread"], how).drop(
            "_spread"
        )
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply :func:`union_all` to named DataFrames, prepending the source name as ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
