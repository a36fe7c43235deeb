"""Rollup aggregations with named subtotal levels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_by_levels(
    df: DataFrame, levels: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Compute a grand ``total`` row and subtotals for each ``level``.

    ``levels`` maps each level's name, coarsest first, to the grouping key it adds. Keys below a
    row's level are null. ``df`` is scanned once per level, so pre-aggregate and materialize it.
    Unlike Spark SQL's ``ROLLUP``, this returns a total row even for empty input.
    """
    keys = list(levels.values())
    result = df.agg(*aggregates)
    measures = result.columns
    result = result.withColumn("level", F.lit("total"))
    for depth, level in enumerate(levels, start=1):
        subtotals = (
            df.groupBy(*keys[:depth]).agg(*aggregates).withColumn("level", F.lit(level))
        )
        result = result.unionByName(subtotals, allowMissingColumns=True)
    return result.select("level", *keys, *measures)
