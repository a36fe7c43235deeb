"""Exact percentiles without holding a group's values in one task's memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.operators.joins import join_on
from siltworks.operators.ordered import running_total
from siltworks.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Return ``value_count`` and one column per percentile for each key, ignoring null values.

    ``percentiles`` maps output column names to fractions ``p``. A percentile is the value at
    position ``p * (n - 1)`` among the ``n`` sorted values, linearly interpolated, or the lower
    value if ``interpolate`` is false. It is derived from each distinct value's cumulative count.
    """
    counts = materialize(
        df.filter(F.col(column).isNotNull()).groupBy(*keys, column).count()
    )
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("value_count"))
    cumulative_df = join_on(
        running_total(counts, keys, [column], "count", "_up_to"), totals, keys
    )
    return cumulative_df.groupBy(*keys, "value_count").agg(
        *(
            _percentile(column, p, interpolate).alias(name)
            for name, p in percentiles.items()
        )
    )


def _percentile(column: str, fraction: float, interpolate: bool) -> Column:
    position = (F.col("value_count") - 1) * fraction
    lower, upper = (
        F.min(F.when(F.col("_up_to") > index, F.col(column)))
        for index in (F.floor(position), F.ceil(position))
    )
    if not interpolate:
        return lower
    weight = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
