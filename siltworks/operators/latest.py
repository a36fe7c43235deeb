"""Per-key deduplication and top-N operators that reduce hot keys map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltworks.operators.joins import join_on
from siltworks.scratch import with_size_statistics


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate to one row per key, keeping the greatest by ``order_by``. Nulls sort lowest.

    The remaining columns break ties, so the result is deterministic. Each keyword argument adds
    or replaces a column with that aggregate, computed over all rows of the key.
    """
    sort_exprs = [
        F.col(term) if isinstance(term, str) else term.alias(f"_rank{index}")
        for index, term in enumerate(order_by)
    ]
    sort_cols = {term for term in order_by if isinstance(term, str)}
    value_cols = [name for name in df.columns if name not in (*keys, *aggregates)]
    latest = F.max(
        F.struct(*sort_exprs, *(name for name in value_cols if name not in sort_cols))
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_winner"), *agg_exprs)
        .selectExpr(
            *(
                f"_winner.`{name}`" if name in value_cols else f"`{name}`"
                for name in df.columns
            ),
            *(name for name in aggregates if name not in df.columns),
        )
    )


def max_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the maximum of ``column`` for each key."""
    return df.groupBy(*keys).agg(F.max(column).alias(column))


def filter_max_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Keep all rows with their key's maximum ``column``, dropping those with a null key or value.

    Only keys with more than one distinct value are joined back. If there are few enough to
    broadcast, ``df`` is not shuffled.
    """
    valid_df = df.dropna(subset=[*keys, column])
    bounds = valid_df.groupBy(*keys).agg(
        F.min(column).alias("_lowest"), F.max(column).alias("_highest")
    )
    joined_df = join_on(
        valid_df,
        with_size_statistics(bounds.filter("_lowest < _highest")),
        keys,
        "left",
    )
    return joined_df.filter(F.col(column) == F.coalesce("_highest", column)).drop(
        "_lowest", "_highest"
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each key's first ``limit`` rows by ``order_by``, numbered from 1 in ``position``.

    Spark also applies the limit in each map task, so few rows are shuffled even for a hot key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
