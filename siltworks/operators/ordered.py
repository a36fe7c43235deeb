"""Row numbers and running totals that stay parallel under data skew.

A window sends all rows of a key to one task. That is the fastest plan for regular keys, so they
use it. Hot keys are range-partitioned by sort order instead; each range is summed in its own task
and offset by the totals of the preceding ranges. Both paths give the same result, so hot key
detection affects only performance. Sort order is ascending, with nulls first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siltworks.operators.joins import join_on
from siltworks.scratch import materialize

SAMPLE_FRACTION = 0.01
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1024


def hot_keys(
    sample_df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> list[int]:
    """Return the hashes of keys estimated to have at least ``min_rows`` rows.

    ``sample_df`` must be a ``SAMPLE_FRACTION`` sample. At most the ``MAX_HOT_KEYS`` largest keys
    are returned; any key beyond that limit holds less than 0.1% of the rows.
    """
    counts = sample_df.groupBy(F.xxhash64(*keys).alias("key")).count()
    top_keys = counts.filter(F.col("count") >= min_rows * SAMPLE_FRACTION).orderBy(
        F.desc("count")
    )
    return [row.key for row in top_keys.take(MAX_HOT_KEYS)]


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    name: str,
    *,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Add column ``name`` with the per-key cumulative sum of the non-null ``value_col``.

    ``hot`` is the result of :func:`hot_keys`. If omitted, ``df`` is evaluated again to sample it.
    """
    regular_df, hot_df = _split_hot_keys(df, keys, hot)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    result = regular_df.withColumn(
        name, F.sum(value_col).over(_cumulative_window(window))
    )
    if hot_df is None:
        return result
    return result.unionByName(
        _running_total_by_range(hot_df, keys, order_by, F.col(value_col), name)
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    *,
    previous: Sequence[str] = (),
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Add the bigint column ``name``, which numbers each key's rows from 1 by ``order_by``.

    For each column in ``previous``, ``previous_<column>`` holds its value lagged by one row.
    See :func:`running_total` for ``hot``.
    """
    regular_df, hot_df = _split_hot_keys(df, keys, hot)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    result = regular_df.select(
        "*",
        F.row_number().over(window).cast("bigint").alias(name),
        *(
            F.lag(column).over(window).alias(f"previous_{column}")
            for column in previous
        ),
    )
    if hot_df is None:
        return result
    return result.unionByName(
        _running_total_by_range(hot_df, keys, order_by, F.lit(1), name, previous)
    )


def _split_hot_keys(
    df: DataFrame, keys: Sequence[str], hot: Sequence[int] | None
) -> tuple[DataFrame, DataFrame | None]:
    if hot is None:
        hot = hot_keys(df.sample(SAMPLE_FRACTION, seed=0), keys)
    if not hot:
        return df, None
    is_hot = F.xxhash64(*keys).isin(list(hot))
    return df.filter(~is_hot), df.filter(is_hot)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _running_total_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    name: str,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals by range partition, carrying each key's total and last row forward."""
    # Row IDs let identical rows be split across partitions. Materialize row and partition IDs
    # before using them, because a retried task could assign them differently.
    indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    # An explicit count stops Spark from coalescing partitions of highly compressible duplicates.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = indexed_df.repartitionByRange(
        num_partitions, *keys, *order_by, "_row"
    )
    ranged_df = materialize(partitioned_df.withColumn("_range", F.spark_partition_id()))

    range_keys = [*keys, "_range"]
    lag_struct = F.struct("_row", *previous)
    range_summaries = ranged_df.groupBy(*range_keys).agg(
        F.sum(value).alias("_weight"),
        F.max_by(lag_struct, F.struct(*order_by, "_row")).alias("_last"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_range")
    offsets = range_summaries.select(
        *range_keys,
        (F.sum("_weight").over(key_window) - F.col("_weight")).alias("_total_before"),
        F.lag("_last").over(key_window).alias("_row_before"),
    )

    range_window = Window.partitionBy(*range_keys).orderBy(*order_by, "_row")
    previous_row = F.coalesce(F.lag(lag_struct).over(range_window), "_row_before")
    # The offsets are safe to broadcast: at most one row per hot key plus one per range.
    joined_df = join_on(
        ranged_df.repartitionById(num_partitions, "_range"),
        F.broadcast(offsets),
        range_keys,
    )
    return joined_df.select(
        *df.columns,
        (
            F.col("_total_before") + F.sum(value).over(_cumulative_window(range_window))
        ).alias(name),
        *(previous_row[column].alias(f"previous_{column}") for column in previous),
    )
