"""Reconcile column totals between two tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Side:
    """One side of a reconciliation: a table, its join key and the column to sum."""

    rows: DataFrame
    key: str
    amount: str


def aggregate_totals_by_key(left: Side, right: Side) -> DataFrame:
    """Return row counts and sums for each ``key`` present on either side.

    The aggregate columns are ``left_rows``, ``left_sum``, ``right_rows`` and ``right_sum``.
    """
    tagged_dfs = [
        side.rows.select(
            F.col(side.key).alias("key"),
            F.col(side.amount).alias("amount"),
            F.lit(is_left).alias("is_left"),
        )
        for side, is_left in ((left, True), (right, False))
    ]
    is_left = F.col("is_left")
    amount = F.col("amount")
    return (
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .groupBy("key")
        .agg(
            F.count_if(is_left).alias("left_rows"),
            F.sum(F.when(is_left, amount)).alias("left_sum"),
            F.count_if(~is_left).alias("right_rows"),
            F.sum(F.when(~is_left, amount)).alias("right_sum"),
        )
    )


def compare_sums(left: Side, right: Side) -> DataFrame:
    """Return one row per ``mode`` with ``left_sum``, ``right_sum``, ``diff`` and ``passed``.

    Mode ``totals`` sums each table independently. Mode ``joined`` sums both columns over a left
    join of the tables, counting each row once per match. The join is never executed: multiplying
    a key's sum by the other side's row count gives the same result. A null ``diff`` passes.
    """
    is_matched = (
        F.col("key").isNotNull() & (F.col("left_rows") > 0) & (F.col("right_rows") > 0)
    )
    fanout = F.when(is_matched, F.col("right_rows")).otherwise(1)
    joined = F.struct(
        F.lit("joined").alias("mode"),
        F.sum(F.col("left_sum") * fanout).alias("left_sum"),
        F.sum(F.when(is_matched, F.col("right_sum") * F.col("left_rows"))).alias(
            "right_sum"
        ),
    )
    totals = F.struct(
        F.lit("totals").alias("mode"),
        F.sum("left_sum").alias("left_sum"),
        F.sum("right_sum").alias("right_sum"),
    )
    return (
        aggregate_totals_by_key(left, right)
        .agg(F.array(joined, totals).alias("modes"))
        .select(F.inline("modes"))
        .withColumn("diff", F.col("left_sum") - F.col("right_sum"))
        .withColumn("passed", F.coalesce(F.col("diff") == 0, F.lit(True)))
    )
