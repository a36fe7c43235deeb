"""Upsert and change detection operators for merging source rows into a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.sql_text import name_sql
from siltworks.operators.joins import join_on
from siltworks.scratch import with_size_statistics, spool


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing all target rows with a matching key."""
    return replace_slices(target, source, source.select(*keys).distinct())


def replace_slices(
    target: DataFrame, source: DataFrame, slices: DataFrame
) -> DataFrame:
    """Drop the target rows that match a row of ``slices``, then append ``source``.

    A slice that is listed but has no source rows ends up empty.
    """
    return join_on(target, slices, slices.columns, "anti").unionByName(source)


def find_changed_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source keys whose rows are new or changed. Shuffles digests, not full rows."""
    digest = _digest_sql(source)
    quoted_keys = list(map(name_sql, keys))
    source_digests = with_size_statistics(
        source.selectExpr(*quoted_keys, f"{digest} AS digest")
    )
    target_digests = join_on(target, source_digests, keys, "semi").selectExpr(
        *quoted_keys, f"-{digest}"
    )
    diffs = (
        source_digests.union(target_digests)
        .groupBy(*keys)
        .agg(F.sum("digest").alias("digest"))
    )
    return diffs.filter("digest <> 0").drop("digest")


def diff_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return added, changed and removed keys; ``is_incoming`` flags those present in ``source``."""
    digest = _digest_sql(source)
    quoted_keys = list(map(name_sql, keys))
    source_digests = source.selectExpr(
        *quoted_keys, f"{digest} AS digest", "true AS is_incoming"
    )
    grouped = source_digests.union(
        target.selectExpr(*quoted_keys, f"-{digest}", "false")
    ).groupBy(*keys)
    diffs = grouped.agg(
        F.sum("digest").alias("digest"), F.max("is_incoming").alias("is_incoming")
    )
    return diffs.filter("digest <> 0").drop("digest")


def _digest_sql(df: DataFrame) -> str:
    # xxhash64 skips nulls, so hash each value together with an IS NULL flag.
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(name_sql, df.columns)
    )
    return f"CAST(xxhash64({hash_args}) AS decimal(20, 0))"


def split_mergeable(
    df: DataFrame, key: str, within: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows mergeable on ``key`` and rejected rows with a ``refusal`` reason.

    The reasons are ``null_key`` and ``repeated_key``. Duplicates are detected separately in each
    group of ``within`` columns. Duplicate keys are materialized eagerly so that Spark knows their
    size and can broadcast them instead of shuffling ``df``.
    """
    group_keys = [*within, key]
    counts = df.dropna(subset=key).groupBy(*group_keys).agg(F.count("*").alias("_rows"))
    return split_by_key_count(
        join_on(df, spool(counts.filter("_rows > 1")), group_keys, "left"), key
    )


def split_by_key_count(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows as in :func:`split_mergeable`, using precomputed key counts in ``_rows``."""
    reject_reason = F.when(F.col(key).isNull(), "null_key").when(
        F.col("_rows") > 1, "repeated_key"
    )
    flagged_df = df.withColumn("refusal", reject_reason).drop("_rows")
    return flagged_df.filter("refusal IS NULL").drop("refusal"), flagged_df.filter(
        "refusal IS NOT NULL"
    )


def with_upsert_action(
    merged_df: DataFrame, target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``action`` to the result of an upsert: ``inserted``, ``updated`` or ``kept``."""
    tagged_keys = target.select(*keys, F.lit(False).alias("is_incoming")).union(
        source.select(*keys, F.lit(True))
    )
    action = (
        F.when(F.bool_and("is_incoming"), "inserted")
        .when(F.bool_or("is_incoming"), "updated")
        .otherwise("kept")
    )
    return join_on(
        merged_df, tagged_keys.groupBy(*keys).agg(action.alias("action")), keys
    )
