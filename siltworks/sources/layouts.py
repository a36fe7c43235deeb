"""Partitioning schemes and sort orders for output tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltworks.functions.dates import parse_iso_date

DEFAULT_PARTITION = "other"
BUCKET_COUNT_SEPARATOR = "-of-"


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partition column and the sort order within its files.

    ``partition_of`` takes the table's bucket count and returns the partition value as a string.
    The value is derived and the source columns stay in the files, so data is never altered to fit
    a directory name.
    """

    name: str
    partition_of: Callable[[int], Column]
    order: Sequence[str] = ()


def by_day(column: str, *sort_by: str) -> PartitionLayout:
    """Partition by the calendar day in ``column``, with a default partition for invalid dates."""
    return PartitionLayout(
        f"by_{column}", lambda _: day_partition(F.col(column)), sort_by
    )


def partition_by_month(column: str, *sort_by: str) -> PartitionLayout:
    """Like :func:`by_day` but monthly, for tables whose updates span many consecutive days."""
    return PartitionLayout(
        f"by_{column}_month",
        lambda _: month_partition(F.col(column)),
        (column, *sort_by),
    )


def by_hash(column: str, *sort_by: str) -> PartitionLayout:
    """Hash-partition and sort by a high-cardinality ``column``.

    Partition values include the bucket count, as in ``3-of-8``.
    """

    def assign_bucket(num_buckets: int) -> Column:
        bucket_id = F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("string")
        return F.concat(bucket_id, F.lit(f"{BUCKET_COUNT_SEPARATOR}{num_buckets}"))

    return PartitionLayout(f"by_{column}", assign_bucket, (column, *sort_by))


def day_partition(date_col: Column) -> Column:
    """Return the partition value for a date, timestamp or string starting with ``yyyy-MM-dd``."""
    date_prefix = F.substring(date_col.cast("string"), 1, len("yyyy-MM-dd"))
    return F.when(parse_iso_date(date_prefix).isNotNull(), date_prefix).otherwise(
        DEFAULT_PARTITION
    )


def month_partition(date_col: Column) -> Column:
    """Return the :func:`day_partition` value truncated to ``yyyy-MM``."""
    return F.substring_index(day_partition(date_col), "-", 2)
