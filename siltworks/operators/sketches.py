"""HyperLogLog sketches for approximate distinct counts that can be stored and merged later."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a sketch of at most 16 KB."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), REGISTER_BITS)


def merge_sketches(sketch: Column | str) -> Column:
    """Merge sketches into one, counting values present in multiple sketches only once."""
    return F.hll_union_agg(sketch)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Return the estimated number of distinct values in a sketch."""
    return F.hll_sketch_estimate(sketch)
