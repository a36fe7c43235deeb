"""Approximate profiles of the claims data, using fixed-size sketches per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.amounts import sums_or_zero
from siltworks.functions.dates import date_parts
from siltworks.operators.joins import join_on
from siltworks.operators.percentiles import exact_percentiles
from siltworks.operators.rollup import rollup_by_levels
from siltworks.operators.shred import select_fields, extract_json_fields
from siltworks.operators.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_sketches,
)
from siltworks.plans.claims.fields import CLAIM_COLUMNS, CLAIM_FIELDS
from siltworks.scratch import materialize

CHARGE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_DOUBLE_PRECISION_LIMIT = 10**15


def claimant_sketches(items: DataFrame) -> DataFrame:
    """Return the item count and a distinct-claimant sketch per provider and year received."""
    year, _, _ = date_parts("received_date")
    sketch = distinct_sketch(F.col("claimant_id"))
    return (
        items.dropna(subset="claimant_id")
        .groupBy("service_provider", year.alias("received_year"))
        .agg(F.count("*").alias("item_count"), sketch.alias("sketch"))
    )


def estimate_claimant_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct claimants per provider and year, per provider and overall from sketches."""
    return rollup_by_levels(
        sketches,
        {"provider": "service_provider", "provider_year": "received_year"},
        *sums_or_zero("item_count"),
        estimate_distinct_count(merge_sketches("sketch")).alias("claimants"),
    )


def estimate_charge_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 charges per load and claim code.

    Each quantile is an observed amount. The sketch stores doubles, so groups with an amount that
    could lose precision fall back to exact percentiles.
    """
    group_keys = ["converted_at", "claim_code"]
    columns = ["claim_code", "charge_amount"]
    charges = extract_json_fields(
        lines, "json_payload", select_fields(CLAIM_FIELDS, columns)
    ).dropna(subset=columns)
    fractions = list(CHARGE_QUANTILES.values())
    quantiles = F.percentile_approx("charge_amount", fractions, QUANTILE_ACCURACY)
    estimates = materialize(
        charges.groupBy(*group_keys).agg(
            F.count("*").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(CHARGE_QUANTILES)
            ),
            F.bool_and(F.abs("charge_amount") < _DOUBLE_PRECISION_LIMIT).alias("fits"),
        )
    )
    valid_estimates = estimates.filter("fits").drop("fits")
    fallback_groups = estimates.filter("NOT fits")
    if fallback_groups.isEmpty():
        return valid_estimates
    fallback_charges = join_on(charges, fallback_groups, group_keys, "semi")
    return valid_estimates.union(
        exact_percentiles(
            fallback_charges, group_keys, "charge_amount", CHARGE_QUANTILES, False
        )
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return the exact null count and approximate distinct count per load and claim column."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            estimate_distinct_count(distinct_sketch(F.col(name))).alias(
                "distinct_values"
            ),
        )
        for name in CLAIM_COLUMNS
    ]
    return (
        extract_json_fields(lines, "json_payload", CLAIM_FIELDS)
        .groupBy("converted_at")
        .agg(F.array(*profiles).alias("profiles"))
        .select("converted_at", F.inline("profiles"))
    )
