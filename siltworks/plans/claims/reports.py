"""Spend reports and billing analysis for current claim items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.amounts import ratio, sum_or_zero, sums
from siltworks.functions.dates import date_parts
from siltworks.operators.components import connected_components
from siltworks.operators.history import sessionize
from siltworks.operators.joins import join_on
from siltworks.operators.latest import top_per_key
from siltworks.operators.ordered import number_rows
from siltworks.operators.percentiles import exact_percentiles
from siltworks.plans.claims.fields import (
    ADDRESS_COLUMNS,
    DESCRIPTION_COLUMN,
    DIAGNOSIS_COLUMNS,
    SERVICE_COLUMNS,
)
from siltworks.scratch import materialize

PRICE_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def provider_monthly(items: DataFrame) -> DataFrame:
    """Aggregate charges, allowed amounts and savings per provider and month received."""
    year, month, _ = date_parts("received_date")
    month_columns = [year.alias("received_year"), month.alias("received_month")]
    return items.groupBy("service_provider", *month_columns).agg(
        F.count("*").alias("item_count"),
        F.count_distinct("claimant_id").alias("claimant_count"),
        F.count_if(F.col("oi_in_network") == "Y").alias("in_network_items"),
        F.sum("charge_amount").alias("charge_total"),
        F.sum("allowed_amount").alias("allowed_total"),
        F.sum(F.col("charge_amount") - F.col("allowed_amount")).alias("savings_total"),
    )


def diagnosis_spend(items: DataFrame) -> DataFrame:
    """Aggregate items, claimants and allowed spend per diagnosis, in any position and as primary."""
    diagnosis_code = F.explode(F.array_distinct(F.array(*DIAGNOSIS_COLUMNS)))
    is_primary = F.col("diagnostic_code") == F.col(DIAGNOSIS_COLUMNS[0])
    return (
        items.withColumn("diagnostic_code", diagnosis_code)
        .dropna(subset="diagnostic_code")
        .groupBy("diagnostic_code")
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("claimant_id").alias("claimant_count"),
            sum_or_zero("allowed_amount").alias("allowed_total"),
            F.count_if(is_primary).alias("main_item_count"),
            sum_or_zero(F.when(is_primary, F.col("allowed_amount"))).alias(
                "main_allowed_total"
            ),
        )
    )


def top_claimants(items: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each provider's ``top_n`` claimants by allowed spend, with their share of its total."""
    spend = materialize(
        items.dropna(subset=["service_provider", "claimant_id", "allowed_amount"])
        .groupBy("service_provider", "claimant_id")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("allowed_amount").alias("allowed_total"),
        )
    )
    totals = spend.groupBy("service_provider").agg(
        F.sum("allowed_total").alias("provider_total")
    )
    ranked = top_per_key(
        spend, ["service_provider"], [F.desc("allowed_total"), "claimant_id"], top_n
    )
    return ranked.join(totals, "service_provider").select(
        "service_provider",
        "position",
        "claimant_id",
        "item_count",
        "allowed_total",
        ratio("allowed_total", "provider_total").alias("share"),
    )


def build_care_episodes(items: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each claimant's items into care episodes, split at gaps over ``max_gap_days``."""
    visit_key = ["claimant_id", "received_date"]
    visits = materialize(
        items.dropna(subset=visit_key)
        .groupBy(*visit_key, "service_provider")
        .agg(F.count("*").alias("item_count"), *sums("charge_amount", "allowed_amount"))
    )
    visit_dates = visits.select(*visit_key).distinct()
    sessionized = sessionize(
        visit_dates, ["claimant_id"], "received_date", max_gap_days, "episode_no"
    )
    return (
        join_on(visits, sessionized, visit_key)
        .groupBy("claimant_id", "episode_no")
        .agg(
            F.min("received_date").alias("first_date"),
            F.max("received_date").alias("last_date"),
            F.sum("item_count").alias("item_count"),
            F.count_distinct("service_provider").alias("provider_count"),
            F.sum("charge_amount").alias("charge_total"),
            F.sum("allowed_amount").alias("allowed_total"),
        )
    )


def _select_priced_items(items: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and ``unit_charge`` for items with a code and positive charge and units."""
    billable = items.filter(
        "claim_code IS NOT NULL AND charge_amount > 0 AND units > 0"
    )
    unit_charge = ratio("charge_amount", "units").alias("unit_charge")
    return materialize(billable.select(*columns, unit_charge))


def code_prices(items: DataFrame) -> DataFrame:
    """Compute exact unit-charge percentiles and the most common description per code and modifiers."""
    priced = _select_priced_items(
        items, *SERVICE_COLUMNS, DESCRIPTION_COLUMN, "service_provider"
    )
    prices = exact_percentiles(
        priced, SERVICE_COLUMNS, "unit_charge", PRICE_PERCENTILES
    )
    provider_counts = priced.groupBy(*SERVICE_COLUMNS).agg(
        F.count_distinct("service_provider").alias("provider_count")
    )
    most_common = F.min(F.struct(-F.col("count"), DESCRIPTION_COLUMN))[
        DESCRIPTION_COLUMN
    ]
    descriptions = (
        priced.dropna(subset=DESCRIPTION_COLUMN)
        .groupBy(*SERVICE_COLUMNS, DESCRIPTION_COLUMN)
        .count()
        .groupBy(*SERVICE_COLUMNS)
        .agg(most_common.alias("description"))
    )
    joined = join_on(
        join_on(prices, provider_counts, SERVICE_COLUMNS),
        descriptions,
        SERVICE_COLUMNS,
        "left",
    )
    item_count = F.col("value_count").alias("item_count")
    return joined.select(
        *SERVICE_COLUMNS,
        "description",
        item_count,
        "provider_count",
        *PRICE_PERCENTILES,
    )


def find_charge_outliers(
    items: DataFrame, factor: float = 3, min_peers: int = 5
) -> DataFrame:
    """Find items billed above ``factor`` times the exact median unit charge for their code."""
    priced = _select_priced_items(items, "item_key", "service_provider", "claim_code")
    medians = exact_percentiles(
        priced, ["claim_code"], "unit_charge", {"median_unit_charge": 0.5}
    )
    return (
        join_on(
            priced, medians.filter(F.col("value_count") >= min_peers), ["claim_code"]
        )
        .filter(F.col("unit_charge") > factor * F.col("median_unit_charge"))
        .select(
            *priced.columns,
            "median_unit_charge",
            F.col("value_count").alias("peer_count"),
            ratio("unit_charge", "median_unit_charge").alias("times_median"),
        )
    )


def find_duplicate_billing(items: DataFrame, within_days: int = 7) -> DataFrame:
    """Find items received at most ``within_days`` after the previous matching item.

    Items match when they have the same claimant, provider, service and charge amount.
    Each is compared only with its predecessor, so n matching items produce at most n - 1 rows.
    """
    match_key = ["claimant_id", "service_provider", *SERVICE_COLUMNS, "charge_amount"]
    order_by = ["received_date", "item_key"]
    required = ["claimant_id", "service_provider", "claim_code", "received_date"]
    valid_items = items.dropna(subset=required).filter("charge_amount > 0")
    candidates = materialize(valid_items.select(*match_key, *order_by))
    return (
        number_rows(candidates, match_key, order_by, "place", previous=order_by)
        .withColumn("days_apart", F.datediff("received_date", "previous_received_date"))
        .filter(F.col("days_apart") <= within_days)
        .select(
            "item_key", "previous_item_key", *required, "days_apart", "charge_amount"
        )
    )


def provider_groups(dim_providers: DataFrame) -> DataFrame:
    """Group providers into connected components linked by shared service addresses."""
    sites = materialize(
        dim_providers.dropna(subset="service_provider")
        .groupBy("service_provider", *ADDRESS_COLUMNS)
        .count()
    )
    edges = sites.dropna(subset=ADDRESS_COLUMNS).withColumn(
        "address", F.struct(*ADDRESS_COLUMNS)
    )
    components = connected_components(edges, "service_provider", "address")
    providers = (
        sites.groupBy("service_provider")
        .agg(*sums("count"))
        .join(components, "service_provider", "left")
        .withColumn("group_name", F.coalesce("group", "service_provider"))
    )
    groups = providers.groupBy("group_name").agg(
        F.count("*").alias("group_size"), F.sum("count").alias("group_items")
    )
    return join_on(
        providers.select("service_provider", "group_name"), groups, ["group_name"]
    )
