"""Spend and delivery reports. ``facts`` are fact rows and ``listings`` are parsed listing records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siltworks.functions.amounts import ratio, sums, sums_or_zero
from siltworks.functions.json_text import string_items
from siltworks.operators.history import as_of_join, build_validity_intervals
from siltworks.operators.joins import join_on
from siltworks.operators.latest import max_per_key, latest_per_key, top_per_key
from siltworks.operators.rollup import rollup_by_levels
from siltworks.operators.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_sketches,
)
from siltworks.plans.ads.fields import AD_KEY, HEADLINE_METRICS
from siltworks.plans.ads.models import filter_valid_dates
from siltworks.scratch import materialize

DELIVERY_METRICS = ("impressions", "clicks", "cost")
CAMPAIGN_METRICS = (*HEADLINE_METRICS, "conversionsvalue")
ATTRIBUTED_METRICS = ("cost", "conversions")


def _trailing_days_window(keys: Sequence[str], days: int) -> WindowSpec:
    """Return a trailing window of ``days`` calendar days per key. A daily grain bounds its size."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("report_day"))
        .rangeBetween(1 - days, 0)
    )


def _get_latest_attributes(listings: DataFrame, *attributes: str) -> DataFrame:
    """Return the latest attributes per ``adid``, ignoring null keys; greatest values break ties."""
    valid_listings = listings.dropna(subset="pkey").select(
        "adid", "landed_at", *attributes
    )
    return latest_per_key(valid_listings, ["adid"], ["landed_at", *attributes]).drop(
        "landed_at"
    )


def campaign_daily(facts: DataFrame) -> DataFrame:
    """Compute each campaign's daily metrics, efficiency ratios and trailing seven-day cost."""
    campaign_keys = ["accountid", "campaignid"]
    daily = (
        filter_valid_dates(facts)
        .groupBy(*campaign_keys, "report_day")
        .agg(*sums(*CAMPAIGN_METRICS))
    )
    return daily.select(
        "*",
        ratio("clicks", "impressions").alias("click_rate"),
        ratio("cost", "clicks").alias("cost_per_click"),
        ratio("conversionsvalue", "cost").alias("return_on_spend"),
        F.sum("cost").over(_trailing_days_window(campaign_keys, 7)).alias("cost_7d"),
    )


def spend_rollup(facts: DataFrame) -> DataFrame:
    """Roll up spend, delivery and distinct ad counts by ad group, campaign, account and overall."""
    levels = {"account": "accountid", "campaign": "campaignid", "adgroup": "adgroupid"}
    ad_totals = materialize(
        facts.groupBy(*levels.values(), "adid").agg(*sums(*HEADLINE_METRICS))
    )
    ad_count = F.count_distinct("adid").alias("ad_count")
    return rollup_by_levels(ad_totals, levels, ad_count, *sums(*HEADLINE_METRICS))


def top_ads(facts: DataFrame, listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each account's ``top_n`` ads by clicks, with their latest type and status."""
    ad_keys = ["accountid", "adid"]
    totals = (
        facts.dropna(subset=ad_keys)
        .groupBy(*ad_keys)
        .agg(*sums_or_zero(*DELIVERY_METRICS))
    )
    order_by = [F.desc("clicks"), F.desc("impressions"), "adid"]
    ranked = top_per_key(totals, ["accountid"], order_by, top_n)
    enriched = join_on(
        ranked, _get_latest_attributes(listings, "status", "type"), ["adid"], "left"
    )
    return enriched.select(
        "accountid", "position", "adid", "type", "status", *DELIVERY_METRICS
    )


def final_url_spend(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """Sum cost and conversions per account and landing page, split equally over each ad's URLs."""
    urls = F.array_distinct(string_items("finalurls")).alias("urls")
    landing_pages = _get_latest_attributes(listings, "finalurls").select("adid", urls)
    ad_totals = facts.groupBy("accountid", "adid").agg(
        *sums_or_zero(*ATTRIBUTED_METRICS)
    )
    attributed_sums = [
        F.sum(F.col(name) / F.col("parts")).alias(name) for name in ATTRIBUTED_METRICS
    ]
    return (
        join_on(ad_totals, landing_pages, ["adid"], "left")
        .withColumn("parts", F.greatest(F.size("urls"), F.lit(1)))
        .withColumn("final_url", F.explode_outer("urls"))
        .groupBy("accountid", "final_url")
        .agg(F.count("adid").alias("ad_count"), *attributed_sums)
    )


def status_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per ad and interval of unchanged status."""
    statuses = max_per_key(
        listings.dropna(subset="pkey"), [*AD_KEY, "landed_at"], "status"
    )
    history = build_validity_intervals(
        statuses, AD_KEY, "landed_at", ["status"], "listings"
    )
    return history.select(*AD_KEY, "valid_from", "valid_to", "status", "listings")


def spend_by_status(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate daily spend by account and each ad's status as of the end of that day.

    Unlike the mart view, this counts every fact row once.
    """
    report_day = F.col("landed_at").cast("date").alias("report_day")
    snapshots = listings.dropna(subset="pkey").select(
        *AD_KEY, report_day, "landed_at", "status"
    )
    statuses = latest_per_key(
        snapshots, [*AD_KEY, "report_day"], ["landed_at", "status"]
    ).drop("landed_at")
    daily = (
        filter_valid_dates(facts)
        .groupBy(*AD_KEY, "report_day")
        .agg(F.count("*").alias("fact_rows"), *sums_or_zero(*DELIVERY_METRICS))
    )
    return (
        as_of_join(daily, statuses, AD_KEY, "report_day")
        .groupBy("accountid", "report_day", "status")
        .agg(*sums("fact_rows", *DELIVERY_METRICS))
    )


def active_ads(facts: DataFrame, days: int = 28) -> DataFrame:
    """Estimate the number of distinct ads served in the trailing ``days``, per account and day."""
    served = (
        filter_valid_dates(facts)
        .dropna(subset=["accountid", "adid"])
        .filter("impressions > 0")
    )
    daily = served.groupBy("accountid", "report_day").agg(
        *sums("impressions"), distinct_sketch(F.col("adid")).alias("ads")
    )
    trailing_sketch = merge_sketches("ads").over(
        _trailing_days_window(["accountid"], days)
    )
    return daily.withColumn(
        "active_ads", estimate_distinct_count(trailing_sketch)
    ).drop("ads")
