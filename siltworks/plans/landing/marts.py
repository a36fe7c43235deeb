"""Data marts built from the professional platform's landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.amounts import ratio, sums, sums_or_zero
from siltworks.functions.text import last_segment
from siltworks.operators.history import changed_fields
from siltworks.operators.joins import join_on, union_all
from siltworks.operators.latest import max_per_key, latest_per_key
from siltworks.operators.shred import Field, extract_json_fields
from siltworks.plans.ads.fields import HEADLINE_METRICS
from siltworks.plans.ads.models import filter_valid_dates
from siltworks.plans.landing.platforms import (
    CAMPAIGN_GROUPS,
    CAMPAIGNS,
    CREATIVE_PERFORMANCE,
    CREATIVES,
    PROFESSIONAL,
    Entity,
)
from siltworks.plans.landing.records import ACCOUNT_KEY, get_listing_records, to_records
from siltworks.scratch import materialize

CREATIVE_METRICS = (
    Field("impressions", "impressions", "bigint"),
    Field("clicks", "clicks", "bigint"),
    Field("conversions", "externalWebsiteConversions", "bigint"),
    Field("cost", "costInUsd", "double"),
)
WATCHED_CAMPAIGN_FIELDS = ("name", "status", "campaignGroup", "dailyBudget.amount")

_METRIC_NAMES = tuple(field.name for field in CREATIVE_METRICS)
_CREATIVE_DAY_KEY = (*ACCOUNT_KEY, "report_day", "creative_urn")


def parse_creative_metrics(responses: DataFrame) -> DataFrame:
    """Parse metrics from report elements that have a creative id. Uncastable values become null."""
    parsed = to_records(responses, CREATIVE_PERFORMANCE, CREATIVE_METRICS).filter(
        "entity_id <> ''"
    )
    renamed = parsed.withColumnsRenamed(
        {"day": "report_day", "entity_id": "creative_urn"}
    )
    return renamed.select(*_CREATIVE_DAY_KEY, *_METRIC_NAMES)


def _get_latest_listings(
    pages: DataFrame, entity: Entity, id_alias: str, *fields: Field
) -> DataFrame:
    """Return one row per entity id, with ``fields`` from its latest listing record."""
    listings = get_listing_records(pages, entity).filter("entity_id <> ''")
    latest = latest_per_key(
        listings.select("entity_id", "day", "json_payload"), ["entity_id"], ["day"]
    )
    parsed = extract_json_fields(latest, "json_payload", fields)
    return parsed.select(
        F.col("entity_id").alias(id_alias), *(field.name for field in fields)
    )


def creative_labels(pages: DataFrame) -> DataFrame:
    """Return one row per listed creative, with its campaign and campaign group ids and names."""
    creatives = _get_latest_listings(
        pages, CREATIVES, "creative_urn", Field("campaign_id", "campaign")
    )
    campaigns = _get_latest_listings(
        pages,
        CAMPAIGNS,
        "campaign_id",
        Field("campaign_name", "name"),
        Field("campaign_group_id", "campaignGroup"),
    )
    groups = _get_latest_listings(
        pages,
        CAMPAIGN_GROUPS,
        "campaign_group_id",
        Field("campaign_group_name", "name"),
    )
    labels = creatives
    for join_key, parent_df in (
        ("campaign_id", campaigns),
        ("campaign_group_id", groups),
    ):
        labels = labels.withColumn(join_key, last_segment(join_key, ":"))
        labels = join_on(labels, parent_df, [join_key], "left")
    return labels


def creative_performance(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Aggregate daily metrics per creative, adding campaign and group labels where available."""
    daily = (
        parse_creative_metrics(responses)
        .groupBy(*_CREATIVE_DAY_KEY)
        .agg(*sums(*_METRIC_NAMES))
    )
    labels = creative_labels(pages)
    enriched = join_on(daily, labels, ["creative_urn"], "left")
    return enriched.select(*ACCOUNT_KEY, "report_day", *labels.columns, *_METRIC_NAMES)


def campaign_changes(pages: DataFrame) -> DataFrame:
    """Return one row per tracked field that changed since the campaign's previous run day."""
    campaign_key = [*ACCOUNT_KEY, "campaign_id"]
    listings = get_listing_records(pages, CAMPAIGNS).withColumnRenamed(
        "entity_id", "campaign_id"
    )
    daily = max_per_key(
        listings.filter("campaign_id <> ''"), [*campaign_key, "run_day"], "json_payload"
    )
    fields = [Field(path, path) for path in WATCHED_CAMPAIGN_FIELDS]
    state = F.struct(*(f"`{path}`" for path in WATCHED_CAMPAIGN_FIELDS))
    window = Window.partitionBy(*campaign_key).orderBy("run_day")
    transitions = extract_json_fields(daily, "json_payload", fields).select(
        *campaign_key,
        "run_day",
        F.lag("run_day").over(window).alias("previous_day"),
        F.lag(state).over(window).alias("old"),
        state.alias("new"),
    )
    changes = changed_fields("old", "new", WATCHED_CAMPAIGN_FIELDS, "field_name")
    return transitions.filter("old <> new").select(
        *campaign_key, "run_day", "previous_day", changes
    )


def daily_spend_across_platforms(
    search_facts: DataFrame, creative_metrics: DataFrame
) -> DataFrame:
    """Aggregate daily totals per platform and account, with each one's share of the day's cost."""
    group_keys = ["platform", "account_id", "report_day"]
    search = filter_valid_dates(search_facts).withColumnRenamed(
        "accountid", "account_id"
    )
    combined = union_all(
        df.withColumn("platform", F.lit(platform)).select(
            *group_keys, *HEADLINE_METRICS
        )
        for platform, df in (("search", search), (PROFESSIONAL.name, creative_metrics))
    )
    daily = materialize(
        combined.groupBy(*group_keys).agg(*sums_or_zero(*_METRIC_NAMES))
    )
    day_costs = daily.groupBy("report_day").agg(F.sum("cost").alias("day_cost"))
    joined = join_on(daily, day_costs, ["report_day"])
    return joined.withColumn("cost_share", ratio("cost", "day_cost")).drop("day_cost")
