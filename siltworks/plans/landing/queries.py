"""Query wrappers that run the landing jobs on a folder of raw tables.

Each query takes a session and that folder. Output is written to a new landing zone in the
session's shared scratch space; call the jobs directly to choose the output location.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.text import last_segment
from siltworks.plans.ads.fields import HEADLINE_METRICS
from siltworks.plans.ads.models import build_fact_lines
from siltworks.plans.defaults import LOOKBACK_DAYS, TODAY
from siltworks.plans.landing import marts, records, responses
from siltworks.plans.landing.platforms import (
    ACCOUNTS,
    CAMPAIGN_GROUPS,
    CAMPAIGNS,
    CREATIVE_PERFORMANCE,
    CREATIVES,
    PROFESSIONAL,
    Entity,
)
from siltworks.plans.landing.responses import (
    get_reachable_pages,
    materialize_classified,
)
from siltworks.plans.landing.zone import LandingZone
from siltworks.scratch import materialize, create_scratch_folder
from siltworks.sources.layouts import by_day
from siltworks.sources.raw import read_raw
from siltworks.sources.tables import PartitionedTable


def create_scratch_zone(spark: SparkSession) -> LandingZone:
    """Create an empty landing zone that exists for the lifetime of the application."""
    return LandingZone(spark, create_scratch_folder(spark, "landing"))


def read_recorded_responses(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> DataFrame:
    """Read the API responses in ``data_dir``, optionally filtered to the given entities."""
    responses_df = read_raw(spark, data_dir, "api_responses")
    if not entities:
        return responses_df
    return responses_df.filter(
        F.col("entity").isin([entity.name for entity in entities])
    )


def read_listing_pages(
    spark: SparkSession, data_dir: str, *listings: Entity
) -> DataFrame:
    """Read the reachable pages of the given listings from ``data_dir``, with their content."""
    return get_reachable_pages(
        materialize_classified(read_recorded_responses(spark, data_dir, *listings))
    )


def read_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest successful creative report response per account and day in ``data_dir``."""
    classified_df = responses.classify_responses(
        read_recorded_responses(spark, data_dir, CREATIVE_PERFORMANCE)
    )
    reports_df = records.get_report_responses(
        classified_df, CREATIVE_PERFORMANCE, LOOKBACK_DAYS
    )
    return records.get_latest_responses(reports_df)


def _land(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    zone = create_scratch_zone(spark)
    zone.land_entity(entity, read_recorded_responses(spark, data_dir))
    return zone.records(entity)


def api_response_outcomes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Classify responses as data, no data, API error or bad JSON; ``strict`` raises on failure."""
    return responses.summarize_outcomes(
        read_recorded_responses(spark, data_dir), strict
    )


def api_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered pages of every recorded listing and the reason pagination stopped."""
    pages_df = responses.number_pages(
        responses.classify_responses(read_recorded_responses(spark, data_dir))
    )
    return pages_df.select(
        "response_id",
        *responses.LISTING_KEY,
        "page_token",
        "page_num",
        "outcome",
        "stop_reason",
    )


def land_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each login's business and enterprise accounts."""
    return _land(spark, data_dir, ACCOUNTS)


def land_campaign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each account's campaign groups, filtered to the allowed states."""
    return _land(spark, data_dir, CAMPAIGN_GROUPS)


def land_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each account's campaigns, filtered to the allowed states."""
    return _land(spark, data_dir, CAMPAIGNS)


def land_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each account's creatives keyed by URN, and return them with a short ``creative_id``."""
    landed_df = _land(spark, data_dir, CREATIVES)
    return landed_df.withColumn("creative_id", last_segment("entity_id", ":"))


def land_creative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the daily creative reports of all runs; a refetched day overwrites the earlier one."""
    return _land(spark, data_dir, CREATIVE_PERFORMANCE)


def landing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded runs of the professional platform, and read back all landed lines."""
    zone = create_scratch_zone(spark)
    zone.land(read_recorded_responses(spark, data_dir))
    return zone.read()


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed responses as a landing run would, and return them with their reasons."""
    zone = create_scratch_zone(spark)
    zone.set_aside_failures(
        responses.with_outcome(read_recorded_responses(spark, data_dir))
    )
    return zone.quarantine.read()


def campaign_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect name, state, group and budget changes between daily campaign listings."""
    return marts.campaign_changes(read_listing_pages(spark, data_dir, CAMPAIGNS))


def creative_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily metrics per creative, enriched with campaign and campaign group."""
    pages_df = materialize(
        read_listing_pages(spark, data_dir, CREATIVES, CAMPAIGNS, CAMPAIGN_GROUPS)
    )
    mart_df = marts.creative_performance(read_latest_reports(spark, data_dir), pages_df)
    layout = by_day("report_day", "account_id", "creative_urn")
    return (
        PartitionedTable(spark, create_scratch_folder(spark, "creative-mart"), layout)
        .replace(mart_df)
        .read()
    )


def cross_platform_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both platforms' daily delivery and cost, with each account's share of daily spend."""
    search_df = build_fact_lines(
        read_raw(spark, data_dir, "ad_reports"), HEADLINE_METRICS
    )
    professional_df = marts.parse_creative_metrics(read_latest_reports(spark, data_dir))
    return marts.daily_spend_across_platforms(search_df, professional_df)
