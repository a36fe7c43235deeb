"""Individual extract steps exposed as queries, for tracing the lineage of a landed record."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.dates import load_time, lookback_days, timestamp_ntz_lit
from siltworks.functions.keys import hash_identifier
from siltworks.functions.text import parent_folder
from siltworks.plans.defaults import LOOKBACK_DAYS, TODAY
from siltworks.plans.landing import content, records, requests, responses
from siltworks.plans.landing.platforms import (
    CAMPAIGNS,
    CREATIVE_PERFORMANCE,
    PROFESSIONAL,
)
from siltworks.plans.landing.queries import (
    creative_content_lookup,
    read_listing_pages,
    read_latest_reports,
    read_recorded_responses,
)
from siltworks.scratch import materialize, create_scratch_folder
from siltworks.sources.layouts import by_hash
from siltworks.sources.raw import read_raw
from siltworks.sources.snapshots import read_snapshots, write_snapshot
from siltworks.sources.tables import PartitionedTable

SECOND_CONTENT_FETCH = datetime(2024, 3, 29)


def _professional_runs(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    is_professional = F.col("platform") == PROFESSIONAL.name
    accounts_df = read_raw(spark, data_dir, "ad_accounts").filter(is_professional)
    account_keys_df = (
        accounts_df.select("user_id", "person_id", "account_id").dropna().distinct()
    )
    return account_keys_df.withColumn("run_day", F.lit(today))


def _read_payloads(spark: SparkSession, data_dir: str, outcome: str) -> DataFrame:
    classified_df = responses.classify_responses(
        read_recorded_responses(spark, data_dir)
    )
    matching_df = classified_df.filter(F.col("outcome") == outcome)
    return records.explode_elements(matching_df).select(
        "response_id", "entity", "json_payload"
    )


def account_snapshot(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Write the known accounts to a JSON Lines snapshot for ``today`` and read it back."""
    root = create_scratch_folder(spark, "accounts")
    accounts_df = read_raw(spark, data_dir, "ad_accounts")
    write_snapshot(accounts_df, root, datetime.combine(today, time.min), "accounts")
    converted_at = load_time(parent_folder(F.col("file_path"))).alias("converted_at")
    return read_snapshots(spark, root).select(converted_at, "json_payload")


def login_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login with the hash that replaces its user id in landed files."""
    logins_df = (
        read_raw(spark, data_dir, "ad_accounts")
        .select("user_id", "person_id")
        .distinct()
    )
    return logins_df.withColumn("user_hash", hash_identifier("user_id"))


def due_report_days(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the report days that a run on ``today`` fetches for each professional account."""
    report_days = F.explode(lookback_days(F.col("run_day"), LOOKBACK_DAYS))
    return _professional_runs(spark, data_dir, today).withColumn(
        "report_day", report_days
    )


def listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-page URL of each listing, per account of the professional platform."""
    accounts_df = _professional_runs(spark, data_dir, TODAY)
    first_pages_df = requests.account_requests(accounts_df, PROFESSIONAL, days=0)
    requests_df = requests.with_urls(first_pages_df, PROFESSIONAL)
    return requests_df.select("account_id", "entity", "url").distinct()


def outcomes_per_run_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by run day, entity and outcome."""
    classified_df = responses.classify_responses(
        read_recorded_responses(spark, data_dir)
    )
    return classified_df.groupBy("run_day", "entity", "outcome").agg(
        F.count("*").alias("responses")
    )


def response_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every element of every data response as compact JSON."""
    return _read_payloads(spark, data_dir, "data")


def response_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a no-data marker row for each response without elements."""
    return _read_payloads(spark, data_dir, "no_data")


def landed_campaign_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the campaign records that pass the state filter, grouped by state."""
    campaigns_df = records.get_listing_records(
        read_listing_pages(spark, data_dir, CAMPAIGNS), CAMPAIGNS
    )
    status = F.get_json_object("json_payload", "$.status").alias("status")
    return campaigns_df.groupBy(status).agg(F.count("*").alias("records"))


def report_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report records by landing key, which identifies an account and day."""
    landing_key = records.landing_key(CREATIVE_PERFORMANCE).alias("landing_key")
    records_df = records.to_records(
        read_latest_reports(spark, data_dir), CREATIVE_PERFORMANCE
    )
    return records_df.groupBy(landing_key).agg(F.count("*").alias("records"))


def content_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creatives by content kind (post, message) and outcome (found, failed, missing)."""
    lookup_df = creative_content_lookup(spark, data_dir)
    return lookup_df.groupBy("kind", "outcome").agg(F.count("*").alias("creatives"))


def newest_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches of fetches, and return the latest version of each post and message."""
    contents_df = read_raw(spark, data_dir, "ad_contents")
    is_first_batch = F.col("fetched_at") < timestamp_ntz_lit(SECOND_CONTENT_FETCH)
    table = PartitionedTable(
        spark, create_scratch_folder(spark, "contents"), by_hash("content_key")
    )
    for batch_filter in (is_first_batch, ~is_first_batch):
        table.upsert(
            materialize(content.newest_versions(contents_df.filter(batch_filter))),
            content.CONTENT,
        )
    return table.read()
