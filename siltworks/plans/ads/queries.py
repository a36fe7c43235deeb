"""Predefined queries that run the ad jobs on a directory of raw tables.

Each query takes a Spark session and that directory. Any tables are written to a new warehouse in
the session's shared scratch space; call the jobs directly to choose the output location.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from siltworks.operators.checks import register_violation_views, run_checks
from siltworks.operators.joins import union_labelled
from siltworks.operators.merge import split_mergeable, with_upsert_action
from siltworks.operators.reconcile import compare_sums
from siltworks.plans.ads import (
    conversions,
    deliveries,
    forecast,
    mart,
    models,
    quality,
    reports,
)
from siltworks.plans.ads.fields import (
    HEADLINE_METRICS,
    LANDED_LINE_COLUMNS,
    MART_ATTRIBUTES,
)
from siltworks.plans.ads.warehouse import MART_VIEW, RAW_TABLES, AdsWarehouse
from siltworks.plans.defaults import LOOKBACK_DAYS, TODAY
from siltworks.scratch import create_scratch_folder, spool
from siltworks.session import run_concurrently
from siltworks.sources.catalog import publish_view
from siltworks.sources.raw import landed_before, read_raw
from siltworks.sources.tsv import read_tsv, write_tsv

FIRST_RUN_CUTOFF = datetime(2024, 3, 1)
HOLDOUT_START_DATE = date(2024, 3, 1)


def create_scratch_warehouse(spark: SparkSession) -> AdsWarehouse:
    """Create an empty temporary warehouse that lasts for the lifetime of the application."""
    return AdsWarehouse(spark, create_scratch_folder(spark, "ads"))


def read_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all deliveries of the daily reports from ``data_dir``."""
    return read_raw(spark, data_dir, "ad_reports")


def read_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all deliveries of the ad listings from ``data_dir``."""
    return read_raw(spark, data_dir, "ad_objects")


def build_impression_layers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build a minimal fact, dimension and view for reconciling impressions, parsing inputs once."""
    facts = models.fact(read_raw_reports(spark, data_dir), ["impressions"])
    facts, ads = run_concurrently(
        spark,
        lambda: spool(facts.select("pkey", "adid", "impressions")),
        lambda: spool(models.distinct_attributes(_read_listings(spark, data_dir))),
    )
    return facts, ads, models.build_mart_view(facts, ads)


def _read_fact_lines(
    spark: SparkSession, data_dir: str, metrics: Sequence[str]
) -> DataFrame:
    return models.build_fact_lines(read_raw_reports(spark, data_dir), metrics)


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.parse_listings(read_raw_objects(spark, data_dir), MART_ATTRIBUTES)


def ads_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the four raw ad tables unchanged into staging tables and read them back."""
    warehouse = create_scratch_warehouse(spark)
    mart.stage_raw_tables(
        warehouse, {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}
    )
    return mart.read_staging_tables(warehouse)


def ads_landed_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw report records as TSV and read them back."""
    path = f"{create_scratch_folder(spark, 'ads')}/report_lines"
    write_tsv(
        read_raw(spark, data_dir, "ad_reports").select(*LANDED_LINE_COLUMNS), path
    )
    return read_tsv(spark, path, LANDED_LINE_COLUMNS)


def ads_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily fact table: 22 metrics summed per ad, device and network."""
    return (
        create_scratch_warehouse(spark)
        .fact.replace(models.fact(read_raw_reports(spark, data_dir)))
        .read()
    )


def ads_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ad dimension: status, type, text details, URLs and approval."""
    ads = models.build_dimension(read_raw_objects(spark, data_dir))
    return create_scratch_warehouse(spark).dim.replace(ads).read()


def ads_mart_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of each ad's daily cost and delivery metrics with its type, status and URLs."""
    view = models.build_mart_view(
        models.fact(read_raw_reports(spark, data_dir)), _read_listings(spark, data_dir)
    )
    return publish_view(view, MART_VIEW)


def ads_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (staging, fact, dimension, merge and checks) and return the mart."""
    warehouse = create_scratch_warehouse(spark)
    raw_tables = {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}
    mart.build_mart(warehouse, raw_tables)
    return warehouse.mart.read()


def ads_mart_refused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view rows that the mart quarantines, each with its rejection reason."""
    _, rejected = split_mergeable(spool(ads_mart_view(spark, data_dir)), "pkey")
    return rejected


def ads_mart_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Load the mart as of ``cutoff``, upsert a full build, and label rows with their upsert action."""
    warehouse = create_scratch_warehouse(spark)
    all_reports = read_raw_reports(spark, data_dir)
    all_objects = read_raw_objects(spark, data_dir)

    def build_and_merge(raw_reports: DataFrame, raw_objects: DataFrame) -> DataFrame:
        listings = models.parse_listings(raw_objects, MART_ATTRIBUTES)
        view = models.build_mart_view(models.fact(raw_reports), listings)
        return mart.merge_view(warehouse, view)

    first_batch = build_and_merge(
        all_reports.filter(landed_before(cutoff)),
        all_objects.filter(landed_before(cutoff)),
    )
    second_batch = build_and_merge(all_reports, all_objects)
    return with_upsert_action(
        warehouse.mart.read(), first_batch, second_batch, ["pkey"]
    )


def ads_slice_overwrite(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Load the reports landed before ``cutoff``, apply later deliveries, and return the result."""
    raw_df = read_raw(spark, data_dir, "ad_reports")
    table = create_scratch_warehouse(spark).live_reports
    before_cutoff = raw_df.filter(landed_before(cutoff))
    table.replace(models.get_latest_delivery_rows(before_cutoff))
    deliveries.apply_deliveries(table, raw_df.filter(~landed_before(cutoff)))
    return deliveries.with_delivery_action(table.read(), before_cutoff)


def ads_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each ad data quality check and register its violating rows as a view."""
    facts, ads = run_concurrently(
        spark,
        lambda: spool(models.fact(read_raw_reports(spark, data_dir))),
        lambda: spool(models.build_dimension(read_raw_objects(spark, data_dir))),
    )
    suite = quality.build_expectations(facts, ads, models.build_mart_view(facts, ads))
    register_violation_views(suite)
    return run_checks(suite)


def ads_metric_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric values that would fail a strict cast, with their source files."""
    violations = {
        name: quality.find_invalid_metrics(read_raw(spark, data_dir, name))
        for name in ("ad_reports", "ad_basic_reports")
    }
    return union_labelled(violations, "source_table")


def ads_null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null-key fact and dimension rows, with their missing key columns and source file."""
    facts = models.fact(read_raw_reports(spark, data_dir), metrics=())
    return quality.find_null_key_rows(
        facts, models.build_dimension(read_raw_objects(spark, data_dir))
    )


def ads_sums_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile view and mart impressions against the fact table, as joined and unjoined totals."""
    facts, _, view = build_impression_layers(spark, data_dir)
    marts = {
        "ads_mart_view": view,
        "ads_mart_build": models.filter_mergeable_rows(view),
    }
    comparisons = {
        model: compare_sums(
            quality.impressions_by_ad(df), quality.impressions_by_ad(facts)
        )
        for model, df in marts.items()
    }
    return union_labelled(comparisons, "model")


def ads_reconcile_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads whose facts fan out in the join, are rejected by the mart, or have no listing."""
    facts, ads, view = build_impression_layers(spark, data_dir)
    return quality.reconcile_by_ad(facts, ads, view, models.filter_mergeable_rows(view))


def ads_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first and latest totals of each refetched account-day report."""
    return deliveries.find_restatements(read_raw_reports(spark, data_dir))


def ads_report_gaps(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find the date ranges for which an account has no report, to plan backfills."""
    return deliveries.find_report_gaps(
        read_raw(spark, data_dir, "ad_reports"), today, LOOKBACK_DAYS
    )


def ads_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's statuses with their validity intervals."""
    return reports.status_history(_read_listings(spark, data_dir))


def ads_campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's daily delivery metrics, efficiency and trailing seven-day cost."""
    return reports.campaign_daily(
        _read_fact_lines(spark, data_dir, reports.CAMPAIGN_METRICS)
    )


def ads_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend and delivery metrics by ad group, campaign, account and overall."""
    return reports.spend_rollup(_read_fact_lines(spark, data_dir, HEADLINE_METRICS))


def ads_top_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top ten ads by clicks."""
    facts = _read_fact_lines(spark, data_dir, reports.DELIVERY_METRICS)
    return reports.top_ads(facts, _read_listings(spark, data_dir))


def ads_spend_by_status_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend grouped by each ad's status as of that day."""
    facts = models.fact(read_raw_reports(spark, data_dir), reports.DELIVERY_METRICS)
    return reports.spend_by_status(facts, _read_listings(spark, data_dir))


def ads_final_url_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute cost and conversions to the ads' landing pages."""
    facts = _read_fact_lines(spark, data_dir, reports.ATTRIBUTED_METRICS)
    return reports.final_url_spend(facts, _read_listings(spark, data_dir))


def ads_active_ads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ads that each account served in the trailing 28 days."""
    return reports.active_ads(
        models.fact(read_raw_reports(spark, data_dir), ["impressions"])
    )


def ads_conversion_model(
    spark: SparkSession, data_dir: str, test_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train and save a conversion model, and return the conversions it predicts for each key."""
    facts = _read_fact_lines(spark, data_dir, ["clicks", "conversions"])
    path = create_scratch_warehouse(spark).conversion_model
    return conversions.train_conversion_model(facts, path, test_from)


def ads_spend_forecast(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Forecast each account's daily cost for the seven days starting at ``today``."""
    return forecast.forecast_spend(
        forecast.daily_cost(read_raw_reports(spark, data_dir)), today
    )
