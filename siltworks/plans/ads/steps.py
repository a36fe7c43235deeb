"""Intermediate ad mart steps exposed as queries, for tracing a value's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.amounts import micros_to_units
from siltworks.functions.text import last_segment
from siltworks.operators.checks import Expectations, run_checks, find_sum_mismatch
from siltworks.operators.reconcile import Side, compare_sums, aggregate_totals_by_key
from siltworks.operators.shred import JSON, Field, extract_json_fields
from siltworks.plans.ads import deliveries, mart, models
from siltworks.plans.ads.fields import (
    FACT_KEY,
    LISTING_FIELDS,
    MART_ATTRIBUTES,
    METRICS,
)
from siltworks.plans.ads.quality import impressions_by_ad
from siltworks.plans.ads.queries import (
    FIRST_RUN_CUTOFF,
    ads_mart_view,
    build_impression_layers,
    read_raw_objects,
    read_raw_reports,
    create_scratch_warehouse,
)
from siltworks.scratch import create_scratch_folder, spool
from siltworks.sources.catalog import publish_view, register_text_table
from siltworks.sources.layouts import by_day, by_hash
from siltworks.sources.raw import landed_before, read_raw
from siltworks.sources.tables import PartitionedTable
from siltworks.sources.tsv import read_tsv, write_tsv


def _write_landed_lines(df: DataFrame) -> str:
    folder = f"{create_scratch_folder(df.sparkSession, 'ads')}/lines"
    write_tsv(df, folder)
    return folder


def _impression_sides(spark: SparkSession, data_dir: str) -> tuple[Side, Side]:
    facts, _, view = build_impression_layers(spark, data_dir)
    return impressions_by_ad(view), impressions_by_ad(facts)


def landed_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw listing records as TSV and return the resulting text lines."""
    folder = _write_landed_lines(
        read_raw(spark, data_dir, "ad_objects").drop("landed_at")
    )
    return spark.read.text(folder).toDF("line")


def landed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the match records as TSV and read them back as columns."""
    matches = read_raw(spark, data_dir, "ad_matches").drop("landed_at")
    return read_tsv(spark, _write_landed_lines(matches), matches.columns)


def basic_report_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the basic report payloads as text and read them through a named external table."""
    folder = _write_landed_lines(
        read_raw(spark, data_dir, "ad_basic_reports").select("json_payload")
    )
    return register_text_table(spark, "ad_basic_report_lines", folder, "json_payload")


def restaged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all four raw tables, overwriting an earlier run, and return the staged rows."""
    warehouse = create_scratch_warehouse(spark)
    raw_tables = {name: read_raw(spark, data_dir, name) for name in warehouse.staging}
    is_before_cutoff = landed_before(FIRST_RUN_CUTOFF)
    mart.stage_raw_tables(
        warehouse,
        {name: df.filter(is_before_cutoff) for name, df in raw_tables.items()},
    )
    mart.stage_raw_tables(warehouse, raw_tables)
    return mart.read_staging_tables(warehouse)


def live_report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report rows from each file's latest delivery as a view."""
    latest_reports = models.get_latest_delivery_rows(
        read_raw(spark, data_dir, "ad_reports")
    )
    return publish_view(latest_reports, "ad_live_reports")


def live_basic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the latest basic report deliveries, partitioned by landing date."""
    layout = by_day("landed_at", "sourcefile")
    table = PartitionedTable(
        spark, create_scratch_folder(spark, "basic-reports"), layout
    )
    return table.replace(
        models.get_latest_delivery_rows(read_raw(spark, data_dir, "ad_basic_reports"))
    ).read()


def live_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listing pages after two batches of deliveries overwrite earlier ones."""
    raw_listings = read_raw(spark, data_dir, "ad_objects")
    is_before_cutoff = landed_before(FIRST_RUN_CUTOFF)
    table = PartitionedTable(
        spark, create_scratch_folder(spark, "listings"), by_hash("sourcefile")
    )
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        deliveries.apply_deliveries(table, raw_listings.filter(batch_filter))
    return table.read()


def reports_with_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows that are neither null nor a "no data" marker."""
    return read_raw(spark, data_dir, "ad_reports").filter(models.has_data())


def typed_report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report record's 22 metrics, strictly typed and with cost still in micros."""
    parsed_reports = models.parse_reports(read_raw_reports(spark, data_dir))
    return parsed_reports.select("sourcefile", "landed_at", "adid", *METRICS)


def report_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``pkey`` and its source columns for each record in the latest report deliveries."""
    return models.build_fact_lines(read_raw_reports(spark, data_dir), ()).select(
        *FACT_KEY, "pkey"
    )


def account_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest deliveries' cost per account, in reported micros and in currency units."""
    parsed_reports = models.parse_reports(
        models.get_latest_delivery_rows(read_raw_reports(spark, data_dir)), ["cost"]
    )
    cost_micros = F.sum("cost")
    return parsed_reports.groupBy("accountid").agg(
        cost_micros.alias("cost_micros"), micros_to_units(cost_micros).alias("cost")
    )


def facts_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fact rows separately for each delivery, including superseded deliveries."""
    return models.aggregate_reports(read_raw_reports(spark, data_dir), by=["landed_at"])


def listing_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nested text and URL list of each listing row as compact JSON."""
    json_fields = [field for field in LISTING_FIELDS if field.type == JSON]
    fragments = extract_json_fields(
        read_raw_objects(spark, data_dir), "json_payload", json_fields
    )
    return fragments.select(
        "sourcefile", "adid", *(field.name for field in json_fields)
    )


def listed_ad_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ad group resource names in the listings, with their trailing IDs."""
    resource_name = Field("name", "adGroupAd.adGroup")
    listings = extract_json_fields(
        read_raw_objects(spark, data_dir), "json_payload", [resource_name]
    )
    return (
        listings.select("name")
        .distinct()
        .withColumn("adgroupid", last_segment("name", "/"))
    )


def ad_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed ad's details: its text for a text ad, otherwise ``unknown``."""
    listings = models.parse_listings(
        read_raw_objects(spark, data_dir), ["type", "details"]
    )
    return listings.select("adid", "type", "details").distinct()


def mart_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's distinct type, status and URL list, which the mart view joins to facts."""
    listings = models.parse_listings(read_raw_objects(spark, data_dir), MART_ATTRIBUTES)
    return models.distinct_attributes(listings)


def labelled_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's key and impressions, joined with the ad attributes."""
    _, _, view = build_impression_layers(spark, data_dir)
    return view


def dimension_without_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad dimension without its key, source file and login, for use outside the team."""
    return models.build_dimension(read_raw_objects(spark, data_dir)).drop(
        "pkey", "sourcefile", "personid"
    )


def merged_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored mart after merging the view once, skipping staging and quality checks."""
    warehouse = create_scratch_warehouse(spark)
    mart.merge_view(warehouse, spool(ads_mart_view(spark, data_dir)))
    return warehouse.mart.read()


def impressions_per_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and impressions per ad in the mart view (left) and fact table (right)."""
    return aggregate_totals_by_key(
        *_impression_sides(spark, data_dir)
    ).withColumnRenamed("key", "adid")


def overwritten_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total clicks in all deliveries (left), the latest ones (right), and the difference."""
    raw_reports = read_raw_reports(spark, data_dir)
    all_clicks, latest_clicks = (
        Side(models.parse_reports(df, ["clicks"]), "accountid", "clicks")
        for df in (raw_reports, models.get_latest_delivery_rows(raw_reports))
    )
    totals = compare_sums(all_clicks, latest_clicks).filter("mode = 'totals'")
    return totals.select("left_sum", "right_sum", "diff")


def inflated_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row if total impressions differ between mart view and fact table, else none."""
    return find_sum_mismatch(*_impression_sides(spark, data_dir), mode="totals")


def stored_metric_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored fact files have numeric metrics and no null impressions or clicks."""
    table = create_scratch_warehouse(spark).fact.replace(
        models.fact(read_raw_reports(spark, data_dir))
    )
    stored_facts = spark.read.parquet(table.path)
    expectations = Expectations(
        "ads_fact", stored_facts, not_null=["impressions", "clicks"], numeric=METRICS
    )
    return run_checks([expectations])
