"""Audit queries for raw JSON, keys and stored tables, run against a directory of raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siltworks.operators.checks import find_duplicate_keys
from siltworks.operators.joins import union_labelled
from siltworks.operators.json_profile import key_counts, leaf_counts
from siltworks.plans.ads import models as ad_models
from siltworks.plans.ads.quality import build_key_expectations
from siltworks.plans.ads.queries import read_raw_objects, read_raw_reports
from siltworks.plans.ads.warehouse import RAW_TABLES
from siltworks.plans.claims.quality import build_expectations_from_lines
from siltworks.plans.claims.queries import read_bronze_lines
from siltworks.plans.publish import WAREHOUSE_INPUTS, Warehouse
from siltworks.scratch import create_scratch_folder
from siltworks.sources.raw import landed_before, read_raw

FIRST_BUILD_CUTOFF = datetime(2024, 3, 31)


def json_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level keys in each raw JSON column, with their row counts."""
    counts = {
        name: key_counts(read_raw(spark, data_dir, name), "json_payload")
        for name in ("claim_snapshots", *RAW_TABLES)
    }
    return union_labelled(counts, "source_table")


def json_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nested paths and value types in the ad payloads to find metrics the models miss."""
    counts = {
        name: leaf_counts(read_raw(spark, data_dir, name), "json_payload")
        for name in ("ad_reports", "ad_objects")
    }
    return union_labelled(counts, "source_table")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key values that fail any table's uniqueness check, with their row counts."""
    facts = ad_models.fact(read_raw_reports(spark, data_dir), metrics=())
    ad_dimension = ad_models.build_dimension(read_raw_objects(spark, data_dir))
    claim_expectations = build_expectations_from_lines(
        read_bronze_lines(spark, data_dir)
    )
    return find_duplicate_keys(
        [*claim_expectations, *build_key_expectations(facts, ad_dimension)]
    )


def warehouse_inventory(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_BUILD_CUTOFF
) -> DataFrame:
    """Build the warehouse as of ``cutoff``, rebuild it from all rows, and return its inventory."""
    warehouse = Warehouse(
        spark, create_scratch_folder(spark, "warehouse"), "siltworks_scratch"
    )
    raw_tables = [read_raw(spark, data_dir, name) for name in WAREHOUSE_INPUTS]
    warehouse.build(*(df.filter(landed_before(cutoff)) for df in raw_tables))
    warehouse.build(*raw_tables)
    return warehouse.inventory()
