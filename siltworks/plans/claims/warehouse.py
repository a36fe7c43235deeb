"""Storage locations and partition layouts for the claims tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from siltworks.sources.layouts import by_day, by_hash
from siltworks.sources.tables import PartitionedTable, Table

BRONZE_VIEW = "claims_bronze"
SOURCE_TABLE = "claims_snapshot_lines"

BY_PROVIDER = by_hash("service_provider", "item_key")
BY_CLAIMANT = by_hash("claimant_id")


class ClaimsWarehouse:
    """Claims tables and trained models stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = PartitionedTable(spark, f"{root}/claims_versions", BY_PROVIDER)
        self.current = PartitionedTable(spark, f"{root}/claims_current", BY_PROVIDER)
        self.fact_items = PartitionedTable(
            spark, f"{root}/claims_fact_items", BY_CLAIMANT
        )
        self.dim_codes = PartitionedTable(
            spark, f"{root}/claims_dim_codes", by_hash("claim_code")
        )
        self.dim_providers = PartitionedTable(
            spark, f"{root}/claims_dim_providers", BY_PROVIDER
        )
        self.checks = Table(spark, f"{root}/claims_checks")
        self.overlong_records = PartitionedTable(
            spark, f"{root}/claims_overlong_records", by_day("converted_at")
        )
        self.lost_values = Table(spark, f"{root}/claims_lost_values")
        self.validity_intervals = PartitionedTable(
            spark, f"{root}/claims_validity_intervals", BY_PROVIDER
        )
        self.claimant_sketches = Table(spark, f"{root}/claims_claimant_sketches")
        self.segment_centres = Table(spark, f"{root}/claims_segment_centres")
        self.allowed_model = f"{root}/claims_allowed_model"
        self.denial_model = f"{root}/claims_denial_model"
