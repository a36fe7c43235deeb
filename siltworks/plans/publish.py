"""Publish the claims and ad tables as one warehouse that other tools read by name or by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.joins import union_labelled
from siltworks.plans.ads.mart import merge_view, rebuild_star
from siltworks.plans.ads.models import build_mart_view
from siltworks.plans.ads.warehouse import AdsWarehouse
from siltworks.plans.claims.models import build_bronze
from siltworks.plans.claims.refresh import rebuild_tables
from siltworks.plans.claims.warehouse import ClaimsWarehouse
from siltworks.session import run_concurrently

WAREHOUSE_INPUTS = ("claim_snapshots", "ad_reports", "ad_objects")


class Warehouse:
    """Tables stored at ``root/<name>``, and registered as ``database.<name>``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root
        self.database = database
        self._claims = ClaimsWarehouse(spark, root)
        self._ads = AdsWarehouse(spark, root)
        # Maps each table name to (table, layout column).
        self._tables = {
            "claims_versions": (self._claims.versions, "service_provider"),
            "claims_current": (self._claims.current, "service_provider"),
            "claims_dim_providers": (self._claims.dim_providers, "service_provider"),
            "claims_fact_items": (self._claims.fact_items, "claimant_id"),
            "claims_dim_codes": (self._claims.dim_codes, "claim_code"),
            "ads_fact": (self._ads.fact, "date"),
            "ads_dim": (self._ads.dim, "accountid"),
            "ads_mart": (self._ads.mart, "date"),
        }

    def build(
        self, snapshots_df: DataFrame, reports_df: DataFrame, objects_df: DataFrame
    ) -> None:
        """Merge into the mart, rebuild all other tables in place, and re-register every table."""
        run_concurrently(
            self.spark,
            lambda: rebuild_tables(self._claims, build_bronze(snapshots_df)),
            lambda: merge_view(
                self._ads,
                build_mart_view(*rebuild_star(self._ads, reports_df, objects_df)),
            ),
        )
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": self.database}
        )
        for name, (table, _) in self._tables.items():
            table.register(f"{self.database}.{name}")

    def inventory(self) -> DataFrame:
        """Count rows per table and layout column value, reading by catalog name and by path."""

        def read_layout_values(name: str, column: str) -> DataFrame:
            dfs_by_read_method = {
                "name": self.spark.table(f"{self.database}.{name}"),
                "path": self.spark.read.parquet(f"{self.root}/{name}"),
            }
            layout_value = F.col(column).cast("string").alias("layout_value")
            return union_labelled(
                {
                    method: df.select(layout_value)
                    for method, df in dfs_by_read_method.items()
                },
                "way",
            )

        values_by_table = {
            name: read_layout_values(name, column)
            for name, (_, column) in self._tables.items()
        }
        row_counts = [
            F.count_if(F.col("way") == method).alias(f"rows_by_{method}")
            for method in ("name", "path")
        ]
        values_df = union_labelled(values_by_table, "table_name")
        return values_df.groupBy("table_name", "layout_value").agg(*row_counts)
