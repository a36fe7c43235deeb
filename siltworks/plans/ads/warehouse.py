"""Storage locations and partition layouts for the ad tables."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.text import last_segment
from siltworks.plans.ads.fields import FACT_KEY
from siltworks.sources.layouts import (
    PartitionLayout,
    by_day,
    by_hash,
    day_partition,
    month_partition,
)
from siltworks.sources.tables import PartitionedTable, Table

MART_VIEW = "ads_mart_view"
RAW_TABLES = ("ad_reports", "ad_objects", "ad_matches", "ad_basic_reports")


def _mart_partition_day(_: int) -> Column:
    """Derive the day from the prefix of the ``pkey`` hash input, so each key has one partition.

    Use ``date`` alone unless it is too short, so that filters on it can prune partitions.
    """
    is_full_date = F.length("date") >= len("yyyy-MM-dd")
    return day_partition(
        F.when(is_full_date, F.col("date")).otherwise(F.concat(*FACT_KEY))
    )


def file_month() -> Column:
    """Derive the month partition from the report date at the end of the file name.

    Partitions are monthly because a refetch covers months of daily files.
    """
    return month_partition(last_segment("sourcefile", ":"))


MART_BY_DATE = PartitionLayout("by_date", _mart_partition_day, ("accountid", "adid"))
BY_FILE_MONTH = PartitionLayout(
    "by_file_month", lambda _: file_month(), ("sourcefile",)
)


class AdsWarehouse:
    """The stored ad tables and fitted models under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.staging = {
            name: Table(spark, f"{root}/staging_{name}") for name in RAW_TABLES
        }
        self.live_reports = PartitionedTable(
            spark, f"{root}/ads_live_reports", BY_FILE_MONTH
        )
        self.fact = PartitionedTable(
            spark, f"{root}/ads_fact", by_day("date", "accountid", "adid")
        )
        self.dim = PartitionedTable(
            spark, f"{root}/ads_dim", by_hash("accountid", "adid")
        )
        self.mart = PartitionedTable(spark, f"{root}/ads_mart", MART_BY_DATE)
        self.refused = Table(spark, f"{root}/ads_mart_refused")
        self.checks = Table(spark, f"{root}/ads_checks")
        self.conversion_model = f"{root}/ads_conversion_model"
