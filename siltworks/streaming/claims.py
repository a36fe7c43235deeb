"""Streaming jobs for claim snapshot lines. Input must have ``file_path`` and ``json_payload``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.amounts import sums
from siltworks.operators.latest import latest_per_key
from siltworks.plans.claims import models
from siltworks.plans.claims.models import VERSION
from siltworks.plans.claims.quality import count_lines_by_key
from siltworks.plans.claims.warehouse import BY_PROVIDER
from siltworks.scratch import materialize
from siltworks.sources.layouts import by_day, partition_by_month
from siltworks.sources.tables import PartitionedTable
from siltworks.streaming.runner import StreamJob, run_available_now

_COUNT_COLUMNS = ("line_count", "broken_lines", "incomplete_keys")


def append_bronze(snapshots: DataFrame, root: str) -> DataFrame:
    """Append new lines exactly once to the bronze table under ``root``, and return the table."""
    lines = models.build_bronze(snapshots)
    path = f"{root}/bronze"
    run_available_now(lines.writeStream.format("parquet").option("path", path), root)
    return snapshots.sparkSession.read.schema(lines.schema).parquet(path)


class CurrentClaims(StreamJob):
    """Keeps each claim item's version from the latest load, regardless of file arrival order."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.items = PartitionedTable(spark, f"{root}/current", BY_PROVIDER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Store the latest raw line with each item, because it breaks ties with later batches.
        latest_lines = models.get_latest_lines(models.build_bronze(batch_df))
        incoming = materialize(models.parse_versions(latest_lines, "json_payload"))

        def merge_versions(existing: DataFrame) -> DataFrame:
            combined = existing.unionByName(incoming)
            return latest_per_key(
                combined,
                ["item_key"],
                models.version_order(),
                **{VERSION: F.sum(VERSION)},
            )

        self.items.merge(incoming, ["item_key"], merge_versions, batch=batch_id)

    def read(self) -> DataFrame:
        return self.items.read().drop("json_payload", "batch")


class LoadChecks(StreamJob):
    """Counts lines, malformed lines, incomplete item keys and duplicate keys per load.

    A duplicate may arrive days after the original, so line counts are stored for every key. That
    table is partitioned by load day, and a batch rewrites only the partitions it affects.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.keys = PartitionedTable(spark, f"{root}/keys", by_day("converted_at"))
        self.counts = PartitionedTable(
            spark, f"{root}/counts", partition_by_month("converted_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(count_lines_by_key(models.build_bronze(batch_df)))
        key_columns = ["converted_at", "primary_key"]
        days = self.keys.partitions_of(incoming)

        def merge_counts(existing: DataFrame) -> DataFrame:
            return (
                existing.unionByName(incoming)
                .groupBy(*key_columns)
                .agg(*sums(*_COUNT_COLUMNS))
            )

        self.keys.merge(
            incoming, key_columns, merge_counts, partitions=days, batch=batch_id
        )
        duplicate_count = F.count_if(F.col("line_count") > 1).alias("duplicate_keys")
        load_counts = (
            self.keys.read(days)
            .groupBy("converted_at")
            .agg(*sums(*_COUNT_COLUMNS), duplicate_count)
        )
        self.counts.upsert(materialize(load_counts), ["converted_at"])

    def read(self) -> DataFrame:
        return self.counts.read()
