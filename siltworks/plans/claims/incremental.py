"""Incrementally merge new files into the claim history, avoiding a full rebuild."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.joins import join_on, union_all
from siltworks.operators.ordered import SAMPLE_FRACTION, hot_keys, running_total
from siltworks.plans.claims import models
from siltworks.plans.claims.models import VERSION, VERSION_COLUMNS
from siltworks.plans.claims.warehouse import BY_PROVIDER
from siltworks.scratch import with_size_statistics, spool
from siltworks.sources.layouts import by_day
from siltworks.sources.tables import PartitionedTable

_DELIVERY_KEY = ("_path", "landed_at")
_HISTORY_COLUMNS = (*VERSION_COLUMNS, "landed_at", "json_payload")


class ClaimsHistory:
    """Incrementally maintained versions and current tables under ``root``.

    Versions are partitioned by load day. A file only affects the version numbers of rows that sort
    after its own, so a merge renumbers only the affected items, from its earliest load day onward.
    A bulk merge renumbers all items in those partitions, which is cheaper than filtering them.
    Versions retain ``landed_at`` to detect already merged files and ``json_payload`` to break ties.
    """

    def __init__(self, spark: SparkSession, root: str):
        by_load_day = by_day("converted_at", "service_provider", "item_key")
        self.versions = PartitionedTable(spark, f"{root}/versions", by_load_day)
        self.current = PartitionedTable(spark, f"{root}/current", BY_PROVIDER)

    def merge(self, snapshots: DataFrame) -> None:
        """Merge complete files, given as rows of ``file_path``, ``landed_at`` and ``json_payload``.

        This is idempotent: already merged files are skipped, so an interrupted merge can be rerun.
        """
        lines = models.build_bronze(snapshots, "landed_at")
        self.versions.finish_stopped_write()
        if self.versions.exists():
            self._catch_up()
            self._add(lines)
        else:
            versioned_lines = models.assign_version_numbers(
                models.parse_claim_lines(lines), models.find_hot_items(lines)
            )
            self.versions.replace_partitions(versioned_lines.select(*_HISTORY_COLUMNS))
            self._catch_up()

    def _catch_up(self) -> None:
        """Rebuild the current table if it is missing or an interrupted merge left it stale.

        An item's current version equals its row count, so the sum of current version numbers must
        match the row count of the versions table.
        """
        self.current.finish_stopped_write()
        if self.current.exists():
            (version_sum,) = self.current.read().agg(F.sum(VERSION)).first()
            if (version_sum or 0) == self.versions.read().count():
                return
        self.current.replace(
            models.get_current_versions(self.versions.read().select(*VERSION_COLUMNS))
        )

    def _add(self, lines: DataFrame) -> None:
        merged_files = (
            self.versions.read(self.versions.partitions_of(lines))
            .select(*_DELIVERY_KEY)
            .distinct()
        )
        new_lines = spool(
            models.parse_claim_lines(
                join_on(
                    lines, with_size_statistics(merged_files), _DELIVERY_KEY, "anti"
                )
            )
        )
        incoming_days = self.versions.partitions_of(new_lines)
        if not incoming_days:
            return
        # The partition for null load times sorts last, matching the version order of its rows.
        affected_days = {
            day
            for day in (*self.versions.partitions(), *incoming_days)
            if day >= min(incoming_days)
        }
        current_items = self.current.read(self.current.partitions_of(new_lines))
        if self.versions.is_bulk(new_lines, affected_days):
            rebuilt_partitions = self._renumber(
                current_items, new_lines, self.versions.read(affected_days)
            )
            renumbered = self.versions.replace_partitions(rebuilt_partitions).read(
                affected_days
            )
        else:
            affected_keys = with_size_statistics(
                new_lines.select("item_key").distinct()
            )
            renumber = partial(
                self._renumber,
                join_on(current_items, affected_keys, ["item_key"], "semi"),
                new_lines,
            )
            self.versions.merge(
                affected_keys, ["item_key"], renumber, partitions=affected_days
            )
            renumbered = join_on(
                self.versions.read(affected_days), affected_keys, ["item_key"], "semi"
            )
        upserts = spool(
            models.get_current_versions(renumbered.select(*VERSION_COLUMNS))
        )
        self.current.merge(upserts, ["item_key"], lambda _: upserts)

    @staticmethod
    def _renumber(
        current_items: DataFrame, new_lines: DataFrame, stored_versions: DataFrame
    ) -> DataFrame:
        """Renumber rows in the rewritten partitions, offset by each item's count of earlier rows.

        The offset is added as the first row of the item's running total, which avoids a join.
        """
        total_counts = current_items.select("item_key", F.col(VERSION).alias("earlier"))
        preceding_counts = stored_versions.select(
            "item_key", (F.col(VERSION) - 1).alias("earlier")
        )
        candidate_offsets = total_counts.union(preceding_counts)
        offsets = candidate_offsets.groupBy("item_key").agg(
            F.min("earlier").alias("_rows")
        )
        lines = stored_versions.select(*new_lines.columns).union(new_lines)
        hot_items = hot_keys(
            lines.select("item_key").sample(SAMPLE_FRACTION, seed=0), ["item_key"]
        )
        lines_with_offsets = union_all(
            [lines.withColumns({"_is_line": F.lit(True), "_rows": F.lit(1)}), offsets]
        )
        order_by = ["_is_line", *models.version_order()]
        return (
            running_total(
                lines_with_offsets,
                ["item_key"],
                order_by,
                "_rows",
                VERSION,
                hot=hot_items,
            )
            .filter("_is_line")
            .withColumn("primary_key", models.primary_key())
            .select(*_HISTORY_COLUMNS)
        )


def with_merge_action(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add each item's ``previous_version`` and merge ``action`` (inserted, kept or updated)."""
    previous_versions = before.select(
        "item_key", F.col(VERSION).alias("previous_version")
    )
    action = (
        F.when(F.col("previous_version").isNull(), "inserted")
        .when(F.col("previous_version") == F.col(VERSION), "kept")
        .otherwise("updated")
    )
    return join_on(after, previous_versions, ["item_key"], "left").withColumn(
        "action", action
    )
