"""Streaming jobs that process daily ad report deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.amounts import sums_or_zero
from siltworks.functions.casts import lenient_cast, is_uncastable
from siltworks.operators.joins import join_on
from siltworks.operators.shred import select_fields, extract_json_fields, as_text_fields
from siltworks.plans.ads import models
from siltworks.plans.ads.fields import HEADLINE_METRICS, METRIC_FIELDS, REPORT_FIELDS
from siltworks.plans.ads.warehouse import BY_FILE_MONTH, MART_BY_DATE, file_month
from siltworks.scratch import materialize, spool
from siltworks.session import run_concurrently
from siltworks.sources.layouts import PartitionLayout, partition_by_month
from siltworks.sources.tables import PartitionedTable
from siltworks.streaming.runner import StreamJob

_DELIVERY_COLUMNS = ("landed_at", "sourcefile")
_BATCH_LAYOUT = PartitionLayout("by_batch", lambda _: F.col("batch").cast("string"))


class MartUpsert(StreamJob):
    """Upserts complete deliveries into the ad mart, enriched from the static dimension ``ads``.

    Each key keeps the row from its latest delivery. Keys missing from a later one are not deleted.
    """

    def __init__(self, spark: SparkSession, root: str, ads: DataFrame):
        super().__init__(spark, root)
        self._attributes = spool(models.distinct_attributes(ads))
        self.mart = PartitionedTable(spark, f"{root}/mart", MART_BY_DATE)
        self.refused = PartitionedTable(spark, f"{root}/refused", _BATCH_LAYOUT)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        view = models.build_mart_view(
            models.aggregate_reports(batch_df, by=["landed_at"]), self._attributes
        )
        accepted, rejected = self.mart.arrange_mergeable(
            view, "pkey", within=_DELIVERY_COLUMNS
        )
        run_concurrently(
            self.spark,
            lambda: self.refused.replace_partitions(
                rejected.withColumn("batch", F.lit(batch_id))
            ),
            lambda: self.mart.keep_latest(accepted, ["pkey"], _DELIVERY_COLUMNS),
        )

    def read(self) -> DataFrame:
        return self.mart.read().drop("landed_at")


class DailySpend(StreamJob):
    """Maintains daily totals per account. A redelivered report replaces its earlier figures.

    The ``shares`` table stores subtotals from each file's latest delivery. Totals affected by a
    batch are recomputed from it to avoid drift. A delivery may span batches. Each total lists
    the partitions that hold its subtotals, so that all other partitions can be pruned.
    """

    _GROUP = ("accountid", "date")
    _MEASURES = (*HEADLINE_METRICS, "records", "unfit")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.shares = PartitionedTable(spark, f"{root}/shares", BY_FILE_MONTH)
        self.totals = PartitionedTable(
            spark, f"{root}/totals", partition_by_month("date", "accountid")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(self._shares_of(batch_df))
        months = self.shares.partitions_of(incoming)
        merge_subtotals = partial(self._fold, incoming)
        self.shares.merge(
            incoming, ["sourcefile"], merge_subtotals, partitions=months, batch=batch_id
        )

        merged = self.shares.read(months).filter(F.col("batch") == batch_id)
        affected_groups = spool(merged.select(*self._GROUP).distinct())
        self.totals.finish_stopped_write()
        if not self.totals.exists():
            self.totals.replace(self._totals_of(affected_groups, months))
            return

        def recompute_totals(existing: DataFrame) -> DataFrame:
            existing_months = (
                existing.select(F.explode("file_months")).distinct().collect()
            )
            return self._totals_of(
                affected_groups, [*months, *(month for (month,) in existing_months)]
            )

        self.totals.merge(affected_groups, self._GROUP, recompute_totals)

    def read(self) -> DataFrame:
        """Return the totals. Like the fact table, they fail if a current metric cannot be cast."""
        error_message = F.concat_ws(
            " ", F.lit("a metric does not fit its type for"), *self._GROUP
        )
        is_valid = F.when(F.col("unfit") == 0, True).otherwise(
            F.raise_error(error_message)
        )
        return (
            self.totals.read().filter(is_valid).select(*self._GROUP, *HEADLINE_METRICS)
        )

    def _shares_of(self, batch_df: DataFrame) -> DataFrame:
        """Compute subtotals per delivery. One with only no-data markers gets a record count of 0.

        Cast failures are counted rather than raised, as a later delivery may still correct them.
        """
        metrics = select_fields(METRIC_FIELDS, HEADLINE_METRICS)
        records = batch_df.withColumn(
            "json_payload", F.when(models.has_data(), F.col("json_payload"))
        )
        parsed = extract_json_fields(
            records,
            "json_payload",
            [*select_fields(REPORT_FIELDS, ["date"]), *as_text_fields(metrics)],
        )
        metric_sums = [
            models.sum_metric(field, lenient_cast(field.name, field.type)).alias(
                field.name
            )
            for field in metrics
        ]
        has_cast_failure = F.greatest(
            *(is_uncastable(field.name, field.type) for field in metrics)
        )
        return parsed.groupBy(*_DELIVERY_COLUMNS, *self._GROUP).agg(
            *metric_sums,
            F.count("json_payload").alias("records"),
            F.count_if(has_cast_failure).alias("unfit"),
        )

    def _totals_of(self, groups: DataFrame, months: list[str]) -> DataFrame:
        subtotals = join_on(self.shares.read(months), groups, self._GROUP, "semi")
        file_months = F.collect_set(file_month()).alias("file_months")
        totals = subtotals.groupBy(*self._GROUP).agg(
            *sums_or_zero(*self._MEASURES), file_months
        )
        return totals.filter("records > 0")

    def _fold(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Add incoming subtotals to existing ones, and zero out those of superseded deliveries.

        Zeroed subtotals are kept and tagged with the batch ID, so their totals get recomputed.
        """
        combined = existing.unionByName(incoming)
        latest_per_file = combined.groupBy("sourcefile").agg(
            F.max("landed_at").alias("newest")
        )
        is_latest = F.col("landed_at") == F.col("newest")
        measures = [
            F.sum(F.when(is_latest, F.col(name))).alias(name) for name in self._MEASURES
        ]
        return (
            join_on(combined, latest_per_file, ["sourcefile"])
            .groupBy("sourcefile", *self._GROUP, "newest")
            .agg(*measures)
            .withColumnRenamed("newest", "landed_at")
        )
