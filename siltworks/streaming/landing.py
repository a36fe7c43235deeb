"""Streaming jobs that process logged API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.dates import truncate_to_hour
from siltworks.plans.landing.platforms import CREATIVE_PERFORMANCE, Entity
from siltworks.plans.landing.responses import (
    FAILURE_OUTCOMES,
    SUCCESS_OUTCOMES,
    is_successful,
    with_outcome,
)
from siltworks.plans.landing.zone import LandingZone
from siltworks.scratch import materialize
from siltworks.sources.layouts import by_day
from siltworks.sources.tables import PartitionedTable
from siltworks.streaming.runner import StreamJob


class ReportLanding(StreamJob):
    """Lands a daily report's latest response per account and day, regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, root: str, report: Entity = CREATIVE_PERFORMANCE
    ):
        super().__init__(spark, root)
        self.report = report
        self.zone = LandingZone(spark, root)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("entity") == self.report.name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.zone.land_entity(self.report, batch_df)

    def read(self) -> DataFrame:
        return self.zone.records(self.report)


class ErrorRates(StreamJob):
    """Computes hourly response counts by outcome, and the failure rate, per entity.

    Spark's state store holds the counts, one small row per entity and hour.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.counts = PartitionedTable(spark, f"{root}/counts", by_day("hour_start"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        outcome_counts = [
            F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_count")
            for outcome in (*SUCCESS_OUTCOMES, *FAILURE_OUTCOMES)
        ]
        failure_rate = (F.count_if(~is_successful()) / F.count("*")).alias(
            "failure_rate"
        )
        return (
            with_outcome(stream)
            .groupBy(
                truncate_to_hour(F.col("fetched_at")).alias("hour_start"), "entity"
            )
            .agg(F.count("*").alias("responses"), *outcome_counts, failure_rate)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(materialize(batch_df), ["hour_start", "entity"])

    def read(self) -> DataFrame:
        return self.counts.read()
