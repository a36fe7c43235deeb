"""Handle redelivered and missing report files."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.dates import parse_iso_date
from siltworks.functions.text import last_segment
from siltworks.operators.history import find_date_gaps
from siltworks.operators.joins import join_on
from siltworks.operators.shred import select_fields, extract_json_fields
from siltworks.plans.ads.fields import HEADLINE_METRICS, METRIC_FIELDS
from siltworks.plans.ads.models import has_data, get_latest_delivery_rows, sum_metric
from siltworks.scratch import with_size_statistics
from siltworks.sources.tables import PartitionedTable


def apply_deliveries(table: PartitionedTable, deliveries: DataFrame) -> None:
    """Replace each delivered file's rows with its full latest delivery; other files are unchanged.

    A delivery no newer than the stored one is ignored, so calls are order-independent and an
    interrupted call is safe to retry. The table's partitioning must be derived from ``sourcefile``.
    """
    delivery_keys = ["sourcefile", "landed_at"]

    def merge_latest(existing: DataFrame) -> DataFrame:
        existing_deliveries = with_size_statistics(
            existing.select(*delivery_keys).distinct()
        )
        new_rows = join_on(deliveries, existing_deliveries, delivery_keys, "anti")
        return get_latest_delivery_rows(existing.unionByName(new_rows))

    table.merge(deliveries, ["sourcefile"], merge_latest)


def with_delivery_action(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add an ``action`` column marking each row's file as ``added``, ``replaced`` or ``kept``."""
    previous = with_size_statistics(
        before.groupBy("sourcefile").agg(F.max("landed_at").alias("held"))
    )
    action = (
        F.when(F.col("held").isNull(), "added")
        .when(F.col("held") == F.col("landed_at"), "kept")
        .otherwise("replaced")
    )
    return (
        join_on(after, previous, ["sourcefile"], "left")
        .withColumn("action", action)
        .drop("held")
    )


def find_restatements(reports: DataFrame) -> DataFrame:
    """Return headline metric totals for the first and latest delivery of each redelivered file.

    Only the rows of those two deliveries are parsed.
    """
    redelivered = (
        reports.groupBy("sourcefile")
        .agg(
            F.count_distinct("landed_at").alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter("deliveries > 1")
    )
    first_and_last = (
        join_on(reports, with_size_statistics(redelivered), ["sourcefile"])
        .filter("landed_at IN (first_landed_at, last_landed_at)")
        .withColumn("json_payload", F.when(has_data(), F.col("json_payload")))
    )
    fields = select_fields(METRIC_FIELDS, HEADLINE_METRICS)
    totals = []
    for field in fields:
        for prefix in ("first", "last"):
            values = F.when(
                F.col("landed_at") == F.col(f"{prefix}_landed_at"), F.col(field.name)
            )
            total = F.coalesce(sum_metric(field, values), F.lit(0))
            totals.append(total.alias(f"{prefix}_{field.name}"))
    return (
        extract_json_fields(first_and_last, "json_payload", fields, strict=True)
        .groupBy(*redelivered.columns)
        .agg(*totals)
    )


def extract_report_days(reports: DataFrame) -> DataFrame:
    """Return ``personid``, ``accountid`` and the ``report_day`` parsed from the file name suffix."""
    report_day = parse_iso_date(last_segment("sourcefile", ":")).alias("report_day")
    with_suffix = reports.filter(F.col("sourcefile").contains(":"))
    return with_suffix.select("personid", "accountid", report_day).dropna()


def find_report_gaps(reports: DataFrame, today: date, lookback_days: int) -> DataFrame:
    """Find each account's date ranges with no report file, and count the days a refetch covers."""
    gaps = find_date_gaps(
        extract_report_days(reports), ["personid", "accountid"], "report_day"
    )
    refetch_start = F.greatest("gap_start", F.lit(today - timedelta(lookback_days)))
    refetch_end = F.least("gap_end", F.lit(today - timedelta(1)))
    return gaps.select(
        "*",
        (F.datediff("gap_end", "gap_start") + 1).alias("missing_days"),
        F.greatest(F.datediff(refetch_end, refetch_start) + 1, F.lit(0)).alias(
            "refetchable_days"
        ),
    )
