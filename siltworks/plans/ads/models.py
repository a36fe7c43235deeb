"""Ad data models: a daily fact table, an ad dimension, and the view that joins them.

``metrics`` accepts known metric names or custom fields, for example to read a JSON key with a
different spelling. See :func:`has_data` for ``exact_markers``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.amounts import micros_to_units
from siltworks.functions.dates import parse_iso_date
from siltworks.functions.keys import concat_key
from siltworks.functions.text import last_segment
from siltworks.operators.joins import join_on
from siltworks.operators.latest import filter_max_per_key
from siltworks.operators.merge import split_mergeable
from siltworks.operators.shred import TEXT, Field, select_fields, extract_json_fields
from siltworks.plans.ads.fields import (
    AD_KEY,
    ATTRIBUTES,
    DIM_KEY,
    FACT_GRAIN,
    FACT_KEY,
    LISTING_FIELDS,
    MART_ATTRIBUTES,
    METRIC_FIELDS,
    METRICS,
    REPORT_FIELDS,
)

Metrics = Sequence[str | Field]

NO_DATA = "no data"
TEXT_AD = "EXPANDED_TEXT_AD"


def get_latest_delivery_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows of each file's latest delivery, which supersedes earlier deliveries."""
    return filter_max_per_key(raw_df, ["sourcefile"], "landed_at")


def has_data(exact_markers: bool = False) -> Column:
    """Return a predicate that is true when the payload is neither null nor a "no data" marker.

    By default, any payload containing that phrase counts as a marker, even a real ad.
    With ``exact_markers``, the payload's ``msg`` field must equal the phrase.
    """
    payload = F.col("json_payload")
    is_marker = payload.contains(NO_DATA)
    if exact_markers:
        is_marker &= F.get_json_object(payload, "$.msg").eqNullSafe(NO_DATA)
    return payload.isNotNull() & ~is_marker


def parse_reports(
    raw_df: DataFrame,
    metrics: Metrics = METRICS,
    *,
    segments: Sequence[Field] = REPORT_FIELDS,
    exact_markers: bool = False,
) -> DataFrame:
    """Parse reports into typed columns, leaving ``cost`` in micros. Invalid casts fail the job."""
    fields = [*segments, *select_fields(METRIC_FIELDS, metrics)]
    parsed = extract_json_fields(
        raw_df.filter(has_data(exact_markers)), "json_payload", fields, strict=True
    )
    return parsed.withColumn("adgroupid", last_segment("adgroupid", "/")).drop(
        "json_payload"
    )


def sum_metric(field: Field, values: Column | None = None) -> Column:
    """Sum a metric column, or ``values`` if given, in the fact table's type and unit."""
    total = F.sum(field.name if values is None else values)
    return micros_to_units(total) if field.name == "cost" else total.cast(field.type)


def aggregate_reports(
    raw_df: DataFrame,
    metrics: Metrics = METRICS,
    *,
    by: Sequence[str] = (),
    exact_markers: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate all deliveries, including superseded ones, by the fact grain and ``by`` columns.

    Few records share a group, so partial aggregation holds nearly all of a task's input in memory.
    ``tasks`` repartitions into that many partitions first, replacing the aggregation's own shuffle.
    """
    grain = [*FACT_GRAIN, *by]
    parsed = parse_reports(raw_df, metrics, exact_markers=exact_markers)
    if tasks:
        parsed = parsed.repartition(tasks, *grain)
    totals = [
        sum_metric(field).alias(field.name)
        for field in select_fields(METRIC_FIELDS, metrics)
    ]
    aggregated = (
        parsed.groupBy(*grain).agg(*totals)
        if totals
        else parsed.select(*grain).distinct()
    )
    return aggregated.select(concat_key(*FACT_KEY).alias("pkey"), "*")


def fact(
    reports: DataFrame,
    metrics: Metrics = METRICS,
    *,
    exact_markers: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate daily metrics per ad, device and network from each report's latest delivery.

    The grain also includes the file, campaign, ad group and event types. These are not part of
    ``pkey``, so duplicate keys are possible.
    """
    return aggregate_reports(
        get_latest_delivery_rows(reports),
        metrics,
        exact_markers=exact_markers,
        tasks=tasks,
    )


def build_fact_lines(reports: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return unaggregated fact rows, without the event types.

    Reports that aggregate to a coarser grain can use these to skip the fact table's shuffle.
    """
    segments = [field for field in REPORT_FIELDS if field.type == TEXT]
    parsed = parse_reports(
        get_latest_delivery_rows(reports), metrics, segments=segments
    )
    lines = parsed.withColumn("pkey", concat_key(*FACT_KEY))
    return (
        lines.withColumn("cost", micros_to_units(F.col("cost")))
        if "cost" in metrics
        else lines
    )


def filter_valid_dates(facts: DataFrame) -> DataFrame:
    """Parse ``date`` into a ``report_day`` column and drop rows without a valid date."""
    return facts.withColumn("report_day", parse_iso_date(F.col("date"))).dropna(
        subset="report_day"
    )


def parse_listings(
    objects: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    *,
    exact_markers: bool = False,
) -> DataFrame:
    """Parse the latest listing deliveries into rows with ``pkey``, ``landed_at`` and ``attributes``."""
    fields = select_fields(LISTING_FIELDS, ["status", "type", *attributes])
    parsed = extract_json_fields(
        get_latest_delivery_rows(objects).filter(has_data(exact_markers)),
        "json_payload",
        fields,
    )
    derived = {
        "details": F.when(F.col("type") == TEXT_AD, F.col("details")).otherwise(
            "unknown"
        ),
        "adgroupid": last_segment("adgroupid", "/"),
    }
    attribute_cols = [
        derived[name].alias(name) if name in derived else name for name in attributes
    ]
    return parsed.select(
        concat_key(*DIM_KEY).alias("pkey"),
        "sourcefile",
        "landed_at",
        *AD_KEY,
        *attribute_cols,
    )


def build_dimension(objects: DataFrame, *, exact_markers: bool = False) -> DataFrame:
    """Return distinct attributes per ad and file. An ad in two files can duplicate its ``pkey``."""
    return (
        parse_listings(objects, exact_markers=exact_markers)
        .drop("landed_at")
        .distinct()
    )


def distinct_attributes(ads: DataFrame) -> DataFrame:
    """Return the distinct combinations of ``adid``, type, status and URL list in ``ads``."""
    return ads.select("adid", *MART_ATTRIBUTES).distinct()


def build_mart_view(facts: DataFrame, ads: DataFrame) -> DataFrame:
    """Left join the facts to each distinct type, status and URL list on ``adid``.

    All fact rows are preserved, but the join can fan out: an ad with two statuses doubles its rows.
    """
    return join_on(facts, distinct_attributes(ads), ["adid"], "left", nulls_match=False)


def filter_mergeable_rows(view: DataFrame) -> DataFrame:
    """Return the view rows that can be merged into a mart: those with a unique, non-null ``pkey``."""
    accepted, _ = split_mergeable(view, "pkey")
    return accepted
