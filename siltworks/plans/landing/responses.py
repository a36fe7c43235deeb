"""Classify API responses and resolve the page order of each listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.text import empty_to_null
from siltworks.operators.chains import walk_chains
from siltworks.operators.latest import latest_per_key
from siltworks.operators.shred import JSON_ITEMS, Field, extract_json_fields
from siltworks.plans.landing.platforms import PROFESSIONAL, Platform
from siltworks.scratch import spool
from siltworks.sources.paged_api import ERROR_KEYS

RUN_KEY = ("user_id", "person_id", "run_day")
LISTING_KEY = ("user_id", "person_id", "account_id", "entity", "run_day")
PAGINATION_KEY = (*LISTING_KEY, "report_day")
RECENCY_COLUMNS = ("fetched_at", "response_id")

SUCCESS_OUTCOMES = ("data", "no_data")
FAILURE_OUTCOMES = ("api_error", "bad_json")

_ELEMENTS = Field("elements", "elements", JSON_ITEMS)
_PAGE_FIELDS = (_ELEMENTS, Field("next_token", "metadata.nextPageToken"))


class FailedResponseError(RuntimeError):
    """Raised in strict mode when a response is an API error or invalid JSON."""


def is_successful() -> Column:
    """Return a predicate for classified responses that succeeded, with or without data."""
    return F.col("outcome").isin(*SUCCESS_OUTCOMES)


def with_outcome(responses_df: DataFrame, fields: Sequence[Field] = ()) -> DataFrame:
    """Add each response's ``outcome``, and extract any ``fields`` from its body.

    The outcome is the first match among ``bad_json``, ``api_error`` (an error key is present),
    ``data`` (``elements`` is present) and ``no_data``.
    """
    parsed_df = extract_json_fields(responses_df, "body", fields, kind_as="_kind")
    json_keys = F.json_object_keys("body")
    if _ELEMENTS in fields:
        # Skip reparsing bodies that have elements and cannot contain an error key, even escaped.
        error_hints = [F.col("body").contains(text) for text in (*ERROR_KEYS, r"\u00")]
        is_plain_data = F.col("elements").isNotNull() & ~F.greatest(*error_hints)
        json_keys = F.when(is_plain_data, F.lit(["elements"])).otherwise(json_keys)
    # Use a generator so the keys are evaluated only once, however often the outcome is referenced.
    with_keys_df = parsed_df.withColumn("_keys", F.explode(F.array(json_keys)))
    outcome = (
        F.when(F.col("_kind") == "invalid", "bad_json")
        .when(F.arrays_overlap("_keys", F.lit(list(ERROR_KEYS))), "api_error")
        .when(F.array_contains("_keys", "elements"), "data")
        .otherwise("no_data")
    )
    return with_keys_df.withColumn("outcome", outcome).drop("_kind", "_keys")


def classify_responses(responses_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add each response's ``outcome``, plus ``elements`` and ``next_token`` for data responses.

    With ``strict``, any failure raises :class:`FailedResponseError` eagerly, before the other
    responses can be processed downstream.
    """
    if strict:
        failure = with_outcome(responses_df).filter(~is_successful()).first()
        if failure is not None:
            raise FailedResponseError(
                f"response {failure.response_id} is {failure.outcome}"
            )
    is_data = F.col("outcome") == "data"
    return with_outcome(responses_df, _PAGE_FIELDS).withColumns(
        {
            "elements": F.when(is_data, F.coalesce("elements", F.array())),
            "next_token": F.when(is_data, empty_to_null("next_token")),
        }
    )


def materialize_classified(responses_df: DataFrame) -> DataFrame:
    """Classify responses and materialize them for reuse. Only failures keep their raw ``body``."""
    return spool(
        classify_responses(responses_df).withColumn(
            "body", F.when(~is_successful(), F.col("body"))
        )
    )


def summarize_outcomes(responses_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return each response's outcome, element count and next-page token."""
    element_count = F.array_size("elements").alias("element_count")
    classified_df = classify_responses(responses_df, strict)
    return classified_df.select(
        "response_id", "entity", "outcome", element_count, "next_token"
    )


def number_pages(
    classified_df: DataFrame, platform: Platform = PROFESSIONAL
) -> DataFrame:
    """Follow page tokens and return the reachable pages with ``page_num`` and ``stop_reason``.

    Each listing and each day of a paginated report is traversed separately, using the latest
    successful response per token. The traversal carries only ids and tokens, not page content.
    """
    request_key = [*PAGINATION_KEY, "page_token"]
    report_day = F.when(platform.is_report(), F.col("report_day"))
    successful_df = classified_df.filter(
        platform.is_paged() & is_successful()
    ).withColumn("report_day", report_day)
    latest_df = latest_per_key(
        successful_df.select(*request_key, *RECENCY_COLUMNS, "outcome", "next_token"),
        request_key,
        RECENCY_COLUMNS,
    )
    pages_df = walk_chains(latest_df, PAGINATION_KEY, "page_token", "next_token")
    return pages_df.withColumnRenamed("position", "page_num")


def with_content(pages_df: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Add ``outcome``, ``url`` and ``elements`` to pages. Pass a materialized ``classified_df``."""
    # Including entity in the join keys lets a later filter on it push down to both scans.
    join_keys = ["response_id", "entity"]
    return pages_df.drop("outcome").join(
        classified_df.select(*join_keys, "outcome", "url", "elements"), join_keys
    )


def get_reachable_pages(
    classified_df: DataFrame, platform: Platform = PROFESSIONAL
) -> DataFrame:
    """Return the pages reachable through page tokens, with their page numbers and content."""
    return with_content(
        number_pages(classified_df, platform), classified_df.filter(platform.is_paged())
    )
