"""Deduplicate response pages within a batch and against previously landed pages.

This module handles only keys and response ids, never payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.dates import in_lookback
from siltworks.functions.keys import hash_identifier
from siltworks.operators.joins import join_on, union_all
from siltworks.operators.latest import latest_per_key
from siltworks.plans.landing.platforms import Entity, Platform
from siltworks.plans.landing.records import ACCOUNT_KEY, LOGIN_KEY
from siltworks.plans.landing.responses import (
    RECENCY_COLUMNS,
    PAGINATION_KEY,
    number_pages,
    is_successful,
)
from siltworks.sources.tsv import to_tsv_line

# A slice is one listing for a run day, or one report for a report day.
SLICE_KEY = ("entity", "day", "owner", *ACCOUNT_KEY)


def get_successful_pages(
    classified: DataFrame,
    platform: Platform,
    entities: tuple[Entity, ...],
    lookback_days: int,
) -> DataFrame:
    """Return each run's successful pages for ``entities``, with ``page_num`` and ``is_last``.

    ``is_last`` is false if the next page has no successful response. Reports outside the
    lookback window are excluded.
    """
    is_in_scope = ~platform.is_report() | in_lookback(
        "report_day", "run_day", lookback_days
    )
    responses = classified.filter(
        F.col("entity").isin([entity.name for entity in entities]) & is_in_scope
    )
    pages = []
    if any(entity.is_paged for entity in entities):
        is_last = F.coalesce(F.col("stop_reason") != "unanswered", F.lit(False)).alias(
            "is_last"
        )
        pages.append(
            number_pages(responses, platform).select(
                *PAGINATION_KEY, *RECENCY_COLUMNS, "page_num", is_last
            )
        )
    if not all(entity.is_paged for entity in entities):
        unpaginated = responses.filter(~platform.is_paged() & is_successful()).select(
            *PAGINATION_KEY, *RECENCY_COLUMNS
        )
        single_page_columns = {"page_num": F.lit(0), "is_last": F.lit(True)}
        pages.append(
            latest_per_key(unpaginated, PAGINATION_KEY, RECENCY_COLUMNS).withColumns(
                single_page_columns
            )
        )
    return union_all(pages)


def assign_slices(pages: DataFrame, platform: Platform) -> DataFrame:
    """Add the slice key to successful pages, replacing the plaintext user id with its hash.

    ``owner`` is the login or account key that prefixes each landed TSV line.
    """
    is_account_listing = F.col("entity") == platform.accounts.name
    owner = F.when(is_account_listing, to_tsv_line(LOGIN_KEY)).otherwise(
        to_tsv_line(ACCOUNT_KEY)
    )
    hashed = pages.withColumn("user_hash", hash_identifier("user_id"))
    slice_columns = {"day": F.coalesce("report_day", "run_day"), "owner": owner}
    return hashed.withColumns(slice_columns).select(
        *SLICE_KEY, "page_num", *RECENCY_COLUMNS, "is_last"
    )


def get_latest_pages(pages: DataFrame, *, are_paged: bool = True) -> DataFrame:
    """Return the latest page per slice and page number; ties prefer landed (``is_held``) pages.

    A page is dropped if a newer fetch ended at a lower page number. A complete refetch therefore
    replaces the entire slice, while a partial refetch replaces only the pages it retrieved.
    """
    candidates = _drop_stale_pages(pages) if are_paged else pages
    return latest_per_key(
        candidates, [*SLICE_KEY, "page_num"], [*RECENCY_COLUMNS, "is_held"]
    )


def _drop_stale_pages(pages: DataFrame) -> DataFrame:
    recency = F.struct(*RECENCY_COLUMNS)
    page_num = F.col("page_num")
    last_pages = F.collect_list(F.struct(page_num, recency.alias("fetched"))).alias(
        "ends"
    )
    first_pages = pages.filter(page_num == 0)
    later_pages = pages.filter(page_num > 0)
    joined = join_on(
        later_pages,
        pages.filter("is_last").groupBy(*SLICE_KEY).agg(last_pages),
        SLICE_KEY,
        "left",
    )
    is_stale = F.exists(
        "ends", lambda end: (end["page_num"] < page_num) & (end["fetched"] > recency)
    )
    return first_pages.union(
        joined.filter(~F.coalesce(is_stale, F.lit(False))).drop("ends")
    )
