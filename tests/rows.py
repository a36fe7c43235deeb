"""Row builders for the raw tables. All names, IDs and claims the tests pass in are synthetic."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from siltworks.sources.raw import SCHEMAS
from tests.support import make_df

RUN_DAY = date(2024, 3, 31)
NO_DATA_MARKER = '{"msg": "no data"}'


def make_raw_df(spark: SparkSession, table: str, rows: Sequence[tuple]) -> DataFrame:
    return make_df(spark, SCHEMAS[table], rows)


def make_timestamp(day: int, hour: int = 0) -> datetime:
    """Return a timestamp for the given day of 2024 (1-based) and hour."""
    return datetime(2023, 12, 31) + timedelta(days=day, hours=hour)


def make_snapshot_row(
    load_dir: str, payload: str, file: str = "a", landed: datetime = make_timestamp(1)
) -> tuple:
    return f"store://lake/json/{load_dir}/{file}.json", landed, payload


def make_claim_json(
    provider: str | None = "P1", claimant: object = 1, item: object = 10, **keys
) -> str:
    key_fields = {
        "SERVICE_PROVIDER": provider,
        "CLAIMANT_ID": claimant,
        "CLAIM_ITEM_ID": item,
    }
    return json.dumps(key_fields | keys)


def make_ad_row(
    file: str,
    ad_id: str | None,
    payload: str | None,
    landed: datetime = make_timestamp(1),
) -> tuple:
    return file, landed, "p", "a", ad_id, payload


def report(day: str | None = "2024-01-01", device: str = "MOBILE", **metrics) -> str:
    segments = {"date": day, "device": device, "adNetworkType": "SEARCH"}
    return json.dumps({"segments": segments, "metrics": metrics})


def make_ad_listing_json(status: str | None = "ENABLED", **ad_fields) -> str:
    return json.dumps({"adGroupAd": {"status": status, "ad": ad_fields}})


def make_page_json(*elements: object, then: str | None = None) -> str:
    return json.dumps(
        {"elements": elements, "metadata": {"nextPageToken": then}}, indent=1
    )


def make_response_row(
    response_id: int,
    entity: str,
    body: str | None,
    *,
    account: str | None = "7",
    token: str | None = None,
    day: date | None = None,
    run_day: date = RUN_DAY,
    url: str = "url",
) -> tuple:
    """Build an API response row fetched ``response_id`` seconds after 02:30 on the default run day."""
    fetched_at = datetime(2024, 3, 31, 2, 30) + timedelta(seconds=response_id)
    account_id = None if entity == "accounts" else account
    return (
        response_id,
        fetched_at,
        "u1",
        "p1",
        account_id,
        entity,
        run_day,
        day,
        token,
        url,
        body,
    )
