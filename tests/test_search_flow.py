"""Tests for the pipeline that loads the ad mart from a fake search API."""

from datetime import date
from unittest import mock

import pytest
from siltworks.plans import search_flow
from siltworks.plans.landing.platforms import build_platform_from_catalogue
from siltworks.plans.landing.zone import LandingZone
from siltworks.plans.search_flow import extract_to_mart
from siltworks.session import session_settings
from tests.rows import RUN_DAY, make_page_json, make_raw_df
from tests.support import make_df, get_physical_plan, collect_sorted_rows

REPORT_DAY = "2024-03-30"
NEXT_DAY = date(2024, 4, 1)
REPORT_URL = f"search/accounts/7/adperformance?day={REPORT_DAY}"
ENTITIES = [("search", "ads", "dims", True), ("search", "adperformance", "facts", True)]


def make_click_record(ad_id, clicks):
    segments = {"date": REPORT_DAY, "device": "MOBILE", "adNetworkType": "SEARCH"}
    return {"id": ad_id, "segments": segments, "metrics": {"clicks": clicks}}


def make_fake_api(*report_pages):
    """Return a client factory for a fake API with one account and one listed ad.

    Report requests for any day other than REPORT_DAY fail.
    """
    bodies = {
        "search/accounts": make_page_json({"id": 7}),
        "search/accounts/7/ads": make_page_json(
            {"id": "restated", "adGroupAd": {"status": "ENABLED"}}
        ),
        **dict(zip([REPORT_URL, f"{REPORT_URL}&pageToken=2"], report_pages)),
    }
    return lambda: lambda request: bodies[request["url"]]


FIRST_API = make_fake_api(
    make_page_json(
        make_click_record("restated", 1),
        make_click_record("split", 1),
        make_click_record(None, 1),
        then="2",
    ),
    make_page_json(
        make_click_record("dropped", 2),
        make_click_record("dropped", 2),
        make_click_record("split", 1),
    ),
)
SECOND_API = make_fake_api(
    make_page_json(make_click_record("restated", 5), make_click_record("new", 3))
)


def test_landed_report_aggregation_sizes_partitions_by_row_count(
    spark, tmp_path, monkeypatch
):
    platform = build_platform_from_catalogue(
        make_raw_df(spark, "ad_entities", ENTITIES), "search"
    )
    zone = LandingZone(spark, f"{tmp_path}", platform)
    mock_store_star = mock.Mock(side_effect=EOFError)
    # Seed the landing zone with synthetic TSV lines.
    lines = [
        (RUN_DAY, "", f'h\tp\t7\t{n % 3}\tu\t{{"metrics":{{"clicks":1}}}}')
        for n in range(30)
    ]
    for entity in platform.per_account:
        zone.lines(entity).replace(
            make_df(spark, "day date, owner string, value string", lines)
        )
    monkeypatch.setattr(search_flow, "run_extract", mock.Mock())
    monkeypatch.setattr(search_flow, "store_star", mock_store_star)
    with session_settings(spark, {"spark.siltworks.rowsPerTask": "3"}), pytest.raises(
        EOFError
    ):
        extract_to_mart(zone, None, None, None, FIRST_API, RUN_DAY)
    _, facts_df, _ = mock_store_star.call_args.args
    assert ", 11), REPARTITION_BY_NUM" in get_physical_plan(facts_df)
    assert collect_sorted_rows(facts_df, "adid", "clicks") == [
        ("0", 10),
        ("1", 10),
        ("2", 10),
    ]
