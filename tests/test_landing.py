"""Tests for landing recorded responses and extracting from a fake API."""

import json
from datetime import date
from pathlib import Path

import pytest

from siltworks.plans.landing import responses
from siltworks.plans.landing.platforms import (
    CREATIVE_PERFORMANCE,
    CREATIVES,
)
from siltworks.plans.landing.records import ENVELOPE_COLUMNS
from siltworks.plans.landing.zone import LandingZone
from siltworks.sources.paged_api import fetch_pages
from siltworks.sources.tsv import read_tsv
from tests.rows import (
    NO_DATA_MARKER,
    RUN_DAY,
    make_page_json,
    make_raw_df,
    make_response_row,
)
from tests.support import (
    before_each_write,
    list_data_files,
    make_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    stopped_before_publishing,
)

USER_HASH = "e4774cdda0793f86414e8b9140bb6db4"
NEXT_DAY = date(2024, 4, 1)
ACCOUNT = {"id": 7, "type": "BUSINESS"}


def make_daily_response(response_id, day, body, **kwargs):
    return make_response_row(
        response_id, "creativeperformance", body, day=date(2024, 3, day), **kwargs
    )


def test_outcomes_are_classified_by_top_level_key_presence(spark):
    expected = {
        make_page_json(1, 2, then="t"): ("data", 2, "t"),
        make_page_json(then=""): ("data", 0, None),
        '{"elements": null}': ("data", 0, None),
        '{"elements": [1], "code": null}': ("api_error", None, None),
        '{"errorDetailType": "X"}': ("api_error", None, None),
        '{"a": {"code": 1}, "metadata": {"nextPageToken": "t"}}': (
            "no_data",
            None,
            None,
        ),
        '["code"]': ("no_data", None, None),
        **dict.fromkeys(
            ["<html>", "", None, '{"code": 1} x'], ("bad_json", None, None)
        ),
    }
    rows = [
        make_response_row(response_id, "creatives", body)
        for response_id, body in enumerate(expected)
    ]
    actual = (
        responses.summarize_outcomes(make_raw_df(spark, "api_responses", rows))
        .orderBy("response_id")
        .collect()
    )
    assert [row[2:] for row in actual] == list(expected.values())


def test_strict_mode_raises_on_failed_response(spark):
    valid_row = make_response_row(1, "creatives", "{}")
    malformed_row = make_response_row(2, "creatives", "{")
    assert (
        responses.summarize_outcomes(
            make_raw_df(spark, "api_responses", [valid_row]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(responses.FailedResponseError, match="response 2 is bad_json"):
        responses.summarize_outcomes(
            make_raw_df(spark, "api_responses", [valid_row, malformed_row]), strict=True
        )


def test_later_runs_overwrite_reports_and_retain_prior_day_listings(spark, tmp_path):
    first_run = [
        make_response_row(
            1, "accounts", make_page_json(ACCOUNT, {"id": 8, "type": "PERSONAL"})
        ),
        make_response_row(2, "creatives", make_page_json({"id": "urn:1"}, then="t")),
        make_response_row(3, "creatives", make_page_json({"id": "urn:2"}), token="t"),
        make_response_row(
            4, "creatives", make_page_json({"id": "undiscovered"}), account="8"
        ),
        make_response_row(5, "campaigns", "{}"),
        *(
            make_daily_response(day, day, make_page_json({"pivotValue": f"old {day}"}))
            for day in (27, 28, 29, 30)
        ),
    ]
    later_runs = [
        make_response_row(40, "accounts", make_page_json(ACCOUNT)),
        make_response_row(41, "creatives", make_page_json({"id": "urn:3"})),
        make_response_row(50, "accounts", make_page_json(ACCOUNT), run_day=NEXT_DAY),
        make_daily_response(
            51,
            27,
            make_page_json({"pivotValue": "outside the lookback"}),
            run_day=NEXT_DAY,
        ),
        make_daily_response(
            52, 28, make_page_json({"pivotValue": "new 28"}), run_day=NEXT_DAY
        ),
        make_daily_response(53, 29, make_page_json(), run_day=NEXT_DAY),
        make_daily_response(54, 30, "<html>", run_day=NEXT_DAY),
    ]
    zone = LandingZone(spark, str(tmp_path), lookback_days=4)
    zone.land(make_raw_df(spark, "api_responses", first_run))
    landing_keys = dict(collect_sorted_rows(zone.read(), "entity_id", "landing_key"))
    assert (
        landing_keys["urn:2"]
        == f"{USER_HASH}:p1:7:dims-creatives:2024-03-31:2024-03-31:100:1"
    )
    assert (
        landing_keys["old 29"]
        == f"{USER_HASH}:p1:7:facts-creatives:2024-03-29:2024-03-29"
    )

    with stopped_before_publishing("facts/creatives"):
        zone.land(make_raw_df(spark, "api_responses", later_runs))
    zone.land(make_raw_df(spark, "api_responses", later_runs))
    expected_ids = ["", "7", "7", "new 28", "old 27", "old 30", "urn:3"]
    assert collect_sorted_rows(zone.read(), "entity_id") == list(zip(expected_ids))
    assert collect_sorted_rows(zone.quarantine.read(), "response_id", "reason") == [
        (54, "bad_json")
    ]
    assert "user_id" not in zone.quarantine.read().columns
    lines = [
        line
        for file in tmp_path.rglob("*.txt")
        for line in file.read_text().splitlines()
    ]
    assert {len(line.split("\t")) for line in lines} == {6}
    assert f"{USER_HASH}\tp1\t7\t\turl\t{NO_DATA_MARKER}" in lines
    assert len(lines) == len(expected_ids)

    files_before_replay = list_data_files(tmp_path)
    zone.land(make_raw_df(spark, "api_responses", first_run + later_runs))
    assert list_data_files(tmp_path) == files_before_replay


def test_interrupted_listing_refresh_overwrites_only_fetched_pages(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))

    def land_and_collect(first_id, *bodies):
        pages = [
            make_response_row(
                first_id + n, "creatives", body, token=str(n) if n else None
            )
            for n, body in enumerate(bodies)
        ]
        zone.land_entity(CREATIVES, make_raw_df(spark, "api_responses", pages))
        landed_rows = collect_sorted_rows(
            zone.records(CREATIVES), "landing_key", "entity_id"
        )
        return [key[-1] + entity_id for key, entity_id in landed_rows]

    a, b, c = ({"id": name} for name in "abc")
    full_listing = [
        make_page_json(a, then="1"),
        make_page_json(a, a, then="2"),
        make_page_json(b),
    ]
    assert land_and_collect(0, *full_listing) == ["0a", "1a", "1a", "2b"]
    assert land_and_collect(10, make_page_json(c, then="1"), None) == [
        "0c",
        "1a",
        "1a",
        "2b",
    ]
    assert land_and_collect(20, make_page_json(b, then="1"), make_page_json()) == ["0b"]


def test_large_listing_lands_all_pages_in_one_directory(spark, tmp_path):
    page_count = 300
    tokens = [None, *map(str, range(1, page_count)), None]
    pages = [
        make_response_row(
            n,
            "creatives",
            make_page_json({"id": n}, then=tokens[n + 1]),
            token=tokens[n],
            url="u#1",
        )
        for n in range(page_count)
    ]
    zone = LandingZone(spark, str(tmp_path))
    zone.land_entity(CREATIVES, make_raw_df(spark, "api_responses", pages))
    landed_rows = collect_sorted_rows(
        zone.records(CREATIVES), "landing_key", "entity_id"
    )
    assert len(landed_rows) == page_count and all(
        key.endswith(f":{entity_id}") for key, entity_id in landed_rows
    )
    entity_dir = tmp_path / CREATIVES.folder
    assert (
        collect_sorted_rows(read_tsv(spark, str(entity_dir), ENVELOPE_COLUMNS), "url")
        == [("u#1",)] * page_count
    )
    assert len({file.parent for file in list_data_files(entity_dir)}) == 1


def test_pagination_stops_on_last_page_repeated_token_or_error(spark):
    bodies = {
        "ends": make_page_json(then="a b"),
        "ends?pageToken=a%20b": make_page_json(),
        "loops?x=1": make_page_json(then="a"),
        "loops?x=1&pageToken=a": make_page_json(then="a"),
        "refused": '{"code": 1, "elements": [], "metadata": {"nextPageToken": "a"}}',
        "drops": make_page_json(then="a"),
        "report": make_page_json(then="ignored"),
    }

    def fetch(request):
        if request["url"] not in bodies:
            raise ValueError("secret detail")
        return bodies[request["url"]]

    request_rows = [
        (url, None, url != "report") for url in bodies if "pageToken" not in url
    ]
    requests_df = make_df(
        spark, "url string, page_token string, is_paged boolean", request_rows
    )
    expected = [(url, body, None) for url, body in bodies.items()]
    expected.append(("drops?pageToken=a", None, "ValueError"))
    responses_df = fetch_pages(requests_df, lambda: fetch, connections=2)
    assert collect_sorted_rows(
        responses_df, "url", "body", "client_error"
    ) == sort_rows(expected)


def test_prepartitioned_requests_are_sent_without_shuffle(spark):
    schema = (
        "url string, page_token string, is_paged boolean, day date, tags array<int>"
    )
    requests_df = make_df(
        spark, schema, [("a", None, True, RUN_DAY, None), ("b", "t", None, None, [1])]
    )

    def fetch(request):
        return repr((request["day"], request["tags"]))

    responses_df = fetch_pages(requests_df, lambda: fetch, is_dealt=True)
    assert "Exchange" not in get_physical_plan(responses_df)
    assert collect_sorted_rows(responses_df, "url", "day", "tags", "body") == [
        ("b?pageToken=t", None, [1], "(None, [1])"),
        ("a", RUN_DAY, None, repr((RUN_DAY, None))),
    ]


def test_overwrite_skips_extra_scan_when_no_existing_page_is_retained(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    plans = {}
    for run_number in (1, 2):
        responses_df = make_raw_df(
            spark,
            "api_responses",
            [
                make_daily_response(
                    run_number, 30, make_page_json({"clicks": run_number})
                )
            ],
        )
        with before_each_write(
            lambda df, path: plans.update({path: get_physical_plan(df)})
        ):
            zone.land_entity(CREATIVE_PERFORMANCE, responses_df)
    ((payload,),) = collect_sorted_rows(
        zone.records(CREATIVE_PERFORMANCE), "json_payload"
    )
    assert json.loads(payload) == {"clicks": 2}
    staging_plan = plans[f"{zone.lines(CREATIVE_PERFORMANCE).path}/_staged/rows"]
    assert staging_plan.count("FileScan text") == 1


def make_flaky_api(call_log_path: Path, healthy: bool):
    """Return a client factory for a fake API with two pages of accounts and of every entity.

    If `healthy` is false, requests for the second page of ads return an API error.
    """

    def fetch(request):
        with open(call_log_path, "a") as file:
            file.write(f"{request['url']}\n")
        token = request["page_token"]
        if token and request["entity"] == "ads" and not healthy:
            return '{"code": "SLOW_DOWN"}'
        metadata = {} if token else {"nextPageToken": "2"}
        return json.dumps({"elements": [{"id": token or "1"}], "metadata": metadata})

    return lambda: fetch
