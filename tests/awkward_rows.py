"""Synthetic edge-case rows missing from the generated tables. Some are deliberately malformed."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from siltworks.sources.raw import SCHEMAS, table_path
from tests.rows import (
    NO_DATA_MARKER,
    make_ad_row,
    make_timestamp,
    make_claim_json,
    make_snapshot_row,
    make_ad_listing_json,
    make_page_json,
    report,
    make_response_row,
)

DST_GAP_TIMESTAMP = "2024-03-31 02:30:00.0005"
BILLING_FIELDS = {
    "CLAIM_CODE": "0450",
    "CHARGE_AMT": "1e2",
    "units": "+2",
    "RECEIVED_DATE": "2/29/24",
}
REPORT_DAY = date(2024, 3, 1)
NEXT_RUN = date(2024, 4, 1)
CREATIVE_URN = "urn:li:sponsoredCreative:1"
BUSINESS = {"type": "BUSINESS"}
PIVOT = {"pivotValue": CREATIVE_URN}

EDGE_CASE_ROWS = {
    "claim_snapshots": [
        make_snapshot_row(
            DST_GAP_TIMESTAMP,
            make_claim_json(
                "[Clinic]",
                TYPE="{not an object}",
                DIAG_CODE_2={"a": 1},
                **BILLING_FIELDS,
            ),
        ),
        make_snapshot_row(
            DST_GAP_TIMESTAMP,
            make_claim_json("[Clinic]", item=11, ALLOWED_AMT="-2.5", **BILLING_FIELDS),
        ),
        make_snapshot_row(
            DST_GAP_TIMESTAMP,
            make_claim_json("[Clinic]", item=12, ALLOWED_AMT="2.5", **BILLING_FIELDS),
            landed=make_timestamp(100),
        ),
        make_snapshot_row(
            DST_GAP_TIMESTAMP,
            make_claim_json(
                "", claimant="2147483648", RECEIVED_DATE="2/30/24", units=""
            ),
        ),
        make_snapshot_row(
            DST_GAP_TIMESTAMP, make_claim_json("glued") + make_claim_json("lines")
        ),
        make_snapshot_row(DST_GAP_TIMESTAMP, "{'SERVICE_PROVIDER': 'single quotes'}"),
        make_snapshot_row(DST_GAP_TIMESTAMP, f"[{make_claim_json('in an array')}]"),
        make_snapshot_row(
            "2024-02-30 10:00:00",
            make_claim_json("no such day"),
            landed=make_timestamp(100),
        ),
        make_snapshot_row(
            "2024-01-01 10:00:00",
            make_claim_json("[Clinic]", TYPE="late and old"),
            landed=make_timestamp(100),
        ),
        ("no-folder.json", make_timestamp(1), "null"),
    ],
    "ad_reports": [
        make_ad_row(
            "x:2024-01-01",
            "1",
            report(impressions=" 5 ", interactionEventTypes="CLICK"),
        ),
        make_ad_row(
            "x:2024-01-01",
            "2",
            report("1/2/24", clicks=1, costMicros="1e6"),
            make_timestamp(1),
        ),
        make_ad_row(
            "x:2024-01-01",
            "2",
            report("", clicks=[1], interactionEventTypes=["🚀"]),
            make_timestamp(1),
        ),
        make_ad_row(
            "x:2024-01-05", "1", report("2024-02-30", impressions=-5), make_timestamp(6)
        ),
        make_ad_row(
            "x:2024-01-09",
            "1",
            report("2024-01-09", impressions=9, costMicros=5),
            make_timestamp(10),
        ),
        make_ad_row("x:2024-01-09", "", NO_DATA_MARKER, make_timestamp(70)),
        make_ad_row(
            "tab\tin name", None, '{"segments": "flat",\n"metrics": {"clicks": 2}}'
        ),
        make_ad_row("2024-01-20", "3", report(impressions=1) + " trailing"),
    ],
    "ad_objects": [
        make_ad_row(
            "o1",
            "1",
            make_ad_listing_json(
                type="EXPANDED_TEXT_AD", finalUrls=["u", "u", 5, None, "v"]
            ),
        ),
        make_ad_row(
            "o1",
            "2",
            make_ad_listing_json(
                type="EXPANDED_TEXT_AD", expandedTextAd="{}", finalUrls='["u"]'
            ),
        ),
        make_ad_row("o1", None, make_ad_listing_json(finalUrls=[])),
        make_ad_row("o2", "3", make_ad_listing_json(None, finalUrls={"a": "é/\n"})),
    ],
    "api_responses": [
        make_response_row(
            1, "accounts", make_page_json({"id": 7, **BUSINESS}, BUSINESS, then="a")
        ),
        make_response_row(2, "accounts", "7", token="a"),
        make_response_row(
            3,
            "creatives",
            make_page_json(None, "text", "{}", 5, [1], then="a"),
            url="tab\turl",
        ),
        make_response_row(
            4,
            "creatives",
            make_page_json({"id": CREATIVE_URN, "content": {"reference": "a b*~/é"}}),
            token="a",
        ),
        make_response_row(
            5, "creatives", make_page_json({"id": "behind an empty token"}), token=""
        ),
        make_response_row(
            6, "campaigns", '{"elements": {"id": 1}, "metadata": {"nextPageToken": 12}}'
        ),
        make_response_row(7, "campaigngroups", '{"elements": [], "\\u0063ode": null}'),
        make_response_row(8, "campaigngroups", make_page_json() + "]"),
        make_response_row(9, "campaigngroups", "null", account=None),
        make_response_row(
            11,
            "creativeperformance",
            make_page_json({**PIVOT, "clicks": 1.0}),
            day=REPORT_DAY,
        ),
        make_response_row(
            10,
            "creativeperformance",
            make_page_json(),
            day=REPORT_DAY,
            run_day=NEXT_RUN,
        ),
        make_response_row(
            12, "creativeperformance", make_page_json(PIVOT), day=date(2024, 3, 31)
        ),
    ],
    "ad_contents": [
        ("a b*~/é", "post", make_timestamp(1), None),
        ("a b*~/é", "post", make_timestamp(1), "[]"),
    ],
}


def write_with_edge_case_rows(source_dir: str, target_dir: str) -> None:
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        records = [
            dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS.get(name, [])
        ]
        edge_cases = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), table_path(target_dir, name)
        )
