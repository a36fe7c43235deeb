"""Tests for reports on small synthetic datasets with ties and nulls, using hand-computed results."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.plans.ads import queries as ads
from siltworks.plans.claims import queries as claims
from siltworks.plans.landing import queries as landing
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
from tests.support import sort_rows, collect_sorted_rows

ONE = make_timestamp(1)
TWO = make_timestamp(2)
THREE = make_timestamp(3)


def make_january_date(day):
    return make_timestamp(day).date()


def make_bill_row(
    provider, claimant, item, received_date, charge, allowed, street=None, **keys
):
    amounts = {
        "CHARGE_AMT": charge,
        "ALLOWED_AMT": allowed,
        "CLAIM_CODE": "X",
        "units": 1,
    }
    address = {"SERVICE_ADDRESSS_2": street, "SERVICE_ADDRESSS_3": "town"}
    fields = {"RECEIVED_DATE": received_date} | amounts | address | keys
    return make_snapshot_row(
        str(ONE), make_claim_json(provider, claimant, item, **fields)
    )


def make_procedure_fields(description, in_network, *diagnoses):
    codes = {
        f"DIAG_CODE_{position}": code
        for position, code in enumerate(diagnoses, start=1)
    }
    return codes | {
        "RevCode/PROCEDURE_DESCRIPTION": description,
        "OI_IN_NETWORK": in_network,
    }


def make_campaigns_response(day, *campaigns):
    elements = [campaign | {"status": "ACTIVE"} for campaign in campaigns]
    return make_response_row(
        day, "campaigns", make_page_json(*elements), run_day=date(2024, 3, day)
    )


# Item 1 changes in the last load, item 2 is missing from one load, item 3 is duplicated in the
# first load and then removed, and item 4 reverts to its original value.
HISTORY_TABLES = {
    "claim_snapshots": [
        make_snapshot_row(str(ONE), make_claim_json(item=1, CHARGE_AMT=10, TYPE="a")),
        make_snapshot_row(
            str(TWO), make_claim_json(item=1, CHARGE_AMT="10.4", TYPE="a", EXTRA=1)
        ),
        make_snapshot_row(
            str(THREE), make_claim_json(item=1, CHARGE_AMT=-7, TYPE=None)
        ),
        *(
            make_snapshot_row(str(load_ts), make_claim_json(item=2, CHARGE_AMT=5))
            for load_ts in (ONE, THREE)
        ),
        make_snapshot_row(str(ONE), make_claim_json(item=3, CHARGE_AMT=1)),
        make_snapshot_row(
            str(ONE), make_claim_json(item=3, CHARGE_AMT=2, units="1.0"), file="b"
        ),
        *(
            make_snapshot_row(
                str(make_timestamp(n)), make_claim_json(item=4, TYPE=claim_type)
            )
            for n, claim_type in enumerate("aba", start=1)
        ),
        make_snapshot_row("no time", "{"),
    ]
}
SPENDING_TABLES = {
    "claim_snapshots": [
        make_bill_row(
            "P1",
            1,
            1,
            "1/1/24",
            10,
            8,
            "first",
            **make_procedure_fields("b", "Y", "D1", "D1", "D2"),
        ),
        make_bill_row(
            "P1",
            1,
            2,
            "1/31/24",
            40,
            None,
            "second",
            units=2,
            **make_procedure_fields("a", "y", "D2"),
        ),
        make_bill_row("P1", 2, 3, "1/5/24", 30, -2),
        make_bill_row("P2", 1, 4, "3/2/24", 40, 0, "second"),
        make_bill_row(None, None, 5, None, 106, None),
        make_bill_row("P0", 3, 6, None, 105, None, "first", CLAIM_CODE_MODIFIER="M"),
        *(
            make_bill_row("P3", 11 + n, 7, None, None, allowed)
            for n, allowed in enumerate([5, 5, 4, 3, 2, 1])
        ),
    ],
    "ad_reports": [
        make_ad_row("a:2023-12-29", "", NO_DATA_MARKER),
        make_ad_row(
            "a:2024-01-04",
            "1",
            report("2024-01-04", impressions=99, clicks=9),
            make_timestamp(5),
        ),
        make_ad_row("a:2024-01-04", "", NO_DATA_MARKER, make_timestamp(6)),
        make_ad_row(
            "a:2024-01-04",
            "1",
            report("2024-01-04", impressions=10, clicks=2),
            make_timestamp(7),
        ),
        make_ad_row(
            "a:2024-01-04",
            "1",
            report("2024-01-04", costMicros=4e6, conversions=1),
            make_timestamp(7),
        ),
        make_ad_row(
            "a:2024-01-04",
            "2",
            report("2024-01-04", impressions=20, clicks=2),
            make_timestamp(7),
        ),
        make_ad_row(
            "a:2024-01-10",
            "1",
            report("2024-01-10", impressions=0, clicks=0, costMicros=1e6),
        ),
        make_ad_row(
            "a:2024-01-11",
            "1",
            report("2024-01-11", costMicros=2e6, conversionsValue=8),
        ),
        make_ad_row("a:2024-01-11", None, report("2024-01-11", impressions=5)),
        make_ad_row("a:2024-01-11", "3", report(None, device=None, clicks=7)),
    ],
    "ad_objects": [
        make_ad_row(
            "o1", "1", make_ad_listing_json(finalUrls=["old"]), make_timestamp(4, 23)
        ),
        *(
            make_ad_row("o2", "1", make_ad_listing_json(status), make_timestamp(10, 5))
            for status in ("ENABLED", "PAUSED")
        ),
        *(
            make_ad_row(
                f"o{n}",
                "1",
                make_ad_listing_json(type="T", finalUrls=list("uuv")),
                make_timestamp(n),
            )
            for n in (20, 21)
        ),
        make_ad_row("o3", "9", make_ad_listing_json(None)),
    ],
    "api_responses": [
        make_campaigns_response(29, {"id": 5, "name": "a"}),
        make_campaigns_response(30, {"id": 6}),
        make_campaigns_response(
            31, {"id": 5, "name": "c", "campaignGroup": "urn:9"}, {"id": 5, "name": "b"}
        ),
        make_response_row(
            1,
            "campaigngroups",
            make_page_json({"id": 9, "name": "G", "status": "ACTIVE"}),
        ),
        make_response_row(
            2, "creatives", make_page_json({"id": "c1", "campaign": "urn:5"})
        ),
        make_response_row(
            3,
            "creativeperformance",
            make_page_json(
                *[{"pivotValue": "c1", "impressions": 3, "costInUsd": "6"}] * 2,
                {"pivotValue": "c2", "clicks": "1.0"},
                {"impressions": 9},
            ),
            day=make_january_date(4),
        ),
    ],
}

# Maps each query to a SQL projection of its result and the expected rows.
EXPECTED_HISTORY_RESULTS = {
    claims.claims_change_log: (
        "* EXCEPT (item_key) FROM {result}",
        [
            (3, THREE, "charge_amount", "10", "-7"),
            (3, THREE, "type", "a", None),
            (2, ONE, "charge_amount", "1", "2"),
            (2, TWO, "type", "a", "b"),
            (3, THREE, "type", "b", "a"),
        ],
    ),
    claims.claims_validity_intervals: (
        "claim_item_id, valid_from, valid_to, load_count, charge_amount FROM {result}",
        [
            (1, ONE, THREE, 2, 10),
            (1, THREE, None, 1, -7),
            (2, ONE, None, 2, 5),
            (3, ONE, None, 1, 2),
            (4, ONE, TWO, 1, None),
            (4, TWO, THREE, 1, None),
            (4, THREE, None, 1, None),
        ],
    ),
    claims.claims_load_diff: (
        "* FROM {result}",
        [
            (ONE, None, 4, 0, 0, 0, 17),
            (TWO, ONE, 0, 2, 1, 1, -7),
            (THREE, TWO, 1, 0, 2, 0, -12),
        ],
    ),
    claims.claims_removed_items: (
        "* EXCEPT (item_key) FROM {result}",
        [("P1", 1, 3, 2, None, ONE, TWO, 2)],
    ),
    claims.claims_schema_drift: (
        "* FROM {result} WHERE json_key IN ('TYPE', 'EXTRA', 'CLAIMANT_ID')",
        [
            (ONE, "TYPE", "missing", 3, 5),
            (TWO, "EXTRA", "unexpected", 1, 2),
            (THREE, "TYPE", "missing", 1, 3),
        ],
    ),
    claims.claims_cast_losses: (
        "* EXCEPT (column_name) FROM {result} WHERE column_name = 'units'",
        [(ONE, 0, 4, 1), (TWO, 0, 2, 0), (THREE, 0, 3, 0), (None, 0, 1, 0)],
    ),
}
EXPECTED_SPENDING_RESULTS = {
    claims.claims_provider_monthly: [
        ("P1", 2024, 1, 3, 2, 1, 80, 6, 34),
        ("P2", 2024, 3, 1, 1, 0, 40, 0, 40),
        (None, None, None, 1, 0, 0, 106, None, None),
        ("P0", None, None, 1, 1, 0, 105, None, None),
        ("P3", None, None, 6, 6, 0, None, 20, None),
    ],
    claims.claims_code_prices: [
        ("X", None, None, "a", 5, 2, 20.0, 30.0, 40.0, 79.6),
        ("X", "M", None, None, 1, 1, 105.0, 105.0, 105.0, 105.0),
    ],
    claims.claims_charge_outliers: [(None, "X", 106.0, 35.0, 6, 106 / 35)],
    claims.claims_diagnosis_spend: [("D1", 1, 1, 8, 1, 8), ("D2", 2, 1, 8, 1, 0)],
    claims.claims_top_claimants: [
        ("P1", 1, 1, 1, 8, 8 / 6),
        ("P1", 2, 2, 1, -2, -2 / 6),
        ("P2", 1, 1, 1, 0, None),
        *(
            ("P3", rank, 10 + rank, 1, allowed, allowed / 20)
            for rank, allowed in enumerate([5, 5, 4, 3, 2], 1)
        ),
    ],
    claims.claims_episodes: [
        (1, 1, make_january_date(1), make_january_date(31), 2, 1, 50, 8),
        (1, 2, date(2024, 3, 2), date(2024, 3, 2), 1, 1, 40, 0),
        (2, 1, make_january_date(5), make_january_date(5), 1, 1, 30, -2),
    ],
    claims.claims_provider_groups: [
        *((name, "P0", 3, 5) for name in ("P0", "P1", "P2")),
        ("P3", "P3", 1, 6),
    ],
    ads.ads_restatements: [
        (
            "a:2024-01-04",
            3,
            make_timestamp(5),
            make_timestamp(7),
            99,
            30,
            9,
            4,
            0.0,
            4.0,
            0.0,
            1.0,
        )
    ],
    ads.ads_report_gaps: [
        ("p", "a", date(2023, 12, 30), make_january_date(3), 5, 2),
        ("p", "a", make_january_date(5), make_january_date(9), 5, 5),
    ],
    ads.ads_status_history: [
        ("p", "a", "1", make_timestamp(4, 23), make_timestamp(10, 5), "ENABLED", 1),
        ("p", "a", "1", make_timestamp(10, 5), make_timestamp(20), "PAUSED", 1),
        ("p", "a", "1", make_timestamp(20), None, "ENABLED", 2),
    ],
    ads.ads_campaign_daily: [
        (
            "a",
            None,
            make_january_date(4),
            30,
            4,
            4.0,
            1.0,
            None,
            4 / 30,
            1.0,
            None,
            4.0,
        ),
        (
            "a",
            None,
            make_january_date(10),
            0,
            0,
            1.0,
            None,
            None,
            None,
            None,
            None,
            5.0,
        ),
        (
            "a",
            None,
            make_january_date(11),
            5,
            None,
            2.0,
            None,
            8.0,
            None,
            None,
            4.0,
            3.0,
        ),
    ],
    ads.ads_spend_rollup: [
        (level, None if level == "total" else "a", None, None, 3, 35, 11, 7.0, 1.0)
        for level in ("adgroup", "campaign", "account", "total")
    ],
    ads.ads_top_ads: [
        ("a", 1, "3", None, None, 0, 7, 0.0),
        ("a", 2, "2", None, None, 20, 2, 0.0),
        ("a", 3, "1", "T", "ENABLED", 10, 2, 7.0),
    ],
    ads.ads_spend_by_status_at_time: [
        ("a", make_january_date(4), "ENABLED", 1, 10, 2, 4.0),
        ("a", make_january_date(4), None, 1, 20, 2, 0.0),
        ("a", make_january_date(10), "PAUSED", 1, 0, 0, 1.0),
        ("a", make_january_date(11), "PAUSED", 1, 0, 0, 2.0),
        ("a", make_january_date(11), None, 1, 5, 0, 0.0),
    ],
    ads.ads_final_url_spend: [
        *(("a", url, 1, 3.5, 0.5) for url in "uv"),
        ("a", None, 2, 0.0, 0.0),
    ],
    ads.ads_reconcile_by_ad: [
        ("1", "multiplied", 3, 12, 0, 10, 40, 0),
        ("2", "unlisted", 1, 1, 1, 20, 20, 20),
        ("3", "refused", 1, 1, 0, 0, 0, 0),
        (None, "refused", 1, 1, 0, 5, 5, 0),
    ],
    ads.ads_null_key_rows: [
        ("ads_fact", "a:2024-01-11", "p", "a", None, "adid"),
        ("ads_fact", "a:2024-01-11", "p", "a", "3", "date,device"),
        ("ads_dim", "o3", "p", "a", "9", "status"),
    ],
    landing.campaign_changes: [
        ("p1", "7", "5", date(2024, 3, 31), date(2024, 3, 29), *change)
        for change in (("name", "a", "c"), ("campaignGroup", None, "urn:9"))
    ],
    landing.creative_performance_mart: [
        (
            "p1",
            "7",
            make_january_date(4),
            "c1",
            "5",
            "c",
            "9",
            "G",
            6,
            None,
            None,
            12.0,
        ),
        ("p1", "7", make_january_date(4), "c2", *[None] * 8),
    ],
    landing.cross_platform_daily_spend: [
        ("professional", "7", make_january_date(4), 6, 0, 0.0, 12.0, 0.75),
        ("search", "a", make_january_date(4), 30, 4, 1.0, 4.0, 0.25),
        ("search", "a", make_january_date(10), 0, 0, 0.0, 1.0, 1.0),
        ("search", "a", make_january_date(11), 5, 0, 0.0, 2.0, 1.0),
    ],
}


def write_raw_tables(rows_by_table, output_dir):
    for name, rows in rows_by_table.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def round_rows(rows):
    return sort_rows(
        tuple(round(v, 9) if type(v) is float else v for v in row) for row in rows
    )


@pytest.mark.parametrize("query", EXPECTED_HISTORY_RESULTS)
def test_history_report(spark, tmp_path, query):
    projection, expected = EXPECTED_HISTORY_RESULTS[query]
    actual_df = spark.sql(
        f"SELECT {projection}",
        result=query(spark, write_raw_tables(HISTORY_TABLES, tmp_path)),
    )
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


@pytest.mark.parametrize("query", EXPECTED_SPENDING_RESULTS)
def test_spending_report(spark, tmp_path, query):
    actual_df = query(spark, write_raw_tables(SPENDING_TABLES, tmp_path)).drop(
        "item_key", "user_hash"
    )
    assert round_rows(collect_sorted_rows(actual_df)) == round_rows(
        EXPECTED_SPENDING_RESULTS[query]
    )
