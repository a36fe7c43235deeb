"""Tests for the claims jobs, using a few synthetic claims with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from siltworks.plans.claims import history, models, reports
from siltworks.plans.claims.fields import fields_with_scale
from siltworks.plans.claims.incremental import ClaimsHistory
from siltworks.plans.claims.models import VERSION, VERSION_COLUMNS
from siltworks.plans.claims.refresh import item_overview, refresh_claims
from siltworks.plans.claims.warehouse import BRONZE_VIEW, ClaimsWarehouse
from tests.rows import make_timestamp, make_claim_json, make_snapshot_row, make_raw_df
from tests.support import (
    assert_same_rows,
    list_data_files,
    sort_rows,
    collect_sorted_rows,
    stopped_before_publishing,
)

FIRST = "2024-01-01 10:00:00.120000"
SECOND = "2024-01-01 11:00:00"
DESCRIPTION_KEY = "RevCode/PROCEDURE_DESCRIPTION"
VISIT = {"CLAIM_CODE": "99213", "CLAIM_CODE_MODIFIER": "25", DESCRIPTION_KEY: "Visit"}
OFFICE_VISIT = VISIT | {DESCRIPTION_KEY: "Office visit"}
SNAPSHOT_ROWS = [
    make_snapshot_row(
        FIRST,
        make_claim_json(
            RECEIVED_DATE="1/2/24", CHARGE_AMT=100.5, units=1, CLAIM_CODE="0450"
        ),
    ),
    make_snapshot_row(
        SECOND,
        make_claim_json(
            RECEIVED_DATE="01/02/24", CHARGE_AMT=120.49, units=1.0, CLAIM_CODE="0450"
        ),
    ),
    make_snapshot_row(
        FIRST,
        make_claim_json(
            item=11, RECEIVED_DATE="12/31/99", CHARGE_AMT="$5", units=2, **VISIT
        ),
    ),
    make_snapshot_row(
        SECOND,
        make_claim_json(
            None, 2, RECEIVED_DATE="3/4/69", CHARGE_AMT=-12.5, **OFFICE_VISIT
        ),
    ),
]


def make_bronze_df(spark, rows, *extra_columns):
    return models.build_bronze(
        make_raw_df(spark, "claim_snapshots", rows), *extra_columns
    )


def test_versions_have_typed_columns_keys_and_version_numbers(spark):
    versions = models.versions(make_bronze_df(spark, SNAPSHOT_ROWS)).toArrow()
    expected = [
        ("e634117d449c6998d00eb2bed011da4f", 1, date(2024, 1, 2), 101, 1),
        ("e634117d449c6998d00eb2bed011da4f", 2, date(2024, 1, 2), 120, None),
        ("c929b109edba368a2a2e1d4fbc969fa9", 1, date(1999, 12, 31), None, 2),
        ("6dbcee494bbd11cfe4ea89e19425e593", 1, date(2069, 3, 4), -13, None),
    ]
    columns = ("item_key", VERSION, "received_date", "charge_amount", "units")
    assert collect_sorted_rows(versions, *columns) == sort_rows(expected)
    expected_keys = {
        "562d54618bff9eed85e0c9855ebca362",
        "535d20cf4dba7e7763f5746c5a0855ca",
    }
    assert expected_keys < set(versions["primary_key"].to_pylist())


def test_current_items_from_bronze_and_from_versions_match(spark):
    tiebreak_rows = [
        make_snapshot_row(
            "restored", make_claim_json(item=11, TYPE="an unknown load time wins")
        ),
        make_snapshot_row(SECOND, make_claim_json(TYPE="b"), file="z"),
        make_snapshot_row(SECOND, make_claim_json(TYPE="a"), file="z"),
    ]
    bronze_df = make_bronze_df(spark, SNAPSHOT_ROWS + tiebreak_rows)
    current_df = models.current(bronze_df)
    assert_same_rows(
        current_df, models.get_current_versions(models.versions(bronze_df))
    )
    expected = [(1, None), (2, "an unknown load time wins"), (4, "b")]
    assert collect_sorted_rows(current_df, VERSION, "type") == expected


def test_second_description_duplicates_code_dimension_key(spark):
    keys = collect_sorted_rows(
        models.dim_codes(models.current(make_bronze_df(spark, SNAPSHOT_ROWS))),
        "primary_key",
    )
    assert (len(keys), keys.count(("fae43e8714b620c9819929ab213f2eeb",))) == (3, 2)


def test_decimal_scale_of_two_preserves_cents(spark):
    current_df = models.current(
        make_bronze_df(spark, SNAPSHOT_ROWS[:2]), fields_with_scale(2)
    )
    assert collect_sorted_rows(current_df, "charge_amount") == [(Decimal("120.49"),)]


def test_as_of_filters_on_arrival_time_not_load_time(spark):
    rows = [
        make_snapshot_row(
            FIRST, make_claim_json(TYPE="late"), landed=make_timestamp(9)
        ),
        make_snapshot_row(SECOND, make_claim_json(TYPE="x"), landed=make_timestamp(2)),
    ]
    as_of_df = history.get_items_as_of(
        make_bronze_df(spark, rows, "landed_at"), make_timestamp(2)
    )
    assert collect_sorted_rows(as_of_df, VERSION, "type", "changed_since") == [
        (1, "x", False)
    ]


def test_duplicate_billing_compares_only_consecutive_items(spark):
    received_dates = ["1/1/24", "1/1/24", "1/1/24", "1/8/24", "1/16/24"]
    rows = [
        make_snapshot_row(
            FIRST,
            make_claim_json(
                item=item_id, RECEIVED_DATE=day, CHARGE_AMT=5, CLAIM_CODE="1"
            ),
        )
        for item_id, day in enumerate(received_dates)
    ]
    duplicates_df = reports.find_duplicate_billing(
        models.current(make_bronze_df(spark, rows))
    )
    assert collect_sorted_rows(duplicates_df, "days_apart") == [(0,), (0,), (7,)]


def test_refresh_loads_extract_exactly_once_across_retries(spark, tmp_path):
    extract_path = tmp_path / "claims.csv"
    extract_path.write_text(
        "SERVICE_PROVIDER,CLAIMANT_ID,CLAIM_ITEM_ID\nP1,1,10\nP2,1,10\nP3,1,10,x\n"
    )
    warehouse = ClaimsWarehouse(spark, str(tmp_path / "warehouse"))
    archive_df = make_raw_df(spark, "claim_snapshots", SNAPSHOT_ROWS)

    def refresh():
        snapshot_root = str(tmp_path / "json")
        load_time = datetime(2024, 2, 1)
        refresh_claims(
            warehouse, str(extract_path), snapshot_root, load_time, archive=archive_df
        )

    for stop_at in ("json/2024-02-01", "claims_current"):
        with stopped_before_publishing(stop_at):
            refresh()
    refresh()

    items = collect_sorted_rows(
        item_overview(warehouse), "service_provider", "claim_item_id", VERSION
    )
    assert items == [(None, 10, 1), ("P1", 10, 3), ("P1", 11, 1), ("P2", 10, 1)]
    assert collect_sorted_rows(warehouse.overlong_records.read(), "record_text") == [
        ("P3,1,10,x",)
    ]
    assert spark.table(BRONZE_VIEW).count() == 6
    checks_df = warehouse.checks.read()
    assert checks_df.count() == 21
    assert collect_sorted_rows(checks_df.filter("NOT passed"), "model", "test") == [
        ("claims_dim_codes", "unique")
    ]


@pytest.mark.parametrize("stop_at", ["/versions/", "/current/", "/current/_staged"])
def test_incremental_merge_matches_full_rebuild(spark, tmp_path, stop_at):
    def make_row(load_day, payload, landed):
        return make_snapshot_row(
            f"2024-01-0{load_day} 10:00:00", payload, landed=make_timestamp(landed)
        )

    initial_rows = [
        make_row(day, make_claim_json(TYPE=f"day {day}"), day) for day in (1, 3, 5)
    ]
    initial_rows += [
        make_row(1, make_claim_json(item=11), 1),
        make_snapshot_row("restored", make_claim_json(item=12)),
        make_row(5, "", 5),
    ]
    late_rows = [make_row(3, make_claim_json(TYPE="a tie in the same file"), 9)] * 2
    late_rows += [
        make_row(2, make_claim_json(item=item_id), 9) for item_id in (11, 12, 13)
    ]
    claims_history = ClaimsHistory(spark, str(tmp_path))
    claims_history.merge(make_raw_df(spark, "claim_snapshots", initial_rows))
    oldest_partition_files = list_data_files(
        f"{claims_history.versions.path}/by_converted_at=2024-01-01"
    )

    with stopped_before_publishing(stop_at):
        claims_history.merge(make_raw_df(spark, "claim_snapshots", late_rows))
    claims_history.merge(make_raw_df(spark, "claim_snapshots", late_rows))
    files = list_data_files(tmp_path)
    claims_history.merge(
        make_raw_df(spark, "claim_snapshots", initial_rows + late_rows)
    )

    full_bronze_df = make_bronze_df(spark, initial_rows + late_rows)
    assert_same_rows(
        claims_history.versions.read().select(*VERSION_COLUMNS),
        models.versions(full_bronze_df),
    )
    assert_same_rows(claims_history.current.read(), models.current(full_bronze_df))
    assert oldest_partition_files and oldest_partition_files < files == list_data_files(
        tmp_path
    )
