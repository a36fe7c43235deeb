"""Tests for the ads jobs, using small synthetic reports with hand-computed results."""

import re

import pytest

from siltworks.operators.reconcile import compare_sums
from siltworks.operators.shred import Field
from siltworks.plans.ads import deliveries, mart, models, quality
from siltworks.plans.ads.warehouse import RAW_TABLES, AdsWarehouse
from tests.rows import (
    NO_DATA_MARKER,
    make_ad_row,
    make_timestamp,
    make_ad_listing_json,
    make_raw_df,
    report,
)
from tests.support import (
    list_data_files,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    stopped_before_publishing,
)

REPORT_ROWS = [
    make_ad_row("f1", "7-1", report(impressions=10, costMicros=1_500_000)),
    make_ad_row("f1", "7-1", report(impressions=5, costMicros=500_000)),
    make_ad_row("f2", "7-1", report("2024-01-02", impressions=20)),
    make_ad_row(
        "f2", "7-2", report("2024-01-02", "DESKTOP", impressions=7, costMicros=250_000)
    ),
    make_ad_row("f3", "", NO_DATA_MARKER),
    make_ad_row("f3", "7-1", None),
]
DUPLICATE_LISTING_ROWS = [
    make_ad_row("o1", "7-1", make_ad_listing_json()),
    make_ad_row("o2", "7-1", make_ad_listing_json()),
]
PAUSED = make_ad_row("o3", "7-1", make_ad_listing_json("PAUSED"))


def fact(spark, rows=REPORT_ROWS):
    return models.fact(make_raw_df(spark, "ad_reports", rows))


def view(spark, object_rows, report_rows=REPORT_ROWS):
    dim_df = models.build_dimension(make_raw_df(spark, "ad_objects", object_rows))
    return models.build_mart_view(fact(spark, report_rows), dim_df)


def test_fact_sums_per_key_and_keeps_null_sums(spark):
    facts = fact(spark).toArrow()
    assert collect_sorted_rows(facts, "impressions", "cost") == [
        (20, None),
        (7, 0.25),
        (15, 2.0),
    ]
    assert "986046ffe6ebbab11bb0a6ab576570c9" in facts["pkey"].to_pylist()


def test_fact_fails_on_invalid_metric_unless_superseded(spark):
    invalid_row = make_ad_row("f9", "7-1", report(clicks="1,204"))
    with pytest.raises(Exception, match="clicks does not fit bigint: 1,204"):
        fact(spark, [invalid_row]).collect()
    assert (
        fact(
            spark,
            [invalid_row, make_ad_row("f9", "", NO_DATA_MARKER, make_timestamp(2))],
        ).collect()
        == []
    )
    invalid_df = quality.find_invalid_metrics(
        make_raw_df(spark, "ad_reports", [invalid_row, *REPORT_ROWS])
    )
    assert collect_sorted_rows(invalid_df) == [("f9", "clicks", "1,204", 1)]


def test_ad_named_no_data_is_kept_only_with_exact_markers(spark):
    raw_df = make_raw_df(
        spark,
        "ad_objects",
        [
            make_ad_row("o", "1", make_ad_listing_json(name="no data")),
            *REPORT_ROWS[-2:],
        ],
    )
    assert collect_sorted_rows(models.build_dimension(raw_df), "adid") == []
    assert collect_sorted_rows(
        models.build_dimension(raw_df, exact_markers=True), "adid"
    ) == [("1",)]


def test_fact_reads_metric_from_custom_json_path(spark):
    raw_df = make_raw_df(
        spark, "ad_reports", [make_ad_row("f", "1", report(videoViews=3, clicks=1))]
    )
    metrics = ["clicks", Field("videoviews", "metrics.videoViews", "bigint")]
    assert collect_sorted_rows(
        models.fact(raw_df, metrics), "clicks", "videoviews"
    ) == [(1, 3)]


def test_relisting_duplicates_dimension_key_but_not_view_rows(spark):
    dim_df = models.build_dimension(
        make_raw_df(spark, "ad_objects", DUPLICATE_LISTING_ROWS)
    )
    assert (
        collect_sorted_rows(dim_df, "pkey", "details")
        == [("db45de7e2230c9f6c1528865191efc1d", "unknown")] * 2
    )
    statuses = collect_sorted_rows(
        view(spark, DUPLICATE_LISTING_ROWS), "impressions", "status"
    )
    assert statuses == [(7, None), (15, "ENABLED"), (20, "ENABLED")]


def test_join_fanout_from_second_status_is_detected_only_in_totals_mode(spark):
    impression_dfs = map(
        quality.impressions_by_ad,
        (view(spark, [*DUPLICATE_LISTING_ROWS, PAUSED]), fact(spark)),
    )
    assert collect_sorted_rows(compare_sums(*impression_dfs), "mode", "diff") == [
        ("joined", 0),
        ("totals", 35),
    ]


def test_merge_upserts_without_deleting(spark, tmp_path):
    warehouse = AdsWarehouse(spark, str(tmp_path))
    mart.merge_view(warehouse, view(spark, DUPLICATE_LISTING_ROWS))
    first_partition_files = list_data_files(f"{warehouse.mart.path}/by_date=2024-01-01")
    restated_rows = [
        make_ad_row("f2", ad_id, report("2024-01-02", clicks=1))
        for ad_id in ("7-1", "7-3", None)
    ]
    mart.merge_view(warehouse, view(spark, [], restated_rows))

    expected = [
        ("7-1", 15, "ENABLED"),
        ("7-1", None, None),
        ("7-2", 7, None),
        ("7-3", None, None),
    ]
    assert collect_sorted_rows(
        warehouse.mart.read(), "adid", "impressions", "status"
    ) == sort_rows(expected)
    assert collect_sorted_rows(warehouse.refused.read(), "refusal") == [("null_key",)]
    files = list_data_files(warehouse.mart.path)
    assert first_partition_files and first_partition_files < files

    mart.merge_view(warehouse, view(spark, [], restated_rows))
    assert list_data_files(warehouse.mart.path) == files
    plan = get_physical_plan(warehouse.mart.read().filter("date = '2024-01-02'"))
    assert re.search(r"PartitionFilters: \[[^]]*by_date#\d+ = 2024-01-02", plan)


def test_rerun_completes_interrupted_build(spark, tmp_path):
    warehouse = AdsWarehouse(spark, str(tmp_path))
    rows_by_table = {
        "ad_reports": REPORT_ROWS,
        "ad_objects": [*DUPLICATE_LISTING_ROWS, PAUSED],
    }
    inputs = {
        name: make_raw_df(spark, name, rows_by_table.get(name, []))
        for name in RAW_TABLES
    }
    with stopped_before_publishing("ads_checks"):
        mart.build_mart(warehouse, inputs)
    mart.build_mart(warehouse, inputs)

    assert collect_sorted_rows(warehouse.mart.read(), "adid") == [("7-2",)]
    assert (
        collect_sorted_rows(warehouse.refused.read(), "adid", "refusal")
        == [("7-1", "repeated_key")] * 4
    )
    assert mart.read_staging_tables(warehouse).count() == 9
    checks_df = warehouse.checks.read()
    assert checks_df.count() == 27
    assert collect_sorted_rows(checks_df.filter("NOT passed"), "model", "test") == [
        ("ads_dim", "unique")
    ]


def test_latest_delivery_replaces_file_regardless_of_apply_order(spark, tmp_path):
    table = AdsWarehouse(spark, str(tmp_path)).live_reports
    old_rows = [
        make_ad_row(file, "1", "old", make_timestamp(2))
        for file in ("a:2024-01-01", "b:2024-01-01")
    ] * 2
    new_rows = [make_ad_row("a:2024-01-01", "", NO_DATA_MARKER, make_timestamp(3))]
    for batch in (old_rows, new_rows, new_rows, old_rows):
        deliveries.apply_deliveries(table, make_raw_df(spark, "ad_reports", batch))
    assert collect_sorted_rows(table.read()) == sort_rows(
        [*new_rows, old_rows[1], old_rows[1]]
    )
