"""Tests for physical plan properties that determine performance on large inputs."""

import re

from siltworks.plans.ads import deliveries, reports
from siltworks.plans.ads import models as ad_models
from siltworks.plans.ads import queries as ad_queries
from siltworks.plans.claims import history, models, queries
from siltworks.plans.landing.platforms import CAMPAIGNS
from siltworks.plans.landing.queries import read_recorded_responses
from siltworks.session import session_settings
from siltworks.sources.raw import read_raw
from siltworks.streaming.ads import MartUpsert
from tests.support import before_each_write, get_physical_plan


def find_plan_operators(df, text):
    return [line for line in get_physical_plan(df).splitlines() if text in line]


def read_bronze(spark, tables):
    return models.build_bronze(read_raw(spark, tables, "claim_snapshots"))


def test_versions_and_change_log_parse_and_shuffle_once(spark, tables):
    for build in (models.versions, history.change_log):
        df = build(read_bronze(spark, tables))
        assert (
            len(find_plan_operators(df, "from_json"))
            == len(find_plan_operators(df, "Exchange"))
            == 1
        )


def test_current_items_use_partial_aggregation_before_single_shuffle(spark, tables):
    current_df = models.current(read_bronze(spark, tables))
    assert len(find_plan_operators(current_df, "Exchange")) == 1
    assert find_plan_operators(current_df, "partial_max") and not find_plan_operators(
        current_df, "Window"
    )


def test_filter_on_parsed_field_does_not_reparse_json(spark, tables):
    facts_df = ad_models.fact(read_raw(spark, tables, "ad_reports")).filter(
        "device = 'MOBILE'"
    )
    assert len(find_plan_operators(facts_df, "from_json")) == 1


def test_report_prunes_unused_fields_and_casts_after_parsing(spark, tables):
    report_df = queries.claims_provider_monthly(spark, tables)
    assert "DIAG_CODE" not in get_physical_plan(
        report_df
    ) and "units" not in get_physical_plan(report_df)
    for cast in (" as int)", " as date)", " as decimal(38,0))"):
        operators = find_plan_operators(report_df, cast)
        assert operators and not any("Generate" in operator for operator in operators)


def test_dropping_few_superseded_deliveries_does_not_shuffle_large_table(spark):
    df = spark.range(3_000_000).selectExpr(
        "string(id % 100) AS sourcefile",
        "if(id = 0, 1, 0) AS landed_at",
        "id AS json_payload",
    )
    latest_df = ad_models.get_latest_delivery_rows(df)
    assert not find_plan_operators(latest_df, "Exchange hashpartitioning")
    assert latest_df.count() == 3_000_000 - 29_999


def test_top_ads_are_limited_before_the_shuffle(spark, tables):
    facts_df = ad_models.build_fact_lines(
        read_raw(spark, tables, "ad_reports"), reports.DELIVERY_METRICS
    )
    top_ads_df = reports.top_ads(
        facts_df, ad_models.parse_listings(read_raw(spark, tables, "ad_objects"))
    )
    assert any(
        "Partial" in operator
        for operator in find_plan_operators(top_ads_df, "WindowGroupLimit")
    )


def test_gap_detection_prunes_payload_column(spark, tables):
    report_days_df = deliveries.extract_report_days(
        read_raw(spark, tables, "ad_reports")
    )
    assert "json_payload" not in get_physical_plan(report_days_df)


def test_entity_filter_is_pushed_down_to_scan(spark, tables):
    plan = get_physical_plan(read_recorded_responses(spark, tables, CAMPAIGNS))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(entity,campaigns\)", plan)


def capture_write_plans(query, spark, tables):
    """Run the query with auto-broadcast disabled and return each write's columns and physical plan."""
    writes = []
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with before_each_write(
            lambda df, _: writes.append((df.columns, get_physical_plan(df)))
        ):
            query(spark, tables)
    return writes


def test_mart_merge_enriches_and_validates_each_view_in_one_pass(spark, tables):
    writes = capture_write_plans(ad_queries.ads_mart_merge, spark, tables)
    parsed_write_columns = [columns for columns, plan in writes if "from_json" in plan]
    assert len(parsed_write_columns) == 2 and all(
        "_rows" in columns for columns in parsed_write_columns
    )


def test_large_claims_merge_does_not_join_stored_payloads(spark, tables):
    writes = capture_write_plans(queries.claims_incremental_load, spark, tables)
    plans = [
        plan
        for columns, plan in writes
        if {models.VERSION, "json_payload"} <= set(columns)
    ]
    assert len(plans) == 4 and not any("Join" in plan for plan in plans)


def test_micro_batch_is_joined_only_to_ad_dimension(spark, tables, tmp_path):
    def upsert_batch(spark, tables):
        ads_df = ad_models.parse_listings(read_raw(spark, tables, "ad_objects"))
        MartUpsert(spark, str(tmp_path), ads_df).apply(
            read_raw(spark, tables, "ad_reports"), 0
        )

    plans = [
        plan
        for columns, plan in capture_write_plans(upsert_batch, spark, tables)
        if "cost" in columns
    ]
    assert sum("Join" in plan for plan in plans) == 1


def test_mart_build_joins_its_view_once(spark, tables):
    writes = capture_write_plans(ad_queries.ads_mart_build, spark, tables)
    assert (
        sum(
            "Join" in plan
            for columns, plan in writes
            if {"cost", "type"} <= set(columns)
        )
        == 1
    )


def test_mart_build_sizes_aggregation_and_sort_partitions_by_row_count(spark, tables):
    raw_df = read_raw(spark, tables, "ad_reports")
    with session_settings(spark, {"spark.siltworks.rowsPerTask": "30"}):
        writes = capture_write_plans(ad_queries.ads_mart_build, spark, tables)
    (aggregation_plan,) = [
        plan for columns, plan in writes if "cost" in columns and "from_json" in plan
    ]
    (validation_plan,) = [plan for columns, plan in writes if "_rows" in columns]
    assert f", {raw_df.count() // 30 + 1}), REPARTITION_BY_NUM" in aggregation_plan
    assert (
        f", {ad_models.fact(raw_df).count() // 30 + 1}), REPARTITION_BY_NUM"
        in validation_plan
    )
    assert validation_plan.count("Sort [by_date") == 1
