"""Tests that compare approximate aggregates with exact brute-force results."""

import math
from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from siltworks.operators.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_sketches,
)
from siltworks.plain_sql import load_sql
from siltworks.plans.ads import queries as ads
from siltworks.plans.claims import estimates, models
from siltworks.plans.claims import queries as claims
from siltworks.plans.claims.fields import CLAIM_COLUMNS
from tests.rows import make_claim_json, make_snapshot_row, make_raw_df
from tests.support import collect_sorted_rows, run_sql


def records(query_name, tables):
    return run_sql(load_sql(query_name), tables).to_pylist()


def is_within_tolerance(estimate, values):
    exact_count = len(set(values) - {None})
    return abs(estimate - exact_count) <= (
        max(2, 0.05 * exact_count) if exact_count else 0
    )


def test_large_merged_sketches_stay_within_five_percent(spark):
    overlapping_groups = spark.range(900_000).groupBy(F.col("id") % 7)
    sketches_df = overlapping_groups.agg(
        distinct_sketch(F.col("id") % 300_000).alias("sketch")
    )
    (estimate,) = sketches_df.agg(
        estimate_distinct_count(merge_sketches("sketch"))
    ).first()
    assert is_within_tolerance(estimate, range(300_000))


def test_distinct_claimants(spark, tables):
    groups = defaultdict(list)
    for item in records("claims_current", tables):
        provider = item["service_provider"]
        received_date = item["received_date"]
        rollup_keys = [
            ("provider_year", provider, received_date and received_date.year)
        ]
        rollup_keys += [("provider", provider, None), ("total", None, None)]
        for key in rollup_keys if item["claimant_id"] is not None else []:
            groups[key].append(item["claimant_id"])
    result = claims.claims_claimants_approx(spark, tables).collect()
    assert len(result) == len(groups)
    for row in result:
        assert row.item_count == len(groups[row[:3]]) and is_within_tolerance(
            row.claimants, groups[row[:3]]
        )


def test_field_profile(spark, tables):
    groups = defaultdict(list)
    for version in records("claims_versions", tables):
        for column in CLAIM_COLUMNS:
            groups[version["converted_at"], column].append(version[column])
    result = collect_sorted_rows(claims.claims_field_profile_approx(spark, tables))
    assert len(result) == len(groups)
    for load_time, column, row_count, null_count, distinct_count in result:
        values = groups[load_time, column]
        assert (row_count, null_count) == (
            len(values),
            values.count(None),
        ) and is_within_tolerance(distinct_count, values)


def test_charge_quantiles(spark, tables):
    groups = defaultdict(list)
    for version in records("claims_versions", tables):
        if version["claim_code"] is not None and version["charge_amount"] is not None:
            groups[version["converted_at"], version["claim_code"]].append(
                version["charge_amount"]
            )
    result = collect_sorted_rows(claims.claims_charge_quantiles_approx(spark, tables))
    assert len(result) == len(groups)
    for load_time, code, count, *quantiles in result:
        amounts = groups[load_time, code]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts
            assert sum(a < estimate for a in amounts) <= math.ceil(
                (probability + 0.01) * count
            )
            assert sum(a <= estimate for a in amounts) >= math.floor(
                (probability - 0.01) * count
            )


def test_quantiles_preserve_amounts_beyond_double_precision(spark):
    amounts = ["9" * 38, "12345678901234567891"]
    rows = [
        make_snapshot_row("x", make_claim_json(CLAIM_CODE=amount, CHARGE_AMT=amount))
        for amount in amounts
    ]
    quantiles_df = estimates.estimate_charge_quantiles(
        models.build_bronze(make_raw_df(spark, "claim_snapshots", rows))
    )
    assert {
        code: str(p50)
        for code, p50 in collect_sorted_rows(quantiles_df, "claim_code", "p50")
    } == dict(zip(amounts, amounts))


def test_active_ads(spark, tables):
    rows_by_account_day = defaultdict(list)
    for row in records("dated_ad_facts", tables):
        if (
            None not in (row["accountid"], row["adid"])
            and (row["impressions"] or 0) > 0
        ):
            rows_by_account_day[row["accountid"], row["report_day"].toordinal()].append(
                row
            )
    result = ads.ads_active_ads_approx(spark, tables).collect()
    assert len(result) == len(rows_by_account_day)
    for account, day, impressions, active_ad_count in result:
        trailing_window = [
            rows_by_account_day.get((account, date.toordinal(day) - days_ago), [])
            for days_ago in range(28)
        ]
        assert impressions == sum(row["impressions"] for row in trailing_window[0])
        assert is_within_tolerance(
            active_ad_count, [row["adid"] for rows in trailing_window for row in rows]
        )
