import random
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from siltworks.operators import checks, history, merge
from siltworks.operators.joins import join_on
from siltworks.operators.latest import filter_max_per_key, latest_per_key, top_per_key
from siltworks.operators.reconcile import Side, compare_sums
from siltworks.operators.rollup import rollup_by_levels
from tests.support import make_df, sort_rows, collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"


def make_january_dates(*days):
    return [date(2024, 1, day) for day in days]


def test_null_join_keys_match_unless_disabled(spark):
    left_df = make_df(spark, KEY_VALUE_SCHEMA, [(None, 1), ("", 2)])
    right_df = make_df(spark, "key string, other int", [(None, 3)])
    assert collect_sorted_rows(join_on(left_df, right_df, ["key"])) == [(None, 1, 3)]
    assert (
        collect_sorted_rows(join_on(left_df, right_df, ["key"], nulls_match=False))
        == []
    )


def test_latest_per_key_takes_all_columns_from_latest_row(spark):
    rows = [(None, 1, "old"), (None, 2, None), (1, None, "a")]
    df = make_df(spark, "key int, at int, note string", rows)
    latest_df = latest_per_key(df, ["key"], ["at"], seen=F.count("*"))
    assert collect_sorted_rows(latest_df) == sort_rows(
        [(None, 2, None, 2), (1, None, "a", 1)]
    )


def test_filter_max_per_key_keeps_ties_and_drops_null_keys(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("a", 2), (None, 9)])
    assert collect_sorted_rows(filter_max_per_key(df, ["key"], "value")) == [
        ("a", 2),
        ("a", 2),
    ]


def test_top_per_key(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 3), ("a", 2), ("b", 0)])
    top_df = top_per_key(df, ["key"], [F.desc("value")], 2)
    assert collect_sorted_rows(top_df) == [("a", 2, 2), ("a", 3, 1), ("b", 0, 1)]


def test_upsert_updates_inserts_and_retains_rows(spark):
    target_df = make_df(spark, KEY_VALUE_SCHEMA, [("k1", 15), ("k2", 20)])
    source_df = make_df(spark, KEY_VALUE_SCHEMA, [("k2", None), ("k3", 1)])
    merged_df = merge.upsert(target_df, source_df, ["key"])
    expected = [("k1", 15, "kept"), ("k2", None, "updated"), ("k3", 1, "inserted")]
    actions_df = merge.with_upsert_action(merged_df, target_df, source_df, ["key"])
    assert collect_sorted_rows(actions_df) == sort_rows(expected)
    assert collect_sorted_rows(
        merge.upsert(merged_df, source_df, ["key"])
    ) == collect_sorted_rows(merged_df)


def test_split_mergeable_rejects_null_and_duplicate_keys(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 1), (None, 1)])
    valid_df, rejected_df = merge.split_mergeable(df, "key")
    assert collect_sorted_rows(valid_df) == [("b", 1)]
    assert collect_sorted_rows(rejected_df, "key", "refusal") == [
        (None, "null_key")
    ] + 2 * [("a", "repeated_key")]
    valid_df, _ = merge.split_mergeable(df, "key", within=["value"])
    assert valid_df.count() == 3


@pytest.mark.parametrize("seed", range(4))
def test_compare_sums_matches_explicit_left_join(spark, seed):
    rng = random.Random(seed)
    left_df, right_df = (
        make_df(
            spark,
            KEY_VALUE_SCHEMA,
            rng.choices(list(product([None, *"abc"], [None, 1, 7])), k=size),
        )
        for size in (9, 4 * seed)
    )
    joined_df = left_df.join(right_df.toDF("key", "other"), "key", "left")
    expected = [
        ("joined", *joined_df.agg(F.sum("value"), F.sum("other")).first()),
        ("totals", *(df.agg(F.sum("value")).first()[0] for df in (left_df, right_df))),
    ]
    comparison_df = compare_sums(
        Side(left_df, "key", "value"), Side(right_df, "key", "value")
    )
    assert collect_sorted_rows(
        comparison_df, "mode", "left_sum", "right_sum"
    ) == sort_rows(expected)


def test_checks_count_failures_and_register_violation_views(spark):
    df = make_df(
        spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("a", 3), (None, 4), (None, 5)]
    )
    mismatch = checks.find_sum_mismatch(
        Side(df, "key", "value"), Side(df, "key", "value")
    )
    custom_checks = {("value", "sums"): mismatch}
    columns = ["key", "value"]
    suite = [
        checks.Expectations(
            "t",
            df,
            not_null=columns,
            unique=columns,
            numeric=columns,
            custom=custom_checks,
        ),
        checks.Expectations("empty", df.limit(0), unique=["key"]),
    ]
    assert collect_sorted_rows(checks.run_checks(suite)) == [
        ("empty", "key", "unique", 0, True),
        ("t", "key", "not_null", 2, False),
        ("t", "key", "numeric_type", 1, False),
        ("t", "key", "unique", 1, False),
        ("t", "value", "not_null", 0, True),
        ("t", "value", "numeric_type", 0, True),
        ("t", "value", "sums", 1, False),
        ("t", "value", "unique", 0, True),
    ]
    checks.register_violation_views(suite)
    assert collect_sorted_rows(spark.table("t__key__not_null")) == [
        (None, 4),
        (None, 5),
    ]
    assert collect_sorted_rows(spark.table("t__key__unique")) == [("a", 3)]
    assert collect_sorted_rows(spark.table("t__value__sums"), "diff") == [(9,)]


def test_reverted_value_starts_new_validity_interval(spark):
    rows = [(1, 1, None), (1, 2, None), (1, 4, 7), (1, 5, None)]
    observations_df = make_df(spark, "key int, at int, v int", rows)
    expected = [(1, 1, 4, 2, None), (1, 4, 5, 1, 7), (1, 5, None, 1, None)]
    assert collect_sorted_rows(
        history.build_validity_intervals(observations_df, ["key"], "at", ["v"], "n")
    ) == sort_rows(expected)


def test_sessionize_and_find_date_gaps(spark):
    days_df = make_df(
        spark, "key int, day date", [(1, day) for day in make_january_dates(1, 2, 5, 9)]
    )
    assert collect_sorted_rows(
        history.sessionize(days_df, ["key"], "day", 3, "n"), "n"
    ) == [(1,), (1,), (1,), (2,)]
    gaps_df = history.find_date_gaps(days_df, ["key"], "day")
    assert collect_sorted_rows(gaps_df) == [
        (1, *make_january_dates(3, 4)),
        (1, *make_january_dates(6, 8)),
    ]


def test_as_of_join_includes_the_same_day(spark):
    event_rows = [(1, day, day.day) for day in make_january_dates(1, 2, 3, 4)]
    events_df = make_df(spark, "key int, day date, n int", event_rows)
    jan_2, jan_4 = make_january_dates(2, 4)
    states_df = make_df(
        spark, "key int, day date, state string", [(1, jan_2, "on"), (1, jan_4, None)]
    )
    joined_df = history.as_of_join(events_df, states_df, ["key"], "day")
    assert dict(collect_sorted_rows(joined_df, "n", "state")) == {
        1: None,
        2: "on",
        3: "on",
        4: None,
    }


def test_rollup_distinguishes_null_keys_from_totals(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [(None, 1), ("a", 2)])
    count_expr = F.count("*").alias("n")
    expected = [("total", None, 2), ("own", None, 1), ("own", "a", 1)]
    assert collect_sorted_rows(
        rollup_by_levels(df, {"own": "key"}, count_expr)
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        rollup_by_levels(df.limit(0), {"own": "key"}, count_expr)
    ) == [("total", None, 0)]
