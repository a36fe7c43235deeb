"""Tests that compare skew-aware operators with brute-force implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from siltworks.operators.chains import walk_chains
from siltworks.operators.components import connected_components
from siltworks.operators.joins import join_on
from siltworks.operators.ordered import (
    SAMPLE_FRACTION,
    hot_keys,
    number_rows,
    running_total,
)
from siltworks.operators.percentiles import exact_percentiles
from siltworks.session import session_settings
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a duplicate-heavy null key, a second hot key and many rare keys."""
    rng = random.Random(1)
    rows = [(None, 5)] * 400
    rows += [(rng.choice([None, "big"]), rng.randrange(50)) for _ in range(500)]
    rows += [(f"k{rng.randrange(40)}", rng.randrange(9)) for _ in range(300)]
    return make_df(spark, "key string, value int", rows)


def test_hot_keys_are_detected_from_sample(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    (hot_key_hash,) = hot_keys(df.sample(SAMPLE_FRACTION, seed=0), ["key"])
    assert df.filter(F.xxhash64("key") == hot_key_hash).count() == 100_000


def test_range_partitioned_row_numbers_and_totals_match_window_functions(spark, skewed):
    hot_key_hashes = hot_keys(skewed, ["key"], min_rows=int(100 / SAMPLE_FRACTION))
    assert len(hot_key_hashes) == 2
    window = Window.partitionBy("key").orderBy("value")
    with session_settings(spark, NO_COALESCING):
        numbered_df = number_rows(
            skewed, ["key"], ["value"], "n", previous=["value"], hot=hot_key_hashes
        )
        totals_df = running_total(
            skewed, ["key"], ["value"], "value", "total", hot=hot_key_hashes
        )
    expected_columns = {
        "n": F.row_number().over(window),
        "previous_value": F.lag("value").over(window),
    }
    assert_same_rows(numbered_df, skewed.withColumns(expected_columns))
    cumulative_sum = F.sum("value").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    assert_same_rows(totals_df, skewed.withColumn("total", cumulative_sum))


def test_number_rows_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(120_000).select(
        F.lit("same").alias("key"), F.lit(1).alias("value")
    )
    with session_settings(
        spark, NO_COALESCING | {"spark.sql.shuffle.partitions": "16"}
    ):
        numbered_df = number_rows(duplicates_df.checkpoint(), ["key"], ["value"], "n")
        partition_stats = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("n"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 40_000
    assert sum(total for _, _, total in partition_stats) == 120_000 * 120_001 // 2


def test_skew_join_optimization_applies_when_joining_to_aggregate(spark):
    fact_df = spark.range(0, 90_000, 1, 8).select(
        "id", F.expr("if(id % 3 = 0, 0, id)").alias("key")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, settings):
        joined_df = join_on(fact_df, fact_df.groupBy("key").count(), ["key"], "left")
        total_df = joined_df.agg(F.sum(F.expr("id * count")))
        total_df.collect()
    assert "skew=true" in get_physical_plan(total_df)


def test_unmatched_null_join_keys_are_distributed_across_partitions(spark):
    fact_df = spark.range(9000).select(
        "id", F.expr("if(id % 3 = 0, id, NULL)").alias("key")
    )
    labels_df = make_df(
        spark, "key long, label string", [(None, "never"), (3, "three")]
    )
    with session_settings(
        spark, NO_COALESCING | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = join_on(fact_df, labels_df, ["key"], "left", nulls_match=False)
        rows = collect_sorted_rows(joined_df.select(F.spark_partition_id(), "label"))
    assert len(rows) == 9000 and {label for _, label in rows} == {None, "three"}
    assert max(Counter(rows).values()) < 3000


def test_exact_percentiles_match_numpy(skewed):
    fractions = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "high": 1.0}
    groups = defaultdict(list)
    for key, value in skewed.collect():
        groups[key].append(value)
    result = exact_percentiles(skewed, ["key"], "value", fractions).collect()
    assert len(result) == len(groups)
    for key, count, *percentiles in result:
        assert count == len(groups[key])
        assert percentiles == pytest.approx(
            np.quantile(groups[key], list(fractions.values()))
        )


def compute_expected_page_chains(links):
    for key in {key for key, _ in links}:
        token, path = None, []
        while (key, token) in links and token not in path:
            path.append(token)
            token = links[key, token]
        stop_reason = (
            "end" if token is None else "loop" if token in path else "unanswered"
        )
        for position, page_token in enumerate(path):
            yield key, page_token, links[key, page_token], position, (
                stop_reason if page_token == path[-1] else None
            )


@pytest.mark.parametrize("short_chain", [4, 1000])
def test_walk_chains_matches_sequential_traversal(spark, short_chain):
    rng, links = random.Random(2), {}
    for key in [None, *range(60)]:
        tokens = [None, *map(str, range(rng.randrange(9)))]
        for token in tokens[rng.random() < 0.1 :]:
            links[key, token] = rng.choice([*tokens, "lost"])
    for key, length, final_token in (
        (100, 16, None),
        (101, 17, "3"),
        (102, 15, "lost"),
    ):
        tokens = [None, *map(str, range(length - 1))]
        links |= {
            (key, token): next_token
            for token, next_token in zip(tokens, [*tokens[1:], final_token])
        }
    rows = [(*link, next_token) for link, next_token in links.items()]
    links_df = make_df(spark, "key int, token string, after string", rows)
    chains_df = walk_chains(links_df, ["key"], "token", "after", short_chain)
    assert collect_sorted_rows(chains_df) == sort_rows(
        compute_expected_page_chains(links)
    )


def test_connected_components_match_brute_force_set_merging(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    rows = [
        (member, position + offset)
        for position, member in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(member, -1) for member in range(200, 300)]
    rows += [(rng.randrange(300, 400), rng.randrange(200, 300)) for _ in range(120)]
    components = []
    for link in {link for _, link in rows}:
        linked_members = {member for member, member_link in rows if member_link == link}
        overlapping = [
            component for component in components if component & linked_members
        ]
        components = [
            component for component in components if component not in overlapping
        ] + [linked_members.union(*overlapping)]
    expected = [
        (member, min(component))
        for component in components
        for member in component - {min(component)}
    ]
    members_df = make_df(
        spark, "member int, link int", [*rows, (0, None), (200, None), (None, -1)]
    )
    assert collect_sorted_rows(
        connected_components(members_df, "member", "link")
    ) == sort_rows(expected)
