"""Tests for the shared deduplication steps: candidate buckets, tiles and connected components."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from siltworks.llm import candidates
from siltworks.llm.candidates import build_candidate_buckets
from siltworks.llm.components import with_connected_components
from siltworks.llm.tiles import TILE_KEY, covering_tiles
from siltworks.scratch import workspace
from tests.llm.corpus import find_connected_components
from tests.support import make_df, collect_sorted_rows

MEMBERS_SCHEMA = "bucket long, member long, load double, clique long"


def test_members_with_a_common_key_share_a_bucket(spark):
    rng = random.Random(1)
    keys = {
        member: rng.sample(range(-900, 900), rng.randrange(4)) for member in range(300)
    }
    for member in range(0, 300, 3):
        keys[member].append(1000)
    keys_df = make_df(spark, "member long, keys array<long>", list(keys.items()) * 2)
    with workspace(spark) as scratch:
        buckets = dict(
            collect_sorted_rows(build_candidate_buckets(keys_df, 1000, scratch))
        )
    candidate_pairs = [
        (a, b) for a, b in combinations(keys, 2) if set(keys[a]) & set(keys[b])
    ]
    assert all(set(buckets[a]) & set(buckets[b]) for a, b in candidate_pairs)
    assert set(buckets) == {member for pair in candidate_pairs for member in pair}


def test_members_that_share_many_keys_are_stored_once(spark):
    keys_df = make_df(
        spark, "member long, keys array<long>", [(n, list(range(500))) for n in (7, 8)]
    )
    with workspace(spark) as scratch:
        assert collect_sorted_rows(build_candidate_buckets(keys_df, 1000, scratch)) == [
            (7, [7]),
            (8, [7]),
        ]
        assert spark.read.parquet(f"{scratch.folder}/*").count() == 2


def test_hot_keys_do_not_cause_join_explosion(spark, monkeypatch):
    join_counts = []
    original_join = candidates.join_on

    def join_spy(*args):
        join_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(candidates, "join_on", join_spy)
    keys = [
        (member, [key for key in range(50) if key != member % 50])
        for member in range(1000)
    ]
    keys_df = make_df(spark, "member long, keys array<long>", keys).repartition(4)
    with workspace(spark) as scratch:
        buckets = dict(
            collect_sorted_rows(build_candidate_buckets(keys_df, 50_000, scratch))
        )
    expected = {member: {0, 1} if member % 50 else {0} for member in range(1000)}
    assert {
        member: set(bucket_ids) for member, bucket_ids in buckets.items()
    } == expected
    assert 50 <= sum(join_counts) <= 4 * 50


def test_tiles_are_small_and_cover_each_non_clique_pair_once(spark):
    members = [(0, n, 0.1, 7 if n < 300 else None) for n in range(320)] + [
        (1, 0, 0.1, None)
    ]
    with workspace(spark) as scratch:
        tiled_df = covering_tiles(make_df(spark, MEMBERS_SCHEMA, members), scratch)
        assignments = collect_sorted_rows(tiled_df, *TILE_KEY, "block", "member")
    tiles = defaultdict(list)
    for *tile, block, member in assignments:
        tiles[tuple(tile)].append((member, block))
    pair_counts = Counter(
        (a, b)
        for (_, first_block, second_block), tile_members in tiles.items()
        for (a, a_block), (b, b_block) in combinations(sorted(tile_members), 2)
        if first_block == second_block or a_block != b_block
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(320), 2) if pair[1] >= 300
    )
    assert max(map(len, tiles.values())) < 40
    assert sum(member < 300 for *_, member in assignments) == 2 * 300 + 1


def test_connected_components_merge_across_small_edge_groups(spark):
    ids = random.Random(2).sample(range(-200, 200), 200)
    edges = [
        *zip(ids[:60], ids[1:61]),
        *((ids[100], neighbor) for neighbor in ids[101:180]),
    ]
    edges_df = make_df(
        spark, "high long, low long", [(max(edge), min(edge)) for edge in edges]
    )
    nodes_df = make_df(spark, "id long", list(zip(ids)))
    with workspace(spark) as scratch:
        actual = collect_sorted_rows(
            with_connected_components(
                nodes_df, "id", edges_df, scratch, links_per_group=40
            )
        )
    assert dict(actual) == find_connected_components(ids, edges)
