import random
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltworks.llm import candidates, edit_distance, line_dedup, line_profiles
from siltworks.llm.edit_distance import within_edits
from siltworks.llm.line_dedup import LineMatcher, dedup_lines, drop_repeated_lines
from siltworks.llm.ragged import Ragged, splitmix64
from siltworks.scratch import workspace
from siltworks.session import session_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import sort_rows, collect_sorted_rows


def is_within_edit_distance(first, second, edits):
    """Check the edit distance limit by recursively trying each edit at the first mismatch."""
    mismatch = next((i for i, (a, b) in enumerate(zip(first, second)) if a != b), None)
    if mismatch is None:
        return abs(len(first) - len(second)) <= edits
    return edits > 0 and any(
        is_within_edit_distance(
            first[mismatch + a :], second[mismatch + b :], edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def distance(first, second):
    """Compute the Levenshtein distance with row-by-row dynamic programming."""
    code_points = np.array([*map(ord, second)])
    row = np.arange(len(second) + 1)
    columns = row.copy()
    for code_point in map(ord, first):
        row = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != code_point))
        ]
        row = np.minimum.accumulate(row - columns) + columns
    return row[-1]


def add_typos(rng, line, count):
    for _ in range(count):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "x", "ü", "🚀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def deduplicate_lines_brute_force(rows, max_edits):
    seen, results = [], []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines, removed = text.split("\n") if text else [], []
        for line_no, line in enumerate(line.strip(" \t\r\x0b\x0c") for line in lines):
            if line:
                limits = [
                    max(min(len(line), len(other)) // 16 - 1, 0) for other in seen
                ]
                if any(
                    is_within_edit_distance(line, prev, min(k, max_edits))
                    for prev, k in zip(seen, limits)
                ):
                    removed.append(line_no)
                seen.append(line)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((doc_id, text and deduped_text, len(lines), removed))
    return sort_rows(results)


@settings(max_examples=1500, deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_brute_force(first, second, edits):
    assert within_edits(first, second, edits) == is_within_edit_distance(
        first, second, edits
    )


@pytest.mark.parametrize(("max_edits", "block"), [(3, 8), (5, line_dedup.BLOCK_LINES)])
def test_dedup_lines_matches_brute_force(spark, monkeypatch, max_edits, block):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block)
    rng = random.Random(5)
    sizes = [19, 20, 30, 31, 32, 33, 47, 48, 49, 62, 64, 66, 80, 95, 97, 200]
    originals = [generate_text(rng, 100)[:size] for size in sizes]
    lines = [
        add_typos(rng, line, rng.randrange(7)) for line in originals for _ in range(25)
    ]
    long_line = generate_text(rng, 20_000)
    lines += [f"{originals[-1][:60]}{generate_text(rng, 8)[:20]}" for _ in range(30)]
    lines += [
        "",
        "",
        "short",
        "short",
        f"  {lines[50]}\r",
        long_line,
        add_typos(rng, long_line, 3),
    ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)),
    ]
    rows = list(zip(rng.sample(range(-20, 200), len(texts)), texts))
    deduped_df = dedup_lines(documents(spark, rows), LineMatcher(max_edits))
    assert collect_sorted_rows(deduped_df) == deduplicate_lines_brute_force(
        rows, max_edits
    )


@pytest.mark.parametrize(("block", "keys"), [(4, 10**9), (line_dedup.BLOCK_LINES, 1)])
def test_long_lines_match_within_five_percent_edit_distance(
    spark, monkeypatch, block, keys
):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block)
    monkeypatch.setattr(line_dedup, "KEYS_PER_PASS", keys)
    rng, lines, expected = random.Random(7), [], []
    for size in [90, 100, 128, 160, 192, 256, 384, 512, 876, 2048]:
        # The lines and typos are synthetic.
        original = generate_text(rng, size)[: size - 2]
        typo_counts = [0, *(rng.randrange(size // 11) for _ in range(7))]
        variants = [f"<{add_typos(rng, original, count)}>" for count in typo_counts]
        for i, line in enumerate(variants):
            if any(
                distance(line, prev) <= min(len(line), len(prev)) // 20
                for prev in variants[:i]
            ):
                expected.append((len(lines) + i,))
        lines += variants
    deduped_df = dedup_lines(documents(spark, list(enumerate(lines))))
    assert 30 < len(expected) < 70
    assert collect_sorted_rows(deduped_df.filter("text = ''"), "doc_id") == sort_rows(
        expected
    )


@pytest.mark.parametrize(("added", "dropped"), [("🚀", 0), ("🚀", 1), ("", 1)])
def test_lines_share_blocking_key_when_only_one_segment_is_unchanged(added, dropped):
    rng, matcher = random.Random(8), LineMatcher()
    for size in [*range(33, 540), 639, 640, 1023, 1024, 4095, 4096, 70_000]:
        # The lines and edits are synthetic.
        line = edited = "".join(rng.choices("abcdefghé語", k=size))
        edits = matcher.allowed_edits(
            size if added else size - matcher.allowed_edits(size)
        )
        for segment in sorted(rng.sample(range(edits + 1), edits), reverse=True):
            pos = segment * size // (edits + 1) + 8
            edited = edited[:pos] + added + edited[pos + dropped :]
        line_keys, edited_keys = (
            matcher.keys(pa.record_batch({"text": [t]}))[1].values
            for t in (line, edited)
        )
        assert len(line_keys) < 2 * size and set(line_keys) & set(edited_keys), size


def test_common_prefix_does_not_cause_all_pairs_comparison(
    spark, monkeypatch, tiled_rows
):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 16)
    rng = random.Random(20)
    lines = [
        f"{'the same opening ' * 3}{generate_text(rng, 40)[:70]}." for _ in range(600)
    ]
    near_duplicate = (
        lines[0][:40]
        + "x"
        + lines[0][41:75]
        + "x"
        + lines[0][76:105]
        + "x"
        + lines[0][106:]
    )
    deduped_df = dedup_lines(
        documents(spark, list(enumerate([*lines, near_duplicate])))
    )
    assert collect_sorted_rows(deduped_df.filter("text = ''"), "doc_id") == [(600,)]
    assert tiled_rows[0] < 20


def test_removes_short_duplicates_and_preserves_blank_lines(spark):
    page = "Home\na line that is long enough for an edit\n\nx"
    rows = [(1, page), (2, page), (3, " Home\r\nHomes\n\n \nyes\nyes\nx")]
    deduped_df = drop_repeated_lines(documents(spark, rows))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, page),
        (3, "Homes\n\n \nyes"),
    ]


def test_drops_emptied_documents_and_cleans_duplicate_rows_identically(spark):
    first = "the first line, which is long enough"
    second = "and a second one that differs from it"
    rows = [
        (None, f"{first}\nown"),
        (2, f"{first}\n{second}"),
        (3, f"{second}\n"),
        (4, None),
    ]
    docs = documents(
        spark, [*rows, (1, f"{first}\n{first}"), (1, f"{first}\n{first}"), (5, "")]
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(None, "own"), (1, first), (1, first), (2, second), (4, None), (5, "")]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(expected)


@pytest.mark.parametrize("bytes_per_pass", [1, 10**9])
def test_prunes_lines_sharing_only_boilerplate_before_comparison(
    spark, monkeypatch, bytes_per_pass
):
    compared_ids = set()
    original_compare = line_dedup.compare_in_buckets

    def compare_spy(members, *args):
        compared_ids.update(
            doc_id for (doc_id,) in members.select("doc_order").collect()
        )
        return original_compare(members, *args)

    monkeypatch.setattr(line_dedup, "compare_in_buckets", compare_spy)
    monkeypatch.setattr(line_profiles, "LEAST_BYTES_PER_PASS", bytes_per_pass)
    # The phrases, lines and typos are synthetic.
    rng = random.Random(21)
    phrases = ["".join(rng.choices(ascii_letters, k=48)) for _ in range(240)]
    phrases_by_position = [phrases[i : i + 30] for i in range(0, 240, 30)]
    lines = ["".join(map(rng.choice, phrases_by_position)) for _ in range(120)]
    # The second near-duplicate is shorter than its original, so its profile is half the size.
    lines += [add_typos(rng, lines[0], 15), lines[1][:100] + lines[1][118:]]
    deduped_df = dedup_lines(documents(spark, list(enumerate(lines))))
    assert collect_sorted_rows(deduped_df.filter("text = ''"), "doc_id") == [
        (120,),
        (121,),
    ]
    assert compared_ids >= {0, 1, 120, 121} and len(compared_ids) < len(lines) / 10


def test_edit_distance_threshold_is_exact_for_long_near_duplicates():
    rng = random.Random(22)
    for _ in range(200):
        # The lines and typos are synthetic.
        line = generate_text(rng, 60)
        edited = add_typos(rng, line, rng.randrange(1, 20)) + "!"
        edits = int(distance(line, edited))
        assert within_edits(line, edited, edits) and not within_edits(
            line, edited, edits - 1
        )


@pytest.mark.parametrize("alphabet", [1, 2, 26, 700])
def test_batched_edit_distance_threshold_is_exact(alphabet):
    # The texts and typos are synthetic.
    rng = random.Random(23)
    letters = [chr(ord("a") + i) for i in range(alphabet)]
    texts = [
        "".join(rng.choices(letters, k=size)) for size in [*range(40), *range(40), 2500]
    ]
    paired_texts = [add_typos(rng, text, rng.randrange(12)) for text in texts]
    paired_texts[:40] = rng.sample(texts[40:80], 40)
    distances = np.array([*map(distance, texts, paired_texts)])
    indices = np.arange(len(texts))
    batch = edit_distance.TextBatch(pa.array(texts + paired_texts))
    for max_edits in (
        distances,
        np.maximum(distances - 1, 0),
        distances + 50,
        distances // 2,
    ):
        is_match = batch.within_edits(indices, indices + len(texts), max_edits)
        assert is_match.tolist() == (distances <= max_edits).tolist()


def test_near_miss_cluster_is_not_compared_one_pair_at_a_time(monkeypatch):
    scalar_calls = []

    def within_edits_spy(*args):
        scalar_calls.append(args)
        return within_edits(*args)

    monkeypatch.setattr(edit_distance, "within_edits", within_edits_spy)
    # The line and typos are synthetic.
    rng = random.Random(24)
    original = generate_text(rng, 100)[:200]
    lines = [add_typos(rng, original, rng.randrange(5, 12)) for _ in range(60)]
    indices = np.arange(len(lines))
    columns = dict.fromkeys(
        ["bucket", "first_block", "text_key", "line_no"], 0 * indices
    )
    columns |= {"second_block": indices // 30, "doc_order": indices, "line": lines}
    batches = pa.table(
        columns | {"clique": pa.nulls(len(lines), pa.int64())}
    ).to_batches(45)
    actual = [
        i
        for batch in LineMatcher().repeats(batches)
        for i in batch["doc_order"].to_pylist()
    ]
    expected = [
        i
        for i, line in enumerate(lines)
        if any(
            distance(line, prev) <= min(len(line), len(prev)) // 20
            for prev in lines[i // 30 * 30 : i]
        )
    ]
    assert 5 < len(expected) < 50
    assert actual == expected and len(scalar_calls) < len(lines)


def test_each_pass_reads_only_distinct_lines_in_its_length_range(spark, monkeypatch):
    lines_by_pass = []
    original_shared_keys = line_dedup.shared_keys

    def shared_keys_spy(lines_df, *args):
        lines_by_pass.append([text for (text,) in lines_df.select("text").collect()])
        return original_shared_keys(lines_df, *args)

    monkeypatch.setattr(line_dedup, "shared_keys", shared_keys_spy)
    monkeypatch.setattr(line_dedup, "KEYS_PER_PASS", 1)
    # The lines are synthetic. The last has the maximum length that can still match the first.
    rng = random.Random(25)
    lines = ["".join(rng.choices(ascii_letters, k=size)) for size in (255, 300, 600)]
    lines.append(lines[0] + "x" * 12)
    deduped_df = dedup_lines(documents(spark, list(enumerate(lines * 5))))
    assert collect_sorted_rows(deduped_df.filter("text <> ''"), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert [sorted(map(len, texts)) for texts in lines_by_pass] == [
        [255, 267],
        [267, 300],
        [600],
    ]


def test_anchor_positions_are_unaffected_by_long_preceding_line():
    # The characters are synthetic.
    chars = np.random.default_rng(26).integers(97, 101, 2**20 + 50, np.uint8)
    for width in (17, 18, 19):
        isolated, combined = (
            line_dedup._anchor_positions(data, width) for data in (chars[-300:], chars)
        )
        assert (
            combined[-len(isolated) :] - (len(chars) - 300)
        ).tolist() == isolated.tolist()
        assert set(isolated - np.arange(len(isolated))) == set(range(width - 15))


def test_shuffle_payload_is_eight_bytes_per_key(spark, monkeypatch):
    payload_sizes = []
    original_map_groups = candidates.map_groups

    def map_groups_spy(packed_df, *args):
        payload_sizes.extend(
            len(entries) for (entries,) in packed_df.select("entries").collect()
        )
        return original_map_groups(packed_df, *args)

    monkeypatch.setattr(candidates, "map_groups", map_groups_spy)
    # The lines and typos are synthetic.
    rng = random.Random(27)
    lines = [
        "".join(rng.choices(ascii_letters, k=size)) for size in range(100, 900, 20)
    ]
    lines.append(add_typos(rng, lines[-1], 30))
    deduped_df = dedup_lines(documents(spark, list(enumerate(lines))))
    assert collect_sorted_rows(deduped_df.filter("text = ''"), "doc_id") == [(40,)]
    assert sum(payload_sizes) == 8 * len(
        LineMatcher().keys(pa.record_batch({"text": lines}))[1].values
    )


def test_near_duplicates_sharing_many_buckets_are_pruned_to_one_bucket(spark):
    # The lines are synthetic.
    rng = random.Random(28)
    texts = ["".join(rng.choices(ascii_letters, k=200)) for _ in range(6)]
    texts.append(texts[5] + "x")
    rows = [(len(text), member, text) for member, text in enumerate(texts)]
    lines_df = spark.createDataFrame(rows, "chars int, member long, text string")
    memberships = [
        (member, [member] if member < 5 else [*range(6)]) for member in range(7)
    ]
    buckets_df = spark.createDataFrame(memberships, "member long, buckets array<long>")
    allowed_edits = LineMatcher(1).allowed_edits
    with workspace(spark) as scratch:
        pruned_df = line_profiles.prune_buckets_by_profile(
            buckets_df, lines_df, 1401, allowed_edits, 100, scratch
        )
        assert collect_sorted_rows(pruned_df) == [(5, [5]), (6, [5])]


def test_non_contiguous_member_ids_keep_their_buckets_in_large_batch(spark):
    def compute_keys(batch):
        row_ids = batch["id"].to_numpy()
        keys = np.where(row_ids % 4000 == 7, 7, row_ids % 69_990).view(np.uint64)
        return np.arange(len(batch)), Ragged(
            splitmix64(keys), np.arange(len(batch) + 1)
        )

    def to_member_id(row_id):
        return (row_id // 30_000 << 33) + row_id

    df = spark.range(0, 70_000, 1, 1).selectExpr(
        "id", "shiftleft(id div 30000, 33) + id member"
    )
    single_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "70000"}
    with session_settings(spark, single_batch_conf), workspace(spark) as scratch:
        actual = collect_sorted_rows(
            candidates.collect_member_buckets(
                candidates.shared_keys(df, 70_000, scratch, compute_keys)
            )
        )
    paired_rows = [
        (to_member_id(n), [n % 69_990]) for n in [*range(10), *range(69_990, 70_000)]
    ]
    assert actual == sort_rows(
        [*paired_rows, *((to_member_id(n), [7]) for n in range(4007, 70_000, 4000))]
    )
