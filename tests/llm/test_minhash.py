import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from siltworks.llm import minhash
from siltworks.llm.minhash import MinHash, drop_near_duplicates, find_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    find_connected_components,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows


def get_shingles(text, size):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return {tuple(words[start : start + size]) for start in starts}


def deduplicate_brute_force(rows, shingle_size):
    shingle_sets = [(doc_id, get_shingles(text, shingle_size)) for doc_id, text in rows]
    eligible_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, first), (b, second) in combinations(eligible_docs, 2)
        if 100 * len(first & second) >= 80 * len(first | second)
    ]
    components = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return sort_rows(
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus():
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    numbered_words = [f"w{n}" for n in range(11)]
    long_text = generate_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(rng, base_text, rng.randrange(14)) for _ in range(90)),
        *edit_chain,
        *(generate_text(rng, rng.randrange(1, 80)) for _ in range(40)),
        # With two-word shingles, the first two have a Jaccard similarity of exactly 0.8.
        *(" ".join(numbered_words[:size]) for size in (11, 9, 7)),
        long_text,
        apply_random_edits(rng, long_text, 100),
        long_text[: len(long_text) // 2] + generate_text(rng, 30_000),
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [
        *rows,
        rows[20],
        (rows[21][0], edit_chain[0]),
        (None, base_text),
        (None, base_text),
    ]


@pytest.mark.parametrize(("size", "block"), [(2, 8), (5, minhash.BLOCK_DOCUMENTS)])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, size, block):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", block)
    groups_df = find_duplicate_groups(
        documents(spark, make_corpus()), MinHash(shingle_words=size)
    )
    assert groups_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert collect_sorted_rows(groups_df) == deduplicate_brute_force(
        make_corpus(), size
    )


def test_shared_passage_does_not_cause_all_pairs_comparison(
    spark, monkeypatch, tiled_rows
):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(19)
    passage = generate_text(rng, 85)
    texts = [
        f"{passage} {generate_text(rng, num_words)}"
        for num_words in (15, 40)
        for _ in range(300)
    ]
    rows = list(enumerate([*texts, f"{texts[0]} more", f"{texts[-1]} more"]))
    assert collect_sorted_rows(
        find_duplicate_groups(documents(spark, rows))
    ) == deduplicate_brute_force(rows, 5)
    assert tiled_rows[0] < 6 * len(rows)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(random.Random(4), 100)
    rows = [
        (2, text, "b"),
        (2, text, "a"),
        (3, f"{text} more", None),
        (None, text, "c"),
    ]
    docs = documents(
        spark, [*rows, (4, None, None), (5, None, None)], ", source string"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "source") == [
        (None, "c"),
        (4, None),
        (5, None),
        (2, "a"),
    ]


def test_signature_match_rate_estimates_jaccard_similarity():
    hasher = MinHash(shingle_words=1)
    starts = [1000 * pair + shift for pair in range(200) for shift in (0, 10)]
    texts = [" ".join(map(str, range(start, start + 90))) for start in starts]
    signatures = hasher.signatures(hasher.shingle_sets(pa.array(texts)))
    hash_matches = signatures[::2] == signatures[1::2]
    assert hash_matches.mean() == pytest.approx(0.8, abs=0.01)
    band_matches = hash_matches.reshape(200, hasher.bands, -1).all(axis=2)
    assert band_matches.mean() == pytest.approx(0.8**hasher.band_width, abs=0.02)
    assert np.all(band_matches.any(axis=1))
