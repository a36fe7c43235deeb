import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from siltworks.llm.mixing import Mixture, mix_documents, plan_copies
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import collect_sorted_rows


def make_corpus():
    rng = random.Random(10)
    doc_counts = {"B": 3, "a": 500, "é": 120, "z": 25, "": 200, "🚀": 60, None: 150}
    rows = [
        (generate_text(rng, rng.randint(1, 40)), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [
        *((text, "a") for text in EDGE_CASE_TEXTS),
        (None, "wordless"),
        (generate_text(rng, 900), "a"),
    ]
    return [
        *((n, *row) for n, row in enumerate(rows)),
        (5, *rows[5]),
        (None, "no id", None),
    ]


def compute_exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sources_are_sampled_to_capped_weighted_targets(spark):
    rows, mixture = make_corpus(), Mixture((5, 2, 1))
    docs = documents(spark, rows, ", source string")
    rows_by_id = {row[0]: row for row in rows}
    sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_exact_targets(sizes)
    plan_rows = collect_sorted_rows(plan_copies(docs, mixture))

    assert len(plan_rows) == len(rows)
    for doc_id, size, source_size, target, copies in plan_rows:
        _, text, source = rows_by_id[doc_id]
        assert (size, source_size) == (len(split_words(text)), sizes[source])
        assert target == pytest.approx(float(targets[source]))
        assert abs(copies - targets[source] / (source_size or 1)) < 1 and copies <= 3
        sampled_sizes[source] += size * copies
    assert sampled_sizes == pytest.approx(
        {key: float(value) for key, value in targets.items()}, rel=0.02
    )

    mixed_df = mix_documents(docs.repartition(3), mixture)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(collect_sorted_rows(mixed_df, "doc_id")) == Counter(
        (row[0],) for row in plan_rows for _ in range(row[-1])
    )


def test_single_draw_adds_extra_copy_with_fractional_probability(spark):
    rows = [(n, "word", "named" if n < 4000 else "other") for n in range(5000)]
    mixture = Mixture({"named": 1, "absent": 9}, draws=1)
    plan_df = plan_copies(documents(spark, rows, ", source string"), mixture)
    copies = Counter(collect_sorted_rows(plan_df, "copies"))
    assert copies[(0,)] == 1000 and copies[(1,)] + copies[(2,)] == 4000
    assert copies[(2,)] == pytest.approx(1000, abs=90)


def test_size_column_overrides_word_counts(spark):
    token_counts = [("code", 30), ("code", None), ("prose", 10), ("prose", -5)]
    rows = [(n, "word", *fields) for n, fields in enumerate(token_counts)]
    docs = documents(spark, rows, ", source string, n_tokens int")
    plan_df = plan_copies(docs, Mixture((1, 1), volume=1.5, size_column="n_tokens"))
    assert collect_sorted_rows(plan_df) == [
        (0, 30, 30, 30.0, 1),
        (1, 0, 30, 30.0, 1),
        (2, 10, 10, 30.0, 3),
        (3, 0, 10, 30.0, 3),
    ]
