import math

import numpy as np

from siltworks.llm import embedding_dedup
from siltworks.llm.embedding_dedup import CellIndex, find_duplicate_vectors
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted_rows


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_with_similarity(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def compute_exact_adjacency(matrix):
    return (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )


def test_dense_clusters_and_duplicates_are_counted_exactly(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 64)
    rng = np.random.default_rng(14)
    base_vectors = normalize_rows(rng.normal(size=(300, 32)))
    cluster_specs = [(0, 200, 0.995), (0, 30, 0.91), (1, 60, 0.95), (2, 20, 1.0)]
    clusters = [
        make_vectors_with_similarity(rng, base_vectors[[row] * size], cosine)
        for row, size, cosine in cluster_specs
    ]
    matrix = np.concatenate(
        [base_vectors, *clusters, clusters[0][:5], 7 * base_vectors[3:5]]
    )
    ids = rng.permutation(len(matrix)).tolist()
    adjacency = compute_exact_adjacency(matrix)
    component_ids = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )

    df = make_embeddings_df(spark, list(zip(ids, matrix.tolist())))
    assert collect_sorted_rows(
        find_duplicate_vectors(df, index=CellIndex(cell_vectors=200))
    ) == sort_rows(
        (vec_id, count, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, count in zip(ids, adjacency.sum(axis=1).tolist())
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(15)
    base_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    above = make_vectors_with_similarity(rng, base_vectors[:1000], 0.9001)
    below = make_vectors_with_similarity(rng, base_vectors[1000:], 0.8999)
    matrix = np.concatenate([base_vectors, above, below])
    df = make_embeddings_df(spark, list(enumerate(matrix.tolist())))
    result = find_duplicate_vectors(df, index=CellIndex(cell_vectors=100))
    actual = np.array(collect_sorted_rows(result, "vec_id", "n_links"))[:, 1]
    expected = compute_exact_adjacency(matrix).sum(1)
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
    ]
    rows += [(30, [1.0, 1.0, 0.0]), (30, [1.0, 1.0, 0.0]), (31, [-1.0, -1.0])]
    expected = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), None, 31]]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 1, 30, True),
        (30, 1, 30, True),
    ]
    assert collect_sorted_rows(
        find_duplicate_vectors(make_embeddings_df(spark, rows))
    ) == sort_rows(expected)
