"""Find near-duplicate embeddings within the cells of a spherical k-means index.

This follows Abbas et al., "SemDeDup" (2023), except that each vector is assigned to multiple cells
so that pairs across a cell boundary are also found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.cells import fit_centroids, nearest_cells, normalize_vectors
from siltworks.llm.components import spanning_edges, with_connected_components
from siltworks.llm.ragged import matrix_to_list_array
from siltworks.llm.tasks import Batches, Columns, map_groups, map_partitions
from siltworks.llm.tiles import TILE_KEY, covering_tiles
from siltworks.operators.joins import join_on, union_all
from siltworks.scratch import Workspace, workspace

BLOCK_VECTORS = 1536

# Two independent hashes of a vector's components.
_VECTOR_KEY = ["member", "check"]
_PARTIAL_RESULT_SCHEMA = "member long, check int, n_links long, high long, low long"
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class CellIndex:
    """Configuration for assigning vectors to cells.

    Each vector is assigned to its ``probes`` nearest cells, and a cell holds about ``cell_vectors``
    vectors. Centroids are fitted on a hash-based sample of ``sample_per_cell`` vectors per cell,
    capped at ``sample_values`` components in total. The cap also bounds the size of the broadcast
    centroids; once it is reached, cells grow and are compared in more blocks.
    """

    probes: int = 6
    cell_vectors: int = 1024
    sample_per_cell: int = 16
    sample_values: int = 16_000_000
    seed: int = 0


def find_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, index: CellIndex = CellIndex()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` per row of ``vectors(vec_id, embedding)``.

    Two rows are linked if they share a cell and their cosine similarity, in double precision, is
    at least ``threshold``. ``n_links`` counts the other rows that are directly linked.
    ``component_id`` is the smallest ID in the connected component, and that row is marked ``kept``.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked.
    Neither is a row with a null ID; it is kept, with a null ``component_id``. Vectors of different
    dimensions are never linked. Duplicate rows link to each other, and rows with the same ID share
    a component. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hashed_df = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.xxhash64("embedding")).alias("member"),
        F.hash("embedding").alias("check"),
        "embedding",
    )
    valid_df = hashed_df.filter("member IS NOT NULL")

    with workspace(vectors.sparkSession) as steps:
        indexed_df = steps.spool(_index_vectors(valid_df, threshold, index))
        partial_results = steps.spool(
            _compute_partial_results(indexed_df, threshold, steps)
        )
        totals = partial_results.groupBy(*_VECTOR_KEY).agg(
            F.sum("n_links").alias("n_links"), F.min("low").alias("low")
        )
        joined_df = steps.spool(
            join_on(hashed_df.drop("embedding"), totals, _VECTOR_KEY, "left")
        )
        edges = union_all(
            [partial_results, joined_df.withColumnRenamed("vec_id", "high")]
        )
        link_counts = joined_df.select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links")
        )
        components_df = with_connected_components(link_counts, "vec_id", edges, steps)
        return steps.result(
            components_df.withColumn("kept", F.expr("vec_id <=> component_id"))
        )


def _train_index(valid_df: DataFrame, threshold: float, index: CellIndex) -> np.ndarray:
    """Fit the index on vectors of the most common dimension."""
    by_dim = valid_df.groupBy(F.size("embedding").alias("width"))
    dim_counts = by_dim.agg(F.approx_count_distinct("member").alias("count"))
    most_common = dim_counts.orderBy(F.desc("count"), "width").first()
    if most_common is None:
        return np.ones((1, 1))
    dim, num_vectors = most_common
    target_cells = math.ceil(num_vectors * index.probes / index.cell_vectors)
    sample_size = min(
        target_cells * index.sample_per_cell, max(1, index.sample_values // dim)
    )
    # Sample by vector hash so that a heavily duplicated vector appears once and cannot dominate.
    sample_key = F.pmod(F.xxhash64("member", F.lit(index.seed)), F.lit(num_vectors))
    sampled_df = valid_df.filter(
        (F.size("embedding") == dim) & (sample_key < 2 * sample_size)
    )
    sorted_df = (
        sampled_df.select("member", "embedding")
        .distinct()
        .orderBy(sample_key, "member")
    )
    sample = sorted_df.limit(sample_size).toArrow()["embedding"].combine_chunks()
    if len(sample) == 0:
        return np.eye(1, dim)
    num_cells = math.ceil(len(sample) / index.sample_per_cell)
    return fit_centroids(normalize_vectors(sample, dim), num_cells, threshold)


def _index_vectors(
    valid_df: DataFrame, threshold: float, index: CellIndex
) -> DataFrame:
    """Return each distinct vector with its smallest ID, row count, cells and clique."""
    sc = valid_df.sparkSession.sparkContext
    centroids = sc.broadcast(_train_index(valid_df, threshold, index))
    distinct_df = valid_df.groupBy(*_VECTOR_KEY, "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    schema = f"{distinct_df.schema.toNullable().toDDL()}, cells array<int>, clique long"
    return map_partitions(
        distinct_df, partial(_assign_cells, centroids, threshold, index.probes), schema
    )


def _assign_cells(
    index: Broadcast, threshold: float, probes: int, batches: Batches
) -> Iterator[Columns]:
    """Assign each vector to its nearest cells and, where applicable, to a clique.

    Vectors within half the threshold angle of the same centroid are all linked and form a clique.
    """
    centroids = index.value
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    for batch in batches:
        unit_vectors = normalize_vectors(batch["embedding"], centroids.shape[1])
        cells = nearest_cells(unit_vectors, centroids, probes)
        in_clique = (unit_vectors * centroids[cells[:, 0]]).sum(
            axis=1
        ) >= half_angle_cosine
        in_clique &= batch["embedding"].value_lengths().to_numpy() == centroids.shape[1]
        yield dict(zip(batch.schema.names, batch.columns)) | {
            "cells": matrix_to_list_array(cells),
            "clique": pa.array(cells[:, 0], mask=~in_clique),
        }


def _compute_partial_results(
    indexed_df: DataFrame, threshold: float, steps: Workspace
) -> DataFrame:
    """Compute partial link counts and spanning edges from exact duplicates, cliques and cells."""

    def to_partial_result(
        df: DataFrame, n_links_expr: str, low_column: str
    ) -> DataFrame:
        return df.select(*_VECTOR_KEY, F.expr(n_links_expr), "vec_id", low_column).toDF(
            *cell_results.columns
        )

    cell_members = indexed_df.select("*", F.explode("cells").alias("cell")).withColumns(
        {
            "bucket": F.xxhash64("cell", F.size("embedding")),
            "load": F.lit(1 / BLOCK_VECTORS),
        }
    )
    tiles = covering_tiles(cell_members, steps)
    cell_results = map_groups(
        tiles, TILE_KEY, partial(_compare_tile, threshold), _PARTIAL_RESULT_SCHEMA
    )

    clique_members = indexed_df.drop("embedding", "cells").filter("clique IS NOT NULL")
    cliques = clique_members.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("vec_id").alias("smallest")
    )
    clique_results = to_partial_result(
        join_on(clique_members, cliques, ["clique"]), "total - copies", "smallest"
    )
    duplicate_results = to_partial_result(
        indexed_df.filter("copies > 1"), "copies - 1", "vec_id"
    )
    return union_all([cell_results, clique_results, duplicate_results])


def _compare_tile(threshold: float, tile: pa.Table) -> Columns | None:
    """Return a tile's link counts and edges, excluding pairs counted by another tile or a clique."""
    vectors = tile["embedding"].combine_chunks()
    unit_vectors = normalize_vectors(vectors, len(vectors[0]))
    in_first = tile["block"].to_numpy() == tile["first_block"].to_numpy()
    in_second = tile["block"].to_numpy() == tile["second_block"].to_numpy()
    rows, columns = np.nonzero(
        unit_vectors[in_first] @ unit_vectors[in_second].T >= threshold
    )
    first = np.flatnonzero(in_first)[rows]
    second = np.flatnonzero(in_second)[columns]

    clique = tile["clique"].fill_null(-1).to_numpy()
    should_count = (first < second) | ~in_first[second]
    should_count &= (clique[first] < 0) | (clique[first] != clique[second])
    first = first[should_count]
    second = second[should_count]
    # A pair that shares multiple cells is counted only in the lowest-numbered one.
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    for lower_cells in np.where(cells < tile["cell"][0].as_py(), cells, -1).T:
        should_count = (cells[second] != lower_cells[first, None]).all(axis=1)
        first = first[should_count]
        second = second[should_count]
    if len(first) == 0:
        return None

    copies = tile["copies"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, first, copies[second])
    np.add.at(n_links, second, copies[first])
    linked_indices = np.flatnonzero(n_links)
    edges = spanning_edges(ids[first], ids[second])
    root_by_id = dict(zip(edges["high"].tolist(), edges["low"].tolist()))
    return {name: tile[name].take(linked_indices) for name in _VECTOR_KEY} | {
        "n_links": n_links[linked_indices],
        "high": ids[linked_indices],
        "low": [
            root_by_id.get(vec_id, vec_id) for vec_id in ids[linked_indices].tolist()
        ],
    }
