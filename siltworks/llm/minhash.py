"""Near-duplicate document detection using circulant MinHash, LSH banding and exact Jaccard similarity.

Signatures use C-MinHash (Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant
Permutation", 2022). An initial permutation randomizes a document's shingles. A second one,
circularly shifted by one position per coordinate, replaces the many permutations of classic MinHash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.sql_text import name_sql
from siltworks.llm.candidates import build_candidate_buckets, with_unshared_counts
from siltworks.llm.components import (
    EDGE_SCHEMA,
    spanning_edges,
    with_connected_components,
)
from siltworks.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    matrix_to_list_array,
    splitmix64,
    word_hashes,
)
from siltworks.llm.tasks import Columns, map_groups, map_texts
from siltworks.llm.text import WHITE_SPACE, sanitize_text
from siltworks.llm.tiles import TILE_KEY, compare_in_buckets
from siltworks.operators.joins import join_on
from siltworks.scratch import Workspace, compact_partitions, workspace

# Size of the permutation domain. Verification uses the full 64-bit shingle hash.
SLOTS = 2**20
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 500_000

_SHINGLES_PER_BATCH = 1024
_MATRIX_CELLS = 4_000_000
_DOCUMENT_KEY = ["doc_id", "text_key"]
# Two independent 64-bit digests of a whole shingle set.
_SHINGLE_SET_KEY = ["member", "check"]


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The number of bands is chosen so that a pair with similarity exactly ``threshold`` has a
    false-negative probability below ``miss_rate``. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_width: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @cached_property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_width
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = word_hashes(texts, WHITE_SPACE)
        counts = np.maximum(words.lengths - self.shingle_words + 1, words.lengths > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        doc_ends = np.repeat(words.bounds[1:], counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            indices = starts + offset
            hashes = splitmix64(
                hashes + words.values.take(indices, mode="clip") * (indices < doc_ends)
            )
        shingles = Ragged(hashes, lengths_to_offsets(counts))
        for doc_shingles in shingles.sequences():
            doc_shingles.sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (doc_ends[1:] != doc_ends[:-1])
        return Ragged(hashes[is_first], lengths_to_offsets(is_first)[shingles.bounds])

    def signatures(self, shingle_sets: Ragged) -> np.ndarray:
        """Return one signature per set. Coordinate k is the minimum under the permutation shifted by k."""
        initial_perm, shifted_perms = _permutations(
            self.seed, self.bands * self.band_width
        )
        slots = Ragged(
            initial_perm[shingle_sets.values % np.uint64(SLOTS)], shingle_sets.bounds
        )
        signatures = np.full(
            (len(shingle_sets.lengths), shifted_perms.shape[1]), SLOTS, np.uint32
        )
        for signature, doc_slots in zip(signatures, slots.sequences()):
            for start in range(0, len(doc_slots), _SHINGLES_PER_BATCH):
                values = shifted_perms[doc_slots[start : start + _SHINGLES_PER_BATCH]]
                np.minimum(signature, values.min(axis=0), out=signature)
        return signatures

    def sketch(self, texts: pa.Array) -> Columns:
        """Return each text's shingle count, shingle set digests and LSH band keys."""
        shingle_sets = self.shingle_sets(texts)
        banded = self.signatures(shingle_sets).reshape(-1, self.bands, self.band_width)
        band_keys = splitmix64(np.arange(self.bands, dtype=np.uint64))
        for coordinate in range(self.band_width):
            band_keys = splitmix64(band_keys + banded[:, :, coordinate])
        return {
            "n_shingles": shingle_sets.lengths,
            "member": shingle_sets.sums().view(np.int64),
            "check": Ragged(splitmix64(shingle_sets.values), shingle_sets.bounds)
            .sums()
            .view(np.int64),
            "keys": matrix_to_list_array(band_keys.view(np.int64)),
        }

    def verify(self, tile: pa.Table) -> Columns | None:
        """Return spanning edges for the tile's pairs whose exact Jaccard similarity meets the threshold."""
        shingle_sets = self.shingle_sets(tile["text"])
        doc_indices = np.repeat(np.arange(len(tile)), shingle_sets.lengths)
        shingle_ids, _ = pd.factorize(shingle_sets.values)
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        # A document with too little overlap with the union of all others cannot match any of them.
        is_candidate = self._is_enough(
            np.bincount(doc_indices[is_shared], minlength=len(tile)),
            shingle_sets.lengths,
        )
        if is_candidate.sum() < 2:
            return None
        mask = is_shared & is_candidate[doc_indices]
        sizes = shingle_sets.lengths[is_candidate]
        overlap = _intersection_sizes(
            lengths_to_offsets(is_candidate)[doc_indices[mask]],
            shingle_ids[mask],
            len(sizes),
        )
        is_similar = self._is_enough(overlap, sizes[:, None] + sizes - overlap)
        left, right = np.nonzero(np.triu(is_similar, 1))
        doc_ids = tile["doc_id"].to_numpy()[is_candidate]
        return spanning_edges(doc_ids[left], doc_ids[right]) if len(left) else None

    def _is_enough(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        threshold = self.exact_threshold
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )


@lru_cache(maxsize=2)
def _permutations(seed: int, num_hashes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and each slot's value under every shift of the circulant one."""
    rng = np.random.default_rng(seed)
    initial_perm = rng.permutation(SLOTS)
    circulant_perm = rng.permutation(SLOTS).astype(np.uint32)
    wrapped = np.concatenate([circulant_perm, circulant_perm[: num_hashes - 1]])
    return initial_perm.astype(np.int32), sliding_window_view(wrapped, num_hashes)


def _intersection_sizes(
    owner: np.ndarray, shingle_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute all pairwise intersection sizes by blockwise multiplication of the incidence matrix."""
    col_indices, distinct_shingles = pd.factorize(shingle_ids)
    block_width = min(len(distinct_shingles), _MATRIX_CELLS // num_sets)
    overlap = np.zeros((num_sets, num_sets), np.int64)
    for start in range(0, len(distinct_shingles), block_width):
        in_block = (col_indices >= start) & (col_indices < start + block_width)
        incidence = np.zeros((num_sets, block_width), np.float32)
        incidence[owner[in_block], col_indices[in_block] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def find_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster ``docs(doc_id, text)`` into groups of near duplicates.

    Returns ``doc_id, n_shingles, component_id, kept`` for each input row.

    Each document is represented by its distinct word shingles, with ASCII letters lowercased; a
    text shorter than one shingle forms a single shingle. Two documents are connected if the exact
    Jaccard similarity of their shingle sets meets the threshold. ``component_id`` is the smallest
    id in the connected component, and that document is marked ``kept``.

    Text that is null or has no words has no shingles and never matches. Rows with a null id never
    match either; they are kept with a null component. Rows with the same id share a component.
    Other columns are ignored, and empty input produces empty output.
    """
    return _cluster_documents(docs, minhash).drop("text_key")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated, keeping the one whose other columns sort first
    as JSON.
    """
    tiebreaker = F.to_json(F.struct(*map(name_sql, docs.drop("text").columns)))
    keyed_docs = docs.select(
        *_document_key_columns(), F.struct("*").alias("row"), tiebreaker.alias("others")
    )
    distinct_docs = keyed_docs.groupBy(*_DOCUMENT_KEY).agg(
        F.min_by("row", "others").alias("row")
    )
    # A plain join reuses the existing shuffle of the texts, which has no hot keys after deduplication.
    duplicates = _cluster_documents(docs, minhash).where("NOT kept")
    return distinct_docs.join(duplicates, _DOCUMENT_KEY, "anti").select("row.*")


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
    ]


def _cluster_documents(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = docs.select(*_document_key_columns(), sanitize_text().alias("text"))
    with workspace(docs.sparkSession) as scratch:
        sketch_schema = "n_shingles long, member long, check long, keys array<long>"
        sketches = scratch.spool(map_texts(texts, minhash.sketch, sketch_schema))
        valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")

        # Compare identical shingle sets once, using the document with the smallest id as representative.
        representative = F.min(F.struct(*_DOCUMENT_KEY, "n_shingles")).alias("first")
        distinct_sets = (
            valid_sketches.groupBy(*_SHINGLE_SET_KEY)
            .agg(representative)
            .select(*_SHINGLE_SET_KEY, "first.*")
        )
        representatives = scratch.spool(compact_partitions(distinct_sets))
        exact_edges = join_on(
            valid_sketches.select(*_SHINGLE_SET_KEY, F.col("doc_id").alias("high")),
            representatives.select(*_SHINGLE_SET_KEY, F.col("doc_id").alias("low")),
            _SHINGLE_SET_KEY,
        )

        band_keys = valid_sketches.select("member", "keys")
        buckets = build_candidate_buckets(
            band_keys, sketches.count() * minhash.bands, scratch
        )
        with_texts = join_on(
            texts, representatives.join(buckets, "member"), _DOCUMENT_KEY
        )
        candidates = scratch.spool(
            compact_partitions(with_texts.dropDuplicates(_DOCUMENT_KEY))
        )
        similarity_edges = _verify_candidates(candidates, minhash, scratch)

        edges = exact_edges.select("high", "low").unionByName(similarity_edges)
        clustered = with_connected_components(
            sketches.select(*_DOCUMENT_KEY, "n_shingles"), "doc_id", edges, scratch
        )
        flagged = clustered.withColumn("kept", F.expr("doc_id <=> component_id"))
        return scratch.result(compact_partitions(flagged))


def _verify_candidates(
    candidates: DataFrame, minhash: MinHash, scratch: Workspace
) -> DataFrame:
    n_shingles = F.col("n_shingles")
    n_unshared = F.col("unshared")
    threshold = minhash.exact_threshold
    load = F.greatest(n_shingles / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS))
    members = candidates.select(
        F.explode("buckets").alias("bucket"),
        "member",
        load.alias("load"),
        "doc_id",
        "text",
        n_shingles,
    )

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        return map_groups(
            tiles.select(*TILE_KEY, "doc_id", "text"),
            TILE_KEY,
            minhash.verify,
            EDGE_SCHEMA,
        )

    def with_cliques(oversized_buckets: DataFrame, edges: DataFrame) -> DataFrame:
        """Assign one clique per connected component, and one for documents too dissimilar to match each other."""
        with_counts = with_unshared_counts(
            oversized_buckets, "text", minhash.shingle_sets
        )
        scaled_overlap = (n_shingles - n_unshared) * threshold.denominator
        pruned = with_counts.where(scaled_overlap >= n_shingles * threshold.numerator)
        is_dissimilar = scaled_overlap < (n_shingles + n_unshared) * threshold.numerator
        component = F.col("component_id")
        clique = F.when(is_dissimilar & (component == F.col("doc_id")), "distinct")
        clustered = with_connected_components(pruned, "doc_id", edges, scratch)
        return clustered.withColumn(
            "clique", clique.otherwise(component.cast("string"))
        )

    return compare_in_buckets(members, compare_tiles, with_cliques, scratch)
