"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Document chunks are randomly assigned to groups of bounded size. Each group is a representative
sample of the corpus, so packing groups independently is nearly as efficient as packing globally.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.bpe import BATCH_BYTES, BytePairEncoder
from siltworks.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, splitmix64
from siltworks.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    slice_text_batches,
)
from siltworks.llm.text import sanitize_text

SEQUENCE_TOKENS = 4096
GROUP_BYTES = 8 * 1024 * 1024

# Fixed per-row overhead, so that empty texts also count toward the group size.
_ROW_BYTES = 64
_SEQUENCES_PER_GROUP = 2**32
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class BinTree:
    """Tournament tree over bins; each node stores the maximum free capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << (num_bins - 1).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._leaves)

    def put(self, size: int) -> tuple[int, int]:
        """Allocate ``size`` in the first bin that fits. Return the bin index and offset in it."""
        free, node = self._room, 1
        while node < self._leaves:
            node = 2 * node if free[2 * node] >= size else 2 * node + 1
        placement = node - self._leaves, self._capacity - free[node]
        free[node] -= size
        while node := node // 2:
            free[node] = max(free[2 * node], free[2 * node + 1])
        return placement


@dataclass(frozen=True)
class _Packer:
    encoder: BytePairEncoder
    end_id: int
    sequence_tokens: int
    groups: int

    @property
    def shuffled_type(self) -> np.dtype:
        """The smallest dtype that fits every token id, used to reduce shuffle size."""
        return np.min_scalar_type(max(self.encoder.size - 1, self.end_id))

    def cut(self, batches: Batches) -> Iterator[Columns]:
        # Salt duplicates with their occurrence count. Unlike a row number, it is independent of
        # row order, so a retried task sends the same chunks to the same groups.
        occurrences: Counter[int] = Counter()
        partition_salt = TaskContext.get().partitionId() << 32
        for batch in slice_text_batches(batches, BATCH_BYTES):
            row_hashes = batch["lot"].to_numpy().astype(np.uint64)
            for row_idx, row_hash in enumerate(row_hashes.tolist()):
                row_hashes[row_idx] = row_hash ^ (
                    partition_salt + occurrences[row_hash]
                )
                occurrences[row_hash] += 1
            yield self._pieces(batch, splitmix64(row_hashes))

    def _pieces(self, batch: pa.RecordBatch, row_hashes: np.ndarray) -> Columns:
        tokens = self.encoder.encode(batch["text"])
        ids = np.insert(
            tokens.values.astype(self.shuffled_type), tokens.bounds[1:], self.end_id
        )
        doc_tokens = tokens.lengths + 1
        chunk_counts = -(-doc_tokens // self.sequence_tokens)
        row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
        start = concat_ranges(0, chunk_counts) * self.sequence_tokens
        length = np.minimum(doc_tokens[row_idx] - start, self.sequence_tokens)
        chunk_hashes = splitmix64(row_hashes[row_idx] + start.view(np.uint64)).view(
            np.int64
        )
        return {
            "group": chunk_hashes % self.groups,
            "lot": chunk_hashes,
            "doc_id": batch["doc_id"].take(row_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[row_idx],
            "ids": Ragged(ids, lengths_to_offsets(length)).as_binary(),
        }

    def place(self, group: pa.Table) -> Columns:
        lengths = group["length"].to_numpy()
        longest_first = np.lexsort((group["lot"].to_numpy(), -lengths))
        # First-fit leaves at most one bin half empty, which bounds the number of bins.
        bins = BinTree(
            2 * int(lengths.sum()) // self.sequence_tokens + 1, self.sequence_tokens
        )
        placements = np.empty((len(group), 2), np.int64)
        placements[longest_first] = [
            bins.put(size) for size in lengths[longest_first].tolist()
        ]
        ids = np.frombuffer(b"".join(group["ids"].to_pylist()), self.shuffled_type)
        return {
            name: group[name] for name in ("doc_id", "start", "length", "doc_tokens")
        } | {
            "ids": Ragged(ids.astype("<u4"), lengths_to_offsets(lengths)).as_binary(),
            "sequence_id": group["group"].to_numpy() * _SEQUENCES_PER_GROUP
            + placements[:, 0],
            "offset": placements[:, 1],
        }


def pack_sequences(
    docs: DataFrame,
    encoder: BytePairEncoder,
    end_id: int,
    *,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack ``docs(doc_id, text)``, returning one row per chunk with its placement.

    Each document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``.
    It is split only if it exceeds the sequence length. A chunk covers ``length`` tokens from
    ``start``, stored in ``ids`` as little-endian 32-bit integers, and is placed at ``offset`` in
    sequence ``sequence_id``. Each packing group holds about ``group_bytes`` of text. The output is
    deterministic given the same rows and partitioning.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Duplicates are assigned to groups independently, and length ties are broken
    by hash. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    num_groups = (docs.select(F.sum(row_bytes)).first()[0] or 0) // group_bytes + 1
    packer = _Packer(encoder, end_id, sequence_tokens, num_groups)
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    shuffle_schema = f"group long, lot long, {_PIECE_SCHEMA}"
    chunks = map_partitions(
        texts.withColumn("lot", row_hash), packer.cut, shuffle_schema
    )
    return map_groups(
        chunks,
        ["group"],
        packer.place,
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
    )


def sequences(
    chunks: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assemble the chunks from :func:`pack_sequences` into ``sequence_id, n_tokens, offsets, ids``.

    ``offsets`` holds each chunk's start position, for building attention masks. ``ids`` is padded
    with ``pad_id`` unless ``n_tokens`` is a power of two, in which case it can be batched as is.
    """
    grouped_df = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded_ids = F.rpad(
        ids, F.lit(4 * sequence_tokens), F.lit(pad_id.to_bytes(4, "little"))
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )
