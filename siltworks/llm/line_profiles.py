"""Pruning of false-positive bucket members before their text is shuffled.

The larger the corpus, the more buckets each line shares with unrelated lines. A line's *profile*
is a hashed histogram of its character trigrams, with counts modulo 16, at about an eighth of the
line's size. An edit changes the counts and the length by at most six in total, so there are no
false negatives (Ukkonen, "Approximate String-Matching with q-Grams and Maximal Matches", 1992).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from siltworks.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    slice_text_batches,
    align_batches_to_groups,
)
from siltworks.operators.joins import join_on, union_all
from siltworks.scratch import Workspace, compact_partitions

LEAST_BYTES_PER_PASS = 256 * 1024 * 1024

_NGRAM_CHARS = 3
_CHARS_PER_BYTE = 12
_MIN_PROFILE_BYTES = 32
_ID_BYTES = 24
_TEXT_SLICE_BYTES = 128 * 1024

AllowedEdits = Callable[[int], int]


def char_last_bytes(lines: pa.Array) -> np.ndarray:
    """Return the last UTF-8 byte of each character. This is lossy but never increases edit distance."""
    encoded = Ragged.of_texts(lines).values
    if encoded.max(initial=0) < 128:
        return encoded
    return encoded[np.append(encoded[1:] & 0xC0 != 0x80, True)]


def prune_buckets_by_profile(
    buckets: DataFrame,
    lines: DataFrame,
    text_bytes: int,
    allowed_edits: AllowedEdits,
    max_bucket_size: int,
    scratch: Workspace,
) -> DataFrame:
    """Return ``(member, buckets)``, removing each line from buckets with no other similar profile.

    Buckets with more than ``max_bucket_size`` lines are not pruned. The rest are processed in
    enough passes to keep each shuffle below half of ``text_bytes``, the total text size of the
    distinct ``lines(chars, member, text)``.
    """
    schema = "member long, size int, chars int, edits int, profile binary"
    profiles = map_partitions(lines, partial(_build_profiles, allowed_edits), schema)
    with_profiles = scratch.spool(compact_partitions(buckets.join(profiles, "member")))
    memberships = with_profiles.withColumn("bucket", F.explode("buckets")).drop(
        "buckets"
    )
    bucket_sizes = memberships.groupBy("bucket").count()
    oversized_buckets = scratch.spool(
        compact_partitions(bucket_sizes.filter(F.col("count") > max_bucket_size))
    )

    shuffle_bytes = memberships.select(F.sum(F.col("size") + _ID_BYTES)).first()[0] or 0
    num_passes = shuffle_bytes // max(text_bytes // 2, LEAST_BYTES_PER_PASS) + 1
    results = []
    if not oversized_buckets.isEmpty():
        results.append(
            join_on(
                memberships.select("bucket", "member"),
                oversized_buckets,
                ["bucket"],
                "semi",
            )
        )
        memberships = join_on(memberships, oversized_buckets, ["bucket"], "anti")
    for pass_index in range(num_passes):
        partitioned = memberships.filter(
            F.pmod("bucket", F.lit(num_passes)) == pass_index
        ).repartition("bucket")
        sorted_members = partitioned.sortWithinPartitions("size", "bucket", "chars")
        similar_members = map_partitions(
            sorted_members, _filter_similar_members, "bucket long, member long"
        )
        results.append(scratch.spool(compact_partitions(similar_members)))
    return (
        union_all(results)
        .groupBy("member")
        .agg(F.collect_set("bucket").alias("buckets"))
    )


def profile_bytes(chars: np.ndarray) -> np.ndarray:
    return np.maximum(_MIN_PROFILE_BYTES, 1 << np.frexp(chars // _CHARS_PER_BYTE)[1])


def _build_profiles(allowed_edits: AllowedEdits, batches: Batches) -> Iterator[Columns]:
    """Yield each line's profile at its own profile size and that of its shortest possible match."""
    for batch in batches:
        chars = batch["chars"].to_numpy()
        lengths, length_indices = np.unique(chars, return_inverse=True)
        edits = np.array([*map(allowed_edits, lengths.tolist())], np.int32)[
            length_indices
        ]
        own_sizes = profile_bytes(chars)
        min_sizes = profile_bytes(chars - edits)
        with_edits = pa.record_batch(
            [*batch.columns, pa.array(edits)], [*batch.schema.names, "edits"]
        )
        for size in np.union1d(own_sizes, min_sizes).tolist():
            size_group = with_edits.filter(
                (edits > 0) & ((own_sizes == size) | (min_sizes == size))
            )
            for chunk in slice_text_batches([size_group], _TEXT_SLICE_BYTES):
                counts = packed_counts(
                    char_last_bytes(chunk["text"]), chunk["chars"].to_numpy(), size
                )
                yield {
                    "member": chunk["member"],
                    "size": np.full(len(chunk), size, np.int32),
                    "chars": chunk["chars"],
                    "edits": chunk["edits"],
                    "profile": counts.as_binary(),
                }


def packed_counts(char_bytes: np.ndarray, chars: np.ndarray, size: int) -> Ragged:
    """Return a ``size``-byte trigram profile per line, packed as two 4-bit counts per byte."""
    num_bins = 2 * size
    windows = np.ndarray(
        len(char_bytes) - 2, "<u4", np.append(char_bytes, np.uint8(0)), strides=(1,)
    )
    bin_indices = np.repeat(np.arange(len(chars)) * num_bins, chars)
    # The multiplier's low byte is zero, so the fourth byte of each window does not affect the hash.
    bin_indices[:-2] += windows * np.uint32(0x9E377900) >> 32 - size.bit_length()
    # Trigrams that cross a line boundary go to an extra bin that is discarded.
    discard_bin = len(chars) * num_bins
    bin_indices[lengths_to_offsets(chars)[1:, None] - np.arange(1, _NGRAM_CHARS)] = (
        discard_bin
    )
    counts = np.bincount(bin_indices)[:discard_bin].astype(np.uint8)
    packed = counts[::2] << 4 | counts[1::2] & 15
    return Ragged(packed, np.arange(len(chars) + 1) * size)


def profiles_may_match(
    left: np.ndarray, right: np.ndarray, length_diffs: np.ndarray, edits: np.ndarray
) -> np.ndarray:
    """Return a mask of the packed profile pairs whose lines could be within ``edits`` of each other."""
    # Subtract in the high nibble so that count differences wrap modulo 16.
    high_diffs = (left & 0xF0) - (right & 0xF0)
    low_diffs = (left - right) * 16
    distances = (
        np.minimum(high_diffs, -high_diffs) // 16
        + np.minimum(low_diffs, -low_diffs) // 16
    )
    return (
        distances.sum(axis=1, dtype=np.uint32) + length_diffs
        <= 2 * _NGRAM_CHARS * edits
    )


def _filter_similar_members(batches: Batches) -> Iterator[Columns]:
    """Keep members with a similar profile in their bucket, and rekey it by minimum remaining member id.

    Near duplicates co-occur in every bucket they share with an unrelated line. Rekeying merges
    those buckets into one.
    """
    for batch in align_batches_to_groups(batches, ["bucket"]):
        for start, end in pairwise(run_offsets(batch["size"].to_numpy())):
            similar = batch[start:end].filter(_has_similar_profile(batch[start:end]))
            members = similar["member"].to_numpy()
            offsets = run_offsets(similar["bucket"].to_numpy())
            bucket_ids = np.minimum.reduceat(members, offsets[:-1])
            yield {"bucket": np.repeat(bucket_ids, np.diff(offsets)), "member": members}


def _has_similar_profile(batch: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the lines whose profile is similar to another in the same bucket.

    Each line is compared with subsequent rows until the length difference exceeds its edit threshold.
    """
    bucket, chars, edits = (
        batch[name].to_numpy() for name in ("bucket", "chars", "edits")
    )
    profiles = Ragged.of_texts(batch["profile"]).values.reshape(len(batch), -1)
    has_similar = np.zeros(len(batch), bool)
    active = np.arange(len(batch))
    for offset in count(1):
        indices = active[active + offset < len(batch)]
        indices = indices[bucket[indices] == bucket[indices + offset]]
        active = indices[chars[indices + offset] <= chars[indices] + edits[indices]]
        if not len(active):
            return has_similar
        shorter = active[~(has_similar[active] & has_similar[active + offset])]
        length_diffs = chars[shorter + offset] - chars[shorter]
        may_match = profiles_may_match(
            profiles[shorter], profiles[shorter + offset], length_diffs, edits[shorter]
        )
        matched = shorter[may_match]
        has_similar[matched] = has_similar[matched + offset] = True
