"""Candidate generation: find the few items in a large dataset that share a hashed key."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.ragged import (
    Ragged,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from siltworks.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    slice_text_batches,
)
from siltworks.operators.joins import join_on
from siltworks.scratch import Workspace, compact_partitions

KEYS_PER_SHARD = 500_000

# An entry is a (key, member) pair of 64-bit integers.
_KEY, _MEMBER = 0, 1
_PACKET_SCHEMA = "shard long, have_met boolean, entries binary"
# A compact entry is one 64-bit integer: a 48-bit key prefix and the member's batch row index.
_ROW_INDEX_BITS = 16
_MAX_ROW_INDEX = (1 << _ROW_INDEX_BITS) - 1
# ``runs`` holds the first row index and member of each run of consecutive members in the batch.
_COMPACT_PACKET_SCHEMA = f"{_PACKET_SCHEMA}, runs binary"
# Sentinel member for a key that has more than one member.
_MULTIPLE_MEMBERS = 0
# A key with more entries than this in one batch is hot.
_HOT_KEY_THRESHOLD = 16
# Sentinel that replaces the members of a hot key. It sorts before every real member.
_HOT_KEY_MARKER = -(2**63)
_HOT_ENTRIES_PER_PACKET = 65_536
_TEXT_SLICE_BYTES = 1024 * 1024
_TEXT_BATCH_BYTES = 6 * 1024 * 1024

KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, Ragged]]
DuplicateKeyFilter = Callable[[pa.Table], np.ndarray]


def listed_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, Ragged]:
    """Return each distinct ``member`` and its ``keys`` from a batch sorted by member."""
    distinct = batch.take(run_offsets(batch["member"].to_numpy())[:-1])
    keys = distinct["keys"].flatten()
    lengths = distinct["keys"].value_lengths()
    return distinct["member"].to_numpy(), Ragged(
        keys.to_numpy(), lengths_to_offsets(lengths.to_numpy())
    )


def build_candidate_buckets(
    rows: DataFrame,
    total_keys: int,
    steps: Workspace,
    extract_keys: KeyExtractor = listed_keys,
) -> DataFrame:
    """Return ``(member, buckets)`` such that members that share a key also share a bucket.

    ``extract_keys`` returns the distinct hashed members in a batch of ``rows`` and the hashed keys
    of each. ``total_keys`` is an approximate upper bound on the number of keys. Members that share
    no key are omitted.

    A key's bucket ID is its smallest member, so all keys with the same smallest member map to one
    bucket. Near duplicates share most of their keys, so this groups them once, not once per key.

    Keys are shuffled in binary packets at 16 bytes per entry. A hot key is first reduced to one
    entry per batch, and its members are assigned their bucket by a join. They go through the join
    as arrays and are exploded only once per bucket. Other keys are assigned a bucket directly.
    """
    # Sort so that a retried task sees the same batches and emits the same packets.
    sorted_df = rows.sortWithinPartitions(*rows.columns)
    packets = map_partitions(
        sorted_df,
        partial(_pack_entries, extract_keys, _num_shards(rows, total_keys)),
        _PACKET_SCHEMA,
    )
    return collect_member_buckets(
        _materialize_key_collisions(packets, _filter_duplicate_keys, steps)
    )


def shared_keys(
    rows: DataFrame, total_keys: int, steps: Workspace, extract_keys: KeyExtractor
) -> DataFrame:
    """Find key collisions among materialized rows with sequential ``member`` IDs.

    This corresponds to the first stage of :func:`build_candidate_buckets`.

    ``extract_keys`` returns row indices in a batch and the hashed keys of each. It may return a
    subset of the keys and leave the rest to another call. Sequential members can be run-length
    encoded in a packet, so an entry takes only 8 bytes and a single sort finds both the hot keys
    and the shard boundaries. Keys with the same 48-bit prefix are treated as equal, which can
    cause false positives but never false negatives.
    """
    pack = partial(_pack_compact_entries, extract_keys, _num_shards(rows, total_keys))
    return _materialize_key_collisions(
        map_partitions(rows, pack, _COMPACT_PACKET_SCHEMA),
        _filter_compact_duplicate_keys,
        steps,
    )


def _num_shards(rows: DataFrame, total_keys: int) -> int:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(total_keys // KEYS_PER_SHARD, 4 * num_partitions)


def _materialize_key_collisions(
    packets: DataFrame, key_filter: DuplicateKeyFilter, steps: Workspace
) -> DataFrame:
    schema = "key long, member long, shard long, members array<long>"
    entries = map_groups(
        packets, ["shard"], partial(_find_shared_entries, key_filter), schema
    )
    return steps.spool(compact_partitions(entries.distinct()))


def collect_member_buckets(collisions: DataFrame) -> DataFrame:
    """Aggregate the output of one or more :func:`shared_keys` calls into ``(member, buckets)``."""
    assignments = collisions.filter("shard IS NULL").select(
        F.col("key").alias("bucket"), "member"
    )
    hot_df = collisions.filter("shard IS NOT NULL").drop("member")
    min_member = F.min(F.array_min("members"))
    max_member = F.max(F.array_max("members"))
    member_ranges = hot_df.groupBy("key").agg(
        min_member.alias("bucket"), max_member.alias("last")
    )
    key_buckets = member_ranges.filter("bucket < last").drop("last")
    members = F.array_distinct(F.flatten(F.collect_list("members"))).alias("members")
    hot_buckets = (
        join_on(hot_df, key_buckets, ["key"]).groupBy("bucket", "shard").agg(members)
    )
    assignments = assignments.unionByName(
        hot_buckets.select("bucket", F.explode("members").alias("member"))
    )
    return assignments.groupBy("member").agg(F.collect_set("bucket").alias("buckets"))


def with_unshared_counts(
    members: DataFrame, text: str, tokenize: Callable[[pa.Array], Ragged]
) -> DataFrame:
    """Add ``unshared``: the number of distinct ``text`` tokens unique to a member in its bucket.

    Many members land in the same bucket only because they share boilerplate. This count shows, in
    linear time, that they differ too much from all the others to need pairwise comparison.
    """
    keyed_df = members.withColumn("seat", F.xxhash64("bucket", "member"))
    texts = keyed_df.select("bucket", "seat", F.col(text).alias("text"))
    num_shards = (
        texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // KEYS_PER_SHARD + 1

    def pack_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, _TEXT_SLICE_BYTES):
            tokens = tokenize(batch["text"])
            memberships = np.column_stack(
                [batch["bucket"].to_numpy(), batch["seat"].to_numpy()]
            )
            entries = np.repeat(memberships, tokens.lengths, axis=0)
            entries[:, _KEY] ^= tokens.values.view(np.int64)
            key_owners = _resolve_key_owners(entries)
            yield _build_packets(
                key_owners, key_owners[:, _KEY] % num_shards, have_met=False
            )

    def count_unshared(packets: pa.Table) -> Columns:
        owners = _resolve_key_owners(_unpack_entries(packets["entries"]))[:, _MEMBER]
        membership_ids, counts = np.unique(
            owners[owners != _MULTIPLE_MEMBERS], return_counts=True
        )
        return {"seat": membership_ids, "unshared": counts}

    packets = map_partitions(
        texts.sortWithinPartitions("bucket"), pack_tokens, _PACKET_SCHEMA
    )
    counts = map_groups(packets, ["shard"], count_unshared, "seat long, unshared long")
    totals = counts.groupBy("seat").agg(F.sum("unshared").alias("unshared"))
    return keyed_df.join(totals, "seat", "left").fillna({"unshared": 0}).drop("seat")


def _resolve_key_owners(entries: np.ndarray) -> np.ndarray:
    """Return one entry per key, holding its only member or ``_MULTIPLE_MEMBERS``."""
    collisions, key_owners = _find_key_collisions(entries)
    key_owners[np.searchsorted(key_owners[:, _KEY], collisions[:, _KEY]), _MEMBER] = (
        _MULTIPLE_MEMBERS
    )
    return key_owners


def _group_by_key(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted entries, group offsets, and each key's smallest member and shared flag."""
    entries = entries.take(np.argsort(entries[:, _KEY]), axis=0)
    offsets = run_offsets(entries[:, _KEY])
    min_members = entries[offsets[:-1], _MEMBER]
    is_shared = np.zeros(len(offsets) - 1, bool)
    repeated = np.flatnonzero(np.diff(offsets) > 1)
    members = Ragged(entries[:, _MEMBER], offsets).take(repeated)
    min_members[repeated] = np.minimum.reduceat(members.values, members.bounds[:-1])
    max_members = np.maximum.reduceat(members.values, members.bounds[:-1])
    is_shared[repeated] = min_members[repeated] != max_members
    return entries, offsets, min_members, is_shared


def _find_key_collisions(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries whose key has multiple members, and one entry per distinct key."""
    entries, offsets, min_members, is_shared = _group_by_key(entries)
    collisions = entries[np.repeat(is_shared, np.diff(offsets))]
    return collisions, np.column_stack([entries[offsets[:-1], _KEY], min_members])


def _find_candidate_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate keys, plus a few false positives.

    Sorting 32-bit hashes of the keys is many times faster than sorting the full entries.
    """
    hashes = (keys ^ keys >> 32).astype(np.uint32)
    sorted_hashes = np.sort(hashes)
    mask = min(8 << len(keys).bit_length(), 2**32) - 1
    is_repeated = np.zeros(mask + 1, bool)
    is_repeated[
        sorted_hashes[1:].compress(sorted_hashes[1:] == sorted_hashes[:-1]) & mask
    ] = True
    return np.flatnonzero(is_repeated.take(hashes & mask))


def _find_hot_keys(keys: np.ndarray) -> np.ndarray:
    """Return the hot keys, sorting only keys whose hash slot count exceeds the threshold."""
    slots = keys & (1 << (len(keys) // 4).bit_length()) - 1
    sorted_keys = np.sort(
        keys.compress((np.bincount(slots) > _HOT_KEY_THRESHOLD).take(slots))
    )
    return np.unique(
        sorted_keys[_HOT_KEY_THRESHOLD:][
            sorted_keys[_HOT_KEY_THRESHOLD:] == sorted_keys[:-_HOT_KEY_THRESHOLD]
        ]
    )


def _limit_batch_bytes(batches: Batches) -> Batches:
    """Split batches by ``text`` size, since the derived keys use several times as much memory."""
    for batch in batches:
        has_text = "text" in batch.schema.names
        yield from (
            slice_text_batches([batch], _TEXT_BATCH_BYTES) if has_text else [batch]
        )


def _pack_entries(
    extract_keys: KeyExtractor, num_shards: int, batches: Batches
) -> Iterator[Columns]:
    first_batch_id = TaskContext.get().partitionId() << 20
    for batch_id, (members, keys) in enumerate(
        map(extract_keys, _limit_batch_bytes(batches)), first_batch_id
    ):
        entries = np.column_stack([keys.values, np.repeat(members, keys.lengths)])
        hot_keys = _find_hot_keys(keys.values)
        if len(hot_keys):
            is_hot = pc.is_in(pa.array(keys.values), pa.array(hot_keys)).to_numpy(
                zero_copy_only=False
            )
            hot_entries = entries.compress(is_hot, axis=0)
            yield _build_packets(
                hot_entries,
                _hot_key_salts(hot_entries, batch_id) % num_shards,
                have_met=True,
            )
            markers = np.column_stack(
                [hot_keys, np.full(len(hot_keys), _HOT_KEY_MARKER)]
            )
            entries = np.concatenate([entries.compress(~is_hot, axis=0), markers])
        yield _build_packets(entries, entries[:, _KEY] % num_shards, have_met=False)


def _limit_batch_rows(batches: Batches) -> Batches:
    """Split batches so row indices fit in a compact entry, reserving one for ``_HOT_KEY_MARKER``."""
    for batch in batches:
        yield from (
            batch.slice(start, _MAX_ROW_INDEX)
            for start in range(0, len(batch), _MAX_ROW_INDEX)
        )


def _pack_compact_entries(
    extract_keys: KeyExtractor, num_shards: int, batches: Batches
) -> Iterator[Columns]:
    first_batch_id = TaskContext.get().partitionId() << 20
    for batch_id, batch in enumerate(
        _limit_batch_rows(_limit_batch_bytes(batches)), first_batch_id
    ):
        members, (row_indices, row_keys) = np.append(
            batch["member"].to_numpy(), _HOT_KEY_MARKER
        ), extract_keys(batch)
        entries = row_keys.values.view(np.uint64) & ~np.uint64(_MAX_ROW_INDEX)
        entries |= np.repeat(row_indices.astype(np.uint16), row_keys.lengths)
        entries.sort()
        keys = _extract_compact_keys(entries)
        hot_keys = np.unique(
            keys[_HOT_KEY_THRESHOLD:][
                keys[_HOT_KEY_THRESHOLD:] == keys[:-_HOT_KEY_THRESHOLD]
            ]
        )
        if len(hot_keys):
            starts, ends = np.searchsorted(keys, [hot_keys, hot_keys + 1])
            hot_indices = concat_ranges(starts, ends - starts)
            hot_entries = np.column_stack(
                [keys[hot_indices], members[entries[hot_indices].astype(np.uint16)]]
            )
            hot_packets = _build_packets(
                hot_entries,
                _hot_key_salts(hot_entries, batch_id) % num_shards,
                have_met=True,
            )
            yield {
                **hot_packets,
                "runs": pa.nulls(len(hot_packets["shard"]), pa.binary()),
            }
            entries[starts] = (hot_keys << _ROW_INDEX_BITS | len(batch)).view(np.uint64)
            entries = np.delete(entries, concat_ranges(starts + 1, ends - starts - 1))
        yield _build_compact_packets(entries, members, num_shards)


def _extract_compact_keys(entries: np.ndarray) -> np.ndarray:
    return (entries >> np.uint64(_ROW_INDEX_BITS)).view(np.int64)


def _build_compact_packets(
    entries: np.ndarray, members: np.ndarray, num_shards: int
) -> Columns:
    """Range-partition sorted entries into shards with equal-width key ranges."""
    lower_bounds = np.arange(num_shards, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // num_shards & ~_MAX_ROW_INDEX
    )
    sizes = np.diff(np.searchsorted(entries, lower_bounds), append=len(entries))
    nonempty_shards = np.flatnonzero(sizes)
    run_starts = run_offsets(members - np.arange(len(members)))[:-1]
    return {
        "shard": nonempty_shards,
        "have_met": np.zeros(len(nonempty_shards), bool),
        "entries": Ragged(
            entries, lengths_to_offsets(sizes[nonempty_shards])
        ).as_binary(),
        "runs": pa.repeat(
            np.column_stack([run_starts, members[run_starts]]).tobytes(),
            len(nonempty_shards),
        ),
    }


def _hot_key_salts(hot_entries: np.ndarray, batch_id: int) -> np.ndarray:
    """Return salts that keep a batch's hot entries in a few packets but spread batches over shards."""
    packet_ids = hot_entries[:, _MEMBER] % (
        len(hot_entries) // _HOT_ENTRIES_PER_PACKET + 1
    )
    return splitmix64((packet_ids + (batch_id << 20)).view(np.uint64)).view(np.int64)


def _build_packets(
    entries: np.ndarray, shard: np.ndarray, *, have_met: bool
) -> Columns:
    # Downcast first, since NumPy sorts small integer types in linear time.
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(shard)
    nonempty_shards = np.flatnonzero(sizes)
    packed = Ragged(
        entries.take(order, axis=0).ravel(),
        2 * lengths_to_offsets(sizes[nonempty_shards]),
    )
    return {
        "shard": nonempty_shards,
        "have_met": np.full(len(nonempty_shards), have_met),
        "entries": packed.as_binary(),
    }


def _unpack_int64(packed: pa.ChunkedArray) -> np.ndarray:
    buffers = [Ragged.of_texts(chunk).values for chunk in packed.chunks if len(chunk)]
    return np.concatenate([np.zeros(0, np.uint8), *buffers]).view(np.int64)


def _unpack_entries(packed: pa.ChunkedArray) -> np.ndarray:
    return _unpack_int64(packed).reshape(-1, 2)


def _filter_duplicate_keys(packets: pa.Table) -> np.ndarray:
    """Return the entries whose keys may occur more than once."""
    entries = _unpack_entries(packets["entries"])
    return entries.take(_find_candidate_duplicates(entries[:, _KEY]), axis=0)


def _filter_compact_duplicate_keys(packets: pa.Table) -> np.ndarray:
    """Like :func:`_filter_duplicate_keys`, decoding member IDs only for the selected entries."""
    entries = _unpack_int64(packets["entries"]).view(np.uint64)
    indices = _find_candidate_duplicates(_extract_compact_keys(entries))
    packet_ends = (
        np.cumsum(pc.binary_length(packets["entries"]).to_numpy()) // entries.itemsize
    )
    runs = _unpack_entries(packets["runs"])
    run_counts = pc.binary_length(packets["runs"]).to_numpy() // 16
    # Offset row indices by packet so that a single search finds the run for every entry.
    run_starts = (
        np.repeat(np.arange(len(packets)) << _ROW_INDEX_BITS, run_counts) + runs[:, 0]
    )
    row_indices = (
        np.searchsorted(packet_ends, indices, "right") << _ROW_INDEX_BITS
    ) + entries[indices].astype(np.uint16)
    run_indices = np.searchsorted(run_starts, row_indices, "right") - 1
    return np.column_stack(
        [
            _extract_compact_keys(entries[indices]),
            runs[run_indices, _MEMBER] + row_indices - run_starts[run_indices],
        ]
    )


def _find_shared_entries(key_filter: DuplicateKeyFilter, packets: pa.Table) -> Columns:
    """Return the key collisions in one shard.

    Each hot key produces one row with its ``members`` in this ``shard``. Other shared keys produce
    one row per ``member``, with the bucket ID in the ``key`` column.
    """
    packed = packets["entries"]
    is_hot_packet = packets["have_met"].to_numpy()
    entries = key_filter(
        packets.filter(~is_hot_packet) if is_hot_packet.any() else packets
    )
    entries, offsets, min_members, is_shared = _group_by_key(entries)
    sizes = np.diff(offsets)[is_shared]
    collisions = entries[concat_ranges(offsets[:-1][is_shared], sizes)]
    bucket_ids = np.repeat(min_members[is_shared], sizes)
    has_bucket = bucket_ids != _HOT_KEY_MARKER
    extra_hot_entries = collisions[
        ~has_bucket & (collisions[:, _MEMBER] != _HOT_KEY_MARKER)
    ]
    buckets, bucket_members = _distinct_pairs(
        bucket_ids[has_bucket], collisions[has_bucket, _MEMBER]
    )
    hot_keys, hot_members = _distinct_pairs(
        *np.concatenate(
            [_unpack_entries(packed.filter(is_hot_packet)), extra_hot_entries]
        ).T
    )
    hot_offsets = run_offsets(hot_keys)
    is_hot = np.repeat([False, True], [len(bucket_members), len(hot_offsets) - 1])
    members = to_list_array(hot_members, hot_offsets)
    return {
        "key": np.concatenate([buckets, hot_keys[hot_offsets[:-1]]]),
        "member": pa.concat_arrays(
            [pa.array(bucket_members), pa.nulls(len(members), pa.int64())]
        ),
        "shard": pa.array(
            np.full(len(is_hot), packets["shard"][0].as_py()), mask=~is_hot
        ),
        "members": pa.concat_arrays(
            [pa.nulls(len(bucket_members), members.type), members]
        ),
    }


def _distinct_pairs(
    keys: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort([members, keys])
    order = order[run_offsets(keys[order], members[order])[:-1]]
    return keys[order], members[order]
