"""Corpus-wide deduplication of lines by exact match or small edit distance.

Candidates come from a segment-partition join (Li, Deng, Wang and Feng, "Pass-Join", 2011). If a
line is split into k + 1 segments, k edits leave at least one intact and near its original offset.
Lines are therefore indexed by segment, and probe the index with the substrings at those offsets.

Long lines have many overlapping probes, so each substring is looked up by its *anchor*: a
content-defined minimizer that adjacent substrings often share (Groot Koerkamp and Pibiri,
"The Mod-Minimizer", 2024). Equal substrings have equal anchors, so there are no false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.llm.candidates import (
    collect_member_buckets,
    shared_keys,
    with_unshared_counts,
)
from siltworks.llm.line_matches import matches_earlier_line
from siltworks.llm.line_profiles import char_last_bytes, prune_buckets_by_profile
from siltworks.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from siltworks.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    slice_text_batches,
    align_batches_to_groups,
)
from siltworks.llm.text import (
    WHITE_SPACE,
    WORD_PATTERN,
    array_indexes,
    let,
    sanitize_text,
)
from siltworks.llm.tiles import TILE_KEY, compare_in_buckets
from siltworks.operators.joins import join_on, union_all
from siltworks.scratch import Workspace, compact_partitions, workspace
from siltworks.session import session_settings

# Anchor length and minimum segment length. Long enough that unrelated lines rarely share an anchor.
SEGMENT_CHARS = 16
CHARS_PER_EDIT = 20
BLOCK_LINES = 1024
BLOCK_CHARS = 8_000_000
# This many keys use 80 MB of disk, in addition to the materialized lines.
KEYS_PER_PASS = 10_000_000

_SHORT_LINE_EDITS = 3
_SEGMENTS_WITH_OWN_INDEX = 16
_CHARS_PER_KEY = 3
# At this many passes, the keys of each pass use about half as much disk as the text.
_MAX_PASSES = 6
# The profiles of this many blocks fit in the task memory needed for one block of text.
_MAX_PROFILE_BLOCKS = 8
_TEXT_SLICE_BYTES = 128 * 1024
_NGRAM_CHARS = 8
_RANK_BITS = 12
_ALL_LENGTH_CLASSES = range(2**31)
_DOCUMENT_KEY = ["doc_order", "text_key"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_no"]
_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class LineMatcher:
    """Matching rules for duplicate lines. Leading and trailing whitespace is ignored.

    Blank lines never match; other identical lines match at any length. The maximum edit distance
    is one from 32 characters, two from 48, three from 64, and 5% of the length from 80, with no
    upper limit. The shorter of the two lines determines the threshold.

    If ``max_edits`` is set, the threshold instead grows by one per 16 characters up to that value.
    """

    max_edits: int | None = None

    def __post_init__(self) -> None:
        if self.max_edits is not None and not 0 <= self.max_edits <= SEGMENT_CHARS:
            raise ValueError(f"max_edits must be 0 to {SEGMENT_CHARS}")

    def allowed_edits(self, chars: int) -> int:
        edit_cap = self.max_edits
        if edit_cap is None:
            edit_cap = max(_SHORT_LINE_EDITS, chars // CHARS_PER_EDIT)
        return max(0, min(edit_cap, chars // SEGMENT_CHARS - 1))

    def most_edits(self, chars: Column) -> Column:
        """Return an upper bound on :meth:`allowed_edits` as a column expression."""
        if self.max_edits is not None:
            return F.lit(self.max_edits)
        return F.greatest(F.lit(_SHORT_LINE_EDITS), F.floor(chars / CHARS_PER_EDIT))

    def classes(self, chars: int) -> set[tuple[int, int]]:
        """Return ``(length class, max edits)`` for a line's class and any lower one it can match."""
        own_class = _length_class(chars)
        lengths = (
            [chars, own_class - 1]
            if chars - self.allowed_edits(own_class - 1) < own_class
            else [chars]
        )
        return {
            (_length_class(n), edits)
            for n in lengths
            if (edits := self.allowed_edits(n))
        }

    def segment_width(self, length_class: int) -> int:
        """Return a width at which every line in the class fits ``allowed_edits + 1`` segments."""
        # Segments are narrowest right after the edit threshold increases, and widen at later increases.
        lengths = range(length_class, length_class + CHARS_PER_EDIT)
        return min(
            CHARS_PER_EDIT - 1, *(n // (self.allowed_edits(n) + 1) for n in lengths)
        )

    def keys(
        self, batch: pa.RecordBatch, probed: range = _ALL_LENGTH_CLASSES
    ) -> tuple[np.ndarray, Ragged]:
        """Return row indices and probe hashes for the trimmed lines in ``text``, once per class.

        Only length classes in ``probed`` are included.
        """
        lines = batch["text"]
        chars = pc.utf8_length(lines).to_numpy()
        lengths, counts = np.unique(chars, return_counts=True)
        by_length = Ragged(np.argsort(chars), lengths_to_offsets(counts))
        by_class = defaultdict(list)
        for length, indices in zip(lengths.tolist(), by_length.sequences()):
            for length_class, edits in self.classes(length):
                if length_class in probed:
                    by_class[length_class, edits].append(indices)

        row_indices, keys, key_counts = (
            [np.zeros(0, dtype)] for dtype in (np.int64, np.uint64, np.int64)
        )
        for (length_class, edits), indices in by_class.items():
            width = self.segment_width(length_class)
            class_indices = np.concatenate(indices)
            row_indices.append(class_indices)
            class_batch = pa.record_batch(
                {"text": lines.take(class_indices), "chars": chars[class_indices]}
            )
            for chunk in slice_text_batches([class_batch], _TEXT_SLICE_BYTES):
                chunk_keys = _probe_keys(chunk, length_class, edits, width)
                keys.append(chunk_keys.values)
                key_counts.append(chunk_keys.lengths)
        hashes = Ragged(
            np.concatenate(keys).view(np.int64),
            lengths_to_offsets(np.concatenate(key_counts)),
        )
        return np.concatenate(row_indices), hashes

    def repeats(self, batches: Batches) -> Iterator[Columns]:
        """Yield the keys of lines that match an earlier line in their tile. Input must be sorted."""
        for batch in align_batches_to_groups(batches, TILE_KEY):
            tile_offsets = run_offsets(*(batch[key].to_numpy() for key in TILE_KEY))
            chars = pc.utf8_length(batch["line"]).to_numpy()
            lengths, length_indices = np.unique(chars, return_inverse=True)
            edits = np.array([*map(self.allowed_edits, lengths.tolist())])[
                length_indices
            ]
            is_unresolved = batch["clique"].is_null().to_numpy(zero_copy_only=False)
            for start, end in pairwise(
                run_offsets(lengths_to_offsets(chars)[tile_offsets[:-1]] // BLOCK_CHARS)
            ):
                chunk = slice(tile_offsets[start], tile_offsets[end])
                offsets = tile_offsets[start : end + 1] - tile_offsets[start]
                is_duplicate = matches_earlier_line(
                    batch["line"][chunk], offsets, edits[chunk], is_unresolved[chunk]
                )
                yield {
                    name: batch[name][chunk].filter(is_duplicate) for name in _LINE_KEY
                }


def _length_class(chars: int) -> int:
    """Round ``chars`` down to its length class. Lines in a class share segment offsets."""
    return chars - chars % max(SEGMENT_CHARS, 2 ** chars.bit_length() // 8)


def _log_scale_bins(sizes: np.ndarray) -> np.ndarray:
    """Map each size to a logarithmic bin, with four bins per power of two."""
    bits = np.frexp(sizes)[1]
    return 4 * bits + (8 * sizes >> bits)


@lru_cache(256)
def _probe_ranges(edits: int, width: int) -> np.ndarray:
    """Return the id, first probe offset and probe count of each segment index.

    Negative offsets count from the end of the line. Half of the segments are aligned to each end,
    so their offsets are independent of line length. At least one intact segment has no more edits
    than segments between itself and its end. A line's probes include its own segments. Far from
    the ends, adjacent segments share an index and therefore their overlapping probes, which keeps
    the probe count linear in the line length.
    """
    ranges = []
    for from_end, num_segments in enumerate([edits // 2 + 1, (edits + 1) // 2]):
        segment_ids = np.arange(num_segments)
        index_ids = np.where(
            segment_ids < _SEGMENTS_WITH_OWN_INDEX,
            segment_ids,
            _log_scale_bins(segment_ids),
        )
        group_bounds = run_offsets(index_ids)
        min_offsets = group_bounds[:-1] * (width - 1)
        max_offsets = (group_bounds[1:] - 1) * (width + 1)
        starts = -width - max_offsets if from_end else min_offsets
        ranges.append(
            [
                2 * index_ids[group_bounds[:-1]] + from_end,
                starts,
                max_offsets - min_offsets + 1,
            ]
        )
    return np.concatenate(ranges, axis=1)


def _probe_keys(
    lines: pa.RecordBatch, length_class: int, edits: int, width: int
) -> Ragged:
    """Hash each line's probe anchors, seeded by length class and segment index id."""
    index_ids, offsets, probe_counts = _probe_ranges(edits, width)
    char_bytes = char_last_bytes(lines["text"])
    bounds = lengths_to_offsets(lines["chars"].to_numpy())[:, None]
    range_starts = (np.where(offsets < 0, bounds[1:], bounds[:-1]) + offsets).ravel()
    anchor_starts = _anchors_in_ranges(
        char_bytes, width, range_starts, np.tile(probe_counts, len(lines))
    )

    seeds = splitmix64((index_ids + (length_class << 16)).view(np.uint64))
    windows = np.ndarray(
        len(char_bytes) - SEGMENT_CHARS + 1,
        f"V{SEGMENT_CHARS}",
        char_bytes,
        strides=(1,),
    )
    hashes = np.repeat(np.tile(seeds, len(lines)), anchor_starts.lengths)
    for word64 in windows[anchor_starts.values].view("<u8").reshape(len(hashes), -1).T:
        hashes += word64
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
    return Ragged(hashes, anchor_starts.bounds[:: len(index_ids)])


def _anchors_in_ranges(
    char_bytes: np.ndarray, width: int, range_starts: np.ndarray, counts: np.ndarray
) -> Ragged:
    """Return the anchor offsets for each range of substrings, without consecutive duplicates."""
    if width <= SEGMENT_CHARS:
        return Ragged(concat_ranges(range_starts, counts), lengths_to_offsets(counts))
    anchors = _anchor_positions(char_bytes, width)
    run_starts = run_offsets(anchors)[:-1]
    first_runs = np.searchsorted(run_starts, range_starts, "right") - 1
    counts = np.searchsorted(run_starts, range_starts + counts) - first_runs
    anchor_starts = anchors.take(run_starts.take(concat_ranges(first_runs, counts)))
    return Ragged(anchor_starts.astype(np.intp), lengths_to_offsets(counts))


def _anchor_positions(char_bytes: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor offset of the substring at each position, for a ``width`` of 17 to 19.

    The offset is derived from the position of the substring's leftmost minimum-rank 4-gram.
    """
    dtype = np.dtype(
        np.uint32 if len(char_bytes) < 2 ** (32 - _RANK_BITS) else np.uint64
    )
    position_bits = 8 * dtype.itemsize - _RANK_BITS
    positions = np.arange(len(char_bytes) - 3, dtype=dtype)
    ranks = np.ndarray(len(positions), "<u4", char_bytes, strides=(1,)).copy()
    ranks *= np.uint32(0x9E3779B1)
    ranks >>= 32 - _RANK_BITS
    minimizers = ranks.astype(dtype, copy=False)
    minimizers <<= position_bits
    minimizers |= positions
    # Sliding-window minimum: after three steps, each entry covers eight 4-grams (11 characters).
    for step in (1, 2, 4, width - 11):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    minimizers &= (1 << position_bits) - 1
    num_candidates = width - SEGMENT_CHARS + 1
    shifts = minimizers - positions[: len(minimizers)]
    shifts //= num_candidates
    shifts *= num_candidates
    return np.subtract(minimizers, shifts, out=minimizers)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _ngram_hashes(lines: pa.Array) -> Ragged:
    """Hash each line's character n-grams (n = ``_NGRAM_CHARS``). An edit changes at most n of them."""
    chars = pc.utf8_length(lines).to_numpy()
    code_points = _code_points("".join(lines.to_pylist()))
    counts = np.maximum(chars - _NGRAM_CHARS + 1, 0)
    starts = concat_ranges(lengths_to_offsets(chars)[:-1], counts)
    hashes = np.zeros(counts.sum(), np.uint64)
    for offset in range(_NGRAM_CHARS):
        hashes = splitmix64(hashes + code_points[starts + offset])
    return Ragged(hashes, lengths_to_offsets(counts))


def dedup_lines(docs: DataFrame, match: LineMatcher = LineMatcher()) -> DataFrame:
    """Deduplicate lines across ``docs(doc_id, text)``.

    Returns ``doc_id, text, n_lines, removed_lines`` for each input row.

    Text is split on ``\\n``. A line is removed if it matches any earlier line, removed or not,
    ordered by document id and then line number. There are no false negatives. Other lines are
    unchanged, and ``removed_lines`` lists the zero-based numbers of the removed lines.

    Null text stays null; null and empty text have no lines. Null ids sort last, and ties on id are
    broken by a hash of the text. Rows with the same id and text are treated as one document and
    get the same result. Other columns are ignored, and empty input produces empty output.
    """
    return _clean_documents(docs.select("doc_id", "text"), match).select(
        "row.doc_id", "cleaned.*"
    )


def drop_repeated_lines(
    docs: DataFrame, match: LineMatcher = LineMatcher()
) -> DataFrame:
    """Rewrite ``text`` as in :func:`dedup_lines`, dropping documents that lose all their words."""
    is_emptied = (F.size("cleaned.removed_lines") > 0) & ~F.col("cleaned.text").rlike(
        WORD_PATTERN
    )
    updated_row = F.col("row").withField("text", F.col("cleaned.text"))
    return (
        _clean_documents(docs, match)
        .filter(~is_emptied)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _trim_line(line: Column) -> Column:
    """Trim a line only if it starts or ends with whitespace, since trimming scans the whole line."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in WHITE_SPACE)
    )
    return F.when(is_padded, F.btrim(line, F.lit(WHITE_SPACE))).otherwise(line)


def _clean_documents(docs: DataFrame, match: LineMatcher) -> DataFrame:
    """Return each input row as a ``row`` struct, with its deduplication result in ``cleaned``."""
    keyed_docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc_order"),
        F.xxhash64("text").alias("text_key"),
        F.struct("*").alias("row"),
    )
    text = F.col("row.text")

    def clean_lines(lines: Column) -> Column:
        line_nos = array_indexes(lines)
        non_original_nos = F.array_except(line_nos, F.coalesce("originals", F.array()))

        def remove_lines(removed_nos: Column) -> Column:
            retained_lines = F.transform(
                F.array_except(line_nos, removed_nos), lambda i: lines[i]
            )
            return F.struct(
                F.when(F.size(removed_nos) > 0, F.array_join(retained_lines, "\n"))
                .otherwise(text)
                .alias("text"),
                F.when(text != "", F.size(lines))
                .otherwise(0)
                .cast("long")
                .alias("n_lines"),
                removed_nos.alias("removed_lines"),
            )

        return let(
            F.filter(non_original_nos, lambda i: _trim_line(lines[i]) != ""),
            remove_lines,
        )

    joined = join_on(
        keyed_docs, _find_original_lines(keyed_docs, match), _DOCUMENT_KEY, "left"
    )
    # Use a generator so the struct is evaluated once, regardless of how many fields are read.
    cleaned = F.explode(
        F.transform(F.array(F.split(sanitize_text(text), "\n")), clean_lines)
    )
    return joined.select("row", cleaned.alias("cleaned"))


def _find_original_lines(keyed_docs: DataFrame, match: LineMatcher) -> DataFrame:
    """Return, per document, the numbers of the non-blank lines that match no earlier line."""
    exploded = F.posexplode(F.split(sanitize_text("row.text"), "\n")).alias(
        "line_no", "line"
    )
    trimmed = keyed_docs.select(*_DOCUMENT_KEY, exploded).withColumn(
        "line", _trim_line(F.col("line"))
    )
    lines = trimmed.filter(F.col("line") != "")
    # Sorting is fastest when the leading sort key has few ties, so combine length with a checksum.
    sort_key = F.shiftleft(F.length("line").cast("long"), 32) + F.crc32(
        F.col("line").cast("binary")
    )
    chars = F.shiftright("rank", 32).cast("int").alias("chars")
    member_id = F.monotonically_increasing_id().alias("member")

    with workspace(keyed_docs.sparkSession) as scratch:
        # Drop exact duplicates. The candidate search reads the materialized lines by length range.
        first_occurrence = F.min(F.struct(*_LINE_KEY, "line")).alias("first")
        grouped = lines.groupBy(sort_key.alias("rank"), F.xxhash64("line"))
        sorted_lines = grouped.agg(first_occurrence).sortWithinPartitions("rank")
        distinct_lines = scratch.spool(
            sorted_lines.select(chars, member_id, "first.*"), for_ranges=True
        )

        candidates = _with_buckets(
            distinct_lines, _buckets(distinct_lines, match, scratch), scratch
        )
        duplicates = _find_near_duplicates(candidates, match, scratch)
        duplicates = duplicates.withColumnRenamed("line_no", "repeat_no")
        combined = distinct_lines.select(*_LINE_KEY).unionByName(
            duplicates, allowMissingColumns=True
        )
        originals = F.array_except(
            F.collect_list("line_no"), F.collect_set("repeat_no")
        )
        # A document's lines span many files, so map-side aggregation would not shrink the shuffle.
        per_document = combined.repartition(*_DOCUMENT_KEY).groupBy(*_DOCUMENT_KEY)
        return scratch.result(
            compact_partitions(per_document.agg(originals.alias("originals")))
        )


def _buckets(
    distinct_lines: DataFrame, match: LineMatcher, scratch: Workspace
) -> DataFrame:
    """Return ``(member, buckets)`` for lines that share a blocking key with a possible match.

    The keys are several times larger than the text. Keys only match within a length class, so the
    classes are processed in passes, each of which releases its shuffle files.
    """
    lines = distinct_lines.select("chars", "member", F.col("line").alias("text"))
    chars = F.col("chars")
    class_sizes = _length_class_sizes(lines)
    max_bucket_size = _MAX_PROFILE_BLOCKS * BLOCK_LINES
    with workspace(lines.sparkSession) as search_scratch:
        passes = []
        for probed, num_keys in _plan_passes(class_sizes):
            max_length = probed[-1] + match.allowed_edits(probed[-1])
            pass_lines = lines.filter(
                chars.between(probed.start, min(max_length, _ALL_LENGTH_CLASSES[-1]))
            )
            passes.append(
                shared_keys(
                    pass_lines,
                    num_keys,
                    search_scratch,
                    partial(match.keys, probed=probed),
                )
            )
        buckets = search_scratch.spool(
            compact_partitions(collect_member_buckets(union_all(passes)))
        )
        total_chars = sum(class_sizes.values())
        pruned = prune_buckets_by_profile(
            buckets,
            lines,
            total_chars,
            match.allowed_edits,
            max_bucket_size,
            search_scratch,
        )
        return scratch.spool(compact_partitions(pruned))


def _with_buckets(
    distinct_lines: DataFrame, buckets: DataFrame, scratch: Workspace
) -> DataFrame:
    """Join the few candidate lines to their buckets and materialize the result.

    Spark's runtime Bloom filter drops most other lines before their text is shuffled. Spark caps
    the filter's size, and only builds it from a join side that has a filter predicate.
    """
    expected_items = buckets.count() + 1
    bloom_conf = {
        "applicationSideScanSizeThreshold": "0",
        "creationSideThreshold": "1g",
        "expectedNumItems": str(expected_items),
        "numBits": str(16 * expected_items),
    }
    settings = {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": bloom_conf[name]
        for name in bloom_conf
    }
    candidates = distinct_lines.join(buckets.filter(F.size("buckets") > 0), "member")
    with session_settings(distinct_lines.sparkSession, settings):
        return scratch.spool(compact_partitions(candidates))


def _length_class_sizes(lines: DataFrame) -> dict[int, int]:
    """Collect total characters per :func:`_length_class`, sorted by class (at most about 100)."""
    class_width = F.expr(
        f"greatest({SEGMENT_CHARS}, shiftleft(1L, length(bin(chars))) div 8)"
    )
    per_class = lines.groupBy(F.col("chars") - F.col("chars") % class_width)
    return dict(sorted(per_class.sum("chars").collect()))


def _plan_passes(class_sizes: dict[int, int]) -> list[tuple[range, int]]:
    """Partition all length classes into ranges, each with an estimated key count."""
    total_chars = sum(class_sizes.values())
    num_passes = min(total_chars // _CHARS_PER_KEY // KEYS_PER_PASS + 1, _MAX_PASSES)
    starts, cumulative_chars = {}, 0
    for length_class, size in class_sizes.items():
        starts.setdefault(
            (cumulative_chars + size // 2) * num_passes // total_chars, length_class
        )
        cumulative_chars += size
    bounds = [
        _ALL_LENGTH_CLASSES.start,
        *list(starts.values())[1:],
        _ALL_LENGTH_CLASSES.stop,
    ]
    return [
        (
            range(start, end),
            sum(class_sizes[n] for n in class_sizes if start <= n < end)
            // _CHARS_PER_KEY,
        )
        for start, end in pairwise(bounds)
    ]


def _find_near_duplicates(
    candidates: DataFrame, match: LineMatcher, scratch: Workspace
) -> DataFrame:
    load = F.greatest(F.col("chars") / BLOCK_CHARS, F.lit(1 / BLOCK_LINES))
    members = candidates.select(
        F.explode("buckets").alias("bucket"),
        "member",
        load.alias("load"),
        *_LINE_KEY,
        "line",
    )

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        partitioned = tiles.select(*TILE_KEY, *_LINE_KEY, "line", "clique").repartition(
            *TILE_KEY
        )
        schema = "doc_order long, text_key long, line_no int"
        return map_partitions(
            partitioned.sortWithinPartitions(*TILE_KEY, *_LINE_KEY),
            match.repeats,
            schema,
        )

    def with_cliques(oversized_buckets: DataFrame, duplicates: DataFrame) -> DataFrame:
        """Assign known duplicates to one clique so they are not compared with each other."""
        known_duplicates = duplicates.distinct().withColumn(
            "clique", F.lit(1).cast("long")
        )
        return _prune_candidates(oversized_buckets, match, scratch).join(
            known_duplicates, _LINE_KEY, "left"
        )

    return compare_in_buckets(members, compare_tiles, with_cliques, scratch)


def _prune_candidates(
    members: DataFrame, match: LineMatcher, scratch: Workspace
) -> DataFrame:
    """Drop lines with more unshared n-grams in a bucket than their edit threshold allows.

    Pruning leaves the remaining lines with fewer shared n-grams, so it repeats as long as an
    iteration removes at least 10% of the rows.
    """
    max_unshared = match.most_edits(F.length("line")) * _NGRAM_CHARS
    count = members.count()
    while True:
        with_counts = with_unshared_counts(members, "line", _ngram_hashes)
        pruned = with_counts.filter(F.col("unshared") <= max_unshared).drop("unshared")
        members = scratch.spool(compact_partitions(pruned))
        previous_count, count = count, members.count()
        if not 0 < count <= 0.9 * previous_count:
            return members
