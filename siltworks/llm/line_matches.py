"""Vectorized line comparison over many tiles, with no per-line or per-pair Python loop."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siltworks.llm.edit_distance import TextBatch
from siltworks.llm.line_profiles import (
    char_last_bytes,
    packed_counts,
    profile_bytes,
    profiles_may_match,
)
from siltworks.llm.ragged import concat_ranges
from siltworks.llm.tasks import slice_text_batches

_HISTOGRAM_BINS = 64
# These profiles are task-local, so they can be larger than the shuffled ones.
_HISTOGRAM_REFINEMENT = 4
_BINS_PER_BATCH = 4 * 1024 * 1024
_TEXT_SLICE_BYTES = 128 * 1024


def matches_earlier_line(
    lines: pa.Array,
    tile_offsets: np.ndarray,
    edits: np.ndarray,
    is_unresolved: np.ndarray,
) -> np.ndarray:
    """Return a mask of the unresolved lines that match an earlier line in the same tile.

    Each pair uses the smaller of its two ``edits`` thresholds. ``tile_offsets`` holds the tile
    boundaries. Every line must have at least three characters.
    """
    chars = pc.utf8_length(lines).to_numpy()
    tile_sizes = np.diff(tile_offsets)
    profile_sizes = np.repeat(
        _HISTOGRAM_REFINEMENT
        * profile_bytes(np.maximum.reduceat(chars, tile_offsets[:-1])),
        tile_sizes,
    )
    candidate_counts = concat_ranges(0, tile_sizes) * is_unresolved
    is_duplicate = np.zeros(len(lines), bool)
    for size in np.unique(profile_sizes).tolist():
        indices = np.flatnonzero(profile_sizes == size)
        is_duplicate[indices] = _matches_any_candidate(
            lines.take(indices), edits[indices], candidate_counts[indices], size
        )
    return is_duplicate


def _matches_any_candidate(
    lines: pa.Array, edits: np.ndarray, candidate_counts: np.ndarray, size: int
) -> np.ndarray:
    """Compare each line with its ``candidate_counts`` predecessors in growing batches until one matches."""
    texts, (histograms, profiles) = TextBatch(lines), _build_histograms_and_profiles(
        lines, size
    )
    is_duplicate = np.zeros(len(lines), bool)
    num_compared = 0
    batch_size = 1
    while len(
        pending := np.flatnonzero((candidate_counts > num_compared) & ~is_duplicate)
    ):
        batch_size = min(batch_size, _BINS_PER_BATCH // (size * len(pending)) + 1)
        remaining = candidate_counts[pending] - num_compared
        counts = np.minimum(remaining, batch_size)
        pairs = np.array(
            [np.repeat(pending, counts), concat_ranges(pending - remaining, counts)]
        )
        length_diffs = np.abs(np.subtract(*texts.chars[pairs]))
        max_edits = edits[pairs].min(axis=0)

        # An edit changes two character counts, or one count and the length. Few pairs pass this filter.
        candidates = np.flatnonzero(length_diffs <= max_edits)
        l1_distances = np.abs(np.subtract(*histograms[pairs[:, candidates]])).sum(
            axis=1
        )
        candidates = candidates[
            l1_distances + length_diffs[candidates] <= 2 * max_edits[candidates]
        ]
        # Unrelated long lines have similar character histograms but different trigram profiles.
        candidates = candidates[
            profiles_may_match(
                *profiles[pairs[:, candidates]],
                length_diffs[candidates],
                max_edits[candidates],
            )
        ]
        candidates = candidates[
            texts.within_edits(*pairs[:, candidates], max_edits[candidates])
        ]
        is_duplicate[pairs[0, candidates]] = True
        num_compared = num_compared + batch_size
        batch_size = 4 * batch_size
    return is_duplicate


def _build_histograms_and_profiles(
    lines: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return character histograms and ``size``-byte trigram profiles, one row per line."""
    histograms, profiles = [], []
    for batch in slice_text_batches(
        [pa.record_batch({"text": lines})], _TEXT_SLICE_BYTES
    ):
        char_bytes = char_last_bytes(batch["text"])
        chars = pc.utf8_length(batch["text"]).to_numpy()
        bin_indices = np.repeat(np.arange(len(batch)) * _HISTOGRAM_BINS, chars)
        bin_indices += char_bytes & _HISTOGRAM_BINS - 1
        counts = np.bincount(bin_indices, minlength=len(batch) * _HISTOGRAM_BINS)
        histograms.append(counts.astype(np.int32).reshape(len(batch), -1))
        profiles.append(
            packed_counts(char_bytes, chars, size).values.reshape(len(batch), -1)
        )
    return np.concatenate(histograms), np.concatenate(profiles)
