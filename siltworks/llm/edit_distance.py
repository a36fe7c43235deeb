"""Check whether texts are within a given edit distance, for a single pair or a batch of pairs.

A single pair uses the recurrences of Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein
and Damerau Edit Distances" (2003), with the bit vectors sliding down the diagonal band. Batches are
vectorized across pairs and track the furthest-reaching point on each diagonal, one edit at a time
(Ukkonen, "Algorithms for Approximate String Matching", 1985). Both algorithms are exact.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from siltworks.llm.ragged import Ragged, run_offsets

_ANCHOR_CHARS = 8
# Below this many pairs, comparing them individually is faster than vectorizing.
_SMALL_BATCH_PAIRS = 16
_DIAGONALS_PER_BATCH = 128 * 1024
_MAX_STRIDE = 1024


class TextBatch:
    """Non-null texts stored contiguously for vectorized pairwise comparison."""

    def __init__(self, texts: pa.Array):
        self.chars = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._texts, self._starts = texts, np.cumsum(self.chars) - self.chars
        self._letters = np.pad(_encode_chars(texts), (0, _MAX_STRIDE))
        self._runs = sliding_window_view(self._letters, _MAX_STRIDE)

    def within_edits(
        self, first: np.ndarray, second: np.ndarray, edits: np.ndarray
    ) -> np.ndarray:
        """Evaluate :func:`within_edits` for the text pairs indexed by ``first`` and ``second``."""
        pairs = np.where(
            self.chars[first] <= self.chars[second], [first, second], [second, first]
        )
        is_match = np.zeros(len(edits), bool)
        order = np.argsort(edits)
        order = order[np.abs(np.subtract(*self.chars[pairs]))[order] <= edits[order]]
        cumulative_diagonals = np.cumsum(2 * edits[order] + 1)
        for start, end in pairwise(
            run_offsets(cumulative_diagonals // _DIAGONALS_PER_BATCH)
        ):
            indices = order[start:end]
            compare = (
                self._one_by_one
                if len(indices) < _SMALL_BATCH_PAIRS
                else self._together
            )
            is_match[indices] = compare(*pairs[:, indices], edits[indices])
        return is_match

    def _one_by_one(
        self, shorter: np.ndarray, longer: np.ndarray, edits: np.ndarray
    ) -> list[bool]:
        sides = (self._texts.take(side).to_pylist() for side in (shorter, longer))
        return list(map(within_edits, *sides, edits.tolist()))

    def _together(
        self, shorter: np.ndarray, longer: np.ndarray, edits: np.ndarray
    ) -> np.ndarray:
        # For each pair, row r of ``frontier`` holds the length of the longest prefix of the shorter
        # text that ``num_edits`` edits can turn into a prefix of the longer text with
        # ``min_diagonal + r`` more characters.
        is_match, pairs = np.zeros(len(edits), bool), np.arange(len(edits))
        frontier = np.zeros((1, len(edits)), np.int64)
        min_diagonal = 0
        num_edits = 0
        while True:
            diagonals = np.arange(min_diagonal, min_diagonal + len(frontier))[:, None]
            shorter_len = self.chars[shorter]
            longer_len = self.chars[longer]
            ends = np.minimum(shorter_len, longer_len - diagonals)
            frontier = np.minimum(frontier, ends)
            shorter_pos = self._starts[shorter] + frontier
            longer_pos = self._starts[longer] + frontier + diagonals
            chars_equal = self._letters.take(
                shorter_pos, mode="clip"
            ) == self._letters.take(longer_pos, mode="clip")
            indices = np.flatnonzero(chars_equal & (frontier < ends))
            remaining = ends.take(indices) - frontier.take(indices)
            frontier.put(
                indices,
                frontier.take(indices)
                + self._common(
                    shorter_pos.take(indices), longer_pos.take(indices), remaining
                ),
            )

            target_row = longer_len - shorter_len - min_diagonal
            target_prefix_len = frontier[
                np.minimum(target_row, len(frontier) - 1), np.arange(len(pairs))
            ]
            is_match[pairs] = (target_row < len(frontier)) & (
                target_prefix_len == shorter_len
            )
            is_active = ~is_match[pairs] & (edits > num_edits)
            if not is_active.any():
                return is_match
            pairs, shorter, longer, edits = (
                x[is_active] for x in (pairs, shorter, longer, edits)
            )
            frontier = _advance_diagonals(frontier.compress(is_active, axis=1))
            num_edits = num_edits + 1
            # Prune diagonals too low to reach a target: none is below 0 and each step costs an edit.
            num_pruned = max(num_edits - int(edits.max()) - (min_diagonal - 1), 0)
            frontier = frontier[num_pruned:]
            min_diagonal = min_diagonal - 1 + num_pruned

    def _common(
        self, own: np.ndarray, other: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length at each pair of offsets, capped at ``max_lengths``."""
        prefix_lengths = np.zeros(len(own), np.int64)
        active = np.arange(len(own))
        stride = 8
        while len(active):
            windows = self._runs[:, :stride]
            matched = prefix_lengths[active]
            mismatches = (
                windows[own[active] + matched] != windows[other[active] + matched]
            )
            mismatches[:, -1] = True
            steps = mismatches.argmax(axis=1)
            prefix_lengths[active] = matched = matched + steps
            active = active[(steps == stride - 1) & (matched < max_lengths[active])]
            stride = min(
                8 * stride,
                8 + 8 * _DIAGONALS_PER_BATCH // (len(active) + 1),
                _MAX_STRIDE,
            )
        return np.minimum(prefix_lengths, max_lengths)


def _encode_chars(texts: pa.Array) -> np.ndarray:
    """Encode the concatenated characters in the smallest integer type that keeps them distinct."""
    joined = Ragged.of_texts(texts).values.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    if (max_code_point := int(code_points.max(initial=0))) < 256:
        return code_points.astype(np.uint8)
    is_present = np.zeros(max_code_point + 1, bool)
    is_present[code_points] = True
    return np.cumsum(is_present, dtype=np.min_scalar_type(is_present.sum()))[
        code_points
    ]


def _advance_diagonals(frontier: np.ndarray) -> np.ndarray:
    """Apply the best insertion, substitution or deletion, adding one diagonal on each side."""
    next_frontier = np.zeros((len(frontier) + 2, frontier.shape[1]), frontier.dtype)
    advanced = frontier + 1
    next_frontier[2:] = frontier
    np.maximum(next_frontier[1:-1], advanced, out=next_frontier[1:-1])
    np.maximum(next_frontier[:-2], advanced, out=next_frontier[:-2])
    return next_frontier


def within_edits(first: str, second: str, edits: int) -> bool:
    """Return whether the Levenshtein distance between the texts is at most ``edits``."""
    if abs(len(first) - len(second)) > edits:
        return False
    first, second = _strip_common_prefix(first, second)
    first, second = _strip_common_prefix(first[::-1], second[::-1])
    if _aligns_greedily(first, second, edits):
        return True

    # In column j, bit t represents row j - edits + t. The result is at the end of the target
    # diagonal, along which the distance never decreases.
    last_row_bit = 1 << (2 * edits)
    band_mask = 2 * last_row_bit - 1
    target_bit = 1 << (edits + len(first) - len(second))
    distance = abs(len(first) - len(second))
    vertical_neg = (1 << edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    # For each character, the bitmask of its rows in the band as of the step it was last seen.
    char_masks: dict[str, tuple[int, int]] = {}

    for step in range(len(second) + edits):
        if step < len(first):
            row_mask, last_seen = char_masks.get(first[step], (0, step))
            char_masks[first[step]] = (
                (row_mask >> (step - last_seen)) | last_row_bit,
                step,
            )
        if step < edits:
            continue
        row_mask, last_seen = char_masks.get(second[step - edits], (0, step))
        matches = row_mask >> (step - last_seen)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & target_bit:
            distance += 1
            if distance > edits:
                return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = (diagonal_zero >> 1) & horizontal_pos
        vertical_pos = (
            horizontal_neg | ~((diagonal_zero >> 1) | horizontal_pos)
        ) & band_mask
    return True


def _aligns_greedily(first: str, second: str, edits: int) -> bool:
    """Return whether replacing each mismatched span in full takes at most ``edits`` edits.

    This fast path covers most near duplicates.
    """
    while max(len(first), len(second)) > edits:
        for first_end in range(0, min(edits + 1, len(first)), _ANCHOR_CHARS // 2):
            anchor = first[first_end : first_end + _ANCHOR_CHARS]
            if (second_end := second.find(anchor, 0, edits + _ANCHOR_CHARS)) >= 0:
                break
        else:
            return False
        mismatched_spans = _strip_common_prefix(
            first[:first_end][::-1], second[:second_end][::-1]
        )
        edits -= max(map(len, mismatched_spans))
        first, second = _strip_common_prefix(first[first_end:], second[second_end:])
    return True


def _strip_common_prefix(first: str, second: str) -> tuple[str, str]:
    sizes = range(1, min(len(first), len(second)) + 1)
    prefix_len = bisect_left(
        sizes, True, key=lambda size: first[:size] != second[:size]
    )
    return first[prefix_len:], second[prefix_len:]
