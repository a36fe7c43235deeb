"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

# This byte never occurs in valid UTF-8.
_PAD_BYTE = b"\xff"
# Mask n sets all but the first n bytes of a little-endian 64-bit integer to the pad byte.
_PADDING_MASKS = np.array([(2**64 - 1) >> 8 * n << 8 * n for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Ragged:
        """Build a ragged array from the UTF-8 bytes of ``texts``, which must be non-null."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(values, bounds - bounds[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sequences(self) -> list[np.ndarray]:
        """Return a view of each sequence."""
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.bounds])

    def take(self, indices: np.ndarray) -> Ragged:
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def as_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each sequence."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    totals = np.cumsum(lengths)
    return np.concatenate([np.zeros(1, totals.dtype), totals])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective mixing function on unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array | pa.ChunkedArray, separators: str) -> Ragged:
    """Split texts on ASCII ``separators``, lowercase A-Z, and return a 64-bit hash per word."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    translation_table = bytes.maketrans(
        (ascii_uppercase + separators).encode(),
        ascii_lowercase.encode() + _PAD_BYTE * len(separators),
    )
    joined = _PAD_BYTE.join([b"", *encoded, _PAD_BYTE * 8]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != _PAD_BYTE[0]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    # Hash each word in 8-byte chunks.
    chunk_counts = (ends - starts + 7) // 8
    chunk_idx = concat_ranges(0, chunk_counts)
    pos = np.repeat(starts, chunk_counts) + 8 * chunk_idx
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    chunks = (
        uint64_view[pos]
        | _PADDING_MASKS[np.minimum(np.repeat(ends, chunk_counts) - pos, 8)]
    )
    hashes = Ragged(
        splitmix64(splitmix64(chunks) + chunk_idx.view(np.uint64)),
        lengths_to_offsets(chunk_counts),
    ).sums()

    text_offsets = lengths_to_offsets(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    return Ragged(hashes, np.searchsorted(starts, text_offsets))
