"""NumPy views of variable-length Arrow columns, and kernels shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ArrowColumn = pa.Array | pa.ChunkedArray
_VALUES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: ArrowColumn) -> Ragged:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        array = combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
        offsets = lengths_to_offsets(pc.binary_length(array).to_numpy())
        if not offsets[-1]:
            return cls(np.empty(0, np.uint8), offsets)
        _, offsets_buffer, data_buffer = array.buffers()
        start_offset = np.frombuffer(offsets_buffer, np.int64, 1, 8 * array.offset)[0]
        return cls(
            np.frombuffer(data_buffer, np.uint8, offsets[-1], start_offset), offsets
        )

    @classmethod
    def of_lists(cls, column: ArrowColumn) -> Ragged:
        """Build from a numeric list column. Nulls become empty rows."""
        array = combine_chunks(column)
        lengths = pc.list_value_length(array).fill_null(0).to_numpy()
        return cls(
            array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def cut(cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Copy the given slices of ``values``, in batches to keep the index array small."""
        offsets = lengths_to_offsets(lengths)
        output = np.empty(offsets[-1], values.dtype)
        for start, end in pairwise(run_offsets(offsets[:-1] // _VALUES_PER_BATCH)):
            indices = concat_ranges(starts[start:end], lengths[start:end])
            output[offsets[start] : offsets[end]] = values[indices]
        return cls(output, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return per-row sums of an integer or boolean array aligned with ``values``."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def take(self, indices: np.ndarray) -> Ragged:
        return Ragged.cut(self.values, self.starts[indices], self.lengths[indices])

    def keep(self, mask: np.ndarray) -> Ragged:
        """Filter the values by ``mask``, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def sort_rows(self) -> Ragged:
        """Sort every row in place."""
        for row in self:
            row.sort()
        return self

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return each row's raw bytes as one binary value."""
        buffers = [
            None,
            *map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all columns, plus the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(column: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode a column into distinct values, in first-seen order, and per-row indices."""
    encoded = pc.dictionary_encode(combine_chunks(column))
    return encoded.dictionary, encoded.indices.to_numpy()


def join_lines(lines: pa.ListArray, mask: np.ndarray) -> pa.Array:
    """Rebuild each text by joining the lines selected by ``mask`` with newlines."""
    offsets = pa.array(lengths_to_offsets(mask)[lines.offsets.to_numpy()], pa.int32())
    filtered_lines = pa.ListArray.from_arrays(offsets, lines.values.filter(mask))
    return pc.binary_join(filtered_lines, pa.scalar("\n", lines.values.type))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including the end, with zero padding."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def word_hashes(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace and return a 64-bit hash per word."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    vocabulary, codes = distinct(words.flatten().cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)), np.uint64
    )
    is_word = pc.binary_length(vocabulary).to_numpy() > 0
    return Ragged(hashes[codes], words.offsets.to_numpy()).keep(is_word[codes])


def window_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` words. Shorter non-empty rows produce one window."""
    lengths = words.lengths
    offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = words.values
    hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(width):
        hashes = mix64(hashes ^ padded[i : i + len(hashes)])
    window_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return Ragged.cut(hashes, offsets[:-1], window_counts)
