"""Text batches stored as flat NumPy arrays, so a task can process many documents in a few vectorised operations."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split flat values into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> Self:
        """Build rows of consecutive integers with the given starts and lengths."""
        offsets = lengths_to_offsets(lengths)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: type | str = np.uint8) -> Self:
        """View each value of an Arrow string or binary array as a row of ``dtype``. The array must have no nulls."""
        array = array.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        data = np.ascontiguousarray(self.values)
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @cached_property
    def firsts(self) -> np.ndarray:
        """The start offsets of the non-empty rows."""
        return self.offsets[:-1][self.lengths > 0]

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and the given values."""
        return type(self)(values, self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def previous(self, fill_value: object) -> np.ndarray:
        """Lag the values by one within each row, using ``fill_value`` at the start of a row."""
        shifted = np.roll(self.values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` to one number per row, using this array's offsets. Empty rows produce 0."""
        reduced = ufunc.reduceat(values, self.firsts)
        result = np.zeros(len(self), reduced.dtype)
        result[self.lengths > 0] = reduced
        return result

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per row, using this array's offsets."""
        return self.reduce(np.add, values)

    def histograms(self, num_bins: int) -> np.ndarray:
        """Count the occurrences of each value from 0 to ``num_bins - 1`` in each row."""
        bin_indices = (
            np.repeat(np.arange(len(self)) * num_bins, self.lengths) + self.values
        )
        return np.bincount(bin_indices, minlength=len(self) * num_bins).reshape(
            len(self), num_bins
        )

    def keep(self, mask: np.ndarray) -> Self:
        """Filter the values with a boolean mask, preserving the number of rows."""
        return self.of(self.values[mask], self.sums(mask))

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        value_indices = self.ranges(
            self.offsets[row_indices],
            self.offsets[row_indices + 1] - self.offsets[row_indices],
        )
        return value_indices.holding(self.values[value_indices.values])

    def replace_each(self, replacements: Self) -> Self:
        """Replace each value with the row of ``replacements`` that it indexes, flattening within each row."""
        expanded = replacements.take(self.values)
        return type(self)(expanded.values, expanded.offsets[self.offsets])

    def append_to_each(self, value: object) -> Self:
        """Return a copy with one value appended to each row."""
        return self.of(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )


def split_into_runs(values: np.ndarray) -> RaggedArray:
    """Split an array into runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return RaggedArray(values, np.flatnonzero(is_boundary))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed
