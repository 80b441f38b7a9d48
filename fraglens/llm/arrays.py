"""The array operations that text operators share inside their tasks."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row number of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of unequal length. Row `i` is `values[offsets[i]:offsets[i + 1]]`, and the offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray]) -> Self:
        return cls(np.concatenate(rows), lengths_to_offsets(list(map(len, rows))))

    @classmethod
    def from_binary(cls, column: pa.Array) -> Self:
        """The bytes of each string of a column without nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_lists(cls, column: pa.Array) -> Self:
        """The items of each list. A null list is empty."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> Self:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def followed_by(self, other: Self) -> Self:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + len(self.values)])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def joined(self, group_offsets: np.ndarray) -> Self:
        """One row for each group of consecutive rows."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """The sum of each row, 0 for an empty one."""
        filled = self.lengths > 0
        totals = np.zeros(len(self), dtype)
        totals[filled] = np.add.reduceat(
            self.values, self.offsets[:-1][filled], dtype=dtype
        )
        return totals

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )


class Spans(NamedTuple):
    """Stretches of the values of a `Ragged`. Those of its row `i` are numbers `offsets[i]` to `offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_runs(
    mask: np.ndarray, row_offsets: np.ndarray, cuts: np.ndarray | None = None
) -> Spans:
    """The runs of true values. None crosses from one row to the next, or any of the places in `cuts`."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[row_offsets] = False
    if cuts is not None:
        continues[cuts] = False
    starts = np.flatnonzero(mask & ~continues[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues[1:]) + 1,
        np.searchsorted(starts, row_offsets),
    )


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Marks the bytes 0x20 and 0x09 to 0x0D."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    numbers = numbers ^ (numbers >> 30)
    numbers *= _FIRST_MULTIPLIER
    numbers ^= numbers >> 27
    numbers *= _SECOND_MULTIPLIER
    numbers ^= numbers >> 31
    return numbers


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty stretch `values[start:end]`, read eight bytes at a time."""
    data = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    n_bytes = (ends - starts) * values.itemsize
    n_chunks = (n_bytes + 7) >> 3
    chunk_offsets = lengths_to_offsets(n_chunks)
    chunk_no = concat_ranges(0, n_chunks)

    chunks = eight_bytes_at[
        np.repeat(starts * values.itemsize, n_chunks) + 8 * chunk_no
    ]
    # Shifting pushes out the bytes that lie beyond the end of the span.
    chunks[chunk_offsets[1:] - 1] <<= (8 * (-n_bytes & 7)).view(np.uint64)
    running = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(
        mix64(chunks + (chunk_no + 1).view(np.uint64) * GOLDEN_RATIO), out=running[1:]
    )
    return np.diff(running[chunk_offsets]) + n_bytes.view(np.uint64) * GOLDEN_RATIO
