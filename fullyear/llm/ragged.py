"""Ragged arrays stored as flat numpy values and offsets, like Arrow's string and list columns."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process text in blocks of at most this size to bound memory. A longer text is its own block.
BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 1 << 11

ArrowColumn = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(
        cls, column: ArrowColumn, dtype: np.typing.DTypeLike = np.uint8
    ) -> Self:
        """Build from a string or binary column viewed as `dtype`. Nulls become empty rows."""
        column = _combine_chunks(column.cast(pa.large_binary()).fill_null(b""))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: ArrowColumn) -> Self:
        """Build from a column of numeric lists. Nulls become empty rows."""
        column = _combine_chunks(column)
        return cls(column.flatten().to_numpy(), list_offsets(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        return self.of_bytes(self._as_bytes().take(indices), self.values.dtype)

    def joined(self, group_offsets: np.ndarray) -> Self:
        """Merge each group of consecutive rows, delimited by `group_offsets`, into one row."""
        return type(self)(self.values, self.offsets[group_offsets])

    def followed_by(self, other: Self) -> Self:
        """Return a new array with the rows of `other` appended."""
        offsets = np.concatenate([self.starts, other.offsets + len(self.values)])
        return type(self)(np.concatenate([self.values, other.values]), offsets)

    def ending_in(self, value: int) -> Self:
        """Return a new array with `value` appended to every row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return type(self)(values, self.offsets + np.arange(len(self.offsets)))

    def to_binary(self) -> pa.Array:
        return self._as_bytes().cast(pa.binary())

    def to_strings(self) -> pa.Array:
        """Convert to an Arrow string array. Rows must be valid UTF-8; this is not checked."""
        return self.to_binary().view(pa.string())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def _as_bytes(self) -> pa.Array:
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(column: pa.Array) -> np.ndarray:
    """Return the offsets of a column's lists within `column.flatten()`."""
    return lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def iter_block_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Yield slices that split rows into size-limited blocks, given each row's size in bytes."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + BLOCK_ROWS)
        yield slice(start, stop)
        start = stop


def release_arrow_memory() -> None:
    """Release memory Arrow has pooled from earlier batches and tasks, as numpy cannot reuse it."""
    pa.default_memory_pool().release_unused()


def trim_heap() -> None:
    """Release unused Arrow and glibc memory, which a reused worker would hold until the job ends.

    This is more expensive than `release_arrow_memory`, as numpy must then allocate new pages.
    """
    release_arrow_memory()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices that split a string or binary column into size-limited blocks."""
    release_arrow_memory()
    return iter_block_slices(pc.binary_length(texts).fill_null(0).to_numpy())


def rechunk_columns(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split a stream of string columns into size-limited blocks."""
    return (texts[block] for texts in columns for block in iter_text_slices(texts))


def rechunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a stream of record batches into blocks based on the size of the `text` column."""
    return (
        batch[block] for batch in batches for block in iter_text_slices(batch["text"])
    )


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
