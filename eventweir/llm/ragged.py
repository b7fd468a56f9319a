"""Ragged arrays: variable-length rows stored in one flat array for vectorized processing of text batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row i is `values[offsets[i]:offsets[i + 1]]`. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in zip(self.offsets, self.offsets[1:])
        ]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, indices: np.ndarray) -> np.ndarray:
        """Map indices into `values` to row indices."""
        return np.searchsorted(self.offsets, indices, side="right") - 1

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> tuple[Ragged, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within that row."""
        ordered = Ragged(self.values.copy(), self.offsets)
        for row in ordered.rows():
            row.sort()
        is_first = np.ones(len(self.values), bool)
        is_first[1:] = ordered.values[1:] != ordered.values[:-1]
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return ordered.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def from_lengths(values: np.ndarray, lengths: np.ndarray) -> Ragged:
    return Ragged(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))


def from_lists(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert numeric Arrow lists to a ragged array. Null lists become empty rows."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return from_lengths(
        lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build a row `start, start + 1, ...` of the given length for each start."""
    offsets = np.cumsum(lengths) - lengths
    return from_lengths(
        np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths), lengths
    )


def raw_bytes(texts: pa.Array) -> Ragged:
    """Return the bytes of an Arrow string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position as a little-endian integer, zero-padding past the end."""
    return as_strided(
        np.pad(data, (0, 8))[:8].view("<u8"), shape=(len(data),), strides=(1,)
    )


def to_binary(rows: Ragged, data_type: pa.DataType = pa.binary()) -> pa.Array:
    """Convert rows of bytes to an Arrow binary or string array without copying the values."""
    buffers = [
        None,
        pa.py_buffer(rows.offsets.astype(np.int32)),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(data_type, len(rows), buffers)


def code_points(texts: list[str]) -> Ragged:
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
    return from_lengths(points, np.fromiter(map(len, texts), np.int64, len(texts)))
