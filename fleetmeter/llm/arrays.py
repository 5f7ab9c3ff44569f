"""Flat views of Arrow columns, stored as one array of values plus row offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


class Ragged(NamedTuple):
    """A ragged array in which row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def as_binary(self) -> pa.Array:
        """Return an Arrow binary array holding each row's raw bytes."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows in the given order, without building a per-value index."""
        _, offsets, data = self.as_binary().take(indices).buffers()
        bounds = (
            np.frombuffer(offsets, np.int64, len(indices) + 1) // self.values.itemsize
        )
        return Ragged(np.frombuffer(data or b"", self.values.dtype, bounds[-1]), bounds)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build a ragged array with one row of `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return Ragged(positions, bounds)


def to_string_array(column: ArrowColumn) -> pa.LargeStringArray:
    """Convert a column to a contiguous string array, replacing nulls with empty strings."""
    texts = column.cast(pa.large_string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def utf8_bytes(column: ArrowColumn) -> Ragged:
    """Return the UTF-8 bytes of each string."""
    return raw_bytes(to_string_array(column))


def raw_bytes(column: ArrowColumn) -> Ragged:
    """Return the bytes of each value in a string or binary column, which must not contain nulls."""
    values = column.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def split_words(column: ArrowColumn) -> tuple[pa.Array, Ragged]:
    """Tokenize on ASCII whitespace, returning the vocabulary and each text's words as vocabulary indices."""
    tokens = pc.ascii_split_whitespace(to_string_array(column))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(non_empty).dictionary_encode()
    return words.dictionary, Ragged(
        words.indices.to_numpy(),
        lengths_to_bounds(non_empty)[tokens.offsets.to_numpy()],
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
