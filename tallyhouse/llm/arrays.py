"""NumPy and Arrow helpers for work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work on a text takes some tens of times its size, so a task handles this many bytes at once.
SLICE_BYTES = 1 << 21
_ROW_BYTES = 256


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty batches that hold about ``limit`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, stop in split_ranges_by_size(sizes, limit):
            yield batch.slice(start, stop - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Index ranges whose sizes, not counting each range's last, add up to less than ``limit``."""
    return find_equal_runs(lengths_to_offsets(sizes)[:-1] // limit)


def find_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The index range of every run of equal neighbours."""
    return pairwise([*np.flatnonzero(is_run_start(values)).tolist(), len(values)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them; the first always does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every length, joined together."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binary values, without a copy, and each value's offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``bytes_of``; the offsets count items of ``data``, whatever their width."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """One list for each row of the matrix."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of ``width`` numbers for each list, the shorter lists filled up with zeros."""
    values = pc.list_flatten(lists).to_numpy()
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed ``uint64`` for each integer: the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


class Tokens(NamedTuple):
    """The tokens of several texts, in order, as positions in a vocabulary of their own."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    per_row: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> Tokens:
        """From one list of strings for each text. Empty strings aren't tokens."""
        flat = lists.flatten()
        filled = pc.binary_length(flat).to_numpy() > 0
        encoded = flat.filter(filled).dictionary_encode()
        rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())[
            filled
        ]
        per_row = np.bincount(rows, minlength=len(lists))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows, per_row)


def tokenize_words(texts: pa.Array) -> Tokens:
    """The runs between ASCII white space, with A to Z in lower case."""
    return Tokens.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def count_per_row(rows: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs of row and 32-bit code, in order: their rows, codes and counts."""
    pairs = np.sort(rows << 32 | codes)
    firsts = np.flatnonzero(is_run_start(pairs))
    return (
        pairs[firsts] >> 32,
        pairs[firsts] & 0xFFFFFFFF,
        np.diff(firsts, append=len(pairs)),
    )
