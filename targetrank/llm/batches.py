"""Executor-side helpers for processing Arrow batches as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordBatch(NamedTuple):
    """Words from a batch of texts, where text i has the words ``values[bounds[i]:bounds[i + 1]]``.

    ``values`` holds each word's bytes, and ``starts`` holds its byte offset in the concatenated texts.
    """

    values: pa.Array
    starts: np.ndarray
    bounds: np.ndarray


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with roughly ``max_bytes`` of ``text`` each, to limit task memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise hold this memory through all later stages.
    pa.default_memory_pool().release_unused()


def as_objects(column: pa.Array) -> np.ndarray:
    """Convert a column to an object array: bytes for a binary column, NumPy arrays for a list column."""
    return column.to_numpy(zero_copy_only=False)


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column where row i contains the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    bytes_per_value = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        np.asarray(bounds, np.int64) * bytes_per_value,
        np.ascontiguousarray(values).ravel(),
    ]
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return packed.cast(pa.binary())


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row bounds of a binary column. Inverse of :func:`pack_binary`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer((data or b"")[bounds[0] : bounds[-1]], dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def split_words(texts: pa.Array) -> WordBatch:
    """Split each text into words on ASCII whitespace."""
    data, text_bounds = unpack_binary(texts, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return WordBatch(
        pack_binary(data[in_word], sizes_to_bounds(inclusive_ends + 1 - starts)),
        starts,
        np.searchsorted(starts, text_bounds),
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to bounds: the start offset of each row, followed by the end offset of the last."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list column where row i contains ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray) -> pa.Array:
    """Build a struct column from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
