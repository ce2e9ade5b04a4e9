"""Zero-copy conversions between Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_lists(
    lists: pa.ListArray, group_offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the lists between consecutive ``group_offsets`` into one list per group."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def lookup_vocabulary_indices(
    vocabulary: pa.Array | pa.ChunkedArray, words: pa.Array
) -> np.ndarray:
    """Return each word's index in a large ``vocabulary``, or -1 if absent. ``words`` must be distinct."""
    matches = pc.index_in(vocabulary, words).fill_null(-1).to_numpy()
    indices = np.full(len(words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` totals less than ``max_bytes`` in each, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, start_indices = np.unique(
            (np.cumsum(sizes) - sizes) // max_bytes, return_index=True
        )
        for start, end in pairwise([*start_indices, len(batch)]):
            yield batch.slice(start, end - start)
