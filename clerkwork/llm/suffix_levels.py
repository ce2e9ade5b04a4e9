"""Per-shard suffix arrays, maintained as a logarithmic family (Bentley and Saxe, 1980).

The arrays are sparse (Grabowski and Raniszewski, 2015): for each passage they index the one or two
suffixes that start in the first ``stride`` bytes of its windows, sorted by their first ``depth``
bytes. Identical windows contain identical suffixes, so no duplicate is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from clerkwork.llm.passages import HEADER_DTYPE, PassageParams

_PASSAGES_PER_BATCH = 20_000


@dataclass(frozen=True)
class Level:
    """A suffix array over ``batches`` batches, with suffix ``positions`` in the shard's text and their ``prefixes``."""

    batches: int
    positions: np.ndarray
    prefixes: np.ndarray

    def merge(self, other: "Level") -> "Level":
        # A stable sort finds the two sorted runs and merges them in linear time.
        prefixes = np.concatenate([self.prefixes, other.prefixes])
        order = prefixes.argsort(kind="stable")
        positions = np.concatenate([self.positions, other.positions])
        return Level(
            self.batches + other.batches, positions.take(order), prefixes.take(order)
        )

    def long_matches(self) -> np.ndarray:
        """Return the positions of suffixes whose entire prefix matches that of an adjacent suffix."""
        match_indices = np.flatnonzero(self.prefixes[1:] == self.prefixes[:-1])
        return self.positions.take(np.concatenate([match_indices, match_indices + 1]))


class LevelFamily:
    """Suffix array levels over a shard's ``passages``, largest first, with a mask of those ``matched`` so far."""

    def __init__(self, passages: np.ndarray, params: PassageParams):
        self.passages = passages
        self.geometry = params
        self.levels: list[Level] = []
        self.matched = np.zeros(len(passages), bool)

    def restore(self, num_batches: int, positions: np.ndarray) -> None:
        """Restore a level from previously sorted suffix positions."""
        self.levels.append(Level(num_batches, positions, self._prefixes(positions)))

    def add(self, passage_indices: np.ndarray) -> None:
        """Build a suffix array for the given passages, scan it against every level, and merge levels of equal size."""
        new_level = self._suffix_array(passage_indices)
        for level in map(new_level.merge, self.levels) if self.levels else [new_level]:
            self.matched[level.long_matches() // self.geometry.width] = True
        while self.levels and self.levels[-1].batches == new_level.batches:
            new_level = self.levels.pop().merge(new_level)
        self.levels.append(new_level)

    def repeats(self) -> np.ndarray:
        """Compare matched passages bytewise and return runs of windows that also occur under a smaller ``doc_id``."""
        matched = self.passages.take(np.flatnonzero(self.matched))
        is_duplicate = is_later_duplicate(matched)
        return np.concatenate(
            [
                extract_headers(matched[is_duplicate]),
                _find_duplicate_windows(matched[~is_duplicate], self.geometry),
            ]
        )

    def _suffix_array(self, passage_indices: np.ndarray) -> Level:
        phases = self.passages["phase"][passage_indices]
        first_positions = passage_indices * self.geometry.width + phases
        second_positions = (
            first_positions[self.passages["windows"][passage_indices] > phases + 1]
            + self.geometry.stride
        )
        positions = np.concatenate([first_positions, second_positions])
        prefixes = self._prefixes(positions)
        order = prefixes.argsort()
        return Level(1, positions.take(order), prefixes.take(order))

    def _prefixes(self, positions: np.ndarray) -> np.ndarray:
        suffixes = sliding_window_view(
            self.passages["text"], self.geometry.depth, axis=1
        )
        return (
            suffixes[np.divmod(positions, self.geometry.width)]
            .view(f"S{self.geometry.depth}")
            .ravel()
        )


def is_later_duplicate(passages: np.ndarray) -> np.ndarray:
    """Return a mask of the passages that duplicate a passage with a smaller ``doc_id``."""
    # Include the window count (the last header byte) to distinguish padding from real zero bytes.
    contents = passages.view(np.uint8).reshape(-1, passages.itemsize)[
        :, HEADER_DTYPE.itemsize - 1 :
    ]
    return _has_earlier_duplicate(contents, passages["doc_id"])


def deduplicate_passages(passages: np.ndarray) -> np.ndarray:
    """Deduplicate passages by header, dropping the copies extracted from duplicate input rows."""
    return passages.take(
        np.unique(
            extract_headers(passages).view(f"S{HEADER_DTYPE.itemsize}"),
            return_index=True,
        )[1]
    )


def extract_headers(passages: np.ndarray) -> np.ndarray:
    return passages[list(HEADER_DTYPE.names)].astype(HEADER_DTYPE)


def _find_duplicate_windows(passages: np.ndarray, params: PassageParams) -> np.ndarray:
    windows = sliding_window_view(passages["text"], params.min_bytes, axis=1)
    is_valid = np.arange(params.max_windows) < passages["windows"][:, None]
    is_duplicate = np.zeros_like(is_valid)
    # Identical windows have the same checksum, so a large shard can be compared one checksum bucket at a time.
    num_buckets = min(len(passages) // _PASSAGES_PER_BATCH + 1, 255)
    bucket_ids = windows.sum(axis=2, dtype=np.uint8) % num_buckets
    for bucket in range(num_buckets):
        rows, offsets = np.nonzero(is_valid & (bucket_ids == bucket))
        is_duplicate[rows, offsets] = _has_earlier_duplicate(
            windows[rows, offsets], passages["doc_id"][rows]
        )

    rows, boundaries = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    runs = extract_headers(passages).take(rows[::2])
    runs["start"] += boundaries[::2]
    runs["windows"] = boundaries[1::2] - boundaries[::2]
    return runs


def _has_earlier_duplicate(byte_rows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the byte rows for which an identical row has a smaller id."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(byte_rows))]
    groups = pa.Array.from_buffers(
        pa.binary(byte_rows.shape[1]), len(byte_rows), buffers
    ).dictionary_encode()
    group_ids = groups.indices.to_numpy().astype(np.intp)
    doc_ids = np.ascontiguousarray(doc_ids)
    min_doc_ids = np.full(len(groups.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids] < doc_ids
