"""Split texts into overlapping passages so that identical windows are always assigned to the same shard.

Every window of ``min_bytes`` has an *anchor*: its lowest-ranked fixed-length substring (a minimizer;
Roberts et al., 2004). The anchor depends only on the window's own bytes, so identical windows have the
same anchor at the same offset. A *passage* is a run of consecutive windows that share an anchor.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

ANCHOR_BYTES = 13
ANCHOR_BUCKET_BITS = 22

_HEADER_FIELDS = [
    ("doc_id", "<i8"),
    ("variant", "<i8"),
    ("start", "<i4"),
    ("phase", "u1"),
    ("windows", "u1"),
]
HEADER_DTYPE = np.dtype(_HEADER_FIELDS)

_SPAN_BYTES = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


@dataclass(frozen=True)
class PassageParams:
    """Passage layout parameters derived from the minimum duplicate length to detect."""

    min_bytes: int

    def __post_init__(self):
        if self.min_bytes <= ANCHOR_BYTES:
            raise ValueError(
                f"A repeat is longer than {ANCHOR_BYTES} bytes, not {self.min_bytes}."
            )

    @property
    def stride(self) -> int:
        """Gap between the suffixes indexed at and before an anchor. One starts in each window's first ``stride`` bytes."""
        return min((self.min_bytes - ANCHOR_BYTES + 1) // 2, 127)

    @property
    def max_windows(self) -> int:
        """Number of candidate anchor positions in a window, and therefore the maximum windows per passage."""
        return 2 * self.stride

    @property
    def depth(self) -> int:
        """Number of bytes of its indexed suffix that every window is guaranteed to contain."""
        return self.min_bytes - self.stride + 1

    @property
    def width(self) -> int:
        return self.min_bytes + self.max_windows - 1

    @cached_property
    def passage(self) -> np.dtype:
        """Record dtype of a passage: its location, first indexed suffix offset (``phase``) and zero-padded ``text``."""
        return np.dtype([*_HEADER_FIELDS, ("text", "u1", self.width)])

    def used(self, window_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding bytes in each passage's ``text``."""
        masks_by_count = (
            np.arange(self.width)
            < np.arange(self.max_windows + 1)[:, None] + self.min_bytes - 1
        )
        return masks_by_count.take(window_counts, axis=0)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the ``ANCHOR_BYTES`` bytes starting at each position."""
    count = len(data) - ANCHOR_BYTES + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    words = np.ndarray(
        len(data) - 7, "<u8", np.ascontiguousarray(data), strides=1
    ).copy()
    hashes = words[:count] * _HASH_MULTIPLIERS[0]
    return ((hashes ^ (hashes >> 32)) + words[-count:]) * _HASH_MULTIPLIERS[1]


def anchor_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map each anchor hash to a bucket index, used to look up frequent anchors."""
    return (hashes >> (64 - ANCHOR_BUCKET_BITS)).view(np.int64)


def extract_passages(
    data: np.ndarray, offsets: np.ndarray, params: PassageParams, is_common: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passages of the texts delimited by ``offsets``, with each passage's row index and anchor hash.

    Anchors whose bucket is flagged in ``is_common`` rank last, to avoid shard skew from the windows
    around a frequent phrase. This affects only how windows are grouped, never which windows are produced.
    """
    empty = [np.empty(0, np.int64)] * 3 + [np.empty(0, np.uint64)]
    starts, counts, anchors, hashes = map(
        np.concatenate, zip(empty, *_iter_window_runs(data, offsets, params, is_common))
    )
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + params.min_bytes <= offsets[row_idx + 1]
    starts = starts[in_bounds]
    row_idx = row_idx[in_bounds]

    passages = np.zeros(len(starts), params.passage)
    passages["start"] = starts - offsets[row_idx]
    passages["phase"] = (anchors[in_bounds] - starts) % params.stride
    passages["windows"] = counts[in_bounds]
    texts = sliding_window_view(np.pad(data, (0, params.width)), params.width)[starts]
    passages["text"] = np.multiply(
        texts, params.used(passages["windows"]).view(np.uint8), out=texts
    )
    return passages, row_idx, hashes[in_bounds]


def pack_headers(passages: np.ndarray) -> bytes:
    """Serialize and compress the passage headers (every field except ``text``)."""
    return zstandard.compress(_byte_planes(passages).tobytes(), 1)


def pack_blocks(
    passages: np.ndarray, starts: Sequence[int], params: PassageParams
) -> Iterator[tuple[bytes, bytes]]:
    """Split passages into blocks at ``starts`` and yield each block's compressed headers and texts."""
    compress = zstandard.ZstdCompressor(1).compress
    planes = _byte_planes(passages).copy()
    text = passages["text"][params.used(passages["windows"])]
    text_starts = np.append(
        0, np.cumsum(passages["windows"].astype(np.int64) + params.min_bytes - 1)
    )
    for start, end in pairwise([*starts, len(passages)]):
        yield compress(planes[:, start:end].tobytes()), compress(
            text[text_starts[start] : text_starts[end]]
        )


def unpack_headers(packed: Iterable[bytes]) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(data, np.uint8).reshape(HEADER_DTYPE.itemsize, -1)
        for data in [b"", *map(decompress, packed)]
    ]
    return np.frombuffer(np.hstack(planes).T.tobytes(), HEADER_DTYPE)


def unpack_blocks(
    packed_headers: Iterable[bytes],
    packed_texts: Iterable[bytes],
    params: PassageParams,
) -> np.ndarray:
    """Decompress blocks into a single array of passages, preserving their order."""
    headers = unpack_headers(packed_headers)
    text = b"".join(map(zstandard.ZstdDecompressor().decompress, packed_texts))
    passages = np.zeros(len(headers), params.passage)
    passages[list(HEADER_DTYPE.names)] = headers
    passages["text"][params.used(headers["windows"])] = np.frombuffer(text, np.uint8)
    return passages


def _byte_planes(passages: np.ndarray) -> np.ndarray:
    """Transpose the headers into one row per byte offset, which compresses better than whole headers."""
    return (
        passages.view(np.uint8)
        .reshape(-1, passages.itemsize)[:, : HEADER_DTYPE.itemsize]
        .T
    )


def _iter_window_runs(
    data: np.ndarray, offsets: np.ndarray, params: PassageParams, is_common: np.ndarray
) -> Iterator[tuple]:
    """Yield the start, window count, anchor position and anchor hash of each run of windows, one span at a time."""
    text_bounds = np.sort(np.concatenate([offsets, offsets - params.min_bytes + 1]))
    n_windows = len(data) - params.min_bytes + 1
    for start in range(0, n_windows, _SPAN_BYTES):
        count = min(_SPAN_BYTES, n_windows - start)
        hashes = anchor_hashes(data[start : start + count + params.min_bytes - 1])
        ranks = (hashes >> 1) & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        ranks[is_common.take(anchor_buckets(hashes))] |= np.uint64(1 << 63)
        anchors = (
            _sliding_minimum(ranks, params.max_windows)[:count] & _POSITION_MASK
        ).view(np.int64)

        is_boundary = np.ones(count + 1, bool)
        np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1:-1])
        is_boundary[
            text_bounds[slice(*np.searchsorted(text_bounds, [start, start + count]))]
            - start
        ] = True
        run_bounds = np.flatnonzero(is_boundary)
        run_anchors = anchors[run_bounds[:-1]]
        yield start + run_bounds[:-1], np.diff(run_bounds), start + run_anchors, hashes[
            run_anchors
        ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
