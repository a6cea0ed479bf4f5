"""Content-defined chunking with a gear rolling hash (Xia et al., "FastCDC", 2016).

A chunk boundary is placed wherever the hash is the minimum of a sliding window (winnowing; Schleimer et al., 2003).
Unlike a bitmask test, this bounds the chunk size independently of earlier boundaries, so an insertion only affects
nearby boundaries.
"""

from collections.abc import Callable

import numpy as np
import xxhash

from tastemap.functions.arrays import GOLDEN_RATIO_64, mix64

# The hash at each offset depends on the 32 bytes ending there, one per bit of the hash.
_HASH_WINDOW_BYTES = 32
_GEAR_TABLE = mix64(GOLDEN_RATIO_64 * np.arange(1, 257, dtype=np.uint64)).astype(
    np.uint32
)

# Maximum chunk size in bytes. The average is about half of this.
_WINDOW = 96

# The digest of a short chunk also covers the bytes after it, to avoid false matches on a few common words.
_MIN_DIGEST_CHUNK_BYTES = 32

# Duplicate passages of at least this length always share a chunk, regardless of the surrounding text.
GUARANTEED_MATCH_BYTES = _HASH_WINDOW_BYTES + 2 * _WINDOW


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << 1) + gear[byte]`` at every byte offset."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    span = 1
    while span < _HASH_WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


def find_chunk_starts(data: bytes) -> np.ndarray:
    """Return the chunk start offsets of ``data``, beginning with 0. Runs of equal bytes are not split at every byte."""
    if len(data) < _WINDOW:
        return np.zeros(1, np.int64)
    hashes = compute_gear_hashes(data)
    padding = np.zeros(_WINDOW - 1, np.uint32)
    minima = np.concatenate(
        [padding, rolling_reduce(np.minimum, hashes, _WINDOW), padding]
    )
    boundaries = (
        np.flatnonzero(rolling_reduce(np.maximum, minima, _WINDOW)[1:] == hashes[1:])
        + 1
    )
    keep_mask = np.ones(len(boundaries), dtype=bool)
    keep_mask[1:] = (boundaries[1:] - boundaries[:-1] > 1) | (
        hashes[boundaries[1:]] != hashes[boundaries[:-1]]
    )
    return np.concatenate([[0], boundaries[keep_mask]])


def digest_chunks(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each chunk, returning the start and end offsets of the hashed byte ranges and their digests."""
    starts = find_chunk_starts(data)
    ends = np.maximum(
        np.append(starts[1:], len(data)), starts + _MIN_DIGEST_CHUNK_BYTES
    )
    starts = starts[ends <= len(data)]
    ends = ends[ends <= len(data)]
    chunks = map(data.__getitem__, map(slice, starts.data, ends.data))
    return (
        starts,
        ends,
        np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(starts)).view(
            np.int64
        ),
    )


def rolling_reduce(
    reducer: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values. Subranges may overlap, so ``reducer`` must be idempotent."""
    span = 1
    while step := min(span, width - span):
        values = reducer(values[:-step], values[step:])
        span += step
    return values
