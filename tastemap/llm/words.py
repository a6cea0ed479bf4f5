"""Word splitting, hashing and caching for texts stored as flat UTF-8 byte arrays.

In this module, ``offsets`` split a flat array into contiguous segments: segment ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemap.functions.arrays import GOLDEN_RATIO_64, mix64

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)

_CACHE_SLOT_BITS = 22
_CACHE_BYTES = 64 << 20


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a flat array of any numeric dtype to an Arrow binary array with one value per segment."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_words(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of True in ``word_mask``. Runs never cross text boundaries."""
    is_continuation = np.zeros(len(word_mask) + 1, dtype=bool)
    is_continuation[1:-1] = word_mask[:-1] & word_mask[1:]
    is_continuation[offsets] = False
    return (
        np.flatnonzero(word_mask & ~is_continuation[:-1]),
        np.flatnonzero(word_mask & ~is_continuation[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span by summing position-dependent hashes of its 8-byte lanes."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    lanes = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_lanes(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (lanes[pos] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
            ^ (remaining.view(np.uint64) * GOLDEN_RATIO_64)
        )

    sizes = ends - starts
    hashes = hash_lanes(starts, sizes)
    long_span_ids = np.flatnonzero(sizes > 8)
    offsets = sizes_to_offsets((sizes[long_span_ids] - 1) >> 3)
    segment_ids = offsets_to_segment_ids(offsets)
    span_ids = long_span_ids[segment_ids]
    byte_offsets = 8 * (np.arange(1, offsets[-1] + 1) - offsets[segment_ids])
    np.add.at(
        hashes,
        span_ids,
        hash_lanes(starts[span_ids] + byte_offsets, sizes[span_ids] - byte_offsets),
    )
    return hashes


class _BinaryBuffer:
    """An append-only binary array whose first value is empty."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = bytearray(8)

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_bytes(values)
        self._offsets += (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class WordCache:
    """Vectorized cache for an expensive function that maps non-empty words to bytes.

    Words are looked up by hash and then compared in full, so collisions do not affect results. The cache is cleared
    when it is full.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = _CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(1 << _CACHE_SLOT_BITS, dtype=np.int32)
        self._words, self._values = _BinaryBuffer(), _BinaryBuffer()

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Split ``data`` into words at ``offsets`` and return each word's value, computing it on a cache miss."""
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        words = to_binary_array(data, offsets)
        slots = (
            hash_spans(data, offsets[:-1], offsets[1:]) >> (64 - _CACHE_SLOT_BITS)
        ).view(np.int64)
        entries = self._slots.take(slots)
        miss_indices = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), words)
        ).to_numpy()
        if len(miss_indices):
            new_words = pc.dictionary_encode(words.take(miss_indices))
            self._values.extend(self._compute(new_words.dictionary))
            entries[miss_indices] = self._slots[slots[miss_indices]] = (
                len(self._words) + new_words.indices.to_numpy()
            )
            self._words.extend(new_words.dictionary)
        return self._values.take(entries)
