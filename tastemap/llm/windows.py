"""Sliding windows of the minimum duplicate length, and signatures for finding candidate duplicates.

A window's *signature* is the minimum hash of its half-width subwindows (winnowing). It depends only on the window's
content, so all duplicates share a signature regardless of their byte length. Adjacent windows usually share one too,
so a text has far fewer signatures than windows.
"""

from collections.abc import Iterator

import numpy as np
import xxhash

from tastemap.functions.arrays import GOLDEN_RATIO_64, mix64
from tastemap.llm.gear import rolling_reduce

# Duplicates of at least this many bytes are removed regardless of word count, to handle scripts written without spaces.
BYTE_WINDOW_SIZE = 1000

# A partial word at either end of a duplicate span is trimmed from the span if whitespace is within this many bytes.
WORD_BYTES = 48

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_REPEATED_BYTE_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(bytes([n]) * BYTE_WINDOW_SIZE) for n in range(256)],
    np.uint64,
)


def compute_signatures(
    data: bytes, min_words: int, excluded_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return the signatures of windows not covered by ``excluded_spans``.

    A signature selected at more than one position is listed exactly twice.
    """
    selected = [np.empty(0, np.uint64)]
    for starts, ends, half_hashes, min_hashes in _iter_windows(data, min_words):
        padding = np.zeros(len(half_hashes) - len(min_hashes), np.uint64)
        masked_hashes = np.concatenate(
            [padding, min_hashes * _is_uncovered(starts, ends, excluded_spans), padding]
        )
        selected.append(
            half_hashes[
                rolling_reduce(np.maximum, masked_hashes, len(padding) + 1)
                == half_hashes
            ]
        )
    signatures = np.sort(np.concatenate(selected).view(np.int64))
    return np.concatenate(
        [signatures[:2], signatures[2:][signatures[2:] != signatures[:-2]]]
    )


def digest_windows(
    data: bytes,
    min_words: int,
    excluded_spans: list[tuple[int, int]],
    candidate_signatures: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return starts, ends and digests of windows with a candidate signature that are not covered by ``excluded_spans``.

    A fourth array flags windows that duplicate an earlier one in the text. Byte windows consisting of a single
    repeated byte are not flagged, so that such a run does not match itself.
    """
    spans = [np.empty((2, 0), np.int64)]
    for starts, ends, _, min_hashes in _iter_windows(data, min_words):
        mask = np.isin(min_hashes.view(np.int64), candidate_signatures) & _is_uncovered(
            starts, ends, excluded_spans
        )
        spans.append(np.array([starts[mask], ends[mask]]))
    starts, ends = np.concatenate(spans, axis=1)
    windows = map(data.__getitem__, map(slice, starts.data, ends.data))
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, windows), np.uint64, len(starts)
    )
    is_duplicate = ~np.isin(digests, _REPEATED_BYTE_HASHES)
    is_duplicate[np.unique(digests, return_index=True)[1]] = False
    return starts, ends, digests.view(np.int64), is_duplicate


def _iter_windows(data: bytes, min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield starts, ends, half-window hashes and signatures, first for word windows and then for byte windows.

    Byte windows are generated only for texts with long words or whitespace runs. In other texts, they would cover no
    words that the word windows miss.
    """
    byte_values = np.frombuffer(data, np.uint8)
    word_boundaries = np.flatnonzero(
        np.diff(_IS_SPACE.take(byte_values), prepend=True, append=True)
    )
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    if (num_windows := len(starts) - min_words + 1) > 0:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, data.split()), np.uint64, len(starts)
        )
        yield starts[:num_windows], ends[-num_windows:], *_winnow(hashes, min_words)
    if len(data) >= BYTE_WINDOW_SIZE:
        offsets = np.concatenate([[0], starts, [len(data)]])
        step = min(min_words, len(starts)) + 1
        if (offsets[step:] - offsets[:-step]).max() >= BYTE_WINDOW_SIZE or (
            ends - starts
        ).max() >= WORD_BYTES:
            indices = np.arange(len(data) - BYTE_WINDOW_SIZE + 1)
            yield indices, indices + BYTE_WINDOW_SIZE, *_winnow(
                mix64(byte_values + GOLDEN_RATIO_64), BYTE_WINDOW_SIZE
            )


def _winnow(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    half_width = (width + 1) // 2
    half_hashes = rolling_reduce(
        lambda left, right: left * GOLDEN_RATIO_64 ^ right, hashes, half_width
    )
    return half_hashes, rolling_reduce(np.minimum, half_hashes, width - half_width + 1)


def _is_uncovered(
    starts: np.ndarray, ends: np.ndarray, excluded_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of the windows that are not strictly contained in any single span.

    Containment is strict because a word at a span boundary may be part of a longer word in the source.
    """
    span_starts, span_ends = np.array([(-1, -1), *sorted(excluded_spans)]).T
    return (
        np.maximum.accumulate(span_ends)[np.searchsorted(span_starts, starts) - 1]
        <= ends
    )
