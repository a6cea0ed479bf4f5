"""Vectorized shingling and SuperMinHash signatures (Ertl, "SuperMinHash", 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastemap.functions.arrays import GOLDEN_RATIO_64, mix64
from tastemap.llm.words import (
    find_words,
    flatten_bytes,
    hash_spans,
    offsets_to_segment_ids,
)

# Signature values are fixed-point numbers: an integer rank followed by this many fractional bits.
_FRACTION_BITS = 40
_UNSET = np.iinfo(np.int64).max

# Bounds memory use: each element in a batch needs one byte per slot for its permutation.
_BATCH_ELEMENTS = 1 << 15


@dataclass(frozen=True)
class ShingleSets:
    """One set of sorted 64-bit shingle hashes per text, stored in a single flat array."""

    elements: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.elements[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return the distinct shingles of ``shingle_size`` consecutive words in each text.

    A shorter text yields one shingle, and a text with no words yields none. Words are split on ASCII whitespace,
    and only A-Z are lowercased.
    """
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, ends = find_words((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    word_hashes = np.concatenate(
        [hash_spans(data, starts, ends), np.zeros(shingle_size, np.uint64)]
    )
    word_offsets = np.searchsorted(starts, offsets)
    row_ids = offsets_to_segment_ids(word_offsets)
    remaining_words = word_offsets[1:][row_ids] - np.arange(len(row_ids))

    shingles = np.zeros(len(row_ids), np.uint64)
    for i in range(shingle_size):
        shingles *= GOLDEN_RATIO_64
        shingles += word_hashes[i : i + len(row_ids)] * (remaining_words > i)
    is_complete = (
        remaining_words >= np.minimum(np.diff(word_offsets), shingle_size)[row_ids]
    )
    shingles = mix64(shingles[is_complete])
    row_ids = row_ids[is_complete]

    for text_shingles in np.split(
        shingles, np.searchsorted(row_ids, np.arange(1, len(texts)))
    ):
        text_shingles.sort()
    is_first = np.ones(len(shingles), dtype=bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (row_ids[1:] != row_ids[:-1])
    return ShingleSets(
        shingles[is_first],
        np.searchsorted(row_ids[is_first], np.arange(len(texts) + 1)),
    )


def compute_signatures(shingle_sets: ShingleSets, n_slots: int) -> np.ndarray:
    """Compute one signature of ``n_slots`` values (at most 256) per set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.

    Each element generates its own permutation of the slots and assigns the k-th slot rank k plus a random fraction;
    each slot keeps the minimum. Because an element uses each rank only once, the estimate has lower variance than
    with independent MinHash values. Processing of a set stops early once higher ranks cannot improve any slot.
    """
    signatures = np.full((len(shingle_sets), n_slots), _UNSET)
    all_set_ids = offsets_to_segment_ids(shingle_sets.bounds)
    seeds = GOLDEN_RATIO_64 * np.arange(1, n_slots + 1, dtype=np.uint64)
    for start in range(0, len(all_set_ids), _BATCH_ELEMENTS):
        elements, set_ids = (
            values[start : start + _BATCH_ELEMENTS]
            for values in (shingle_sets.elements, all_set_ids)
        )
        permutations = np.tile(np.arange(n_slots, dtype=np.uint8), len(elements))
        cursors = n_slots * np.arange(len(elements))
        for rank, seed in enumerate(seeds):
            hashes = mix64(elements + seed)
            swap_indices = cursors + (
                (hashes >> _FRACTION_BITS).view(np.int64) * (n_slots - rank)
                >> 64 - _FRACTION_BITS
            )
            candidates = (
                hashes.view(np.int64) & (1 << _FRACTION_BITS) - 1
                | rank << _FRACTION_BITS
            )
            np.minimum.at(
                signatures.ravel(),
                set_ids * n_slots + permutations[swap_indices],
                candidates,
            )
            permutations[swap_indices] = permutations[cursors]
            can_improve = (
                signatures[set_ids[0] : set_ids[-1] + 1].max(axis=1) >> _FRACTION_BITS
                > rank
            )
            active = np.flatnonzero(can_improve[set_ids - set_ids[0]])
            if not len(active):
                break
            elements = elements[active]
            set_ids = set_ids[active]
            cursors = cursors[active] + 1
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, using a different seed per band."""
    keys = GOLDEN_RATIO_64 * np.arange(1, n_bands + 1, dtype=np.uint64)
    for slot_values in np.hsplit(
        signatures.view(np.uint64), signatures.shape[1] // n_bands
    ):
        keys = mix64(keys ^ slot_values)
    return keys.view(np.int64)
