"""Vectorised building blocks for the kernels that run on Arrow batches inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a 2-D NumPy array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a 2-D NumPy array to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def search_sorted_ids(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each of ``ids`` in ``sorted_ids``, and a mask of the ids that were found."""
    if not len(sorted_ids):
        return np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=bool)
    indices = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    return indices, sorted_ids[indices] == ids


def find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each run of equal keys, and the run index of each element."""
    is_run_start = np.ones(len(keys), dtype=bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_run_start = int(np.searchsorted(keys, keys[-1]))
        if last_run_start or (buffered and buffered[-1][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*buffered, batch[:last_run_start]])
            buffered = []
        buffered.append(batch[last_run_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def slabs(keys: np.ndarray, costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices aligned to key runs. Each costs at most ``budget`` plus the cost of its last run."""
    run_starts, _ = find_key_runs(keys)
    prefix_costs = (np.cumsum(costs) - costs)[run_starts]
    boundaries = [*run_starts[find_key_runs(prefix_costs // budget)[0]], len(keys)]
    return map(slice, boundaries, boundaries[1:])


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of each group's top ``k`` scores.

    ``groups`` must be 0-based group indices in ascending order. Ties are broken by input order.
    """
    candidates = _prefilter_top_k(groups, scores, k)
    sorted_indices = candidates[np.lexsort((-scores[candidates], groups[candidates]))]
    run_starts, run_indices = find_key_runs(groups[sorted_indices])
    ranks = np.arange(1, len(sorted_indices) + 1) - run_starts[run_indices]
    return sorted_indices[ranks <= k], ranks[ranks <= k].astype(np.int32)


def top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, columns and ranks of each row's top ``k`` scores above ``-inf``, with ties in column order."""
    thresholds = np.partition(scores, -k)[:, [-k]] if scores.shape[1] > k else -np.inf
    rows, columns = np.nonzero(scores >= np.fmax(thresholds, np.finfo(float).min))
    top_indices, ranks = top_k_per_group(rows, scores[rows, columns], k)
    return rows[top_indices], columns[top_indices], ranks


def _prefilter_top_k(groups: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of top-k candidates, pruning most other scores without sorting.

    Each group is split round-robin into buckets. The k-th largest bucket maximum is a lower bound on the group's
    k-th largest score.
    """
    n_buckets = 1 << (2 * k).bit_length()
    if not len(scores) or len(scores) <= n_buckets * (groups[-1] + 1):
        return np.arange(len(scores))
    bucket_maxima = np.full(n_buckets * (groups[-1] + 1), -np.inf)
    np.maximum.at(
        bucket_maxima,
        groups * n_buckets + (np.arange(len(scores)) & (n_buckets - 1)),
        scores,
    )
    thresholds = np.partition(bucket_maxima.reshape(-1, n_buckets), -k)[:, -k]
    return np.flatnonzero(~(scores < thresholds.take(groups)))
