"""A block of the co-occurrence matrix in compressed sparse row (CSR) format, for kernels inside Spark tasks."""

from typing import NamedTuple

import numpy as np

from tastemap.functions.arrays import search_sorted_ids


class SparseRows(NamedTuple):
    """CSR matrix whose ``columns`` index the sorted ``column_ids``. Unknown ids map to a final, empty sentinel row."""

    row_ids: np.ndarray
    row_starts: np.ndarray
    row_lengths: np.ndarray
    column_ids: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def find(self, ids: np.ndarray) -> np.ndarray:
        """Return the row index of each id, using the sentinel row for unknown ids."""
        rows, found = search_sorted_ids(self.row_ids, ids)
        return np.where(found, rows, len(self.row_ids))

    def products(
        self, rows: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``column + offset`` and ``value * weight`` for each entry of ``rows``, given per-row parameters."""
        lengths = self.row_lengths[rows]
        ends = np.cumsum(lengths)
        entry_indices = np.arange(lengths.sum()) + np.repeat(
            self.row_starts[rows] - (ends - lengths), lengths
        )
        output_indices = np.repeat(offsets, lengths) + self.columns.take(entry_indices)
        return output_indices, np.repeat(weights, lengths) * self.values.take(
            entry_indices
        )


def build_sparse_rows(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, column_ids: np.ndarray
) -> SparseRows:
    """Build a CSR matrix from COO entries, where ``rows`` are row ids and ``columns`` index into ``column_ids``."""
    order = np.argsort(rows, kind="stable")
    row_ids, starts, lengths = np.unique(
        rows[order], return_index=True, return_counts=True
    )
    entries = columns[order].astype(np.int32), values[order].astype(np.float64)
    return SparseRows(
        row_ids, np.append(starts, 0), np.append(lengths, 0), column_ids, *entries
    )
