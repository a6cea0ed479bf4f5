"""An M-tree (Ciaccia, Patella and Zezula, VLDB 1997) for the largest inner products of integer vectors.

An inner product is no metric. Each stored vector therefore gets one more component, which brings all of them to
the same length; queries get a zero there. The larger the product, the smaller the Euclidean distance. Distances
only prune: results are ranked by exact 64-bit products.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tastemap.functions.arrays import find_key_runs, to_list_array, to_matrix

ENTRY_SCHEMA = "page int, child int, vec_id bigint, vector array<bigint>, radius double, parent_distance double"

_OBJECT, _EMPTY = -1, -2
_NO_SCORE = np.iinfo(np.int64).min

# Search radii are widened by this fraction of the vector norms, well above the rounding error in a distance.
_TOLERANCE = 1e-6


def build_entries(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> pa.Table:
    """Bulk-load a balanced tree and return its entries. The last page holds the single root entry.

    An entry with a ``child`` page is a routing entry whose subtree lies within ``radius`` of its vector; the others
    are leaf entries holding the stored vectors. ``parent_distance`` is the distance to the parent routing entry.
    """
    points = _augment_vectors(vectors, _longest(vectors))
    point_indices = np.arange(len(ids))
    radii = np.zeros(len(ids))
    children = np.full(len(ids), _OBJECT)
    pages = []
    while not pages or len(point_indices) > 1:
        routing_entries = []
        for group in _split(
            points[point_indices], np.arange(len(point_indices)), page_size
        ):
            group_points = points[point_indices[group]]
            pivot_idx = _euclidean_distances(
                group_points, group_points.mean(axis=0)
            ).argmin()
            pivot_dists = _euclidean_distances(group_points, group_points[pivot_idx])
            routing_entries.append(
                (
                    point_indices[group[pivot_idx]],
                    (pivot_dists + radii[group]).max(),
                    len(pages),
                )
            )
            pages.append(
                (point_indices[group], radii[group], children[group], pivot_dists)
            )
        point_indices, radii, children = map(np.array, zip(*routing_entries))
    pages.append((point_indices, radii, children, np.zeros(1)))

    page_ids = np.repeat(
        np.arange(len(pages), dtype=np.int32), [len(page[0]) for page in pages]
    )
    point_indices, radii, children, parent_dists = map(np.concatenate, zip(*pages))
    columns = [
        page_ids,
        children.astype(np.int32),
        ids[point_indices],
        to_list_array(vectors[point_indices]),
        radii,
        parent_dists,
    ]
    return pa.table(
        columns,
        names=["page", "child", "vec_id", "vector", "radius", "parent_distance"],
    )


class MTree:
    """An M-tree with entries indexed by page and slot. ``comparisons`` counts vector comparisons across searches."""

    def __init__(self, entries: pa.Table, width: int) -> None:
        entries = entries.sort_by("page")
        pages = entries["page"].to_numpy()
        slots = np.arange(len(pages)) - find_key_runs(pages)[0][pages]

        def to_page_layout(values: np.ndarray, padding: int = 0) -> np.ndarray:
            padded = np.full(
                (pages[-1] + 1, slots.max() + 1, *values.shape[1:]),
                padding,
                values.dtype,
            )
            padded[pages, slots] = values
            return padded

        vectors = to_matrix(entries["vector"], width)
        self._longest = _longest(vectors)
        self._vectors = to_page_layout(vectors)
        self._children = to_page_layout(entries["child"].to_numpy(), _EMPTY)
        self._ids, self._radii, self._to_parent = (
            to_page_layout(entries[name].to_numpy())
            for name in ("vec_id", "radius", "parent_distance")
        )
        self.comparisons = 0

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, vector IDs and scores of each query's top ``k``. Ties go to the smaller ID.

        ``exclude_ids`` gives one ID per query to skip, to avoid self-matches. The search is best-first: each query has
        a priority queue of pages, ordered by lower-bound distance. In each step every query visits its closest page,
        until that page's lower bound exceeds the distance to its k-th best vector.
        """
        points = np.pad(queries.astype(float), ((0, 0), (0, 1)))
        sq_norm_sums = (points**2).sum(axis=1) + self._longest**2
        queue = np.full((len(queries), len(self._children)), np.inf)
        queue[:, -1] = 0
        pivot_dists = np.zeros(queue.shape)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        best_ids = np.zeros((len(queries), k), np.int64)
        search_radii = np.full(len(queries), np.finfo(float).max)
        active = np.arange(len(queries))

        while len(active := active[queue[active].min(axis=1) <= search_radii[active]]):
            pages = queue[active].argmin(axis=1)
            queue[active, pages] = np.inf
            # Prune entries with the triangle inequality, using only precomputed distances.
            lower_bounds = (
                np.abs(pivot_dists[active, pages][:, None] - self._to_parent[pages])
                - self._radii[pages]
            )
            children = np.where(
                lower_bounds <= search_radii[active, None],
                self._children[pages],
                _EMPTY,
            )

            rows, slots = np.nonzero(children >= 0)
            query_idx = active[rows]
            entry_idx = (pages[rows], slots)
            child_pages = children[rows, slots]
            pivot_dists[query_idx, child_pages] = _euclidean_distances(
                _augment_vectors(self._vectors[entry_idx], self._longest),
                points[query_idx],
            )
            queue[query_idx, child_pages] = (
                pivot_dists[query_idx, child_pages] - self._radii[entry_idx]
            )

            is_candidate = children == _OBJECT
            if exclude_ids is not None:
                is_candidate &= self._ids[pages] != exclude_ids[active, None]
            rows, slots = np.nonzero(is_candidate)
            scores = np.full(children.shape, _NO_SCORE)
            scores[rows, slots] = self._products(
                self._vectors[pages[rows], slots], queries[active[rows]], sq_norm_sums
            )
            self.comparisons += len(query_idx) + len(rows)

            rows = np.flatnonzero(
                (is_candidate & (scores >= best_scores[active, -1:])).any(axis=1)
            )
            query_idx = active[rows]
            scores = np.hstack([best_scores[query_idx], scores[rows]])
            ids = np.hstack([best_ids[query_idx], self._ids[pages[rows]]])
            order = np.lexsort((ids, ~scores))[:, :k]
            best_scores[query_idx], best_ids[query_idx] = (
                np.take_along_axis(values, order, 1) for values in (scores, ids)
            )
            filled_queries = query_idx[best_scores[query_idx, -1] != _NO_SCORE]
            kth_dists = np.sqrt(
                np.maximum(
                    sq_norm_sums[filled_queries]
                    - 2.0 * best_scores[filled_queries, -1],
                    0,
                )
            )
            search_radii[filled_queries] = kth_dists + _TOLERANCE * np.sqrt(
                sq_norm_sums[filled_queries]
            )

        result_idx = np.nonzero(best_scores != _NO_SCORE)
        return result_idx[0], best_ids[result_idx], best_scores[result_idx]

    @staticmethod
    def _products(
        vectors: np.ndarray, queries: np.ndarray, sq_norm_sums: np.ndarray
    ) -> np.ndarray:
        """Compute exact row-wise inner products, which are bounded by half the maximum of ``sq_norm_sums``."""
        if (
            sq_norm_sums.max() >= 2.0**63
            and (np.abs((vectors.astype(float) * queries).sum(axis=1)) >= 2.0**63).any()
        ):
            raise OverflowError(
                "An inner product does not fit in 64 bits; scale the vectors down."
            )
        return np.einsum("ij,ij->i", vectors, queries)


def _euclidean_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - others, axis=-1)


def _longest(vectors: np.ndarray) -> float:
    return np.linalg.norm(vectors, axis=1).max()


def _augment_vectors(vectors: np.ndarray, target_norm: float) -> np.ndarray:
    sq_norm_gaps = target_norm**2 - np.linalg.norm(vectors, axis=1, keepdims=True) ** 2
    return np.hstack([vectors, np.sqrt(np.maximum(sq_norm_gaps, 0))])


def _split(
    points: np.ndarray, group: np.ndarray, page_size: int
) -> Iterator[np.ndarray]:
    """Recursively partition a group until each part fits in a page.

    Points are projected onto the axis between two distant points and split at the widest gap near the median.
    """
    if len(group) <= page_size:
        yield group
        return
    group_points = points[group]
    pivot = group_points[_euclidean_distances(group_points, group_points[0]).argmax()]
    projections = group_points @ (
        group_points[_euclidean_distances(group_points, pivot).argmax()] - pivot
    )
    order = np.argsort(projections, kind="stable")
    margin = max(2, len(group) // 4)
    split_idx = (
        margin + np.diff(projections[order])[margin - 1 : len(group) - margin].argmax()
    )
    for part in np.split(group[order], [split_idx]):
        yield from _split(points, part, page_size)
