"""Exact top-k dot product search between two tables of vectors, using blocked matrix multiplication."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, desc, expr, lit, pmod, xxhash64

from tastemap.functions.arrays import (
    top_k_per_group,
    search_sorted_ids,
    find_key_runs,
    to_matrix,
)
from tastemap.operators.joins import lookup_join
from tastemap.operators.ranking import top_per_group
from tastemap.runtime.limits import (
    ROWS_PER_TASK,
    TILE_SIZE,
    fits_broadcast,
    limit,
    task_count,
)
from tastemap.runtime.scratch import Counted

_MATCH_SCHEMA = (
    "subject bigint, rank int, candidate bigint, score double, sort_key double"
)
_MATCH_COLUMNS = pa.schema(
    {
        "subject": "int64",
        "rank": "int32",
        "candidate": "int64",
        "score": "double",
        "sort_key": "double",
    }
)

# Scores are computed in cache-sized blocks. About 200 cost as much as processing one Spark row.
_BLOCK_SCORES = 2**18
_MIN_BLOCK_ROWS = 4
_SCORES_PER_ROW = 200

# Conservative bound on the relative floating-point error between two summation orders of a dot product.
_SUMMATION_ERROR = 1e-12

# Maximum number of subjects with similar direction that share a candidate shortlist.
_BUNDLE_SIZE = 256


@dataclass(frozen=True)
class _TopKMatcher:
    """Finds the top-k candidates for each subject (query vector) within one task."""

    width: int
    k: int
    decimals: int | None
    bundled: bool

    def unpack(self, table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and feature vectors as NumPy arrays, sorted by id."""
        ids = table.column(0).to_numpy()
        order = np.argsort(ids)
        return ids[order], to_matrix(table["features"], self.width)[order]

    def match(
        self, subjects: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray
    ) -> pa.RecordBatch:
        """Return the top-k unpacked candidates for each subject, excluding those in its ``skip`` list."""
        if not len(subjects) or not len(ids):
            return pa.RecordBatch.from_pylist([], _MATCH_COLUMNS)
        queries = to_matrix(subjects["features"], self.width)
        excluded_cells = np.empty(0, dtype=np.int64)
        if "skip" in subjects.column_names:
            columns, found = search_sorted_ids(
                ids, subjects["skip"].flatten().to_numpy()
            )
            excluded_cells = (
                pc.list_parent_indices(subjects["skip"]).to_numpy() * len(ids) + columns
            )[found]
        if self.bundled and not len(excluded_cells) and len(ids) > self.k:
            blocks = self._match_bundles(queries, vectors)
        else:
            blocks = self._match_blocks(queries, vectors, np.sort(excluded_cells))
        rows, ranks, columns, scores, sort_keys = map(np.concatenate, zip(*blocks))
        return pa.record_batch(
            [subjects["subject"].take(rows), ranks, ids[columns], scores, sort_keys],
            _MATCH_COLUMNS,
        )

    def _match_bundles(
        self, queries: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple]:
        """Repeatedly bisect subjects into clusters by direction, pruning candidates that cannot reach their top k.

        Rankings are invariant to a subject's magnitude and to translating all candidates. A score differs from the
        centroid's score by at most the cluster radius times the candidate's distance from the chosen origin.
        """
        max_abs = np.abs(queries).max(axis=1, keepdims=True)
        directions = queries / np.where(max_abs > 0, max_abs, 1)
        stack = [(np.arange(len(queries)), np.arange(len(vectors)))]
        while stack:
            members, shortlist = stack.pop()
            cluster = directions[members]
            candidates = vectors[shortlist]
            centroid = cluster.mean(axis=0)
            centered = candidates - candidates[
                np.argpartition(candidates @ centroid, -self.k)[-self.k :]
            ].mean(axis=0)
            margin = np.linalg.norm(cluster - centroid, axis=1).max() * np.linalg.norm(
                centered, axis=1
            )
            margin += _SUMMATION_ERROR * self.width * np.abs(candidates).max()
            mean_scores = centered @ centroid
            shortlist = shortlist[
                ~(
                    mean_scores + margin
                    < np.partition(mean_scores - margin, -self.k)[-self.k]
                )
            ]
            if len(members) > _BUNDLE_SIZE:
                sorted_members = members[
                    np.argsort(cluster[:, np.ptp(cluster, axis=0).argmax()])
                ]
                stack += [
                    (half, shortlist) for half in np.array_split(sorted_members, 2)
                ]
                continue
            for rows, ranks, columns, *scores in self._match_blocks(
                queries[members], vectors[shortlist], members[:0]
            ):
                yield members[rows], ranks, shortlist[columns], *scores

    def _match_blocks(
        self, queries: np.ndarray, vectors: np.ndarray, excluded_cells: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the rows, ranks, columns, scores and sort keys of the top-k matches for each block of subjects.

        The matrix product is only used to shortlist candidates. Scores are recomputed in a fixed summation order,
        so equal vectors tie exactly and results do not depend on block boundaries.
        """
        n, max_abs = len(vectors), np.abs(vectors).max()
        n_lanes = max(self.k, math.isqrt(self.k * n))
        padded = np.pad(np.ascontiguousarray(vectors.T), [(0, 0), (0, -n % n_lanes)])
        block_size = max(_MIN_BLOCK_ROWS, _BLOCK_SCORES // n)
        for start in range(0, len(queries), block_size):
            block = queries[start : start + block_size]
            approx_scores = block @ padded
            # All candidates tie for a zero vector, so only the lowest ids need to be considered.
            if (is_zero := ~block.any(axis=1)).any():
                approx_scores[is_zero, :n] = -np.arange(n)
            low, high = np.searchsorted(
                excluded_cells, [start * n, (start + block_size) * n]
            )
            approx_scores[np.divmod(excluded_cells[low:high] - start * n, n)] = (
                approx_scores[:, n:]
            ) = -np.inf

            tolerance = _SUMMATION_ERROR * max_abs * np.abs(block).sum(axis=1)
            rows, columns = self._shortlist(
                approx_scores.reshape(len(block), -1, n_lanes), tolerance
            )
            scores = sum((block[rows] * vectors[columns]).T)
            sort_keys = scores if self.decimals is None else scores.round(self.decimals)
            top_idx, ranks = top_k_per_group(rows, sort_keys, self.k)
            yield rows[top_idx] + start, ranks, columns[top_idx], scores[
                top_idx
            ], sort_keys[top_idx]

    def _shortlist(
        self, approx_scores: np.ndarray, tolerance: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted row and column indices of the scores that may be in the top k.

        Each input row is split into strided lanes. The k-th largest lane maximum is a lower bound on the row's top-k
        scores, so only lanes that reach this bound are searched.
        """
        _, lane_size, n_lanes = approx_scores.shape
        lane_max = approx_scores.max(axis=1)
        tie_margin = 0 if self.decimals is None else 10.0**-self.decimals
        thresholds = np.fmax(
            np.partition(lane_max, -self.k)[:, -self.k] - tolerance - tie_margin,
            np.finfo(float).min,
        )
        rows, lanes = np.nonzero(lane_max >= thresholds[:, None])
        hits, positions = np.nonzero(
            approx_scores[rows, :, lanes] >= thresholds[rows, None]
        )
        return np.divmod(
            np.sort((rows[hits] * lane_size + positions) * n_lanes + lanes[hits]),
            lane_size * n_lanes,
        )

    def merge(self, left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
        """Merge two batches of matches, keeping the top k per subject. Ranks are not recomputed."""
        combined = pa.concat_batches([left, right]).sort_by(
            [("subject", "ascending"), ("candidate", "ascending")]
        )
        _, subject_idx = find_key_runs(combined["subject"].to_numpy())
        return combined.take(
            top_k_per_group(subject_idx, combined["sort_key"].to_numpy(), self.k)[0]
        )


def find_top_matches(
    subjects: Counted,
    candidates: Counted,
    n_features: int,
    k: int,
    skip: DataFrame | None = None,
    decimals: int | None = None,
    bundled: bool = False,
) -> DataFrame:
    """Return the ``k`` candidates with the highest dot product for each subject; ties go to the lower id.

    Each input has an id column, named differently in the two inputs, and ``features`` of ``n_features`` finite numbers.
    The result has the subject's id, ``rank``, the candidate's id and ``score``. ``skip`` holds id pairs to
    exclude. With ``decimals``, scores that are equal when rounded to that many places are tied. ``bundled`` lets
    subjects of similar direction share a shortlist, which gives the same result and is faster in low dimensions.

    If one input is small enough, it is broadcast and the other is scanned in batches. Otherwise both are split into
    blocks and every pair of blocks is cogrouped. Either way each task emits only its top-k matches.
    """
    spark = subjects.spark
    subject_col = subjects.frame.columns[0]
    candidate_col = candidates.frame.columns[0]
    # Re-aliasing features avoids an ambiguous column reference when both inputs come from the same table.
    subjects = subjects.select(col(subject_col).alias("subject"), "features")
    candidates = candidates.select(
        col(candidate_col).alias("candidate"), col("features").alias("features")
    )
    if skip is not None:
        pairs = skip.selectExpr(
            f"{subject_col} AS subject", f"{candidate_col} AS candidate"
        ).distinct()
        skip = lookup_join(pairs, candidates.select("candidate"), ["candidate"], "semi")

    matcher = _TopKMatcher(n_features, k, decimals, bundled)
    n_tasks = task_count(spark, subjects.rows * (k + candidates.rows / _SCORES_PER_ROW))
    row_bytes = 2 * 8 * (n_features + 1)
    if (
        skip is None
        and subjects.rows * 4 < candidates.rows
        and fits_broadcast(spark, subjects.rows * k, row_bytes)
    ):
        ranked = _merge_top_k(
            _match_broadcast_subjects(
                subjects.frame, candidates.frame, matcher, n_tasks
            ),
            k,
        )
    elif fits_broadcast(spark, candidates.rows, row_bytes):
        ranked = _match_broadcast_candidates(
            subjects.frame, candidates.frame, skip, matcher, n_tasks
        )
    else:
        ranked = _merge_top_k(
            _match_cogrouped_blocks(subjects, candidates, skip, matcher, n_tasks), k
        )
    return ranked.selectExpr(
        f"subject AS {subject_col}", "rank", f"candidate AS {candidate_col}", "score"
    )


def _merge_top_k(partial_matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(partial_matches, "subject", [desc("sort_key"), "candidate"], k)


def _match_broadcast_candidates(
    subjects: DataFrame,
    candidates: DataFrame,
    skip: DataFrame | None,
    matcher: _TopKMatcher,
    n_tasks: int,
) -> DataFrame:
    candidates_bc = subjects.sparkSession.sparkContext.broadcast(
        matcher.unpack(candidates.toArrow())
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield matcher.match(batch, *candidates_bc.value)

    if skip is not None:
        # Each skip list is bounded by the candidate set, which is known to be small enough to broadcast.
        skip_lists = skip.groupBy("subject").agg(
            collect_list("candidate").alias("skip")
        )
        subjects = subjects.join(skip_lists, "subject", "left")
    return subjects.repartition(n_tasks, xxhash64("subject")).mapInArrow(
        match_partition, _MATCH_SCHEMA
    )


def _match_broadcast_subjects(
    subjects: DataFrame, candidates: DataFrame, matcher: _TopKMatcher, n_tasks: int
) -> DataFrame:
    subjects_bc = subjects.sparkSession.sparkContext.broadcast(
        subjects.toArrow().combine_chunks().to_batches()
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_matches = pa.RecordBatch.from_pylist([], _MATCH_COLUMNS)
        for batch in batches:
            for subject_batch in subjects_bc.value:
                top_matches = matcher.merge(
                    top_matches, matcher.match(subject_batch, *matcher.unpack(batch))
                )
        yield top_matches

    return candidates.repartition(n_tasks, "candidate").mapInArrow(
        match_partition, _MATCH_SCHEMA
    )


def _match_cogrouped_blocks(
    subjects: Counted,
    candidates: Counted,
    skip: DataFrame | None,
    matcher: _TopKMatcher,
    n_tasks: int,
) -> DataFrame:
    spark = subjects.spark
    n_blocks = max(1, math.ceil(subjects.rows / (64 * limit(spark, TILE_SIZE))))
    n_panels = max(
        1, math.ceil(candidates.rows * matcher.width / limit(spark, ROWS_PER_TASK))
    )

    def hash_to_bucket(column: str, n_buckets: int) -> Column:
        return pmod(xxhash64(column), lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return expr(f"explode(sequence(0L, {n_buckets - 1}L))")

    def match_cogroup(block: pa.Table, panel: pa.Table) -> pa.Table:
        unpacked = matcher.unpack(panel)
        return pa.Table.from_batches(
            [matcher.match(batch, *unpacked) for batch in block.to_batches()],
            _MATCH_COLUMNS,
        )

    blocks = subjects.frame.withColumns(
        {
            "block": hash_to_bucket("subject", n_blocks),
            "panel": explode_buckets(n_panels),
        }
    )
    panels = candidates.frame.withColumns(
        {
            "block": explode_buckets(n_blocks),
            "panel": hash_to_bucket("candidate", n_panels),
        }
    )
    if skip is not None:
        by_panel = skip.groupBy(
            "subject", hash_to_bucket("candidate", n_panels).alias("panel")
        )
        blocks = blocks.join(
            by_panel.agg(collect_list("candidate").alias("skip")),
            ["subject", "panel"],
            "left",
        )
    left, right = (
        df.repartition(n_tasks, "block", "panel").groupBy("block", "panel")
        for df in (blocks, panels)
    )
    return left.cogroup(right).applyInArrow(match_cogroup, _MATCH_SCHEMA)
