"""Cluster near-duplicate documents using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Candidate pairs within a bucket are never enumerated. Instead, buckets are merged into *pivot groups* around a central
document, the pivot. A small group is verified in one task. In an oversized group, each member is first verified
against the pivot only, and an exact prefix filter partitions the remaining candidate pairs into smaller groups.
Groups that cannot be reduced further are verified by pairwise block comparison.

A *posting* assigns a document to a bucket. It holds the document's ``size`` in shingles, its ``reach`` (the maximum
size of a match in that bucket) and a ``label`` (the id of a document it is known to be connected to).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tastemap.functions.arrays import (
    search_sorted_ids,
    find_key_runs,
    slabs,
    to_list_array,
    rebatch_by_key,
)
from tastemap.llm.superminhash import (
    ShingleSets,
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from tastemap.llm.tables import (
    select_texts_with_id,
    prefilter_by_ids,
    semi_join_ids,
    anti_join_ids,
)
from tastemap.llm.tasks import split_batches_by_size, map_batches, make_temp_column_name
from tastemap.llm.words import flatten_bytes
from tastemap.operators.components import connected_components
from tastemap.runtime.limits import ROWS_PER_TASK, TILE_SIZE, limit
from tastemap.runtime.scratch import Counted, materialize_table

_SIGNATURE_LENGTH = 128

# Use the longest bands that keep the false negative rate below this value for pairs exactly at the threshold.
_FALSE_NEGATIVE_RATE = 1e-7

# Block capacity is the session's tile size, in documents. This many shingles count as one additional document.
_SHINGLES_PER_DOCUMENT = 1024
_VERIFY_BATCH_BYTES = 1 << 20

_VERIFIED_SCHEMA = "pivot bigint, doc_id bigint, label bigint, size bigint, keys array<bigint>, reaches array<bigint>"


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents match if their word shingle sets have a Jaccard similarity of at least ``percent`` percent.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Full texts
    are compared, as sets of 64-bit shingle hashes.

    Null texts and texts without words match nothing. Rows that share a ``doc_id`` are treated as one document that
    can match on any of their texts, and each produces an output row. Rows with a null id are dropped. Empty input
    returns an empty result. Other columns are ignored.
    """
    similarity = _Similarity(shingle_words, percent)
    texts = select_texts_with_id(docs)
    sketched = map_batches(
        texts,
        similarity.sketch,
        "doc_id bigint, size bigint, digest binary, bands array<bigint>",
    )
    sketches = materialize_table(sketched).frame

    # Deduplicate identical shingle sets, keeping one representative document for each.
    by_digest = sketches.where("size > 0").groupBy("digest", "size", "bands")
    representatives = materialize_table(
        by_digest.agg(F.min("doc_id").alias("doc_id"))
    ).frame
    postings = representatives.selectExpr(
        "explode(bands) AS bucket",
        "doc_id",
        "doc_id AS label",
        "size",
        f"100 * size DIV {percent} AS reach",
    )
    components = connected_components(_find_verified_edges(postings, texts, similarity))

    members = sketches.join(
        representatives.selectExpr("digest", "doc_id AS member"), "digest", "left"
    )
    clustered = members.withColumn("member", coalesce("member", "doc_id")).join(
        components, "member", "left"
    )
    component_id = coalesce("component_id", "member")
    return clustered.select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by :func:`find_near_duplicates`.

    If several rows share the kept id, keep the one whose text sorts first. All rows with a null id are kept.
    """
    by_id = find_near_duplicates(docs, shingle_words, percent).groupBy("doc_id")
    id_stats = by_id.agg(bool_and("kept").alias("kept"), count("*").alias("n"))
    duplicate_ids = materialize_table(
        id_stats.where("NOT kept OR n > 1"), repeated=count_if("kept")
    )
    unique_docs = anti_join_ids(docs, duplicate_ids)
    if not duplicate_ids.totals["repeated"]:
        return unique_docs
    rank_col = make_temp_column_name(docs)
    text_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )
    ranked_docs = semi_join_ids(docs, duplicate_ids.where("kept")).withColumn(
        rank_col, text_rank
    )
    return unique_docs.union(ranked_docs.where(col(rank_col) == 1).drop(rank_col))


def _find_verified_edges(
    postings: DataFrame, texts: DataFrame, similarity: "_Similarity"
) -> Counted:
    """Return enough edges (``a``, ``b``) to connect every pair of similar documents that share a bucket.

    Oversized groups are split while their candidate pair count exceeds the per-task limit and at least halves
    in each iteration.
    """
    groups = _build_pivot_groups(postings)
    texts = materialize_table(semi_join_ids(texts, groups).distinct()).frame
    edge_dfs = []
    tile_dfs = []
    prev_n_pairs = math.inf
    while (
        limit(groups.spark, ROWS_PER_TASK)
        < (n_pairs := groups.totals["crowded_pairs"] or 0)
        <= prev_n_pairs / 2
    ):
        prev_n_pairs = n_pairs
        tile_dfs.append(
            _assign_block_pairs(groups.frame.where("NOT crowded"), len(tile_dfs))
        )
        oversized = groups.where("crowded").select("pivot", "doc_id", "label")
        member_texts = prefilter_by_ids(texts, oversized)
        paired = oversized.frame.join(member_texts, "doc_id").join(
            member_texts.toDF("pivot", "pivot_text"), "pivot"
        )
        verified = materialize_table(
            map_batches(paired, similarity.check_against_pivot, _VERIFIED_SCHEMA)
        ).frame
        edge_dfs.append(
            verified.where("label = pivot AND doc_id != pivot").selectExpr(
                "pivot AS a", "doc_id AS b"
            )
        )
        prefixes = verified.selectExpr(
            "*", "inline(arrays_zip(keys, reaches)) AS (key, reach)"
        )
        groups = _build_pivot_groups(
            prefixes.withColumn("bucket", xxhash64("pivot", "key"))
        )
    tile_dfs.append(_assign_block_pairs(groups.frame, len(tile_dfs)))

    tiled = (
        reduce(DataFrame.union, tile_dfs)
        .join(texts, "doc_id")
        .selectExpr("explode(tiles) AS tile", "doc_id", "text")
    )
    partitioned = tiled.repartition("tile").sortWithinPartitions("tile", "doc_id")
    edge_dfs.append(
        map_batches(partitioned, similarity.link_tiles, "a bigint, b bigint")
    )
    return materialize_table(reduce(DataFrame.union, edge_dfs))


def _aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute aggregates per ``key``, to be joined back to ``df``.

    The key is also emitted as an aggregate. Otherwise the join would reuse this shuffle's partitioning, and adaptive
    query execution could not split its skewed keys.
    """
    return (
        df.groupBy(col(key).alias("group"))
        .agg(F.min(key).alias(key), *aggregates)
        .drop("group")
    )


def _aggregate_unresolved_buckets(
    postings: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate the buckets whose members are not yet known to be connected."""
    is_unresolved = (F.min("label") != F.max("label")).alias("is_open")
    return (
        _aggregate_by_key(postings, "bucket", is_unresolved, *aggregates)
        .where("is_open")
        .drop("is_open")
    )


def _build_pivot_groups(postings: DataFrame) -> Counted:
    """Return the members of each pivot group, with the group's block counts for ``inner`` and outer members.

    A bucket's pivot is the member whose buckets have the largest total size, which in a cluster of edited copies is
    the least edited one. Inner members are already known to be connected to the pivot.
    """
    buckets = _aggregate_unresolved_buckets(
        postings, count("*").alias("n"), F.min("size").alias("smallest")
    )
    total_bucket_size = F.sum("n").over(Window.partitionBy("doc_id")).alias("company")
    candidates = postings.join(buckets, "bucket").where("reach >= smallest")
    candidates = materialize_table(
        candidates.select("bucket", "doc_id", "label", "size", total_bucket_size)
    ).frame
    pivots = _aggregate_unresolved_buckets(
        candidates, F.max(struct("company", "doc_id", "label")).alias("centre")
    )
    members = candidates.join(pivots, "bucket").groupBy(
        col("centre.doc_id").alias("pivot"), "doc_id"
    )
    members = members.agg(
        F.min("label").alias("label"),
        bool_or(col("label") == col("centre.label")).alias("inner"),
        (1 + F.max("size") / _SHINGLES_PER_DOCUMENT).alias("load"),
    )

    is_inner = col("inner")
    block_size = limit(postings.sparkSession, TILE_SIZE)

    def count_blocks(condition: Column) -> Column:
        return least(
            ceil(F.sum(when(condition, col("load"))) / block_size), count_if(condition)
        )

    group_stats = _aggregate_by_key(
        members,
        "pivot",
        count_blocks(is_inner).alias("inner_blocks"),
        count_blocks(~is_inner).alias("outer_blocks"),
        (count_blocks(~is_inner) > 1).alias("crowded"),
        count_if(~is_inner).cast("double").alias("n_outer"),
    )
    return materialize_table(
        members.join(group_stats, "pivot"),
        crowded_pairs=expr("sum(if(crowded, n_outer, 0))"),
    )


def _assign_block_pairs(groups: DataFrame, level: int) -> DataFrame:
    """Assign each member to its ``tiles`` (block pairs). Pairs of inner blocks need no comparison."""
    is_inner = col("inner")
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    id_hash = xxhash64("doc_id")
    blocked = groups.withColumn(
        "block",
        when(is_inner, n_outer + pmod(id_hash, n_inner)).otherwise(
            pmod(id_hash, n_outer)
        ),
    )
    candidate_blocks = sequence(
        lit(0).cast("bigint"), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )

    def make_tile_id(other_block: Column) -> Column:
        return xxhash64(
            lit(level),
            "pivot",
            least("block", other_block),
            greatest("block", other_block),
        )

    return blocked.select(
        "doc_id",
        transform(array_remove(candidate_blocks, col("block")), make_tile_id).alias(
            "tiles"
        ),
    )


@dataclass(frozen=True)
class _Similarity:
    """The Jaccard similarity predicate and the three batch kernels that depend on it."""

    shingle_words: int
    percent: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 12 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs a word at least, and percent must be from 12 to 100."
            )

    @property
    def bands(self) -> int:
        band_counts = (1 << power for power in range(_SIGNATURE_LENGTH.bit_length()))
        return next(
            n
            for n in band_counts
            if (1 - (self.percent / 100) ** (_SIGNATURE_LENGTH // n)) ** n
            < _FALSE_NEGATIVE_RATE
        )

    def links(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches):
            sets = build_shingle_sets(chunk["text"], self.shingle_words)
            digests = pa.array(
                [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))],
                pa.binary(),
            )
            bands = to_list_array(
                compute_band_keys(
                    compute_signatures(sets, _SIGNATURE_LENGTH), self.bands
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": sets.sizes,
                    "digest": digests,
                    "bands": bands,
                }
            )

    def check_against_pivot(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Relabel the members that match their pivot, and emit every member's prefix filter keys.

        Shingles are ordered with the pivot's last. Similar sets must share a shingle in their prefixes, and the later
        it occurs, the smaller the matching set must be. All of the pivot's shingles map to the single key 0, so members
        that share only a frequent passage are not compared again.
        """
        for chunk in split_batches_by_size(batches):
            pivot_texts = chunk["pivot_text"].dictionary_encode()
            pivot_sets = build_shingle_sets(pivot_texts.dictionary, self.shingle_words)
            sets = build_shingle_sets(chunk["text"], self.shingle_words)
            matches_pivot, keys, max_sizes = [], [], []
            for row, pivot_index in enumerate(pivot_texts.indices.to_pylist()):
                doc_set = sets[row]
                pivot_set = pivot_sets[pivot_index]
                difference = doc_set[~search_sorted_ids(pivot_set, doc_set)[1]].view(
                    np.int64
                )
                matches_pivot.append(
                    self.links(
                        len(doc_set) - len(difference), len(doc_set) + len(pivot_set)
                    )
                )
                keys.append(
                    np.append(difference, 0)[
                        : len(doc_set) * (100 - self.percent) // 100 + 1
                    ]
                )
                max_overlap = len(doc_set) - np.arange(len(keys[-1]))
                max_sizes.append(
                    max_overlap * (100 + self.percent) // self.percent - len(doc_set)
                )
            labels = np.where(
                matches_pivot, chunk["pivot"].to_numpy(), chunk["label"].to_numpy()
            )
            columns = [
                chunk["pivot"],
                chunk["doc_id"],
                labels,
                sets.sizes,
                pa.array(keys),
                pa.array(max_sizes),
            ]
            yield pa.record_batch(
                columns, names=["pivot", "doc_id", "label", "size", "keys", "reaches"]
            )

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            for row_slice in slabs(
                batch["tile"].to_numpy(),
                np.diff(flatten_bytes(batch["text"])[1]),
                _VERIFY_BATCH_BYTES,
            ):
                chunk = batch[row_slice]
                sets, starts = (
                    build_shingle_sets(chunk["text"], self.shingle_words),
                    find_key_runs(chunk["tile"].to_numpy())[0],
                )
                edges = [
                    edge
                    for tile in zip(starts, [*starts[1:], len(chunk)])
                    for edge in self._span(sets, *tile)
                ]
                endpoints = chunk["doc_id"].to_numpy()[
                    np.array(edges, dtype=np.int64).reshape(-1, 2)
                ]
                yield pa.record_batch(
                    {"a": endpoints.min(axis=1), "b": endpoints.max(axis=1)}
                )

    def _span(
        self, sets: ShingleSets, start: int, end: int
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the similarity graph on sets ``start:end``. Visited sets stop being candidates."""
        bounds = sets.bounds[start : end + 1] - sets.bounds[start]
        vocabulary, shingle_ids = np.unique(
            sets.elements[sets.bounds[start] : sets.bounds[end]], return_inverse=True
        )
        sizes = np.diff(bounds)
        in_current = np.zeros(len(vocabulary), dtype=bool)
        unvisited = np.arange(end - start)
        unvisited_shingles = shingle_ids
        stack = []
        while len(unvisited) > (0 if stack else 1):
            current = stack.pop() if stack else unvisited[0]
            current_shingles = shingle_ids[bounds[current] : bounds[current + 1]]
            in_current[current_shingles] = True
            offsets = np.cumsum(sizes[unvisited]) - sizes[unvisited]
            overlap = np.add.reduceat(
                in_current.take(unvisited_shingles), offsets, dtype=np.int64
            )
            in_current[current_shingles] = False
            is_match = self.links(overlap, sizes[current] + sizes[unvisited])
            neighbors = unvisited[is_match & (unvisited != current)].tolist()
            yield from ((start + current, start + neighbor) for neighbor in neighbors)
            stack += neighbors
            if is_match.any():
                unvisited, unvisited_shingles = (
                    unvisited[~is_match],
                    unvisited_shingles[np.repeat(~is_match, sizes[unvisited])],
                )
