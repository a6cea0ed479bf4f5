"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned by id into trees of bounded size, so duplicate vectors do not cause skew. Each pair of
tree and query block is processed in one task, which emits only the local top ``k`` results per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from tastemap.functions.arrays import to_matrix
from tastemap.llm.mtree import ENTRY_SCHEMA, MTree, build_entries
from tastemap.operators.ranking import top_per_group
from tastemap.runtime.limits import ROWS_PER_TASK, limit, task_count
from tastemap.runtime.scratch import materialize_table

# Total number of vector components in each batch of queries that traverses a tree.
_SEARCH_BATCH_COMPONENTS = 1 << 14


@dataclass(frozen=True)
class VectorIndex:
    """A forest of M-trees. ``entries`` has one row per page entry, and ``width`` is the vector dimension."""

    entries: DataFrame
    trees: int
    width: int


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each component x of ``embedding`` to floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows whose embedding is null or contains a null or non-finite component are dropped.
    """
    embedding = col("embedding").cast("array<double>")
    valid_embeddings = embeddings.where(
        forall(embedding, lambda x: F.abs(x) < math.inf)
    )
    return valid_embeddings.select(
        "vec_id", transform(embedding, lambda x: floor(scale * x)).alias("vector")
    )


def build_index(vectors: DataFrame, page_size: int = 48) -> VectorIndex:
    """Build an index from the ``vec_id`` and integer ``vector`` columns.

    Rows with a null id, vector or component are dropped, and identical rows are deduplicated. Shorter vectors are
    zero-padded. Other columns are ignored.
    """
    if page_size < 4:
        raise ValueError("A page must hold at least 4 entries.")
    valid_vectors = _filter_valid_vectors(vectors)
    n_rows, max_dim = valid_vectors.agg(F.count("*"), F.max(size("vector"))).first()
    dim = max_dim or 1
    n_trees = task_count(vectors.sparkSession, 4 * n_rows * dim)

    def build_tree(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        rows = np.column_stack(
            [group["vec_id"].to_numpy(), to_matrix(group["vector"], dim)]
        )
        unique_rows = np.unique(rows, axis=0)
        entries = build_entries(unique_rows[:, 0], unique_rows[:, 1:], page_size)
        return entries.append_column("tree", pa.repeat(key[0], len(entries)))

    partitioned = valid_vectors.select(
        "vec_id", _pad_vector(dim), _hash_bucket(n_trees).alias("tree")
    ).repartitionById(n_trees, "tree")
    entries = partitioned.groupBy("tree").applyInArrow(
        build_tree, f"{ENTRY_SCHEMA}, tree int"
    )
    return VectorIndex(materialize_table(entries).frame, n_trees, dim)


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, skip_own: bool = True
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` largest inner products of each query.

    ``queries`` are read like the rows of :func:`build_index`. With ``skip_own`` a query never finds the vector that
    has its id. Ties go to the smaller ``vec_id``. A query with fewer than ``k`` candidates gets them all, so an empty
    index gives no rows. A score beyond 64 bits is an error.
    """
    spark, dim = queries.sparkSession, index.width
    valid_queries = materialize_table(
        _filter_valid_vectors(queries).select("vec_id", _pad_vector(dim)).distinct()
    )
    n_blocks = max(
        1, math.ceil(valid_queries.rows * max(dim, k) / limit(spark, ROWS_PER_TASK))
    )
    batch_size = max(1, _SEARCH_BATCH_COMPONENTS // dim)

    def search_tree(entries: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [[np.zeros(0, np.int64)] * 3]
        if len(entries):
            tree = MTree(entries, dim)
            for batch in query_block.to_batches(batch_size):
                query_ids = batch["vec_id"].to_numpy()
                query_indices, *top_k = tree.search(
                    to_matrix(batch["vector"], dim), k, query_ids if skip_own else None
                )
                results.append([query_ids[query_indices], *top_k])
        return pa.table(
            list(map(np.concatenate, zip(*results))),
            names=["query_id", "vec_id", "score"],
        )

    def explode_cogroup_keys(first_key: Column, count: int, step: int) -> Column:
        return explode(sequence(first_key, first_key + (count - 1) * step, lit(step)))

    n_tasks = min(
        index.trees * n_blocks,
        task_count(spark, index.trees * n_blocks * limit(spark, ROWS_PER_TASK)),
    )
    replicated_inputs = (
        index.entries.withColumn(
            "meeting", explode_cogroup_keys(col("tree"), n_blocks, index.trees)
        ),
        valid_queries.frame.withColumn(
            "meeting",
            explode_cogroup_keys(_hash_bucket(n_blocks) * index.trees, index.trees, 1),
        ),
    )
    trees, query_blocks = (
        df.repartitionById(n_tasks, "meeting").groupBy("meeting")
        for df in replicated_inputs
    )
    candidates = trees.cogroup(query_blocks).applyInArrow(
        search_tree, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_per_group(candidates, "query_id", [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _pad_vector(dim: int) -> Column:
    """Zero-pad or truncate ``vector`` to ``dim``. Components beyond the index dimension would be multiplied by zero."""
    return F.slice(
        concat("vector", array_repeat(lit(0).cast("bigint"), dim)), 1, dim
    ).alias("vector")


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")
