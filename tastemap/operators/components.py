"""Connected components using distributed union-find, for arbitrary graphs and the co-occurrence graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, xxhash64

from tastemap.operators.joins import lookup_join
from tastemap.runtime.limits import task_count
from tastemap.runtime.scratch import Counted, materialize, materialize_table


def find_item_components(rating_totals: Counted) -> DataFrame:
    """Return each rated item with the minimum item ID and size of its connected component.

    Linking all of a user's items to one of them gives the same connectivity as linking every pair, which avoids
    building the co-occurrence matrix.
    """
    user_items = rating_totals.frame.select("user_id", "item_id")
    min_items = materialize(
        user_items.groupBy("user_id").agg(F.min("item_id").alias("b"))
    )
    edges = materialize(
        lookup_join(user_items, min_items, ["user_id"])
        .selectExpr("item_id AS a", "b")
        .distinct()
    )
    return connected_components(edges).withColumnRenamed("member", "item_id")


def connected_components(edges: Counted) -> DataFrame:
    """Find the connected components of an edge list with columns ``a`` and ``b``.

    Return one row per vertex with ``member``, ``component_id`` (the minimum member) and ``component_size``.

    Vertices are relabeled one-to-one with their 64-bit hashes, so even a chain of consecutive IDs contracts in a
    logarithmic number of steps.
    """
    roots = _find_roots(
        edges.select(xxhash64("a").alias("a"), xxhash64("b").alias("b"))
    )
    endpoints = edges.frame.select(explode(array("a", "b")).alias("member"))
    members = endpoints.groupBy(xxhash64("member").alias("node")).agg(
        F.min("member").alias("member")
    )
    assignments = materialize(members.join(roots.frame, "node"))
    components = assignments.frame.groupBy("root").agg(
        F.min("member").alias("component_id"), count("*").alias("component_size")
    )
    labeled_df = lookup_join(
        assignments.frame, Counted(components, assignments.rows), ["root"]
    )
    return labeled_df.select("member", "component_id", "component_size")


def _find_roots(edges: Counted, is_rest: bool = False) -> Counted:
    """Map each ``node`` of the edges ``a``-``b`` to the ``root`` that represents its component.

    Each partition is contracted independently. Conflicting roots for the same node form a smaller residual graph,
    which is solved recursively (``is_rest``). Once the residual graph fits in one task, it needs no further shuffle.
    """
    n_tasks = task_count(edges.spark, edges.rows)
    partitioned = (
        edges.frame.coalesce(1)
        if is_rest and n_tasks == 1
        else edges.frame.repartition(n_tasks, "a", "b")
    )
    local_roots = materialize_table(
        partitioned.mapInArrow(_contract_partition, "node bigint, root bigint")
    )
    candidates = materialize(
        local_roots.frame.groupBy("node").agg(
            F.min("root").alias("chosen"), F.max("root").alias("rival")
        ),
        disputed=expr("count_if(chosen != rival)"),
    )
    if not candidates.totals["disputed"]:
        return candidates.select("node", col("chosen").alias("root"))
    conflicts = lookup_join(local_roots.frame, candidates, ["node"]).where(
        "root != chosen"
    )
    roots = _find_roots(
        materialize(conflicts.selectExpr("root AS a", "chosen AS b").distinct()),
        is_rest=True,
    )
    resolved = lookup_join(
        candidates.frame,
        roots.select(col("node").alias("chosen"), "root"),
        ["chosen"],
        "left",
    )
    return materialize(resolved.selectExpr("node", "coalesce(root, chosen) AS root"))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find with path compression on one partition, attaching higher-ID roots to lower-ID roots."""
    if not (partition_batches := list(batches)):
        return
    edges = pa.concat_batches(partition_batches)
    nodes, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
