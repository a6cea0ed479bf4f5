"""Select the best root-to-leaf paths in reply trees using iterative self-joins and only built-in functions.

A *messages* table has ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``. Each self-join
doubles the number of levels traversed (pointer jumping), so the join count is logarithmic in tree depth. These joins
exclude the text, and only selected paths are expanded. Texts are then shuffled once, by conversation.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    nanvl,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tastemap.operators.joins import ROW_BYTES, lookup_join
from tastemap.operators.ranking import top_per_group
from tastemap.runtime.limits import TILE_SIZE, fits_broadcast, limit
from tastemap.runtime.scratch import Counted, materialize_table

_MESSAGE_KEY = ["conv_id", "message_id"]


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last; ties are broken by role, then text.
    Turns numbered consecutively from 0 are used directly as message ids, so only other conversations need sorting.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where(
        "conv_id IS NOT NULL"
    )
    message_id = col("message_id")
    return _assign_message_ids(turns).withColumns(
        {"parent_id": when(message_id > 0, message_id - 1), "score": lit(0.0)}
    )


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Select the messages on the top ``branches`` root-to-leaf paths of each conversation.

    Returns ``conv_id``, ``rank`` (1-based), ``leaf_id``, ``score`` (path total), ``position`` (1-based), ``role`` and
    ``text``. Paths are ranked by total score descending, then length descending, then leaf id ascending.

    Null and NaN scores count as 0. A message whose parent is null or missing is a root. Messages with a null
    ``conv_id`` or ``message_id``, or with a cycle in their ancestry, are excluded. Rows with the same ids are
    deduplicated by keeping the first by parent, score, role and text. Empty input returns no paths. Other columns
    are ignored.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
        "score"
    )
    valid_messages = messages.select(
        *_MESSAGE_KEY, "parent_id", score, "role", "text"
    ).dropna(subset=_MESSAGE_KEY)
    edges = valid_messages.groupBy(*_MESSAGE_KEY).agg(
        F.min(struct("parent_id", "score")).alias("link")
    )
    initial_state = _materialize_state(
        edges.selectExpr(
            *_MESSAGE_KEY, "link.parent_id AS above", "1L AS depth", "link.score"
        )
    )
    path_scores, jump_tables = _accumulate_ancestor_scores(initial_state)

    parents = initial_state.frame.selectExpr(
        "conv_id", "above AS message_id"
    ).distinct()
    leaves = path_scores.join(parents, _MESSAGE_KEY, "anti")
    top_leaves = top_per_group(
        leaves, "conv_id", [desc("score"), desc("depth"), "message_id"], branches
    )
    path_cols = ["conv_id", "rank", "leaf_id", "score"]
    nodes = top_leaves.selectExpr("*", "message_id AS leaf_id", "depth AS position")
    # Every distance from the leaf is a unique sum of distinct powers of two, so each message is emitted once.
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = struct(
            col("above").alias("message_id"),
            (col("position") - 2**power).alias("position"),
        )
        expanded = inline(array(struct("message_id", "position"), ancestor))
        nodes = (
            nodes.join(jump_table.select(*_MESSAGE_KEY, "above"), _MESSAGE_KEY, "left")
            .select(*path_cols, expanded)
            .where("position > 0")
        )

    return _join_message_texts(materialize_table(nodes).frame, valid_messages)


def _assign_message_ids(turns: DataFrame) -> DataFrame:
    """Replace ``turn`` with ``message_id``, the row's 0-based position in its conversation."""

    def with_id(df: DataFrame, position: Column) -> DataFrame:
        return df.select(
            "conv_id", position.cast("bigint").alias("message_id"), "role", "text"
        )

    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    row_index = row_number().over(turn_window) - 1
    if not isinstance(turns.schema["turn"].dataType, IntegralType):
        return with_id(turns, row_index)
    is_sequential = expr(
        "count(DISTINCT turn) = count(*) AND min(turn) = 0 AND max(turn) = count(*) - 1 AS counts_up"
    )
    irregular_ids = materialize_table(
        turns.groupBy("conv_id")
        .agg(is_sequential)
        .where("NOT counts_up")
        .select("conv_id")
    )
    if not irregular_ids.rows:
        return with_id(turns, col("turn"))
    if not fits_broadcast(irregular_ids.spark, irregular_ids.rows, ROW_BYTES):
        return with_id(turns, row_index)
    sequential, irregular = (
        turns.join(broadcast(irregular_ids.frame), "conv_id", how)
        for how in ("anti", "semi")
    )
    return with_id(sequential, col("turn")).union(with_id(irregular, row_index))


def _join_message_texts(path_nodes: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``role`` and ``text`` to the nodes of the selected paths, partitioned by conversation.

    To limit skew, large trees are first deduplicated and filtered to the selected messages, partitioned by message.
    """
    contents = messages.select(
        *_MESSAGE_KEY, struct("parent_id", "score", "role", "text").alias("message")
    )
    tree_sizes = messages.groupBy("conv_id").count()
    large_ids = materialize_table(
        tree_sizes.where(
            col("count") > limit(path_nodes.sparkSession, TILE_SIZE)
        ).select("conv_id")
    )
    if large_ids.rows:
        small_trees, large_trees = (
            lookup_join(contents, large_ids, ["conv_id"], how)
            for how in ("anti", "semi")
        )
        selected = (
            large_trees.groupBy(*_MESSAGE_KEY)
            .agg(F.min("message").alias("message"))
            .join(path_nodes, _MESSAGE_KEY, "semi")
        )
        contents = small_trees.unionByName(selected)
    # A join would partition by message, requiring a second shuffle of the texts to group them by path.
    combined = path_nodes.unionByName(contents, allowMissingColumns=True).repartition(
        "conv_id"
    )
    filled = combined.withColumn(
        "message", F.min("message").over(Window.partitionBy(*_MESSAGE_KEY))
    )
    return filled.where("position > 0").select(
        *path_nodes.drop("message_id").columns, "message.role", "message.text"
    )


def _materialize_state(state_df: DataFrame) -> Counted:
    return materialize_table(state_df, climbing=count("above"))


def _accumulate_ancestor_scores(state: Counted) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``depth`` and cumulative ``score`` of each message reachable from a root, plus the jump tables.

    The jump tables map messages to their 1st, 2nd, 4th ... ancestors. Each state row aggregates a message and its
    ancestors up to but excluding ``above``, which is null once a root is included.
    """
    resolved_dfs, jump_tables = [], []
    while True:
        resolved_dfs.append(state.frame.where("above IS NULL"))
        # Each iteration resolves at least one message as long as any pending message is reachable from a root.
        if not state.totals["climbing"] or (
            jump_tables and state.totals["climbing"] == state.rows
        ):
            return (
                reduce(DataFrame.unionByName, resolved_dfs).drop("above"),
                jump_tables,
            )
        jump_tables.append(pending := state.frame.where("above IS NOT NULL"))
        ancestors = reduce(DataFrame.unionByName, [*resolved_dfs, pending]).selectExpr(
            "conv_id", "message_id AS above", "struct(above, depth, score) AS further"
        )
        next_state = pending.join(ancestors, ["conv_id", "above"], "left").selectExpr(
            *_MESSAGE_KEY,
            "further.above",
            "depth + coalesce(further.depth, 0) AS depth",
            "score + coalesce(further.score, 0) AS score",
        )
        state = _materialize_state(next_state)
