r"""Conversations as training text with a loss mask. Built-in functions only.

A turn is ``<turn>role<text>what was said</turn>`` and a line feed. Inside a role or a text, anything that looks like
one of the three markers, with any backslashes after its ``<``, gets one more: ``</turn>`` becomes ``<\/turn>``. No
text can forge a turn, the change can be undone, and all other text stays as it is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tastemap.llm.reply_trees import select_best_paths

_OPEN = "<turn>"
_SAY = "<text>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"


def format_conversations(
    messages: DataFrame, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """One row for each of the best ``branches`` paths of every reply tree.

    Returns ``conv_id``, ``rank``, ``leaf_id``, ``score``, ``formatted`` and ``loss_spans``: the ``start`` (from 0) and
    ``length``, in characters, of each text of ``trained_role``.

    A null role or text is empty, and texts of any length stay whole. A path must fit in one string, but a tree may
    be of any size. Ties, repeated rows, null ids, empty tables and other columns are as in ``best_paths``.
    """
    path = ["conv_id", "rank", "leaf_id", "score"]
    turns = select_best_paths(messages, branches).select(
        *path,
        "position",
        concat(lit(_OPEN), escape(col("role")), lit(_SAY)).alias("head"),
        escape(col("text")).alias("body"),
        col("role").eqNullSafe(trained_role).alias("trained"),
    )
    size = length("body").cast("bigint")
    end = F.sum(length("head") + size + len(_CLOSE)).over(
        Window.partitionBy("conv_id", "rank").orderBy("position")
    )
    span = struct((end - len(_CLOSE) - size).alias("start"), size.alias("length"))
    in_order = sort_array(
        collect_list(
            struct("position", concat("head", "body", lit(_CLOSE)).alias("turn"))
        )
    )
    return (
        turns.withColumn("span", span)
        .groupBy(*path)
        .agg(
            array_join(in_order.getField("turn"), "").alias("formatted"),
            sort_array(collect_list(when(col("trained"), col("span")))).alias(
                "loss_spans"
            ),
        )
    )


def escape(text: Column) -> Column:
    return regexp_replace(
        coalesce(text.cast("string"), lit("")), f"<{_MARKER_LOOKAHEAD}", r"<\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation, as they were before formatting."""

    def parse(turn: Column) -> Column:
        role = substr(substring_index(turn, _SAY, 1), lit(len(_OPEN) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, _SAY, -1)).alias("text"),
        )

    return transform(array_remove(split(formatted, _CLOSE), ""), parse)


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under each span of the loss mask."""

    def cut(wide: Column, span: Column) -> Column:
        # The marker's last character comes along, or a byte-order mark at the start of the text would be dropped.
        marked = decode(
            wide.substr(
                (4 * span.start - 3).cast("int"), (4 * span.length + 4).cast("int")
            ),
            "UTF-32",
        )
        return unescape(substr(marked, lit(2)))

    # With four bytes to each character, a span is found without counting from the start of the conversation.
    widened = array(encode(formatted, "UTF-32"))
    return flatten(
        transform(
            widened, lambda wide: transform(loss_spans, lambda span: cut(wide, span))
        )
    )
