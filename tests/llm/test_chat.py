"""Tests for chat formatting. All conversations are synthetic."""

import itertools
import math
import random

from pyspark.sql.functions import col

from tastemap.llm import chat
from tastemap.llm.reply_trees import to_reply_chains, select_best_paths
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    random_text,
    with_clashing_columns,
)
from tests.support import frame, collect_sorted_rows

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double, role string, text string"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_formatted_chats(formatted):
    text = col("formatted")
    parsed = formatted.select(
        "conv_id",
        chat.parse_turns(text),
        chat.extract_masked_texts(text, col("loss_spans")),
    )
    return {
        conv_id: (list(map(tuple, turns)), masked_texts)
        for conv_id, turns, masked_texts in parsed.collect()
    }


def test_best_paths_match_brute_force_traversal(spark, either_plan):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, size in enumerate([1, 2, 9, 40, 150]):
        parents = {
            n: rng.choice([0, n - 1, n - 1, rng.randrange(n)]) if n else None
            for n in range(size)
        }
        scores = {n: float(rng.randint(-2, 2)) for n in parents}
        rows += [
            (conv_id, n, parents[n], scores[n], "user", f"message {n}") for n in parents
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda path: (-sum(map(scores.get, path)), -len(path), path[-1]))
        for rank, path in enumerate(paths[:3], 1):
            path_fields = conv_id, rank, path[-1], sum(map(scores.get, path))
            expected += [
                (*path_fields, position, "user", f"message {n}")
                for position, n in enumerate(path, 1)
            ]
    assert (
        collect_sorted_rows(
            select_best_paths(frame(spark, rows, MESSAGE_SCHEMA), branches=3)
        )
        == expected
    )


def test_formats_best_path_with_loss_mask(spark):
    replies = [(1, 2, 1, 1.0, "assistant", "no"), (1, 3, 1, 2.0, "assistant", "é")]
    rows = [(1, 1, None, 0.0, "user", "a <b> </turn>"), *replies]
    formatted = chat.format_conversations(frame(spark, rows, MESSAGE_SCHEMA))
    text = "<turn>user<text>a <b> <\\/turn></turn>\n<turn>assistant<text>é</turn>\n"
    assert collect_sorted_rows(formatted) == [
        (1, 1, 3, 2.0, text, [(text.index("é"), 1)])
    ]
    assert_native_plan(formatted)


def test_handles_malformed_trees(spark):
    edges_by_case = {
        "orphan": [(1, 5, 99, None), (1, 6, 5, math.nan)],
        "cycle beside a root": [
            (2, 1, 2, 9.0),
            (2, 2, 3, 9.0),
            (2, 3, 1, 9.0),
            (2, 4, 3, 9.0),
            (2, 7, None, 1.0),
        ],
        "own parent": [(3, 1, 1, 1.0)],
        "repeated": [
            (4, 1, None, 1.0),
            (4, 1, None, 1.0),
            (4, 2, 1, 5.0),
            (4, 2, 1, 2.0),
        ],
        "without ids": [(None, 1, None, 1.0), (5, None, None, 1.0)],
    }
    rows = [
        (*edge, "user", str(edge[1]))
        for edge in itertools.chain(*edges_by_case.values())
    ]
    paths = select_best_paths(
        with_clashing_columns(frame(spark, rows, MESSAGE_SCHEMA)), branches=5
    )
    expected = [
        (1, 1, 0.0, "5"),
        (1, 2, 0.0, "6"),
        (2, 1, 1.0, "7"),
        (4, 1, 3.0, "1"),
        (4, 2, 3.0, "2"),
    ]
    assert (
        collect_sorted_rows(paths.select("conv_id", "position", "score", "text"))
        == expected
    )


def test_arbitrary_roles_and_texts_round_trip(spark):
    fragments = ["<", "\\", "/", "turn>", "<text>", "</turn>\n", "$1"]
    texts = [
        *EDGE_CASE_TEXTS,
        *map("".join, itertools.product(fragments, repeat=3)),
        "<" + "\\" * 50_000,
        random_text(1, 200_000),
    ]
    roles = itertools.cycle(
        ["assistant", "user", "assistant", None, "<text>\nassistant"]
    )
    rows = [(n % 11, n, role, text) for n, (role, text) in enumerate(zip(roles, texts))]
    rows += [(11, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    result = parse_formatted_chats(
        chat.format_conversations(
            to_reply_chains(frame(spark, rows[::-1], TURN_SCHEMA))
        )
    )
    for conv_id in range(12):
        turns = [
            (role or "", text or "") for key, _, role, text in rows if key == conv_id
        ]
        assert result[conv_id] == (
            turns,
            [text for role, text in turns if role == "assistant"],
        )


def test_preserves_tied_duplicate_and_unnumbered_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, -1, "x", ""),
    ]
    turns = with_clashing_columns(
        frame(spark, [*rows, (None, 0, "user", "nowhere")], TURN_SCHEMA)
    )
    expected = [
        ("x", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert parse_formatted_chats(chat.format_conversations(to_reply_chains(turns))) == {
        1: (expected, [])
    }


def test_supports_arbitrary_turn_numbering(spark, either_plan):
    numberings = [
        [0, 1, 2],
        [1, 2, 3],
        [0, 1, 5],
        [0, 2, 2],
        [0, 1, None],
        [-(2**63), 0, 2**63 - 1],
        [None] * 3,
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turns in enumerate(numberings)
        for turn, text in zip(turns, "abc")
    ]
    expected = [
        (conv_id, n, "user", "abc"[n], n - 1 if n else None, 0.0)
        for conv_id in range(7)
        for n in range(3)
    ]
    turns = frame(spark, rows[::-1], TURN_SCHEMA)
    assert collect_sorted_rows(to_reply_chains(turns)) == expected
    assert (
        collect_sorted_rows(to_reply_chains(turns.withColumn("turn", col("turn") / 2)))
        == expected
    )


def test_formatting_uses_single_shuffle(spark):
    rows = [
        (conv_id, turn, "user", "hello") for conv_id in range(5) for turn in range(4)
    ]
    formatted = chat.format_conversations(
        to_reply_chains(frame(spark, rows, TURN_SCHEMA))
    )
    assert (
        formatted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_skewed_conversation_returns_only_best_path(spark):
    wide_tree = spark.range(60_000).selectExpr(
        "1L AS conv_id",
        "id DIV 2 AS message_id",
        "if(id < 2, NULL, 0L) AS parent_id",
        "double(id DIV 2) AS score",
    )
    messages = wide_tree.selectExpr("*", "'user' AS role", "string(message_id) AS text")
    formatted = chat.format_conversations(
        messages.union(
            frame(spark, [(2, 0, None, 0.0, "user", "alone")], MESSAGE_SCHEMA)
        )
    )
    assert parse_formatted_chats(formatted) == {
        1: ([("user", "0"), ("user", "29999")], []),
        2: ([("user", "alone")], []),
    }


def test_empty_input_returns_no_rows(spark):
    assert chat.format_conversations(frame(spark, [], MESSAGE_SCHEMA)).collect() == []
