"""Tests for the operators that mitigate data skew: joins, row numbering, tiles, blocks and vectors."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tastemap.operators import vectors
from tastemap.operators.blocks import Blocks
from tastemap.operators.joins import lookup_join, salted_join
from tastemap.operators.ranking import add_row_numbers
from tastemap.operators.tiles import tiled_product
from tastemap.operators.vectors import vectors_by_item
from tastemap.queries.profiles import distinct_counts, item_rating_profile
from tastemap.runtime import limits
from tastemap.runtime.scratch import count_frame
from tests.support import frame, collect_sorted_rows, settings


@pytest.fixture
def separate_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, tight_limits, how):
    keys = [1] * 40 + [2, 3, None, None]
    left_df = frame(
        spark,
        [(key, index // 2) for index, key in enumerate(keys)],
        "key bigint, fact bigint",
    )
    right_df = frame(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")],
        "key bigint, label string",
    )
    assert collect_sorted_rows(
        salted_join(left_df, right_df, ["key"], how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("hot_key", ["1L", "bigint(NULL)"])
def test_hot_key_is_spread_across_partitions(spark, tight_limits, hot_key):
    facts_df = spark.range(3000).selectExpr(
        f"if(id < 2900, {hot_key}, id) AS key", "id"
    )
    lookup = count_frame(frame(spark, [(1, "a")], "key bigint, label string"))
    assert max_partition_fraction(lookup_join(facts_df, lookup, ["key"], "left")) < 0.25


def test_fan_out_join_on_small_input_is_not_coalesced_to_one_partition(spark):
    left_df, right_df = (
        spark.range(2000).selectExpr("id % 100 AS key", f"id AS {name}")
        for name in ("fact", "partner")
    )
    assert max_partition_fraction(salted_join(left_df, right_df, ["key"])) < 0.3


@pytest.mark.parametrize(("budget", "broadcasts"), [(10**6, True), (10**3, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, capsys, budget, broadcasts):
    with settings(
        spark,
        {limits.BROADCAST_BYTES: budget, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        lookup_join(spark.range(10), count_frame(spark.range(100)), ["id"]).explain()
    assert ("SortMergeJoin" not in capsys.readouterr().out) == broadcasts


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, capsys):
    item_rating_profile(spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "IsNotNull(user_id)" in plan and "partial_count" in plan
    assert "ts:bigint" not in plan and "Python" not in plan


def test_filtered_line_is_split_only_once(spark, odd_dir, capsys):
    distinct_counts(spark, odd_dir).explain()
    assert capsys.readouterr().out.count("split(") == 1


def test_row_numbers_are_contiguous_across_range_partitions(spark, separate_tasks):
    df = spark.range(1000).selectExpr(
        "if(id < 900, 'large', string(id % 3)) AS kind", "xxhash64(id) AS key"
    )
    groups = itertools.groupby(collect_sorted_rows(df), key=lambda row: row[0])
    expected = [
        (*row, row_number)
        for _, group in groups
        for row_number, row in enumerate(group, start=1)
    ]
    numbered_df = add_row_numbers(df, ["key"], "number", within=["kind"])
    assert collect_sorted_rows(numbered_df) == expected
    assert max_partition_fraction(numbered_df) < 0.25


def test_tiled_product_emits_each_pair_once_and_distributes_skewed_group(spark):
    members = [(0, member) for member in range(60)] + [(1, 1), (1, 2), (2, 5)]
    odd_member = when(col("member") % 2 == 1, col("member"))
    with settings(spark, {limits.TILE_SIZE: 5, limits.ROWS_PER_TASK: 400}):
        counted_members = count_frame(
            frame(spark, members, "team bigint, member bigint")
        )
        pairs_df = tiled_product(
            counted_members, "team", "member", odd_member, col("member")
        )
        assert max_partition_fraction(pairs_df) < 0.3
    assert collect_sorted_rows(pairs_df) == sorted(
        (a, b)
        for team_a, a in members
        for team_b, b in members
        if team_a == team_b and a % 2
    )


def test_blocks_colocate_rows_by_key_and_sum_partial_arrays(spark, either_plan):
    df = spark.range(300).selectExpr("if(id < 100, 0, id % 37) AS key", "id")

    def sum_squared_key_counts(blocks):
        key_counts = (
            np.bincount(block["key"].to_numpy(), minlength=70) for block in blocks
        )
        return sum(map(np.square, key_counts), np.zeros(70)).reshape(10, 7)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8}):
        total = Blocks(df, ["key"], tasks=5).sum(sum_squared_key_counts, (10, 7))
    assert total.tolist() == sum_squared_key_counts([df.toArrow()]).tolist()


def test_long_vector_is_assembled_in_numeric_order(spark, separate_tasks):
    users = [-(2**63), -70_000, -1, 0, 9, 10, *range(65_530, 65_540), 2**40, 2**63 - 1]
    ratings = [(user, 7, rating) for user in users for rating in (-1.0, 2.5, 2.5, 10.0)]
    expected = ",".join(f"{user}:{rating}" for user, _, rating in ratings)
    assert collect_sorted_rows(
        vectors_by_item(count_frame(frame(spark, ratings[::-1])))
    ) == [(7, len(ratings), expected)]


def test_hot_key_vector_fits_one_row_or_raises_with_item_id(
    spark, tight_limits, monkeypatch
):
    ratings = [(0, 7, 5.0)] * 300 + [(user, 7, 6.0) for user in range(200)]
    entries = ",".join(f"{user}:{rating}" for user, _, rating in ratings)
    counted_ratings = count_frame(frame(spark, [*ratings, (1, 8, 2.0), (2, 8, 2.0)]))
    monkeypatch.setattr(vectors, "MAX_TEXT_BYTES", len(entries))
    assert collect_sorted_rows(vectors_by_item(counted_ratings)) == [
        (7, 500, entries),
        (8, 2, "1:2.0,2:2.0"),
    ]
    monkeypatch.setattr(vectors, "MAX_TEXT_BYTES", len(entries) - 1)
    with pytest.raises(vectors.VectorTooLongError, match="item_id 7 "):
        vectors_by_item(counted_ratings)
