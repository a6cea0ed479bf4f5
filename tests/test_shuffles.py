"""Jobs that reuse one shuffle by user across several steps: query plans and results on edge-case rows."""

from functools import partial

import pytest

from tastemap.operators import ratings as rating_operators
from tastemap.operators import serving
from tastemap.operators.cooccurrence import build_matrix
from tastemap.operators.ratings import (
    bucket_by_user,
    get_latest_items,
    aggregate_and_bucket_by_user,
)
from tastemap.operators.scoring import Scorer
from tastemap.operators.skew import split_hot_keys
from tastemap.plans.streams import follow_recommendations
from tastemap.queries.matrix import RECENT_MATRIX_SQL, capped_history_cooccurrence
from tastemap.queries.serving import RERANKED_LISTS_SQL, rerank_candidates_by_factors
from tastemap.queries.streams import REFRESHED_LISTS_SQL
from tastemap.runtime import limits
from tastemap.runtime.scratch import BucketSpec, materialize_table
from tastemap.sources.models import FactorModel
from tastemap.sources.tables import SCHEMAS, table_path
from tastemap.sources.versions import BatchTable
from tastemap.streaming import recommendations
from tastemap.streaming.inputs import stream_table
from tests import brute_force
from tests.odd_tables import at
from tests.support import (
    assert_same_table,
    frame,
    random_ratings,
    collect_sorted_rows,
    run_sql,
    settings,
    parse_shuffle_keys,
    aggregate_ratings,
    write_parquet,
)
from tests.test_cooccurrence import fail, to_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_plans(monkeypatch, plan_of):
    """Capture the query plans of the rating aggregates materialized during a test."""
    plans = []

    def materialize_spy(df, *args):
        plans.append(plan_of(df))
        return materialize_table(df, *args)

    monkeypatch.setattr(rating_operators, "materialize_table", materialize_spy)
    return plans


def write_data_dir(path, **tables):
    for name, rows in tables.items():
        write_parquet(table_path(path, name), rows, SCHEMAS[name])
    return str(path)


@pytest.mark.parametrize("buckets", [4, 12])
def test_build_matrix_coalesces_bucketed_aggregates(spark, plan_of, buckets):
    ratings = random_ratings(3)
    bucket_spec = BucketSpec(buckets, "user_id")
    aggregates = materialize_table(
        aggregate_ratings(spark, ratings).frame.repartition(*bucket_spec), bucket_spec
    )
    with settings(spark, {limits.ROWS_PER_TASK: 4 * aggregates.rows}):
        matrix_df = build_matrix(aggregates)
    plan = plan_of(matrix_df)
    assert parse_shuffle_keys(plan) == [["_groupingexpression"] * 2]
    assert ("Coalesce 4" in plan) == (buckets > 4)
    assert collect_sorted_rows(matrix_df) == to_sorted_rows(
        brute_force.cooccurrence_matrix(ratings)
    )
    assert not spark.catalog.listTables(pattern="tastemap_*")


def test_rerank_shuffles_only_top_k_when_user_vectors_exceed_broadcast_limit(
    spark, tmp_path, plan_of
):
    data_dir = write_data_dir(
        tmp_path,
        ratings=[(*rating, 0) for rating in random_ratings(3, n_items=25)],
        user_factors=[(user, [user % 3 - 1.0] * 5) for user in range(110)],
        item_factors=[(item, [item % 7 / 2] * 5) for item in range(200, 215)],
    )
    with settings(
        spark,
        {limits.BROADCAST_BYTES: 20_000, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        reranked_df = rerank_candidates_by_factors(spark, data_dir)
        after_scoring, _, before_scoring = plan_of(reranked_df).partition("MapInArrow")
        assert_same_table(reranked_df.toArrow(), run_sql(data_dir, RERANKED_LISTS_SQL))
    top_k_plan, _, candidates_plan = after_scoring.partition("10, Partial")
    assert (parse_shuffle_keys(top_k_plan), parse_shuffle_keys(candidates_plan)) == (
        [["user_id"]],
        [],
    )
    histories_plan, _, user_vectors_plan = before_scoring.partition("Bucketed: true")
    assert (
        parse_shuffle_keys(histories_plan),
        parse_shuffle_keys(user_vectors_plan),
    ) == ([], [["user_id"]])


@pytest.mark.parametrize(
    "ratings",
    [[*random_ratings(3), (55, 999, 0.1)], [(55, 999, 0.1)], []],
    ids=["mixed", "no candidates", "empty"],
)
def test_joining_user_vectors_before_or_after_scoring_is_equivalent(
    spark, either_plan, ratings
):
    # Synthetic vectors with duplicate, null and missing ids.
    users = [
        (0, [1.0]),
        (0, [-2.0]),
        (None, [3.0]),
        (55, [1.0]),
        (100, None),
        (101, [0.5]),
    ]
    items = [(200, [1.0]), (200, [4.0]), (None, [2.0]), (201, None), (202, [-1.0])]
    model = FactorModel(
        frame(spark, users, SCHEMAS["user_factors"]),
        frame(spark, items, SCHEMAS["item_factors"]),
        1,
    )
    scorer = Scorer.from_tallies(aggregate_ratings(spark, random_ratings(4)))
    aggregates = aggregate_ratings(spark, ratings)
    add_vectors = partial(serving.with_user_vectors, model=model, few_per_user=True)
    early_join = scorer.top(
        bucket_by_user(aggregates), 6, unseen_only=True, annotate=add_vectors
    )
    late_join = scorer.top(aggregates, 6, unseen_only=True)
    assert collect_sorted_rows(
        serving.rerank(early_join, model, 4)
    ) == collect_sorted_rows(serving.rerank(late_join, model, 4))


@pytest.mark.parametrize("hot_key", ["7L", "bigint(NULL)"])
def test_split_hot_keys_isolates_hot_key_without_losing_rows(spark, hot_key):
    df = spark.range(100_000).selectExpr(f"if(id % 5 = 0, {hot_key}, id) AS key")
    balanced, hot_df = split_hot_keys(df, "key")
    assert balanced.frame.where(f"key <=> {hot_key}").isEmpty()
    assert hot_df.count() < 20_100
    assert balanced.frame.count() + hot_df.count() == balanced.rows == 100_000


def test_capped_history_cooccurrence_shuffles_by_user_once(
    spark, tmp_path, plan_of, stored_plans
):
    ratings = [
        (*rating, index % 9)
        for index, rating in enumerate(random_ratings(3, 90, 90, 8000))
    ]
    data_dir = write_data_dir(tmp_path, ratings=ratings)
    matrix_df = capped_history_cooccurrence(spark, data_dir)
    assert [parse_shuffle_keys(plan) for plan in stored_plans] == [[["user_id"]]]
    assert ["user_id"] not in parse_shuffle_keys(plan_of(matrix_df))
    assert_same_table(matrix_df.toArrow(), run_sql(data_dir, RECENT_MATRIX_SQL))


@pytest.mark.parametrize(
    "rows_per_task", [10**6, 2000, 200], ids=["no hot user", "one", "all"]
)
def test_get_latest_items_handles_edge_cases_regardless_of_hot_keys(
    spark, rows_per_task
):
    duplicate_rows = [(1, 10, ts) for ts in range(20)] + [
        (1, 20, None),
        (1, 30, 3),
        (1, 30, None),
        (1, 40, 3),
    ]
    null_rows = [
        (None, 10, 1),
        (None, 20, 2),
        (None, 30, 3),
        (2, None, None),
        (2, 20, None),
        (2, 10, None),
        (2, 10, None),
    ]
    ratings_df = frame(
        spark, duplicate_rows + null_rows, "user_id bigint, item_id bigint, ts bigint"
    )
    with settings(spark, {limits.ROWS_PER_TASK: rows_per_task}):
        latest_df = get_latest_items(ratings_df, 2).frame.select("user_id", "item_id")
        assert collect_sorted_rows(latest_df) == [
            (None, 20),
            (None, 30),
            (1, 10),
            (1, 30),
            (2, None),
            (2, 10),
        ]
        assert (
            collect_sorted_rows(
                build_matrix(get_latest_items(ratings_df.where("ts < 0"), 2))
            )
            == []
        )


@pytest.mark.parametrize(
    "rows_per_task", [10**6, 8000, 200], ids=["no hot user", "one", "all"]
)
def test_rating_aggregation_handles_edge_cases_regardless_of_hot_keys(
    spark, rows_per_task
):
    null_rows = [(None, 10, 1.0), (None, 10, 2.0), (2, None, 1.0), (2, 10, None)]
    ratings = [(0, 7, 0.5)] * 1000 + random_ratings(3) + null_rows
    with settings(spark, {limits.ROWS_PER_TASK: rows_per_task}):
        aggregates = aggregate_and_bucket_by_user(frame(spark, ratings))
        assert collect_sorted_rows(aggregates.frame) == collect_sorted_rows(
            aggregate_ratings(spark, ratings).frame
        )
        assert collect_sorted_rows(build_matrix(aggregates)) == collect_sorted_rows(
            build_matrix(aggregate_ratings(spark, ratings))
        )


def test_refresh_does_not_reshuffle_aggregates_or_recommendations(
    spark, odd_dir, tmp_path, monkeypatch, plan_of, stored_plans
):
    plans, original_commit = {}, BatchTable.commit

    def commit_spy(table, batch_id, df, *args):
        plans[table.path.rpartition("/")[2]] = plan_of(df)
        original_commit(table, batch_id, df, *args)

    monkeypatch.setattr(BatchTable, "commit", commit_spy)
    feed_path = table_path(odd_dir, "rating_feed")
    ratings_path = table_path(odd_dir, "ratings")
    recommendations_df = follow_recommendations(
        spark, feed_path, ratings_path, str(tmp_path)
    ).rows
    assert_same_table(
        recommendations_df.toArrow(), run_sql(odd_dir, REFRESHED_LISTS_SQL)
    )
    assert [len(parse_shuffle_keys(plan)) for plan in stored_plans] == [1]
    assert parse_shuffle_keys(plans["matrix"].split("collect_list", 1)[1]) == []
    assert parse_shuffle_keys(plans["lists"].partition("MapInArrow")[0]) == []
    job = recommendations.RecommendationRefresh(spark, str(tmp_path), frame(spark, []))
    assert job.prepare(stream_table(spark, feed_path, "rating_feed")).columns == [
        "event_id",
        "user_id",
        "item_id",
        "rating",
    ]


def test_nested_output_matches_flat_output_and_includes_all_users(spark, either_plan):
    aggregates = aggregate_ratings(spark, [*random_ratings(3), (55, 999, 1.0)])
    scorer = Scorer.from_tallies(aggregates)
    entries_by_user = dict(
        scorer.top(aggregates, 3, unseen_only=True, nested=True).collect()
    )
    flattened = sorted(
        (user, *entry) for user in entries_by_user for entry in entries_by_user[user]
    )
    assert flattened == collect_sorted_rows(scorer.top(aggregates, 3, unseen_only=True))
    assert entries_by_user[55] == []


@pytest.mark.parametrize(
    ("history", "rating", "expected"),
    [([10, 20], 4.0, [(2, 1, 20, 4.0)]), ([10, 20], None, []), ([], 4.0, [])],
    ids=["plain", "no usable event", "no history"],
)
def test_restart_after_failed_bootstrap_reuses_ratings_snapshot(
    spark, tmp_path, monkeypatch, history, rating, expected
):
    write_parquet(
        tmp_path / "ratings" / "old",
        [(1, item, 5.0, 0) for item in history],
        SCHEMAS["ratings"],
    )
    feed_path = write_parquet(
        tmp_path / "feed",
        [(1, 2, 10, rating, at(0), at(0))] * 2,
        SCHEMAS["rating_feed"],
    )
    run_job = partial(
        follow_recommendations,
        spark,
        feed_path,
        str(tmp_path / "ratings"),
        str(tmp_path / "job"),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(recommendations, "build_matrix", fail)
        run_job()
    write_parquet(
        tmp_path / "ratings" / "appended",
        [(3, 10, 5.0, 0), (3, 30, 5.0, 0)],
        SCHEMAS["ratings"],
    )
    assert collect_sorted_rows(run_job().rows) == expected
