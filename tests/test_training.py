"""Tests for training ALS factors and baseline biases."""

from dataclasses import replace

import numpy as np
import pytest

from tastemap.operators import als
from tastemap.operators.baseline import fit_biases
from tastemap.operators.blocks import Blocks, choose_sum_partitions
from tastemap.operators.evaluation import (
    backtest_all,
    predict_held_out,
    run_grid_search,
)
from tastemap.plans.factors import fold_in_users, tune_model
from tastemap.plans.studies import backtest_model
from tastemap.queries import sql, training
from tastemap.queries.inputs import HOLDOUT_CUTOFF
from tastemap.runtime.limits import BROADCAST_BYTES, ROWS_PER_TASK
from tastemap.sources.models import load_model
from tastemap.sources.tables import SCHEMAS, table_path
from tests import brute_force
from tests.support import (
    frame,
    make_model,
    random_ratings,
    collect_sorted_rows,
    settings,
    sql_rows,
    aggregate_ratings,
    collect_vectors,
)


def load_ratings(data_dir, condition="true"):
    return sql_rows(
        data_dir,
        f"SELECT user_id, item_id, rating FROM ratings WHERE {sql.IS_VALID_RATING} AND {condition}",
    )


def split_user_item_factors(factors_df):
    rows = factors_df.collect()
    return (
        {row.id: np.array(row[-5:]) for row in rows if row.kind == kind}
        for kind in ("user", "item")
    )


def assert_same_vectors(actual, expected):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=1e-7
    )


def run_reference_als(ratings, items, iterations, **loss_params):
    for _ in range(iterations):
        users = brute_force.solve_user_vectors(ratings, items, **loss_params)
        items = brute_force.solve_user_vectors(
            brute_force.transpose(ratings), users, **loss_params
        )
    return users, items


def rmse(ratings, users, items):
    return np.sqrt(
        np.mean(
            [
                (rating - users[user] @ items[item]) ** 2
                for user, item, rating in ratings
            ]
        )
    )


def assert_converged(ratings, users, items, **loss_params):
    assert_same_vectors(
        users, brute_force.solve_user_vectors(ratings, items, **loss_params)
    )
    refit_items = brute_force.solve_user_vectors(
        brute_force.transpose(ratings), users, **loss_params
    )
    refit_loss, actual_loss = (
        brute_force.loss(ratings, users, factors, **loss_params)
        for factors in (refit_items, items)
    )
    assert refit_loss > 0.98 * actual_loss


@pytest.mark.parametrize("confidence", [None, 10.0])
def test_jointly_trained_models_each_match_reference_als(
    spark, either_plan, confidence
):
    aggregates = aggregate_ratings(spark, random_ratings(7))
    ratings = (
        brute_force.binarize_ratings(random_ratings(7))
        if confidence
        else random_ratings(7)
    )
    grid = [
        als.AlsSettings(2, 2, 0.3, confidence),
        als.AlsSettings(3, 2, 0.05, confidence, seed=4),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        model = als.train_jointly(aggregates, grid)
    for params, feature_slice in zip(grid, als.feature_slices(grid)):
        loss_params = {
            "regularization": params.regularization,
            "confidence": params.confidence,
        }
        initial_items = collect_vectors(
            aggregates.frame.select(
                "item_id", als.start_vector(params).alias("features")
            )
        )
        _, items = run_reference_als(
            ratings, initial_items, params.iterations, **loss_params
        )
        for factors_df, expected in (
            (model.items, items),
            (
                model.users,
                brute_force.solve_user_vectors(ratings, items, **loss_params),
            ),
        ):
            assert_same_vectors(
                {
                    key: vector[feature_slice]
                    for key, vector in collect_vectors(factors_df).items()
                },
                expected,
            )


def test_item_sum_task_count_does_not_grow_with_model_count(spark, monkeypatch):
    original_sum, task_counts = Blocks.sum, []

    def sum_spy(blocks, accumulate, shape):
        task_counts.append(original_sum(blocks, lambda _: np.ones(1), (1,))[0])
        return original_sum(blocks, accumulate, shape)

    monkeypatch.setattr(Blocks, "sum", sum_spy)
    aggregates = aggregate_ratings(spark, random_ratings(7))
    n_cores = spark.sparkContext.defaultParallelism
    with settings(spark, {ROWS_PER_TASK: aggregates.rows}):
        als.train_jointly(
            aggregates, [als.AlsSettings(6, 1, seed=seed) for seed in range(n_cores)]
        )
    assert task_counts == [n_cores]


def test_sum_partitions_respect_row_limit_and_round_up_to_multiple_of_cores(spark):
    n_cores = spark.sparkContext.defaultParallelism
    with settings(spark, {ROWS_PER_TASK: 100}):
        partition_counts = [
            choose_sum_partitions(spark, n_rows, 30 * n_rows)
            for n_rows in (0, 100 * n_cores, 100 * n_cores + 1)
        ]
    assert partition_counts == [1, n_cores, 2 * n_cores]


@pytest.mark.parametrize(
    ("broadcast_bytes", "joined_ranks"), [(24_000, []), (20_000, [4])]
)
def test_only_models_individually_exceeding_broadcast_limit_use_joins(
    spark, monkeypatch, broadcast_bytes, joined_ranks
):
    original_alternate = als._alternate_by_joins
    recorded_ranks = []

    def alternate_spy(aggregates, items, params, refit_users):
        recorded_ranks.append(params.rank)
        return original_alternate(aggregates, items, params, refit_users)

    monkeypatch.setattr(als, "_alternate_by_joins", alternate_spy)
    aggregates = aggregate_ratings(spark, random_ratings(7))
    grid = [
        als.AlsSettings(rank, 2, seed=seed) for seed, rank in enumerate([2, 2, 4, 3])
    ]
    ungrouped_model = als.train_jointly(aggregates, grid)
    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        grouped_model = als.train_jointly(aggregates, grid)
    assert recorded_ranks == joined_ranks
    assert_same_vectors(
        collect_vectors(grouped_model.users), collect_vectors(ungrouped_model.users)
    )
    assert_same_vectors(
        collect_vectors(grouped_model.items), collect_vectors(ungrouped_model.items)
    )


def test_training_on_files_converges(spark, sample_dir):
    valid_ratings_sql = f"WITH {sql.TYPED_LINES} SELECT user_id, item_id, rating FROM typed_lines WHERE {sql.IS_VALID_RATING}"
    ratings = sql_rows(sample_dir, valid_ratings_sql)
    factors_df = training.als_train_and_save(spark, sample_dir)
    users, items = split_user_item_factors(factors_df)
    assert_converged(ratings, users, items)
    assert rmse(ratings, users, items) < np.std([row[2] for row in ratings])
    assert collect_sorted_rows(factors_df.groupBy("kind").sum("n_ratings")) == [
        ("item", len(ratings)),
        ("user", len(ratings)),
    ]


def test_implicit_training_converges_and_beats_constant_baseline(spark, sample_dir):
    pairs = brute_force.binarize_ratings(load_ratings(sample_dir))
    users, items = split_user_item_factors(
        training.als_implicit_factors(spark, sample_dir)
    )
    assert_converged(pairs, users, items, confidence=10)
    rated_weight = 10 * len(pairs)
    unrated_weight = len(users) * len(items) - len(pairs)
    assert brute_force.loss(
        pairs, users, items, confidence=10
    ) < rated_weight * unrated_weight / (rated_weight + unrated_weight)


def test_warm_start_runs_exactly_fifteen_iterations_from_saved_item_factors(
    spark, odd_dir
):
    saved_items = collect_vectors(load_model(spark, odd_dir).items)
    ratings = [row for row in load_ratings(odd_dir) if row[1] in saved_items]
    for actual, expected in zip(
        split_user_item_factors(training.als_warm_start(spark, odd_dir)),
        run_reference_als(ratings, saved_items, 15),
    ):
        assert_same_vectors(actual, expected)


def test_fold_in_adds_only_new_users(spark, odd_dir, tmp_path, either_plan):
    original_model = load_model(spark, odd_dir)
    users = collect_vectors(original_model.users)
    items = collect_vectors(original_model.items)
    events = sql_rows(
        odd_dir, f"WITH {sql.EVENTS} SELECT user_id, item_id, rating FROM feed"
    )
    new_users = brute_force.solve_user_vectors(
        [row for row in events if row[0] not in users and row[1] in items], items
    )

    result = fold_in_users(
        spark, table_path(odd_dir, "rating_feed"), odd_dir, str(tmp_path / "model")
    )
    assert new_users and result.report["n_users"] == len(new_users)
    assert_same_vectors(
        {row.user_id: row[-5:] for row in result.rows.collect()}, new_users
    )
    updated_model = load_model(spark, str(tmp_path / "model"))
    assert_same_vectors(collect_vectors(updated_model.users), users | new_users)
    assert_same_vectors(collect_vectors(updated_model.items), items)


def test_fold_in_rejects_implicit_model(spark):
    implicit_model = replace(
        make_model(spark, {1: [1.0]}, {10: [1.0]}), settings={"confidence": 10.0}
    )
    with pytest.raises(ValueError, match="implicit"):
        als.fold_in(aggregate_ratings(spark, [(2, 10, 5.0)]).frame, implicit_model)


def test_held_out_predictions_beat_the_training_mean(spark, sample_dir):
    train_ratings = load_ratings(sample_dir, f"NOT {sql.IS_HELD_OUT}")
    users, items, ratings = map(list, zip(*train_ratings))
    result = backtest_model(spark, table_path(sample_dir, "ratings"), HOLDOUT_CUTOFF)
    pairs_pdf = result.rows.toPandas()
    assert set(zip(pairs_pdf.user_id, pairs_pdf.item_id)) == {
        row[:2] for row in load_ratings(sample_dir, sql.IS_HELD_OUT)
    }
    assert pairs_pdf.prediction.notna().equals(
        pairs_pdf.user_id.isin(users) & pairs_pdf.item_id.isin(items)
    )
    predicted_pdf = pairs_pdf.dropna()
    assert result.report["rmse"] == pytest.approx(
        np.sqrt(np.mean((predicted_pdf.prediction - predicted_pdf.mean_rating) ** 2))
    )
    assert result.report["rmse"] < np.sqrt(
        np.mean((np.mean(ratings) - predicted_pdf.mean_rating) ** 2)
    )
    assert result.report["unpredicted_share"] == pytest.approx(
        1 - len(predicted_pdf) / len(pairs_pdf)
    )


def test_held_out_ratings_do_not_leak_into_training(spark):
    def get_predictions(held_out_rating):
        rows = [(*row, None) for row in random_ratings(8)] + [
            (0, 7, held_out_rating, 10),
            (0, 999, held_out_rating, 11),
        ]
        predictions_df = predict_held_out(
            frame(spark, rows, SCHEMAS["ratings"]), 10, als.AlsSettings(iterations=1)
        )
        return [row[-1] for row in collect_sorted_rows(predictions_df)]

    assert get_predictions(1.0) == pytest.approx(get_predictions(500.0))


def test_tuning_saves_model_with_lowest_test_rmse(spark, sample_dir, tmp_path):
    path = str(tmp_path / "model")
    trials_pdf = tune_model(
        spark, table_path(sample_dir, "ratings"), path, HOLDOUT_CUTOFF
    ).rows.toPandas()
    trials_pdf = trials_pdf.set_index(["rank", "regularization"])
    assert len(trials_pdf) == 9 and list(trials_pdf.index[trials_pdf.best]) == [
        trials_pdf.test_rmse.idxmin()
    ]
    assert trials_pdf.train_rmse[10, 0.01] < trials_pdf.train_rmse[10, 0.3]

    model = load_model(spark, path)
    users = collect_vectors(model.users)
    items = collect_vectors(model.items)
    train_ratings = load_ratings(sample_dir, f"NOT {sql.IS_HELD_OUT}")
    test_ratings = [
        row
        for row in load_ratings(sample_dir, sql.IS_HELD_OUT)
        if row[0] in users and row[1] in items
    ]
    expected = [
        len(train_ratings),
        len(test_ratings),
        rmse(train_ratings, users, items),
        rmse(test_ratings, users, items),
        True,
    ]
    assert trials_pdf.loc[
        model.rank, model.settings["regularization"]
    ].tolist() == pytest.approx(expected)


def test_grid_search_without_held_out_ratings_has_no_best_model(spark):
    ratings_df = frame(spark, [(1, 10, 4.0, 0)], SCHEMAS["ratings"])
    trials_df, best_model = run_grid_search(
        ratings_df, 10, [als.AlsSettings(iterations=1)]
    )
    assert best_model is None
    assert collect_sorted_rows(
        trials_df.select("n_train", "n_test", "test_rmse", "best")
    ) == [(1, 0, None, False)]


def test_backtest_ranking_metrics_match_per_user_reference(spark):
    train_ratings = random_ratings(15)
    test_ratings = random_ratings(16, 24, 14, 90)
    k = 3
    seen = {row[:2] for row in train_ratings}
    ground_truth = brute_force.histories(
        row for row in test_ratings if row[:2] not in seen and row[0] in dict(seen)
    )
    params = als.AlsSettings(iterations=1)
    model = als.train(aggregate_ratings(spark, train_ratings), params)
    users = collect_vectors(model.users)
    items = collect_vectors(model.items)
    scores = {
        "cooccurrence": brute_force.scores(
            train_ratings, brute_force.cooccurrence_matrix(train_ratings)
        ),
        "factors": {
            (user, item): users[user] @ items[item] for user in users for item in items
        },
        "popularity": {
            (user, item): sum(pair[1] == item for pair in seen)
            for user in users
            for item in items
        },
    }

    def compute_metrics(model_name):
        unseen = {
            pair: score
            for pair, score in scores[model_name].items()
            if pair not in seen and pair[0] in ground_truth
        }
        top_k = brute_force.top(unseen, k)
        user_metrics = []
        for user, relevant_items in (
            (user, dict(history)) for user, history in ground_truth.items()
        ):
            hit_ranks = np.array(
                [
                    rank
                    for rec_user, rank, item, _ in top_k
                    if rec_user == user and item in relevant_items
                ]
            )
            ideal_dcg = (1 / np.log2(np.arange(min(k, len(relevant_items))) + 2)).sum()
            user_metrics.append(
                (
                    len(hit_ranks) > 0,
                    len(hit_ranks) / len(relevant_items),
                    (1 / np.log2(hit_ranks + 1)).sum() / ideal_dcg,
                )
            )
        return (
            model_name,
            len(ground_truth),
            *map(pytest.approx, np.mean(user_metrics, axis=0)),
            len({row[2] for row in top_k}),
        )

    ratings_df = frame(
        spark,
        [(*row, 0) for row in train_ratings] + [(*row, 1) for row in test_ratings],
        SCHEMAS["ratings"],
    )
    assert collect_sorted_rows(
        backtest_all(ratings_df, 1, k, {"factors": params})
    ) == list(map(compute_metrics, scores))


def collect_biases(biases_df):
    return {(row.kind, row.id): row.bias for row in biases_df.collect()}


def test_biases_match_the_direct_solution(spark, sample_dir):
    expected = brute_force.biases(load_ratings(sample_dir))
    assert collect_biases(
        training.rating_bias_baseline(spark, sample_dir)
    ) == pytest.approx(expected, abs=5e-4)


def test_biases_converge_when_repeated_pairs_make_system_ill_conditioned(
    spark, either_plan
):
    ratings = (
        [(0, 7, 5.0)] * 2000
        + [(1, 8, 1.0)] * 1000
        + [(0, 8, 2.0), (2, 7, 3.0), (2**62, -9, 4.0)]
    )
    expected = brute_force.biases(ratings)
    assert collect_biases(
        fit_biases(aggregate_ratings(spark, ratings))
    ) == pytest.approx(expected, abs=5e-4)
