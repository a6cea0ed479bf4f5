"""Tests for top-k search, persistence and serving of factor models."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.recommendation import ALS
from pyspark.mllib.recommendation import ALS as RddALS

from tastemap.operators import als, serving
from tastemap.operators.blend import Blender
from tastemap.plans import factors
from tastemap.plans.lists import publish_blended_lists
from tastemap.queries import serving as serving_queries
from tastemap.sources.models import ModelNotFoundError, load_model, save_model
from tastemap.sources.tables import SCHEMAS
from tests import brute_force
from tests.odd_tables import at
from tests.support import (
    frame,
    read_output_lines,
    make_model,
    random_ratings,
    collect_sorted_rows,
    settings,
    sql_rows,
    aggregate_ratings,
    collect_vectors,
    write_parquet,
    write_text,
)


def random_vectors(seed, count, rank=3):
    """Generate random vectors keyed by unsorted IDs, including duplicate vectors and one zero vector."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, rank))
    vectors[: count // 3], vectors[-1] = vectors[0], 0
    return dict(zip(rng.integers(-(2**63), 2**63, count).tolist(), vectors))


def all_scores(query_vectors, candidate_vectors):
    return {
        (query_id, candidate_id): np.cumsum(x * y)[-1]
        for query_id, x in query_vectors.items()
        for candidate_id, y in candidate_vectors.items()
    }


@pytest.mark.parametrize(("n_users", "n_items"), [(300, 60), (5, 3)])
def test_top_items_and_top_users_match_brute_force(
    spark, either_plan, n_users, n_items
):
    users = random_vectors(1, n_users)
    items = random_vectors(2, n_items)
    model = make_model(spark, users, items)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        assert collect_sorted_rows(serving.top_items(model, 4)) == brute_force.top(
            all_scores(users, items), 4
        )
        assert collect_sorted_rows(serving.top_users(model, 4)) == brute_force.top(
            all_scores(items, users), 4
        )


def test_excludes_seen_items_for_any_history_size(spark, either_plan):
    users = random_vectors(3, 8)
    items = random_vectors(4, 50)
    seen = [
        (user, item, 1.0)
        for user, n in zip(users, (50, 49, 45, 0, 1, 9, 20, 30))
        for item in sorted(items)[:n]
    ]
    seen += [*seen[:3], (next(iter(users)), 123, 1.0), (123, next(iter(items)), 1.0)]
    unseen = {
        pair: score
        for pair, score in all_scores(users, items).items()
        if (*pair, 1.0) not in seen
    }
    recommendations_df = serving.top_items(
        make_model(spark, users, items), 3, seen=frame(spark, seen)
    )
    assert collect_sorted_rows(recommendations_df) == brute_force.top(unseen, 3)


def test_cosine_similarity_is_stable_for_extreme_norms(spark):
    items = {1: [1e200, 0.0], 2: [1e-200, 1e-200], 3: [0.0, 0.0]}
    similar_items = collect_sorted_rows(
        serving.find_similar_items(make_model(spark, items, items).items, rank=2)
    )
    assert similar_items == [
        (1, 1, 2, pytest.approx(0.5**0.5)),
        (2, 1, 1, pytest.approx(0.5**0.5)),
    ]


@pytest.mark.parametrize("rank", [3, 40])
def test_shortlist_search_matches_brute_force_with_outlier_users(spark, rank):
    items = random_vectors(6, 200, rank)
    users = {
        user: 1 + vector / 20 for user, vector in random_vectors(5, 1200, rank).items()
    }
    users |= {1: -np.ones(rank), 2: -np.arange(float(rank)), 3: np.zeros(rank)}
    recommendations_df = serving.top_items_from_shortlists(
        make_model(spark, users, items)
    )
    assert collect_sorted_rows(recommendations_df) == brute_force.top(
        all_scores(users, items), 10
    )


def test_reports_list_recommendations_by_ascending_id(spark, odd_dir, tmp_path):
    reports = collect_sorted_rows(
        factors.export_reports(spark, odd_dir, str(tmp_path / "out")).rows
    )
    for kind, sql in (
        ("user", serving_queries.TOP_ITEMS_SQL),
        ("item", serving_queries.TOP_USERS_SQL),
    ):
        ranked_rows = sorted(sql_rows(odd_dir, sql))
        blocks = [row[1:] for row in reports if row[0] == kind]
        assert [block[0] for block in blocks] == sorted({row[0] for row in ranked_rows})
        for entity_id, n_listed, best_id, report in blocks:
            entries = [
                [str(candidate_id), f"{score + 0:.4f}"]
                for query_id, _, candidate_id, score in ranked_rows
                if query_id == entity_id
            ]
            assert (n_listed, str(best_id)) == (len(entries), entries[0][0])
            assert [
                re.findall(r"-?\d[\d.]*", line) for line in report.split("\n\t")
            ] == [[str(entity_id)], *entries]
        assert read_output_lines(tmp_path / "out" / f"{kind}s") == "\n".join(
            block[-1] for block in blocks
        ).split("\n")


def test_import_reports_invalid_vectors_and_never_overwrites(spark, odd_dir, tmp_path):
    report = factors.import_model(spark, odd_dir, str(tmp_path / "model")).report
    assert (report["users_left_out"], report["items_left_out"]) == (6, 6)
    for existing_path in (tmp_path / "model", tmp_path):
        with pytest.raises(FileExistsError):
            factors.import_model(spark, odd_dir, str(existing_path))


def test_interrupted_save_is_not_loadable_and_can_be_retried(spark, tmp_path):
    path = str(tmp_path / "model")
    model = make_model(spark, {2**62: [0.1, 0.2]}, {-1: [1 / 3, 0.0]})
    with pytest.raises(ModelNotFoundError, match="no model"):
        load_model(spark, path)
    failing_df = model.items.repartition(2).selectExpr(
        "item_id", "if(item_id < 0, raise_error('disk full'), features)"
    )
    with pytest.raises(PySparkException, match="disk full"):
        save_model(replace(model, items=failing_df.toDF(*model.items.columns)), path)
    with pytest.raises(ModelNotFoundError, match="not saved completely"):
        load_model(spark, path)
    save_model(model, path)
    assert collect_sorted_rows(load_model(spark, path).flattened()) == [
        ("item", -1, 1 / 3, 0.0),
        ("user", 2**62, 0.1, 0.2),
    ]


def test_loaded_ml_and_mllib_models_match_native_recommendations(spark, tmp_path):
    ratings = [
        (user, item, float(1 + (user * item) % 5))
        for user in range(1, 7)
        for item in range(1, 6)
    ]
    mllib_model = RddALS.train(
        spark.sparkContext.parallelize(ratings, 1),
        rank=3,
        iterations=1,
        blocks=1,
        seed=1,
    )
    mllib_model.save(spark.sparkContext, str(tmp_path / "rdd"))
    estimator = ALS(
        rank=2,
        maxIter=1,
        numUserBlocks=1,
        numItemBlocks=1,
        userCol="user_id",
        itemCol="item_id",
    )
    ml_model = estimator.fit(frame(spark, ratings))
    ml_model.save(str(tmp_path / "frame"))

    def get_top_items_for_user_1(model_name):
        return [
            row[2]
            for row in collect_sorted_rows(
                serving.top_items(load_model(spark, str(tmp_path / model_name)), 3)
            )[:3]
        ]

    assert get_top_items_for_user_1("rdd") == [
        entry.product for entry in mllib_model.recommendProducts(1, 3)
    ]
    assert get_top_items_for_user_1("frame") == [
        entry.item_id
        for entry in collect_sorted_rows(ml_model.recommendForAllUsers(3))[0][1]
    ]


def test_interrupted_train_and_serve_resumes_from_saved_model(
    spark, tmp_path, monkeypatch
):
    ratings = random_ratings(9) + [(1, 7, 4.0), (1, 0, 2.0), (2, 0, 2.0), (2, 7, 4.0)]
    input_path = write_text(
        tmp_path / "in.tsv", ["\t".join(map(str, row)) for row in ratings]
    )
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "out")

    def run_job(run_dir):
        return factors.train_and_serve(
            spark,
            input_path,
            model_path,
            run_dir,
            settings=als.AlsSettings(iterations=2),
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(factors, "top_items", None)
        run_job(output_path)
    monkeypatch.setattr(als, "train", None)
    result = run_job(output_path)

    assert (result.report["trained"], result.report["n_ratings"]) == (
        False,
        len(ratings),
    )
    model = load_model(spark, model_path)
    recommendations = collect_sorted_rows(result.rows)
    assert recommendations == brute_force.top(
        all_scores(collect_vectors(model.users), collect_vectors(model.items)), 10
    )
    assert [row[1:] for row in recommendations if row[0] == 1] == [
        row[1:] for row in recommendations if row[0] == 2
    ]
    assert (
        len(read_output_lines(f"{output_path}/report")) == 11 * result.report["n_users"]
    )
    with pytest.raises(FileExistsError):
        run_job(str(tmp_path / "another"))


def test_serving_raises_when_model_is_missing(spark, tmp_path):
    input_path = write_text(tmp_path / "in.tsv", ["1\t10"])
    with pytest.raises(ModelNotFoundError):
        factors.serve_model(
            spark, input_path, str(tmp_path / "nothing"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def blended_scores(history, new_ratings, users, items, weights):
    """Compute the blended probability for each user and unseen item from the weighted features."""
    entries = brute_force.cooccurrence_matrix(history)
    all_ratings = history + new_ratings
    cooccurrence_scores = brute_force.scores(all_ratings, entries)
    ratings_by_user = brute_force.histories(all_ratings)
    scores = {}
    for user in {*ratings_by_user, *users}:
        seen_items = dict(ratings_by_user[user]).keys()
        rating_sums = [
            sum(row[2] for row in rows if row[:2] == (user, seen_item))
            for seen_item in seen_items
            for rows in (history, new_ratings)
        ]
        normalizer = np.abs(rating_sums) @ np.repeat(
            [entries[seen_item, seen_item] for seen_item in seen_items], 2
        )
        for item in {*items, *(row[1] for row in history)} - seen_items:
            normalized_score = cooccurrence_scores.get((user, item), 0) / (
                normalizer or 1
            )
            in_model = user in users and item in items
            features = {
                "intercept": 1,
                "cooccurrence": np.sign(normalized_score)
                * abs(normalized_score) ** 0.5,
                "prediction": (
                    np.cumsum(users[user] * items[item])[-1] if in_model else 0
                ),
                "has_prediction": in_model,
                "popularity": np.log1p(
                    len({row[0] for row in history if row[1] == item})
                ),
            }
            scores[user, item] = 1 / (
                1
                + np.exp(
                    -sum(weights[name] * value for name, value in features.items())
                )
            )
    return scores


def test_blend_returns_top_unseen_items_for_every_user_under_learned_weights(
    spark, tmp_path, either_plan
):
    history = random_ratings(17, 20, 30, 150)
    new_ratings = random_ratings(18, 26, 33, 60) + [(777, 999, 5.0)]
    rng = np.random.default_rng(19)
    users = {user: rng.normal(size=3) for user in (0, 100, 101, 120, 888)}
    items = {item: rng.normal(size=3) for item in (7, *range(210, 250))}
    save_model(make_model(spark, users, items), str(tmp_path / "model"))
    ratings_path = write_parquet(
        tmp_path / "ratings", [(*row, 0) for row in history], SCHEMAS["ratings"]
    )
    events = [
        (event_id, *row, at(0), at(0)) for event_id, row in enumerate(new_ratings)
    ]
    feed_path = write_parquet(
        tmp_path / "feed", events + events[:9], SCHEMAS["rating_feed"]
    )

    result = publish_blended_lists(
        spark, ratings_path, feed_path, str(tmp_path / "model"), str(tmp_path / "lists")
    )
    expected = brute_force.top(
        blended_scores(history, new_ratings, users, items, result.report), 10
    )
    assert collect_sorted_rows(result.rows) == [
        (*row[:3], pytest.approx(row[3])) for row in expected
    ]
    assert [sum(row[0] == user for row in expected) for user in (777, 888)] == [10, 10]


def test_learned_blend_weights_generalize_to_holdout_users(spark):
    rng = np.random.default_rng(10)
    users, items = (dict(enumerate(rng.normal(size=(count, 3)))) for count in (200, 60))
    history = [
        (user, int(item), 3.0)
        for user in users
        for item in rng.choice(60, 5, replace=False)
    ]
    unseen = {
        pair: score
        for pair, score in all_scores(users, items).items()
        if (*pair, 3.0) not in history
    }
    positives = [(user, item, 5.0) for user, _, item, _ in brute_force.top(unseen, 2)]

    def count_holdout_hits(new_ratings):
        blender = Blender(
            aggregate_ratings(spark, history),
            aggregate_ratings(spark, new_ratings),
            make_model(spark, users, items),
        )
        recommendations = collect_sorted_rows(
            blender.top(blender.learn_weights(max_negatives=2000), k=3)
        )
        assert len(recommendations) == 3 * len(users)
        assert all(
            (user, item) in unseen and (user, item, 5.0) not in new_ratings
            for user, _, item, _ in recommendations
        )
        return sum(
            user >= 100 and (user, item, 5.0) in positives
            for user, _, item, _ in recommendations
        )

    assert count_holdout_hits([]) < 50
    assert count_holdout_hits([row for row in positives if row[0] < 100]) > 150
