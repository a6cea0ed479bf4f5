"""Recommender evaluation: backtesting on held-out ratings, model comparison and catalog coverage."""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    lit,
    log2,
    when,
    zeroifnull,
)

from tastemap.operators import als
from tastemap.operators.joins import broadcast_if_small, lookup_join
from tastemap.operators.ranking import DEFAULT_TOP_K
from tastemap.operators.ratings import (
    is_held_out,
    count_raters_per_item,
    materialize_rating_totals,
)
from tastemap.operators.scoring import Scorer, filter_totals_by_users
from tastemap.operators.serving import (
    filter_model_users,
    predict,
    top_items,
    with_vectors,
)
from tastemap.runtime.scratch import (
    Counted,
    count_frame,
    materialize,
    materialize_table,
)
from tastemap.sources.models import FactorModel

_FACTOR_MODELS = {
    "explicit_factors": als.AlsSettings(),
    "implicit_factors": als.IMPLICIT_SETTINGS,
}


def _split(ratings: DataFrame, cutoff: int) -> tuple[Counted, Counted, Counted]:
    """Split ratings into training and test sets at ``cutoff``.

    Return the training rating totals, the user-item pairs first rated in the test period, and the users present in
    both with their ``n_targets``.
    """
    is_train = ~is_held_out(cutoff)
    pairs = materialize_table(
        ratings.groupBy("user_id", "item_id").agg(
            count_if(is_train).alias("n_ratings"),
            F.sum(when(is_train, col("rating"))).alias("rating_sum"),
        )
    )
    counts = pairs.frame.groupBy("user_id").agg(
        expr("count_if(n_ratings = 0) AS n_targets"), expr("count(*) AS n")
    )
    users = materialize(counts.where("n_targets > 0 AND n_targets < n").drop("n"))
    return (
        pairs.where("n_ratings > 0"),
        pairs.where("n_ratings = 0").select("user_id", "item_id"),
        users,
    )


def backtest_cooccurrence(
    ratings: DataFrame, cutoff: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend from the ratings before ``cutoff`` and count hits on the items each user first rated later.

    Return ``n_targets``, ``n_hits`` and ``first_hit_rank`` for each user with both training ratings and targets.
    """
    train, targets, users = _split(ratings, cutoff)
    recs = Scorer.from_tallies(train).top(
        filter_totals_by_users(train, users), k, unseen_only=True
    )
    hits = recs.join(broadcast_if_small(targets), ["user_id", "item_id"], "semi")
    user_hits = hits.groupBy("user_id").agg(
        count("*").alias("n_hits"), F.min("rank").alias("first_hit_rank")
    )
    return users.frame.join(user_hits, "user_id", "left").selectExpr(
        "user_id", "n_targets", "coalesce(n_hits, 0) AS n_hits", "first_hit_rank"
    )


def backtest_all(
    ratings: DataFrame,
    cutoff: int,
    k: int = DEFAULT_TOP_K,
    models: Mapping[str, als.AlsSettings] = _FACTOR_MODELS,
) -> DataFrame:
    """Backtest every recommender and a popularity baseline as in :func:`backtest_cooccurrence`.

    Return one row per ``recommender``. ``hit_share``, ``recall`` and ``ndcg`` are averaged over ``n_users``, and
    ``n_items_listed`` measures catalog coverage. A recommender with no recommendations scores zero on every metric.
    """
    train, targets, users = _split(ratings, cutoff)
    history = materialize_table(filter_totals_by_users(train, users).frame)

    # The popularity baseline is a rank-1 factor model in which all users have the same vector.
    popularity = train.frame.groupBy("item_id").agg(
        expr("array(double(count(*))) AS features")
    )
    fitted = {
        "popularity": FactorModel(
            users.frame.selectExpr("user_id", "array(1D) AS features"),
            popularity,
            rank=1,
        )
    }
    fitted |= {
        name: filter_model_users(als.train(train, settings), users.frame)
        for name, settings in models.items()
    }
    recs = (
        Scorer.from_tallies(train)
        .top(history, k, unseen_only=True)
        .withColumn("recommender", lit("cooccurrence"))
    )
    for name, model in fitted.items():
        recs = recs.unionByName(
            top_items(model, k, seen=history.frame).withColumn("recommender", lit(name))
        )

    targets_with_counts = Counted(
        lookup_join(targets.frame, users, ["user_id"]), targets.rows
    )
    names = ratings.sparkSession.range(1).select(
        explode(lit(["cooccurrence", *fitted])).alias("recommender")
    )
    labeled_recs = recs.join(
        broadcast_if_small(targets_with_counts), ["user_id", "item_id"], "left"
    )
    labeled_recs = labeled_recs.unionByName(names, allowMissingColumns=True)
    n_users = max(1, users.rows)
    ideal_dcgs = lit(
        list(itertools.accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = get(ideal_dcgs, expr(f"int(if(n_targets > {k}, {k}, n_targets)) - 1"))
    return labeled_recs.groupBy("recommender").agg(
        lit(users.rows).cast("bigint").alias("n_users"),
        (expr("count(DISTINCT if(n_targets IS NULL, NULL, user_id))") / n_users).alias(
            "hit_share"
        ),
        (zeroifnull(F.sum(1 / col("n_targets"))) / n_users).alias("recall"),
        (zeroifnull(F.sum(1 / log2(col("rank") + 1) / ideal_dcg)) / n_users).alias(
            "ndcg"
        ),
        count_distinct("item_id").alias("n_items_listed"),
    )


def predict_held_out(
    ratings: DataFrame, cutoff: int, settings: als.AlsSettings = als.AlsSettings()
) -> DataFrame:
    """Train on the ratings before ``cutoff`` and return ``mean_rating`` and ``prediction`` for each held-out pair."""
    model = als.train(
        materialize_rating_totals(ratings.where(~is_held_out(cutoff))), settings
    )
    test_df = (
        ratings.where(is_held_out(cutoff))
        .groupBy("user_id", "item_id")
        .agg(avg("rating").alias("mean_rating"))
    )
    return predict(test_df, model).drop("status")


class GridSearchResult(NamedTuple):
    """Grid search metrics and the best model.

    ``trials`` has one row per configuration. ``best`` is None if no held-out rating could be predicted.
    """

    trials: DataFrame
    best: FactorModel | None


def run_grid_search(
    ratings: DataFrame, cutoff: int, grid: Sequence[als.AlsSettings]
) -> GridSearchResult:
    """Train each configuration on the ratings before ``cutoff`` and select the one with the lowest test RMSE.

    Trials have ``rank``, ``regularization``, ``n_train``, ``n_test``, ``train_rmse``, ``test_rmse`` and ``best``.
    Ties are broken by grid order. All models share the same training and evaluation passes.
    """
    joint_model = als.train_jointly(
        materialize_rating_totals(ratings.where(~is_held_out(cutoff))), grid
    )
    slices = als.feature_slices(grid)
    rating_counts = ratings.groupBy(
        "user_id", "item_id", "rating", is_held_out(cutoff).alias("later")
    ).count()
    scorable_df = with_vectors(rating_counts, joint_model).dropna(
        subset=["user_features", "item_features"]
    )

    def squared_error_sql(dims: slice) -> str:
        prediction = " + ".join(
            f"user_features[{i}] * item_features[{i}]"
            for i in range(dims.start, dims.stop)
        )
        return f"sum(count * pow(rating - ({prediction}), 2))"

    error_sums = scorable_df.groupBy("later").agg(
        F.sum("count").alias("n"),
        expr(f"array({', '.join(map(squared_error_sql, slices))}) AS errors"),
    )
    errors = error_sums.selectExpr("later", "n", "posexplode(errors) AS (trial, error)")
    trials = materialize(
        _build_settings_table(ratings.sparkSession, grid)
        .join(errors, "trial", "left")
        .groupBy("trial", "rank", "regularization")
        .agg(
            expr("coalesce(sum(n) FILTER (WHERE NOT later), 0) AS n_train"),
            expr("coalesce(sum(n) FILTER (WHERE later), 0) AS n_test"),
            expr("max(sqrt(error / n)) FILTER (WHERE NOT later) AS train_rmse"),
            expr("max(sqrt(error / n)) FILTER (WHERE later) AS test_rmse"),
        )
    ).frame
    best_trial = (
        trials.where("test_rmse IS NOT NULL").orderBy("test_rmse", "trial").first()
    )
    flagged_trials = trials.withColumn(
        "best", col("trial") == (best_trial.trial if best_trial else -1)
    ).drop("trial")
    if best_trial is None:
        return GridSearchResult(flagged_trials, None)
    settings = grid[best_trial.trial]
    best_features = F.slice(
        "features", slices[best_trial.trial].start + 1, settings.rank
    )
    factors = (
        df.withColumn("features", best_features)
        for df in (joint_model.users, joint_model.items)
    )
    return GridSearchResult(
        flagged_trials, FactorModel(*factors, settings.rank, asdict(settings))
    )


def _build_settings_table(
    spark: SparkSession, grid: Sequence[als.AlsSettings]
) -> DataFrame:
    rows = ", ".join(
        f"({trial}, {settings.rank}, {settings.regularization!r}D)"
        for trial, settings in enumerate(grid)
    )
    return spark.sql(
        f"SELECT * FROM VALUES {rows} AS settings(trial, rank, regularization)"
    )


def compare_models(ratings: DataFrame, models: Mapping[str, FactorModel]) -> DataFrame:
    """Return each model's size, number of scored ratings and RMSE on the ratings that all models can predict.

    The columns are ``model``, ``n_users``, ``n_items``, ``n_scored``, ``n_common``, ``rmse`` and ``live``, which flags
    the lowest RMSE. Ties are broken by model order, and the first model is selected if there are no common ratings.
    """
    scored_df = ratings.groupBy("user_id", "item_id", "rating").count()
    for index, model in enumerate(models.values()):
        residuals = predict(scored_df, model).withColumn(
            f"miss{index}", expr("rating - prediction")
        )
        scored_df = residuals.drop("status", "prediction")
    scored_by_all = " AND ".join(
        f"miss{index} IS NOT NULL" for index in range(len(models))
    )
    metric_exprs = [
        f"""struct(coalesce(sum(count) FILTER (WHERE miss{index} IS NOT NULL), 0) AS n_scored,
                   coalesce(sum(count) FILTER (WHERE {scored_by_all}), 0) AS n_common,
                   sqrt(sum(count * pow(miss{index}, 2)) FILTER (WHERE {scored_by_all})
                        / sum(count) FILTER (WHERE {scored_by_all})) AS rmse)"""
        for index in range(len(models))
    ]
    metrics = dict(zip(models, scored_df.selectExpr(*metric_exprs).first()))
    best_name = min(models, key=lambda name: metrics[name].rmse or 0)
    rows = [
        (name, m.users.count(), m.items.count(), *metrics[name], name == best_name)
        for name, m in models.items()
    ]
    schema = "model string, n_users bigint, n_items bigint, n_scored bigint, n_common bigint, rmse double, live boolean"
    return ratings.sparkSession.createDataFrame(rows, schema)


def compare_recommenders(
    rating_totals: Counted, model: FactorModel, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the sizes and overlap of the co-occurrence and factor model top-k lists for each user known to both."""
    submodel = filter_model_users(model, rating_totals.frame)
    matrix_recs = Scorer.from_tallies(rating_totals).top(
        filter_totals_by_users(rating_totals, count_frame(submodel.users)), k
    )
    all_recs = matrix_recs.selectExpr("user_id", "item_id AS first").unionByName(
        top_items(submodel, k).selectExpr("user_id", "item_id AS second"),
        allowMissingColumns=True,
    )
    user_recs = all_recs.groupBy("user_id").agg(
        *(collect_list(name).alias(name) for name in ("first", "second"))
    )
    return user_recs.selectExpr(
        "user_id",
        "size(first) AS n_cooccurrence",
        "size(second) AS n_factor",
        "size(array_intersect(first, second)) AS n_common",
    )


def measure_exposure(
    model: FactorModel, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Count the top-k appearances, first-place rankings and actual raters of each item in the model."""
    exposure = (
        top_items(model, k)
        .groupBy("item_id")
        .agg(count("*").alias("n_lists"), expr("count_if(rank = 1) AS n_first"))
    )
    items = model.items.select("item_id")
    return (
        items.join(exposure, "item_id", "left")
        .join(count_raters_per_item(ratings), "item_id", "left")
        .fillna(0)
    )
