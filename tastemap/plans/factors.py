"""Jobs that train, save and serve the ALS recommender. None of them overwrites a saved model."""

import itertools
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tastemap.functions.vectors import elements, is_valid_vector
from tastemap.operators import als
from tastemap.operators.als import AlsSettings
from tastemap.operators.clusters import cluster_users
from tastemap.operators.evaluation import run_grid_search
from tastemap.operators.presentation import render_reports
from tastemap.operators.profiles import count_by_id
from tastemap.operators.ranking import DEFAULT_TOP_K
from tastemap.operators.ratings import aggregate_by_user_item, materialize_rating_totals
from tastemap.operators.serving import (
    filter_model_items,
    filter_model_users,
    top_items,
    top_users,
)
from tastemap.plans.imports import read_events, read_history, read_rating_files
from tastemap.plans.result import QUARANTINE, Result, finish
from tastemap.runtime.files import claim_or_resume, require_new_path, write_once
from tastemap.runtime.scratch import materialize
from tastemap.sources.lines import read_lines, write_lines
from tastemap.sources.mllib import export_als_model, read_export
from tastemap.sources.models import (
    FactorModel,
    is_saved,
    load_model,
    load_vectors,
    read_factors,
    check_no_overwrite,
    save_model,
)
from tastemap.sources.quarantine import resolve_quarantine_path, quarantine_invalid_rows
from tastemap.sources.records import parse_id_lines
from tastemap.sources.tables import write_table


def _summarize_id_counts(ids: DataFrame) -> dict[str, int]:
    """Count ratings, users and items, given one row with ``kind`` and ``n_ratings`` per distinct id."""
    totals = ids.selectExpr(
        "coalesce(sum(n_ratings) FILTER (WHERE kind = 'user'), 0) AS n_ratings",
        "count_if(kind = 'user') AS n_users",
        "count_if(kind = 'item') AS n_items",
    )
    return totals.first().asDict()


def _write_reports(reports: DataFrame, path: str) -> None:
    write_lines(reports, col("report"), path, order=["id"])


def _publish_recommendations(
    model: FactorModel, output: str, k: int, kind: str = "user"
) -> DataFrame:
    """Write the top-k results per user or item to the ``recommendations`` table and, as text, to ``report``."""
    spark = model.users.sparkSession
    table_path = f"{output}/recommendations"
    write_once(
        spark,
        table_path,
        lambda path: (top_items if kind == "user" else top_users)(
            model, k
        ).write.parquet(path),
    )
    recommendations = spark.read.parquet(table_path)
    write_once(
        spark,
        f"{output}/report",
        lambda path: _write_reports(render_reports(recommendations, kind), path),
    )
    return recommendations


def _count_ids_in_files(
    spark: SparkSession, input_path: str, output: str, strict: bool
) -> DataFrame:
    valid_lines = quarantine_invalid_rows(
        parse_id_lines(read_lines(spark, input_path)), f"{output}/{QUARANTINE}", strict
    )
    return materialize(count_by_id(valid_lines)).frame


def train_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    settings: AlsSettings = AlsSettings(),
) -> Result:
    """Profile tab-separated rating files, train an ALS model on them and save it."""
    check_no_overwrite(spark, model_path)
    quarantine_path = resolve_quarantine_path(spark, quarantine_path)
    ratings = read_rating_files(spark, input_path, quarantine_path, strict)
    model = als.train(materialize_rating_totals(ratings), settings)
    save_model(model, model_path)
    profile = _summarize_id_counts(model.stacked())
    return finish(
        "train_model",
        model.flattened(),
        **profile,
        model=model_path,
        quarantine=quarantine_path,
    )


def serve_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output: str,
    strict: bool = False,
    k: int = DEFAULT_TOP_K,
) -> Result:
    """Use a saved model to recommend the top-k items for each user in tab-separated rating files."""
    require_new_path(spark, output)
    model = load_model(spark, model_path)
    ids = _count_ids_in_files(spark, input_path, output, strict)
    filtered_model = filter_model_users(
        model, ids.where("kind = 'user'").selectExpr("id AS user_id")
    )
    return finish(
        "serve_model",
        _publish_recommendations(filtered_model, output, k),
        **_summarize_id_counts(ids),
        output=output,
    )


def serve_items(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output: str,
    strict: bool = False,
    k: int = DEFAULT_TOP_K,
) -> Result:
    """Use a saved model to recommend the top-k users for each item in tab-separated rating files."""
    require_new_path(spark, output)
    model = load_model(spark, model_path)
    ids = _count_ids_in_files(spark, input_path, output, strict)
    filtered_model = filter_model_items(
        model, ids.where("kind = 'item'").selectExpr("id AS item_id")
    )
    return finish(
        "serve_items",
        _publish_recommendations(filtered_model, output, k, "item"),
        **_summarize_id_counts(ids),
        output=output,
    )


def train_and_serve(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output: str,
    strict: bool = False,
    k: int = DEFAULT_TOP_K,
    settings: AlsSettings = AlsSettings(),
) -> Result:
    """Profile rating files, train and save a model, then reload it and recommend the top-k items per user.

    An interrupted run resumes from the model it already saved. The job fails if any other model exists at that path.
    """
    run_config = {
        "input_path": input_path,
        "model_path": model_path,
        "output": output,
        "k": k,
        **asdict(settings),
    }
    resumed = (
        is_saved(spark, model_path)
        and read_factors(spark, model_path).settings.get("run") == run_config
    )
    if not resumed:
        check_no_overwrite(spark, model_path)
    claim_or_resume(spark, output, run_config)
    if not resumed:
        trained_model = als.train(
            materialize_rating_totals(
                read_rating_files(spark, input_path, f"{output}/{QUARANTINE}", strict)
            ),
            settings,
        )
        metadata = {
            "run": run_config,
            "profile": _summarize_id_counts(trained_model.stacked()),
        }
        save_model(
            replace(trained_model, settings={**trained_model.settings, **metadata}),
            model_path,
        )
    model = load_model(spark, model_path)
    recommendations = _publish_recommendations(model, output, k)
    return finish(
        "train_and_serve",
        recommendations,
        **model.settings["profile"],
        trained=not resumed,
        output=output,
    )


def export_reports(
    spark: SparkSession, model_path: str, output: str, k: int = DEFAULT_TOP_K
) -> Result:
    """Write a saved model's top-k items per user and top-k users per item as text, sorted by ascending id."""
    require_new_path(spark, output)
    model = load_model(spark, model_path)
    user_reports = materialize(render_reports(top_items(model, k), "user")).frame
    _write_reports(user_reports, f"{output}/users")
    item_reports = materialize(render_reports(top_users(model, k), "item")).frame
    _write_reports(item_reports, f"{output}/items")
    return finish(
        "export_reports", user_reports.unionByName(item_reports), output=output
    )


def import_model(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> Result:
    """Import raw factor tables or a Spark ALS model as a saved model, quarantining invalid vectors."""
    check_no_overwrite(spark, model_path)
    quarantine_path = resolve_quarantine_path(spark, quarantine_path)
    source = read_factors(spark, source_path)
    flagged_vectors = source.stacked().withColumn(
        "fault", when(~is_valid_vector("features", source.rank), "bad_vector")
    )
    quarantine_invalid_rows(flagged_vectors, quarantine_path, strict)
    count_exprs = (
        f"count(fault) FILTER (WHERE kind = '{kind}') AS {kind}s_left_out"
        for kind in ("user", "item")
    )
    invalid_counts = flagged_vectors.selectExpr(*count_exprs).first().asDict()
    save_model(source.validated(), model_path)
    saved_factors = load_model(spark, model_path).flattened()
    return finish(
        "import_model",
        saved_factors,
        **invalid_counts,
        model=model_path,
        quarantine=quarantine_path,
    )


def export_model(
    spark: SparkSession, model_path: str, export_path: str, strict: bool = False
) -> Result:
    """Export a saved model in Spark's ``ALSModel`` format and return the vectors read back from the export.

    Ids that exceed 32 bits are remapped, with the mapping stored alongside the vectors, or rejected if ``strict``.
    """
    remapped_counts = export_als_model(
        load_model(spark, model_path), export_path, strict
    )
    metrics = {f"{kind}s_renumbered": count for kind, count in remapped_counts.items()}
    return finish(
        "export_model", read_export(spark, export_path), **metrics, export=export_path
    )


def fold_in_users(
    spark: SparkSession, feed_path: str, model_path: str, new_model_path: str
) -> Result:
    """Fold a feed's new users into a copy of a model, save the copy and return the new user vectors."""
    check_no_overwrite(spark, new_model_path)
    model = load_model(spark, model_path)
    events = read_events(spark, feed_path)
    new_users = materialize(als.fold_in(aggregate_by_user_item(events), model))
    save_model(
        replace(
            model, users=model.users.unionByName(new_users.frame.drop("n_ratings"))
        ),
        new_model_path,
    )
    vectors = new_users.frame.select(
        "user_id", "n_ratings", *elements("features", model.rank)
    )
    return finish(
        "fold_in_users", vectors, n_users=new_users.rows, model=new_model_path
    )


def retrain_model(
    spark: SparkSession,
    ratings_path: str,
    model_path: str,
    new_model_path: str,
    settings: AlsSettings = AlsSettings(),
) -> Result:
    """Retrain on a ratings table, warm-starting from a saved model's item vectors and keeping its rank."""
    check_no_overwrite(spark, new_model_path)
    initial_item_vectors, rank = load_vectors(spark, model_path, "item")
    rating_totals = materialize_rating_totals(read_history(spark, ratings_path))
    model = als.retrain(
        rating_totals, initial_item_vectors, replace(settings, rank=rank)
    )
    save_model(model, new_model_path)
    return finish("retrain_model", model.flattened(), model=new_model_path)


def train_implicit_model(
    spark: SparkSession,
    ratings_path: str,
    model_path: str,
    settings: AlsSettings = als.IMPLICIT_SETTINGS,
) -> Result:
    """Train and save an implicit-feedback model on a ratings table's user-item pairs, ignoring rating values."""
    check_no_overwrite(spark, model_path)
    model = als.train(
        materialize_rating_totals(read_history(spark, ratings_path)), settings
    )
    save_model(model, model_path)
    return finish(
        "train_implicit_model",
        model.flattened().withColumnRenamed("n_ratings", "n_pairs"),
        model=model_path,
    )


def tune_model(
    spark: SparkSession,
    ratings_path: str,
    model_path: str,
    cutoff: int,
    ranks: Sequence[int] = (2, 5, 10),
    regularizations: Sequence[float] = (0.01, 0.1, 0.3),
) -> Result:
    """Grid-search rank and regularization on ratings before ``cutoff``; save the model with the best holdout score."""
    check_no_overwrite(spark, model_path)
    combinations = itertools.product(sorted(ranks), sorted(regularizations))
    param_grid = [
        AlsSettings(rank, regularization=regularization)
        for rank, regularization in combinations
    ]
    trials, best_model = run_grid_search(
        read_history(spark, ratings_path), cutoff, param_grid
    )
    if best_model is None:
        return finish("tune_model", trials, model=None)
    save_model(best_model, model_path)
    return finish("tune_model", trials, **best_model.settings, model=model_path)


def segment_users(
    spark: SparkSession, model_path: str, output: str, n_clusters: int = 8
) -> Result:
    """Cluster a saved model's user vectors and write the ``means`` and ``users`` tables to a new folder."""
    require_new_path(spark, output)
    clusters = cluster_users(*load_vectors(spark, model_path, "user"), n_clusters)
    write_table(clusters.means, f"{output}/means")
    return finish(
        "segment_users", write_table(clusters.users, f"{output}/users"), output=output
    )
