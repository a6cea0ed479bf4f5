"""Periodic model release: train a candidate, compare it with the live model and serve the better one.

Releases are numbered folders under ``releases`` in a saved model's folder. Each is published atomically and contains
the ``candidate`` model, the ``comparison``, the selected model's recommendation ``lists`` and a pointer to that model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from tastemap.operators import als
from tastemap.operators.als import AlsSettings
from tastemap.operators.evaluation import compare_models
from tastemap.operators.ranking import DEFAULT_TOP_K
from tastemap.operators.ratings import RATING_COLUMNS, materialize_rating_totals
from tastemap.operators.serving import top_items
from tastemap.plans.imports import read_events, read_history
from tastemap.plans.result import Result, finish
from tastemap.runtime.files import read_json, write_json
from tastemap.sources.models import FactorModel, load_model, save_model
from tastemap.sources.tables import write_table
from tastemap.sources.versions import current_folder, is_published, publish_folder

_RELEASES = "releases"
_RECORD_FILE = "release.json"


def _resolve_live_model_suffix(spark: SparkSession, model_path: str) -> str:
    """Return the suffix to append to ``model_path`` to locate the live model."""
    if not is_published(spark, releases_path := f"{model_path}/{_RELEASES}"):
        return ""
    return read_json(spark, f"{current_folder(spark, releases_path)}/{_RECORD_FILE}")[
        "live_place"
    ]


def load_live_model(spark: SparkSession, model_path: str) -> FactorModel:
    """Load the model selected by the latest release, or the base model if there are no releases yet."""
    return load_model(spark, model_path + _resolve_live_model_suffix(spark, model_path))


def read_live_recommendations(spark: SparkSession, model_path: str) -> DataFrame:
    """Read the recommendations published by the latest release."""
    return spark.read.parquet(
        f"{current_folder(spark, f'{model_path}/{_RELEASES}')}/lists"
    )


def release_model(
    spark: SparkSession,
    ratings_path: str,
    feed_path: str,
    cutoff: int,
    model_path: str,
    k: int = DEFAULT_TOP_K,
    settings: AlsSettings = AlsSettings(),
) -> Result:
    """Train a candidate, evaluate it against the live model on the latest events and serve the better one.

    Events received at or after ``cutoff`` (epoch seconds) are held out; the candidate is trained on the history and
    the remaining events. It is promoted only if its error is strictly lower. The previous model and recommendations
    stay live until the release completes.
    """
    current_suffix = _resolve_live_model_suffix(spark, model_path)
    current_model = load_live_model(spark, model_path)
    events = read_events(spark, feed_path)
    is_held_out = col("received_at") >= timestamp_seconds(lit(cutoff))
    training_dfs = read_history(spark, ratings_path), events.where(~is_held_out)
    candidate = als.train(
        materialize_rating_totals(
            DataFrame.union(*(df.select(*RATING_COLUMNS) for df in training_dfs))
        ),
        settings,
    )

    def write_release(folder: str) -> None:
        save_model(candidate, f"{folder}/candidate")
        models = {
            "saved": current_model,
            "candidate": load_model(spark, f"{folder}/candidate"),
        }
        comparison = write_table(
            compare_models(events.where(is_held_out), models), f"{folder}/comparison"
        )
        live_name = comparison.where("live").first().model
        top_items(models[live_name], k).write.parquet(f"{folder}/lists")
        live_suffix = (
            current_suffix
            if live_name == "saved"
            else f"{folder.removeprefix(model_path)}/candidate"
        )
        write_json(
            spark,
            f"{folder}/{_RECORD_FILE}",
            {"cutoff": cutoff, "live": live_name, "live_place": live_suffix},
        )

    release_path = publish_folder(spark, f"{model_path}/{_RELEASES}", write_release)
    live_path = model_path + _resolve_live_model_suffix(spark, model_path)
    return finish(
        "release_model",
        spark.read.parquet(f"{release_path}/comparison"),
        release=release_path,
        live_model=live_path,
    )
