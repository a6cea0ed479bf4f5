"""Factor models and their persistence.

A saved model is a directory with the tables ``user_factors.parquet`` and ``item_factors.parquet`` and a
``model.json`` that holds the rank and the training settings.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tastemap.functions.vectors import elements, is_valid_vector
from tastemap.runtime import files
from tastemap.sources.tables import read_table, table_path

DEFAULT_RANK = 5

_METADATA_FILE = "model.json"

# Factor subdirectories of saved MLlib ALS models, as (RDD API, DataFrame API).
_MLLIB_FOLDERS = {
    "user": ("data/user", "userFactors"),
    "item": ("data/product", "itemFactors"),
}


class ModelNotFoundError(FileNotFoundError):
    """Raised when a model is missing or was only partially saved."""


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``users`` (``user_id``, ``features``) and ``items`` (``item_id``, ``features``), one row per id.

    The dot product of a user's and an item's vector predicts that user's rating of the item.
    """

    users: DataFrame
    items: DataFrame
    rank: int = DEFAULT_RANK
    settings: Mapping[str, Any] = field(default_factory=dict)

    def validated(self) -> "FactorModel":
        """Return a copy with only the vectors that consist of exactly ``rank`` finite numbers."""
        is_valid = is_valid_vector("features", self.rank)
        return replace(
            self, users=self.users.where(is_valid), items=self.items.where(is_valid)
        )

    def stacked(self) -> DataFrame:
        """Return the union of the user and item factors, keyed by ``kind`` and ``id``."""
        users_df = self.users.selectExpr(
            "'user' AS kind", "user_id AS id", "* EXCEPT (user_id)"
        )
        return users_df.unionByName(
            self.items.selectExpr(
                "'item' AS kind", "item_id AS id", "* EXCEPT (item_id)"
            )
        )

    def flattened(self) -> DataFrame:
        """Like :meth:`stacked`, but with one column per vector element."""
        return (
            self.stacked()
            .select("*", *elements("features", self.rank))
            .drop("features")
        )


def _has_metadata(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{_METADATA_FILE}")


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`save_model` completed at ``path``."""
    return _has_metadata(spark, path) and files.is_finished(spark, path)


def check_no_overwrite(spark: SparkSession, path: str) -> None:
    """Fail if ``path`` exists, unless it holds partial output from an interrupted save."""
    if not _has_metadata(spark, path) or files.is_finished(spark, path):
        files.require_new_path(spark, path)


def save_model(model: FactorModel, path: str) -> None:
    """Save ``model`` to a new path. Storage errors propagate unchanged."""
    spark = model.users.sparkSession

    def write_model(model_dir: str) -> None:
        metadata = {"rank": model.rank, "settings": dict(model.settings)}
        files.write_json(spark, f"{model_dir}/{_METADATA_FILE}", metadata)
        model.users.select("user_id", "features").write.parquet(
            table_path(model_dir, "user_factors")
        )
        model.items.select("item_id", "features").write.parquet(
            table_path(model_dir, "item_factors")
        )

    check_no_overwrite(spark, path)
    files.write_once(spark, path, write_model)


def _read_factor_table(
    spark: SparkSession, path: str, kind: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Return all ``user`` or ``item`` vectors of the model at ``path``, along with its metadata."""
    table_name = f"{kind}_factors"
    if _has_metadata(spark, path):
        if not files.is_finished(spark, path):
            raise ModelNotFoundError(
                f"The model at {path} was not saved completely; train it again."
            )
        return read_table(spark, path, table_name), files.read_json(
            spark, f"{path}/{_METADATA_FILE}"
        )
    if files.exists(spark, table_path(path, table_name)):
        return read_table(spark, path, table_name), {"rank": DEFAULT_RANK}
    for subdir in _MLLIB_FOLDERS[kind]:
        if files.exists(spark, f"{path}/{subdir}"):
            vectors_df = spark.read.parquet(f"{path}/{subdir}").selectExpr(
                f"bigint(id) AS {kind}_id",
                "CAST(features AS array<double>) AS features",
            )
            return (
                vectors_df,
                spark.read.schema("rank int").json(f"{path}/metadata").first().asDict(),
            )
    raise ModelNotFoundError(f"There is no model at {path}; train one first.")


def read_factors(spark: SparkSession, path: str) -> FactorModel:
    """Read the model at ``path`` without validating its vectors.

    Supports models written by :func:`save_model`, factor tables without metadata (assumed to have the default
    rank), and models saved by either of MLlib's ALS APIs.
    """
    (users_df, metadata), (items_df, _) = _read_factor_table(
        spark, path, "user"
    ), _read_factor_table(spark, path, "item")
    return FactorModel(users_df, items_df, **metadata)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the model at ``path``, dropping invalid vectors. See :func:`read_factors` for supported formats."""
    return read_factors(spark, path).validated()


def load_vectors(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, int]:
    """Return the valid ``user`` or ``item`` vectors of the model at ``path``, along with its rank."""
    vectors_df, metadata = _read_factor_table(spark, path, kind)
    return (
        vectors_df.where(is_valid_vector("features", metadata["rank"])),
        metadata["rank"],
    )
