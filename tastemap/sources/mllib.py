"""Export factor models in MLlib's ``ALSModel`` format, which any Spark application can load and serve.

The format uses single-precision vectors and 32-bit ids. Out-of-range ids are mapped to unused surrogate ids, and
``renumbered_ids.parquet`` in the model directory records the mapping as ``kind``, ``id`` and ``model_id``.
"""

import json
import time

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit

from tastemap.functions.vectors import elements
from tastemap.operators.ranking import add_row_numbers
from tastemap.runtime.files import require_new_path
from tastemap.sources.models import FactorModel
from tastemap.sources.quarantine import BadInputError
from tastemap.sources.tables import table_path, write_table

_LOWEST, _HIGHEST = -(2**31), 2**31 - 1
_RENUMBERED_IDS = "renumbered_ids"


def export_als_model(
    model: FactorModel, path: str, strict: bool = False
) -> dict[str, int]:
    """Export ``model`` to a new path and return the number of out-of-range ids by kind. If ``strict``, fail on any.

    Metadata is written last, so an interrupted export cannot be loaded.
    """
    spark = model.users.sparkSession
    vectors_df = model.stacked()
    require_new_path(spark, path)
    out_of_range = ~col("id").between(_LOWEST, _HIGHEST)
    counts = (
        vectors_df.groupBy("kind")
        .agg(count("*").alias("n"), count_if(out_of_range).alias("wide"))
        .collect()
    )
    if strict and any(row.wide for row in counts):
        raise BadInputError(
            "The {} id {} does not fit 32 bits.".format(
                *vectors_df.where(out_of_range).first()
            )
        )
    if any(row.n > 2**32 for row in counts):
        raise ValueError("There are more vectors than 32-bit ids.")

    ids_df = vectors_df.select("kind", "id")
    id_mapping_df = _assign_surrogate_ids(
        ids_df.where(out_of_range),
        ids_df,
        {row.kind: row.n for row in counts if row.wide},
    )
    mapped_df = vectors_df.join(
        write_table(id_mapping_df, table_path(path, _RENUMBERED_IDS)),
        ["kind", "id"],
        "left",
    )
    for kind in ("user", "item"):
        factors_df = mapped_df.where(col("kind") == kind)
        export_df = factors_df.selectExpr(
            "int(coalesce(model_id, id)) AS id",
            "CAST(features AS array<float>) AS features",
        )
        export_df.write.parquet(f"{path}/{kind}Factors")

    metadata = {
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": int(1000 * time.time()),
        "sparkVersion": spark.version,
        "uid": "tastemap",
        "paramMap": {"userCol": "user_id", "itemCol": "item_id"},
        "defaultParamMap": {
            "predictionCol": "prediction",
            "coldStartStrategy": "nan",
            "blockSize": 4096,
        },
        "rank": model.rank,
    }
    spark.range(1, numPartitions=1).select(lit(json.dumps(metadata))).write.text(
        f"{path}/metadata"
    )
    return {"user": 0, "item": 0} | {row.kind: row.wide for row in counts}


def _assign_surrogate_ids(
    out_of_range_df: DataFrame, used_ids_df: DataFrame, counts: dict[str, int]
) -> DataFrame:
    """Map the n-th out-of-range id of each kind to the n-th unused 32-bit id.

    A candidate range as large as the kind's vector count always contains enough unused ids.
    """
    kinds = explode(lit(list(counts)).cast("array<string>"))
    candidates_df = out_of_range_df.sparkSession.range(
        _LOWEST, _LOWEST + max(counts.values(), default=0)
    ).withColumn("kind", kinds)
    unused_ids_df = candidates_df.join(used_ids_df, ["kind", "id"], "anti").selectExpr(
        "kind", "int(id) AS model_id"
    )
    originals_df = add_row_numbers(out_of_range_df, ["id"], "n", ["kind"])
    surrogates_df = add_row_numbers(unused_ids_df, ["model_id"], "n", ["kind"])
    return originals_df.join(surrogates_df, ["kind", "n"]).drop("n")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Load an export with MLlib and return ``kind``, ``id``, ``model_id``, ``renumbered`` and one column per factor."""
    model = ALSModel.read().session(spark).load(path)
    factor_dfs = model.userFactors.withColumn(
        "kind", lit("user")
    ), model.itemFactors.withColumn("kind", lit("item"))
    vectors_df = DataFrame.union(*factor_dfs).selectExpr(
        "kind", "id AS model_id", "CAST(features AS array<double>)"
    )
    return vectors_df.join(
        spark.read.parquet(table_path(path, _RENUMBERED_IDS)),
        ["kind", "model_id"],
        "left",
    ).select(
        "kind",
        coalesce("id", "model_id").alias("id"),
        "model_id",
        col("id").isNotNull().alias("renumbered"),
        *elements("features", model.rank),
    )
