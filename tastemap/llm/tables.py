"""Helpers for reading a corpus's Parquet tables and filtering documents by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tastemap.operators.joins import broadcast_if_small
from tastemap.runtime.limits import fits_broadcast
from tastemap.runtime.scratch import Counted
from tastemap.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Memory per id in a broadcast hash table, including the copies made while building it.
_ID_BYTES = 128


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table, casting its standard columns to the types in ``SCHEMAS``. Extra columns are preserved."""
    df = spark.read.parquet(table_path(corpus_dir, table_name))
    known_fields = (
        field
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if field.name in df.columns
    )
    return df.withColumns(
        {field.name: col(field.name).cast(field.dataType) for field in known_fields}
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null ``doc_id``."""
    return docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), col("text").cast("string")
    )


def semi_join_ids(docs: DataFrame, ids: Counted) -> DataFrame:
    """Return rows whose ``doc_id`` is in ``ids``. Avoids shuffling text if ``ids`` is small enough to broadcast."""
    return _filter_by_ids(docs, ids, "semi")


def prefilter_by_ids(docs: DataFrame, ids: Counted) -> DataFrame:
    """Apply :func:`semi_join_ids` before a join on ``doc_id`` if ``ids`` can be broadcast; otherwise return all rows.

    The downstream join would reuse a shuffle introduced here, which would prevent adaptive query execution from
    splitting its skewed keys.
    """
    return (
        semi_join_ids(docs, ids)
        if fits_broadcast(ids.spark, ids.rows, _ID_BYTES)
        else docs
    )


def anti_join_ids(docs: DataFrame, ids: Counted) -> DataFrame:
    """Return rows whose ``doc_id`` has no match in ``ids``, the complement of :func:`semi_join_ids`."""
    return _filter_by_ids(docs, ids, "anti")


def _filter_by_ids(docs: DataFrame, ids: Counted, how: str) -> DataFrame:
    ids_df = broadcast_if_small(ids.select("doc_id"), _ID_BYTES).alias("listed")
    return docs.alias("docs").join(
        ids_df, col("docs.doc_id") == col("listed.doc_id"), how
    )
