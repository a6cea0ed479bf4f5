"""Helpers for running array kernels over a DataFrame in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemap.functions.arrays import slabs
from tastemap.operators.blocks import Batches

T = TypeVar("T")

# Kernels use tens of bytes of memory per byte of text, so each call is limited to this size plus at most one row.
_SLAB_BYTES = 1 << 20
_ROW_BYTES = 256

# Arrow batches are copied several times off-heap during transfer, and can reach 64 MB by default.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * _SLAB_BYTES

_MAX_MODEL_BYTES = 256 << 20


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on rows of any size. Lowers the session's Arrow batch size limit unless it is already set."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df.mapInArrow(transform, schema)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str | int = "text"
) -> Batches:
    """Split batches into non-empty slices based on the value sizes of a text or list column."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
        for row_slice in slabs(np.arange(len(batch)), sizes, _SLAB_BYTES):
            yield batch[row_slice]


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    kernel: Callable[..., Sequence[pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to batches of ``inputs`` and append the resulting columns, described by ``schema``.

    Existing columns with the same names are replaced. Unlike a scalar UDF, the kernel is evaluated only once, no
    matter how many downstream expressions use its results.
    """
    added_schema = StructType.fromDDL(schema)
    n_columns = len(df.columns)
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in added_schema.names
    ]
    output_schema = StructType(
        [*(df.schema[i] for i in passthrough_indices), *added_schema]
    )

    def apply_kernel(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, n_columns):
            yield pa.record_batch(
                [
                    *map(batch.column, passthrough_indices),
                    *kernel(*batch.columns[n_columns:]),
                ],
                names=output_schema.names,
            )

    positional_df = df.select("*", *inputs).toDF(
        *(f"c{i}" for i in range(n_columns + len(inputs)))
    )
    return map_batches(positional_df, apply_kernel, output_schema)


def make_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that avoids collisions by being longer than any column name in ``df``."""
    return "working_".ljust(max(map(len, df.columns)) + 1, "_")


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that calls it once per Python worker, so caches persist across tasks."""
    pickled_factory = cloudpickle.dumps(factory)
    if len(pickled_factory) > _MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(pickled_factory)} bytes is too large to send to every worker."
        )
    broadcast = spark.sparkContext.broadcast({"recipe": pickled_factory})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create
