"""Parquet datasets bucketed by key, so that lookups only open the files that can contain the requested keys.

The bucket count scales with the dataset's size and is always a power of two. A key's bucket id is the low bits of
its hash, so one set of hash values can be used for bucket pruning on any dataset.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from tastemap.runtime.files import read_json, write_json
from tastemap.runtime.limits import ROWS_PER_TASK, limit
from tastemap.runtime.scratch import Counted, materialize

_MAX_BUCKETS = 2**20
_BUCKETS_PER_TASK = 4

_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class BucketKeys:
    """The distinct values of a key column and their bucket ids (``slots``) at the maximum bucket count."""

    values: Counted
    slots: frozenset[int]


def _bucket_id(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def get_bucket_keys(df: DataFrame, key: str) -> BucketKeys:
    """Materialize the distinct non-null values of the column ``key``.

    Only their bucket ids, at most about a million, are collected to the driver.
    """
    distinct_keys = materialize(
        df.select(key).dropna().distinct(),
        slots=collect_set(_bucket_id(key, _MAX_BUCKETS)),
    )
    return BucketKeys(distinct_keys, frozenset(distinct_keys.totals["slots"]))


def write_bucketed(data: Counted, key: str, path: str) -> None:
    """Write ``data`` to a new directory, bucketed by ``key``. Its row count may be a loose upper bound."""
    target_buckets = max(
        1, math.ceil(data.rows * _BUCKETS_PER_TASK / limit(data.spark, ROWS_PER_TASK))
    )
    num_buckets = min(_MAX_BUCKETS, 1 << (target_buckets - 1).bit_length())
    empty_buckets = set()
    if num_buckets == 1:
        data.frame.write.parquet(f"{path}/rows")
    else:
        # Rebalancing lets several tasks write the bucket of a hot key.
        bucketed_df = data.frame.withColumn(
            "_bucket", _bucket_id(key, num_buckets)
        ).hint("rebalance", "_bucket")
        observed_df = bucketed_df.observe(
            observation := Observation(), collect_set("_bucket").alias("buckets")
        )
        observed_df.sortWithinPartitions("_bucket", key).write.partitionBy(
            "_bucket"
        ).parquet(f"{path}/rows")
        empty_buckets = set(range(num_buckets)) - set(observation.get["buckets"])
    write_json(
        data.spark,
        f"{path}/{_LAYOUT_FILE}",
        {"rows": data.rows, "buckets": num_buckets, "empty": sorted(empty_buckets)},
    )


def read_row_count_bound(spark: SparkSession, path: str) -> int:
    """Return the upper bound on the row count recorded when the dataset was written."""
    return read_json(spark, f"{path}/{_LAYOUT_FILE}")["rows"]


def bucket_paths(
    spark: SparkSession, path: str, keys: BucketKeys | None = None
) -> list[str]:
    """Return the paths to scan for ``keys``, or for all rows if omitted, without listing any directories."""
    if keys is not None:
        layout = read_json(spark, f"{path}/{_LAYOUT_FILE}")
        matching_buckets = {slot % layout["buckets"] for slot in keys.slots}
        if len(matching_buckets) < layout["buckets"]:
            return [
                f"{path}/rows/_bucket={bucket}"
                for bucket in sorted(matching_buckets - set(layout["empty"]))
            ]
    return [f"{path}/rows"]
