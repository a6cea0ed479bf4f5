"""Broadcast and salted joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tastemap.runtime.limits import ROWS_PER_TASK, fits_broadcast, limit, task_count
from tastemap.runtime.scratch import Counted, materialize

# Estimated size of a narrow numeric row in a broadcast hash table, including copies made while building the table.
ROW_BYTES = 256

# Only the most skewed keys are salted. Any other key accounts for at most 1 / _MAX_SALTED_KEYS of the work.
_MAX_SALTED_KEYS = 100_000
_MAX_SALTS = 10_000
_SALTS_PER_TASK = 16

# Adaptive query execution can handle joins with up to this many output rows per input row.
_MAX_FAN_OUT = 4


def broadcast_if_small(table: Counted, row_bytes: float = ROW_BYTES) -> DataFrame:
    """Add a broadcast hint if ``table`` is small enough.

    Larger tables are shuffled without salting, so the join keys should be evenly distributed.
    """
    return (
        broadcast(table.frame)
        if fits_broadcast(table.spark, table.rows, row_bytes)
        else table.frame
    )


def lookup_join(
    facts: DataFrame,
    lookup: Counted,
    keys: Sequence[str],
    how: str = "inner",
    row_bytes: float = ROW_BYTES,
) -> DataFrame:
    """Join potentially skewed ``facts`` to ``lookup``, using a broadcast join if it fits or a salted join otherwise."""
    if fits_broadcast(lookup.spark, lookup.rows, row_bytes):
        return facts.join(broadcast(lookup.frame), list(keys), how)
    return salted_join(facts, lookup.frame, keys, how)


def make_key_filter(keys: Counted) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a DataFrame to the distinct ``keys`` on all key columns."""
    return lambda df: lookup_join(df, keys, keys.frame.columns, "semi")


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted inner, left, semi or anti join, sizing partitions by output rather than input rows.

    A first pass counts the rows per key on both sides. Facts with a skewed key are salted with a hash of the whole
    row, which is deterministic across task retries, and matching ``lookup`` rows are replicated for every salt.
    Duplicate facts get the same salt, so aggregate them first.
    """
    spark, keys = facts.sparkSession, list(keys)
    skewed_keys = _find_skewed_keys(facts, lookup, keys)
    if not skewed_keys.rows:
        return facts.join(lookup, keys, how)

    hot_keys = (
        skewed_keys.frame.where("_salts > 1")
        .orderBy(desc("_salts"), *keys)
        .limit(_MAX_SALTED_KEYS)
    )
    salt_counts = broadcast(hot_keys.select(*keys, "_salts"))
    n_salts = coalesce("_salts", lit(1))
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    salt = pmod(
        xxhash64(*facts.columns), when(has_null_key, _MAX_SALTS).otherwise(n_salts)
    )
    salted = facts.join(salt_counts, keys, "left").withColumn("_salt", salt)
    replicated = lookup.join(salt_counts, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )

    n_tasks = max(
        task_count(spark, skewed_keys.totals["output"]),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    left, right = (
        df.drop("_salts").repartition(n_tasks, *keys, "_salt")
        for df in (salted, replicated)
    )
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _find_skewed_keys(facts: DataFrame, lookup: DataFrame, keys: list[str]) -> Counted:
    """Find the join keys that need multiple ``_salts`` or have high fan-out, with their total ``output`` row count."""
    rows_per_salt = max(1, limit(facts.sparkSession, ROWS_PER_TASK) // _SALTS_PER_TASK)
    tagged_keys = facts.selectExpr(*keys, "true AS _fact").unionByName(
        lookup.selectExpr(*keys, "false AS _fact")
    )
    fact_rows = count_if("_fact")
    lookup_rows = count_if(~col("_fact"))
    output_rows = fact_rows.cast("double") * greatest(lookup_rows, lit(1))
    key_stats = tagged_keys.groupBy(*keys).agg(
        output_rows.alias("_output"),
        least(ceil(output_rows / rows_per_salt), fact_rows, lit(_MAX_SALTS)).alias(
            "_salts"
        ),
        (output_rows > _MAX_FAN_OUT * count("*")).alias("_multiplies"),
    )
    return materialize(
        key_stats.where("_salts > 1 OR _multiplies"), output=F.sum("_output")
    )
