"""Validation and quarantine of invalid input rows.

Parsers keep every row and record its validation error in a ``fault`` column, which is null for valid rows.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct, when

from tastemap.runtime.files import require_new_path, write_once
from tastemap.runtime.scratch import Counted, materialize_table, scratch_path

_EXAMPLE_LENGTH = 500

_log = logging.getLogger("tastemap")


class BadInputError(ValueError):
    """Raised when a job in strict mode encounters an invalid row."""


def first_validation_error(**required: Sequence[Column | str]) -> Column:
    """Return the name of the first keyword argument with a null in any of its columns, or null if there is none."""
    return coalesce(
        *(
            when(isnull(column), name)
            for name, columns in required.items()
            for column in columns
        )
    )


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("fault IS NULL").drop("fault")


def filter_invalid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("fault IS NOT NULL")


def resolve_quarantine_path(spark: SparkSession, path: str | None) -> str:
    """Return ``path``, which must not exist, or a scratch path by default. For jobs without an output directory."""
    path = path or scratch_path(spark, "quarantine")
    require_new_path(spark, path)
    return path


def quarantine_invalid_rows(
    parsed_df: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write invalid rows to a Parquet table and return the valid rows. If ``strict``, fail on any invalid row."""
    invalid_df = filter_invalid_rows(parsed_df)

    def write_quarantine(path: str) -> None:
        observation = Observation()
        invalid_df.observe(observation, expr("count(*) AS rows")).write.parquet(path)
        if observation.get["rows"]:
            _log.warning("Quarantined %d bad rows at %s", observation.get["rows"], path)

    if not strict:
        write_once(parsed_df.sparkSession, quarantine_path, write_quarantine)
    elif (invalid_row := invalid_df.first()) is not None:
        raise BadInputError(
            f"Bad input ({invalid_row.fault}): {str(invalid_row.asDict())[:_EXAMPLE_LENGTH]}"
        )
    return filter_valid_rows(parsed_df)


def quarantine_and_materialize(
    parsed_df: DataFrame,
    columns: Sequence[str],
    quarantine_path: str,
    strict: bool = False,
) -> Counted:
    """Like :func:`quarantine_invalid_rows`, but materialize ``columns`` for reuse so the input is parsed only once."""
    rejected_col = when(col("fault").isNotNull(), struct(*parsed_df.columns)).alias(
        "rejected"
    )
    materialized = materialize_table(
        parsed_df.select(*columns, "fault", rejected_col), bad=count("fault")
    )
    quarantine_invalid_rows(
        filter_invalid_rows(materialized.frame).select("rejected.*"),
        quarantine_path,
        strict,
    )
    return Counted(
        filter_valid_rows(materialized.frame).select(*columns),
        materialized.rows - materialized.totals["bad"],
    )
