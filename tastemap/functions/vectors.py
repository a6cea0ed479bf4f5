"""Arithmetic on ``array<double>`` columns of a known length.

The expressions are unrolled because Spark's higher-order array functions do not support code generation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_valid_vector(column: str, rank: int) -> Column:
    """Check whether the column contains exactly ``rank`` finite numbers. Never returns null."""
    all_finite_sql = " AND ".join(
        f"abs(get({column}, {index})) < double('inf')" for index in range(rank)
    )
    return expr(f"coalesce(size({column}) = {rank} AND {all_finite_sql}, false)")


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product, summed in index order, or null if either vector is null."""
    return expr(
        " + ".join(f"{left}[{index}] * {right}[{index}]" for index in range(rank))
    )


def elements(column: str, rank: int) -> list[Column]:
    """Expand the vector into columns ``f1``, ``f2`` and so on."""
    return [expr(f"{column}[{index}] AS f{index + 1}") for index in range(rank)]
