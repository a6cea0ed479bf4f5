"""Parse and format ids and numbers in text fields."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    get,
    lit,
    split,
    stack,
    substring_index,
    when,
)

# Accepted formats for ids and ratings. Whitespace is not trimmed, and scientific notation is not supported.
ID_PATTERN = "[+-]?[0-9]+"
NUMBER_PATTERN = "[+-]?[0-9]+([.][0-9]+)?"

# Enough decimal places for every digit of the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches. Avoids ``$``, which would accept a trailing Unicode line separator."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither infinite nor NaN, which Spark orders above infinity. Null returns null."""
    return F.abs(number) < float("inf")


def parse_id(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if it is invalid."""
    return when(matches(text, ID_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null if it is invalid."""
    number = text.try_cast("double")
    return when(matches(text, NUMBER_PATTERN) & is_finite(number), number)


def decimal_text(number: Column) -> Column:
    """Format a double without scientific notation (``5.0``, ``3.25``), so that :func:`parse_number` can read it."""
    in_plain_range = (F.abs(number) >= 1e-3) & (F.abs(number) < 1e7)
    formatted = call_function("format_number", number + 0.0, lit(_PLAIN_DECIMAL_FORMAT))
    return when(in_plain_range, number.cast("string")).otherwise(formatted)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a plain projection into every downstream filter, which would split and parse each line
    several times. A generator acts as an optimization barrier, even if it yields a single row.
    """
    return df.select("*", stack(lit(1), *columns.values()).alias(*columns))


def split_fields(
    df: DataFrame, text: Column, separator: str, n_fields: int
) -> tuple[DataFrame, list[Column]]:
    """Split ``text`` into a ``fields`` column. Return the DataFrame and the first ``n_fields`` fields.

    Missing fields are null. Any remaining text is left unsplit in one extra field.
    """
    split_df = evaluate_once(df, fields=split(text, re.escape(separator), n_fields + 1))
    return split_df, [get("fields", index) for index in range(n_fields)]


def folder_name(path: Column) -> Column:
    """Return the name of a file's parent directory, or an empty string for a bare file name."""
    return when(
        path.contains("/"), substring_index(substring_index(path, "/", -2), "/", 1)
    ).otherwise("")
