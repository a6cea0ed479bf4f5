"""Parsers for the input line formats: tab-separated ratings, space-separated uploads and title lookups.

Each parser adds its parsed columns and a ``fault`` column to the input DataFrame; see ``quarantine``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace, rtrim

from tastemap.functions.fields import (
    evaluate_once,
    parse_id,
    parse_number,
    split_fields,
)
from tastemap.sources.quarantine import first_validation_error

UPLOAD_FIELDS = ("user_text", "item_text", "rating_text", "time_text")


def project_ratings(
    df: DataFrame, user: Column | str, item: Column | str, rating: Column | str
) -> DataFrame:
    """Parse three string columns into ``user_id``, ``item_id`` and ``rating``. Invalid values become null."""
    user, item, rating = (
        col(column) if isinstance(column, str) else column
        for column in (user, item, rating)
    )
    parsed_df = evaluate_once(
        df, user_id=parse_id(user), item_id=parse_id(item), rating=parse_number(rating)
    )
    error = first_validation_error(
        short=[user, item, rating], bad_id=["user_id", "item_id"], bad_rating=["rating"]
    )
    return parsed_df.withColumn("fault", error)


def parse_rating_lines(lines_df: DataFrame, separator: str = "\t") -> DataFrame:
    """Parse ``user, item, rating[, ts]`` lines. An invalid ``ts`` becomes null, and extra fields are ignored."""
    split_df, (user, item, rating, ts) = split_fields(
        lines_df, lines_df.line_text, separator, 4
    )
    return (
        project_ratings(split_df, user, item, rating)
        .withColumn("ts", parse_id(ts))
        .drop("fields")
    )


def parse_id_lines(lines_df: DataFrame) -> DataFrame:
    """Parse only the user and item ids from rating lines, for jobs that do not need the rating."""
    split_df, (user, item) = split_fields(lines_df, lines_df.line_text, "\t", 2)
    parsed_df = evaluate_once(split_df, user_id=parse_id(user), item_id=parse_id(item))
    return parsed_df.withColumn(
        "fault", first_validation_error(short=[item], bad_id=["user_id", "item_id"])
    ).drop("fields")


def parse_upload_lines(lines_df: DataFrame) -> DataFrame:
    """Split ``user item rating time`` at every space, keeping the fields as uninterpreted text.

    Empty fields count, except at the end of the line.
    """
    split_df, fields = split_fields(
        lines_df, rtrim(lines_df.line_text), " ", len(UPLOAD_FIELDS)
    )
    return split_df.withColumns(
        {
            **dict(zip(UPLOAD_FIELDS, fields)),
            "fault": first_validation_error(short=fields),
        }
    ).drop("fields")


def parse_title_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``key<TAB>title`` lines.

    ``lookup_key`` is the key as a double. For integer keys, ``item_id`` holds the exact value, since a
    double loses precision beyond 53 bits.
    """
    split_df, (key, title) = split_fields(lines_df, lines_df.line_text, "\t", 2)
    parsed_df = evaluate_once(
        split_df,
        lookup_key=parse_number(key),
        item_id=parse_id(regexp_replace(key, r"[.]0+\z", "")),
    )
    error = first_validation_error(short=[title], bad_key=["lookup_key"])
    return parsed_df.withColumns({"title": title, "fault": error}).drop("fields")
