"""Jobs that ingest rating and title files into typed tables, and readers shared by other jobs."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.presentation import get_latest_titles
from tastemap.operators.ratings import (
    RATING_COLUMNS,
    filter_valid_ratings,
    deduplicate_valid_events,
)
from tastemap.plans.result import QUARANTINE, Result, finish
from tastemap.runtime.files import require_new_path
from tastemap.sources.lines import read_lines
from tastemap.sources.quarantine import quarantine_invalid_rows
from tastemap.sources.records import parse_rating_lines, parse_title_lines
from tastemap.sources.tables import read_with_schema, write_table


def read_history(spark: SparkSession, ratings_path: str) -> DataFrame:
    """Read the valid rows of a typed ratings table, such as the one :func:`import_ratings` writes."""
    return filter_valid_ratings(read_with_schema(spark, ratings_path, "ratings"))


def read_events(spark: SparkSession, feed_path: str) -> DataFrame:
    """Read the valid, deduplicated events of a stored rating feed."""
    return deduplicate_valid_events(read_with_schema(spark, feed_path, "rating_feed"))


def read_rating_files(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str,
    strict: bool = False,
    separator: str = "\t",
) -> DataFrame:
    """Parse valid rating lines into ``file_name``, ``user_id``, ``item_id``, ``rating`` and ``ts``."""
    parsed = parse_rating_lines(read_lines(spark, input_path), separator)
    return quarantine_invalid_rows(parsed, quarantine_path, strict).select(
        "file_name", *RATING_COLUMNS, "ts"
    )


def import_ratings(
    spark: SparkSession,
    input_path: str,
    output: str,
    strict: bool = False,
    separator: str = "\t",
) -> Result:
    """Import rating files into the ``ratings`` Parquet table in a new output folder."""
    require_new_path(spark, output)
    ratings = read_rating_files(
        spark, input_path, f"{output}/{QUARANTINE}", strict, separator
    )
    return finish(
        "import_ratings", write_table(ratings, f"{output}/ratings"), output=output
    )


def import_titles(
    spark: SparkSession, input_path: str, output: str, strict: bool = False
) -> Result:
    """Build the ``titles`` table from ``key<TAB>title`` files, keeping the last line for each key."""
    require_new_path(spark, output)
    valid_lines = quarantine_invalid_rows(
        parse_title_lines(read_lines(spark, input_path)),
        f"{output}/{QUARANTINE}",
        strict,
    )
    return finish(
        "import_titles",
        write_table(get_latest_titles(valid_lines, "lookup_key"), f"{output}/titles"),
        output=output,
    )
