"""Readers and writers for the four text stage outputs of a co-occurrence run.

Writers fail if the directory already exists, and readers do not validate what the writers produced. Use the scan
functions for untrusted files: they validate each line and add a ``fault`` column; see ``quarantine``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    length,
    lit,
    rtrim,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tastemap.functions.fields import (
    decimal_text,
    evaluate_once,
    parse_id,
    parse_number,
    split_fields,
)
from tastemap.runtime.limits import PLAIN_SCORES, limit
from tastemap.sources.lines import read_folders, write_lines
from tastemap.sources.quarantine import first_validation_error

# Stage directory names and their line formats.
USER_VECTORS = "output1"  # user<TAB>item:rating,item:rating,...
MATRIX = "output2"  # a:b<TAB>n
ITEM_RATINGS = "output3"  # item<TAB>user:rating
SCORES = "output4"  # user<TAB>item,score

# Tags that distinguish matrix lines from rating lines in a merged dataset.
TAGS = {MATRIX: "CM", ITEM_RATINGS: "RL"}


def write_vectors(
    vectors: DataFrame, key: str, path: str, ordered: bool = False
) -> None:
    """Write ``key<TAB>entries`` lines, sorted by ascending key if ``ordered``."""
    write_lines(
        vectors, concat_ws("\t", key, "entries"), path, [key] if ordered else []
    )


def write_matrix(matrix: DataFrame, path: str, ordered: bool = False) -> None:
    """Write ``a:b<TAB>n`` lines. If ``ordered``, sort keys lexicographically, so ``10:1`` precedes ``1:1``."""
    keyed_df = matrix.select(concat_ws(":", "item_a", "item_b").alias("pair"), "n")
    write_lines(
        keyed_df, concat_ws("\t", "pair", "n"), path, ["pair"] if ordered else []
    )


def write_item_ratings(ratings: DataFrame, path: str, ordered: bool = False) -> None:
    """Write ``item<TAB>user:rating`` lines, sorted by ascending item and user if ``ordered``."""
    line = concat_ws(
        "\t", "item_id", concat_ws(":", "user_id", decimal_text(col("rating")))
    )
    write_lines(ratings, line, path, ["item_id", "user_id"] if ordered else [])


def write_scores(scores: DataFrame, path: str, n_partial_scores: float = 0) -> None:
    """Write ``user<TAB>item,score`` lines.

    There is one line per user and scored item, so this is by far the largest stage. The output is gzipped if
    ``n_partial_scores``, the number of partial scores aggregated into it, exceeds ``spark.tastemap.plainScores``.
    """
    line = concat_ws("\t", "user_id", concat_ws(",", "item_id", "score"))
    write_lines(
        scores,
        line,
        path,
        compressed=n_partial_scores > limit(scores.sparkSession, PLAIN_SCORES),
    )


def read_vectors(spark: SparkSession, key: str, path: str) -> DataFrame:
    """Read the output of :func:`write_vectors`."""
    return spark.read.text(path).selectExpr(
        f"bigint(substring_index(value, '\t', 1)) AS {key}",
        "bigint(octet_length(value) - octet_length(replace(value, ':'))) AS n_entries",
        "substring_index(value, '\t', -1) AS entries",
    )


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_matrix`."""
    return _read_triples(spark, path, ":", "\t", "bigint").toDF("item_a", "item_b", "n")


def read_item_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_item_ratings`."""
    return _read_triples(spark, path, "\t", ":", "double").toDF(
        "item_id", "user_id", "rating"
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_scores`."""
    return _read_triples(spark, path, "\t", ",", "double").toDF(
        "user_id", "item_id", "score"
    )


def _read_triples(
    spark: SparkSession, path: str, first: str, second: str, value_type: str
) -> DataFrame:
    """Parse lines of two IDs and a value, separated by the delimiters ``first`` and ``second``."""
    return spark.read.text(path).selectExpr(
        f"bigint(substring_index(value, '{first}', 1))",
        f"bigint(substring_index(substring_index(value, '{second}', 1), '{first}', -1))",
        f"{value_type}(substring_index(value, '{second}', -1))",
    )


def _split_at_first_colon(text: Column) -> tuple[Column, Column]:
    """Return the text before and after the first colon. The second part is empty if there is no colon."""
    prefix = substring_index(text, ":", 1)
    return prefix, substr(text, length(prefix) + 2)


def scan_vector_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parse the user-vector lines under ``paths`` into ``user_id`` and an ``entries`` array of (item, rating).

    A single malformed entry invalidates the whole line.
    """

    def parse_entry(text: Column) -> Column:
        item, rating = _split_at_first_colon(text)
        return struct(
            parse_id(item).alias("item_id"), parse_number(rating).alias("rating")
        )

    lines_df = read_folders(spark, paths, only=[USER_VECTORS])
    split_df, (user,) = split_fields(lines_df, lines_df.line_text, "\t", 1)
    entries = transform(split(get("fields", 1), ","), parse_entry)
    parsed_df = evaluate_once(split_df, user_id=parse_id(user), entries=entries)
    has_invalid_entry = exists(
        "entries", lambda entry: entry.item_id.isNull() | entry.rating.isNull()
    )
    error = coalesce(
        first_validation_error(short=["entries"], bad_id=["user_id"]),
        when(has_invalid_entry, "bad_entry"),
    )
    return parsed_df.withColumn("fault", error).drop("fields")


def scan_scoring_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parse the matrix and item-rating lines under ``paths`` into ``item_id``, ``other_id`` and ``amount``.

    The last two columns hold the second item and the count for matrix lines, or the user and the rating otherwise.
    """
    lines_df = read_folders(spark, paths, only=[MATRIX, ITEM_RATINGS])
    split_df, (key, value) = split_fields(lines_df, lines_df.line_text, "\t", 2)
    (item_a, item_b), (user, rating) = _split_at_first_colon(
        key
    ), _split_at_first_colon(value)
    is_matrix_line = col("source") == MATRIX
    parsed_df = evaluate_once(
        split_df,
        item_id=when(is_matrix_line, parse_id(item_a)).otherwise(parse_id(key)),
        other_id=when(is_matrix_line, parse_id(item_b)).otherwise(parse_id(user)),
        amount=when(is_matrix_line, parse_id(value).cast("double")).otherwise(
            parse_number(rating)
        ),
    )
    error = first_validation_error(
        short=[value], bad_id=["item_id", "other_id"], bad_amount=["amount"]
    )
    return parsed_df.withColumn("fault", error).drop("fields")


def tag_scoring_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Add a ``tag`` and an unvalidated ``key,value`` payload to the matrix and item-rating lines under ``paths``."""
    lines_df = read_folders(spark, paths, only=list(TAGS))
    split_df, (key, value) = split_fields(
        lines_df, rtrim(lines_df.line_text, lit("\t")), "\t", 2
    )
    new_columns = {
        "tag": when(col("source") == MATRIX, TAGS[MATRIX]).otherwise(
            TAGS[ITEM_RATINGS]
        ),
        "payload": concat(key, lit(","), value),
        "fault": first_validation_error(short=[value]),
    }
    return split_df.withColumns(new_columns).drop("fields")
