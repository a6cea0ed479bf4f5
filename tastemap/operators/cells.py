"""Ratings in a wide-column table: cells of ``row_key``, ``col_family``, ``qualifier`` and ``cell_value``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
    max_by,
    when,
)

from tastemap.functions.fields import NUMBER_PATTERN, matches, parse_id
from tastemap.operators.ranking import add_line_numbers, add_row_numbers
from tastemap.runtime.scratch import Counted
from tastemap.sources.catalog import CELL_COLUMNS, CELL_KEY
from tastemap.sources.records import project_ratings

# Storage layout of a rating: row key prefix, column family and the qualifier of each field.
ROW_KEY_PREFIX = "row"
FAMILY = "cf1"
QUALIFIERS = {
    "user_text": "usrId",
    "item_text": "mvId",
    "rating_text": "rate",
    "time_text": "time",
}

RECORD_FIELDS = ("user_text", "item_text", "rating_text")


def _row_key(row_number_col: str) -> Column:
    return concat(lit(ROW_KEY_PREFIX), col(row_number_col).cast("string"))


def assign_row_keys(accepted: DataFrame) -> Counted:
    """Assign a sequential ``row_key`` (``row1``, ``row2``, ...) to accepted upload lines by file name and position."""
    fields = accepted.select("file_name", "position", *QUALIFIERS)
    numbered = add_line_numbers(fields, "row_no")
    return numbered.select(_row_key("row_no").alias("row_key"), *QUALIFIERS)


def trace_row_keys(parsed: DataFrame) -> DataFrame:
    """Map each upload line's file name and line number to its row key and fields, which are null if rejected."""
    flagged = parsed.select(
        "file_name", "position", col("fault").isNull().alias("accepted"), *QUALIFIERS
    )
    with_line_numbers = add_line_numbers(flagged, "line_no", within=["file_name"]).frame
    with_row_numbers = add_row_numbers(
        with_line_numbers, ["file_name", "line_no"], "row_no", within=["accepted"]
    )
    record_cols = {
        "row_key": _row_key("row_no"),
        **{field: col(field) for field in QUALIFIERS},
    }
    return with_row_numbers.select(
        "file_name",
        "line_no",
        *(
            when(col("accepted"), value).alias(name)
            for name, value in record_cols.items()
        )
    )


def records_to_cells(records: DataFrame) -> DataFrame:
    """Unpivot each keyed record into four cells."""
    fields = [col(field).alias(qualifier) for field, qualifier in QUALIFIERS.items()]
    cells = records.unpivot("row_key", fields, "qualifier", "cell_value")
    return cells.withColumn("col_family", lit(FAMILY)).select(*CELL_COLUMNS)


def cells_to_records(cells: DataFrame) -> DataFrame:
    """Pivot cells to one text record per row key, using the greatest family per qualifier. Missing fields are null."""

    def resolve_value(qualifier: str) -> Column:
        return max_by(
            "cell_value", when(col("qualifier") == qualifier, col("col_family"))
        )

    return cells.groupBy("row_key").agg(
        *(resolve_value(name).alias(field) for field, name in QUALIFIERS.items())
    )


def row_owners(cells: DataFrame) -> DataFrame:
    """Return ``row_key`` and ``user_id`` for rows with a user field. The id is null if it cannot be parsed."""
    records = cells_to_records(cells.where(col("qualifier") == QUALIFIERS["user_text"]))
    return records.select("row_key", parse_id(records.user_text).alias("user_id"))


def parse_records(records: DataFrame) -> DataFrame:
    """Add typed fields (null where invalid) and a ``fault`` reason for records that are not valid ratings."""
    return project_ratings(records, *RECORD_FIELDS).withColumn(
        "ts", parse_id(records.time_text)
    )


def cells_to_ratings(cells: DataFrame) -> DataFrame:
    """Pivot cells to records and parse them like :func:`parse_records`, omitting the timestamp."""
    return project_ratings(cells_to_records(cells).drop("time_text"), *RECORD_FIELDS)


def records_to_lines(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """``row_key`` and the record as ``user item rating``, with missing fields left blank."""
    line = concat_ws(" ", *RECORD_FIELDS).alias("line_text")
    return records.fillna("", RECORD_FIELDS).select("row_key", line, *passthrough_cols)


def get_latest_puts(puts: DataFrame) -> DataFrame:
    """Return the latest put for each cell by ``written_at``, breaking ties by the greatest ``put_id``."""
    latest_put = expr("max(struct(written_at, put_id, cell_value)) AS last")
    return puts.groupBy(*CELL_KEY).agg(latest_put).select(*CELL_KEY, "last.*")


def overlay(cells: DataFrame, latest_puts: DataFrame) -> DataFrame:
    """Upsert the result of :func:`get_latest_puts` into ``cells``. A null value deletes the cell."""
    unchanged = cells.join(latest_puts, list(CELL_KEY), "anti")
    return unchanged.unionByName(
        latest_puts.where("cell_value IS NOT NULL").select(*CELL_COLUMNS)
    )


def reconcile(upload: DataFrame, table: DataFrame) -> DataFrame:
    """Return the text records whose counts differ between the upload and the table."""
    combined = upload.selectExpr(*RECORD_FIELDS, "true AS uploaded").unionByName(
        table.fillna("", RECORD_FIELDS).selectExpr(*RECORD_FIELDS, "false AS uploaded")
    )
    counts = combined.groupBy(*RECORD_FIELDS).agg(
        count_if("uploaded").alias("n_upload"),
        count_if(~col("uploaded")).alias("n_table"),
    )
    return counts.where("n_upload != n_table")


def audit_columns(cells: DataFrame) -> DataFrame:
    """Count total, missing, malformed and shadowed cells per column family and qualifier."""
    value = col("cell_value")
    column_stats = cells.groupBy("col_family", "qualifier").agg(
        count("*").alias("n_cells"),
        count_if(value == "").alias("n_empty"),
        count_if((value != "") & ~matches(value, NUMBER_PATTERN)).alias(
            "n_not_numeric"
        ),
        F.max(length(value)).cast("bigint").alias("max_length"),
    )
    visible_cells = cells.groupBy("row_key", "qualifier").agg(
        F.max("col_family").alias("col_family")
    )
    visible_counts = visible_cells.groupBy("col_family", "qualifier").agg(
        count("*").alias("n_visible")
    )
    n_rows = cells.agg(count_distinct("row_key")).scalar()
    return column_stats.join(
        visible_counts, ["col_family", "qualifier"], "left"
    ).select(
        "col_family",
        "qualifier",
        "n_cells",
        (n_rows - col("n_cells")).alias("n_rows_without"),
        "n_empty",
        "n_not_numeric",
        expr("n_cells - coalesce(n_visible, 0) AS n_shadowed"),
        "max_length",
    )
