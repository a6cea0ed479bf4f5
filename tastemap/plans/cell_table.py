"""Jobs for ratings stored in a wide-column table. ``warehouse`` is where tables are stored; see ``sources.catalog``."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tastemap.operators import cells
from tastemap.operators.cooccurrence import build_matrix
from tastemap.operators.ratings import RATING_COLUMNS, materialize_rating_totals
from tastemap.plans.cooccurrence import recommend, store_scores
from tastemap.plans.result import QUARANTINE, Result, finish
from tastemap.runtime.files import require_new_path
from tastemap.runtime.scratch import materialize
from tastemap.sources.catalog import read_cells, replace_cells
from tastemap.sources.lines import read_lines, write_lines
from tastemap.sources.quarantine import (
    resolve_quarantine_path,
    quarantine_invalid_rows,
    quarantine_and_materialize,
)
from tastemap.sources.records import parse_upload_lines
from tastemap.sources.tables import read_with_schema, write_table


class LoadMismatchError(RuntimeError):
    """Raised when a loaded table's row count differs from the number of accepted input lines."""


def load_table(
    spark: SparkSession,
    input_path: str,
    table: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    warehouse: str | None = None,
) -> Result:
    """Overwrite ``table`` from space-separated rating files, writing four cells per line.

    Existing data is kept until the input has been validated and the new cells have been written.
    """
    quarantine_path = resolve_quarantine_path(spark, quarantine_path)
    records = cells.assign_row_keys(
        quarantine_invalid_rows(
            parse_upload_lines(read_lines(spark, input_path)), quarantine_path, strict
        )
    )
    table_dir = replace_cells(cells.records_to_cells(records.frame), table, warehouse)
    loaded = read_with_schema(spark, table_dir, "rating_cells")
    return finish(
        "load_table",
        loaded,
        n_rows=records.rows,
        folder=table_dir,
        quarantine=quarantine_path,
    )


def export_table(
    spark: SparkSession, table: str, output: str, warehouse: str | None = None
) -> Result:
    """Dump ``table`` into a new folder as ``user item rating`` lines, by row key as text, and count its rows."""
    require_new_path(spark, output)
    lines = materialize(
        cells.records_to_lines(
            cells.cells_to_records(read_cells(spark, table, warehouse))
        )
    )
    write_lines(lines.frame, col("line_text"), output, order=["row_key"])
    return finish("export_table", lines.frame, n_rows=lines.rows, output=output)


def convert_table(
    spark: SparkSession, table: str, output: str, warehouse: str | None = None
) -> Result:
    """Convert ``table`` to a new typed Parquet table with one record per row key and a ``usable`` validity flag."""
    require_new_path(spark, output)
    records = cells.parse_records(
        cells.cells_to_records(read_cells(spark, table, warehouse))
    )
    typed = records.selectExpr(
        "row_key", *RATING_COLUMNS, "ts", "fault IS NULL AS usable"
    )
    return finish("convert_table", write_table(typed, output), output=output)


def apply_puts(
    spark: SparkSession, puts_path: str, table: str, warehouse: str | None = None
) -> Result:
    """Merge a Parquet change log of cell upserts and deletes into ``table``. The job is idempotent."""
    latest_puts = cells.get_latest_puts(read_with_schema(spark, puts_path, "cell_puts"))
    table_dir = replace_cells(
        cells.overlay(read_cells(spark, table, warehouse), latest_puts),
        table,
        warehouse,
    )
    return finish(
        "apply_puts",
        read_with_schema(spark, table_dir, "rating_cells"),
        table=table,
        folder=table_dir,
    )


def recommend_from_table(
    spark: SparkSession,
    table: str,
    output: str,
    strict: bool = False,
    ordered: bool = False,
    warehouse: str | None = None,
) -> Result:
    """Score every user in ``table``, writing all four stages to a new output directory."""
    require_new_path(spark, output)
    parsed = cells.cells_to_ratings(read_cells(spark, table, warehouse))
    return finish(
        "recommend_from_table",
        recommend(parsed, output, strict, ordered),
        output=output,
    )


def load_and_recommend(
    spark: SparkSession,
    input_path: str,
    table: str,
    output: str,
    strict: bool = False,
    warehouse: str | None = None,
) -> Result:
    """Load uploaded ratings into ``table``, export it to verify the row count, and score every user in it."""
    require_new_path(spark, output)
    load_result = load_table(
        spark, input_path, table, f"{output}/{QUARANTINE}/lines", strict, warehouse
    )
    export_result = export_table(spark, table, f"{output}/dump", warehouse)
    n_accepted = load_result.report["n_rows"]
    n_stored = export_result.report["n_rows"]
    if n_stored != n_accepted:
        raise LoadMismatchError(
            f"{table} has {n_stored} rows, but {n_accepted} lines were accepted."
        )
    parsed = cells.cells_to_ratings(read_cells(spark, table, warehouse))
    rating_totals = materialize_rating_totals(
        quarantine_and_materialize(
            parsed, RATING_COLUMNS, f"{output}/{QUARANTINE}/rows", strict
        ).frame
    )
    scores = store_scores(
        rating_totals, materialize(build_matrix(rating_totals)), output
    )
    return finish("load_and_recommend", scores, n_rows=n_stored, output=output)
