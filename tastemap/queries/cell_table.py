"""Queries on uploads and on the wide-column rating table."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import cells
from tastemap.plans import cell_table as jobs
from tastemap.queries import sql
from tastemap.queries.inputs import read_archived_lines, create_cell_view
from tastemap.runtime.scratch import scratch_path
from tastemap.sources.catalog import read_cells, replace_cells
from tastemap.sources.quarantine import filter_valid_rows
from tastemap.sources.records import UPLOAD_FIELDS, parse_upload_lines
from tastemap.sources.tables import read_table, table_path

_TABLE = "films:ratings"


def scan_ratings_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by returning each valid upload line as four raw text fields."""
    lines = read_archived_lines(spark, data_dir, "loader_lines")
    return filter_valid_rows(parse_upload_lines(lines)).select(
        "file_name", *UPLOAD_FIELDS
    )


UPLOAD_FIELDS_SQL = f"WITH {sql.UPLOAD} SELECT file_name, user_text, item_text, rating_text, time_text FROM upload"


def assign_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each upload line to the row key assigned on load, so table rows can be traced to their source."""
    return cells.trace_row_keys(
        parse_upload_lines(read_archived_lines(spark, data_dir, "loader_lines"))
    )


NUMBERED_LINES_SQL = f"""
WITH {sql.UPLOAD}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no,
       row_key, user_text, item_text, rating_text, time_text
FROM loader_lines LEFT JOIN upload USING (file_name, byte_offset)
"""


def load_cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the uploads into a wide-column table, four cells per line, and return the table."""
    uploads_path = table_path(data_dir, "loader_lines")
    return jobs.load_table(
        spark, uploads_path, _TABLE, warehouse=scratch_path(spark, "warehouse")
    ).rows


LOADED_CELLS_SQL = f"""
WITH {sql.UPLOAD}
SELECT row_key, 'cf1' AS col_family, unnest(['usrId', 'mvId', 'rate', 'time']) AS qualifier,
       unnest([user_text, item_text, rating_text, time_text]) AS cell_value
FROM upload
"""


def reload_and_reopen_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an existing table with the uploads, then read it back by name and return its records."""
    warehouse = scratch_path(spark, "warehouse")
    replace_cells(read_table(spark, data_dir, "rating_cells"), _TABLE, warehouse)
    jobs.load_table(
        spark, table_path(data_dir, "loader_lines"), _TABLE, warehouse=warehouse
    )
    return cells.records_to_lines(
        cells.cells_to_records(read_cells(spark, _TABLE, warehouse)), "time_text"
    )


RELOADED_RECORDS_SQL = f"""
WITH {sql.UPLOAD}
SELECT row_key, concat_ws(' ', user_text, item_text, rating_text) AS line_text, time_text FROM upload
"""


def export_table_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the wide-column table as ``user item rating`` lines, to verify a load."""
    return jobs.export_table(
        spark, create_cell_view(spark, data_dir), scratch_path(spark, "dump")
    ).rows


DUMPED_LINES_SQL = f"""
WITH {sql.RECORDS} SELECT row_key, concat(user_text, ' ', item_text, ' ', rating_text) AS line_text FROM records
"""


def cells_to_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the wide-column table to a typed table with one record per row key."""
    return jobs.convert_table(
        spark, create_cell_view(spark, data_dir), scratch_path(spark, "records")
    ).rows


TYPED_RECORDS_SQL = f"""
WITH {sql.RECORDS}
SELECT row_key, {sql.TYPED_FIELDS}, {sql.as_id("time_text")} AS ts, coalesce({sql.IS_VALID_RATING}, false) AS usable
FROM records
"""


def apply_cell_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log of cell upserts and deletes to the wide-column table, and return the table."""
    puts_path = table_path(data_dir, "cell_puts")
    return jobs.apply_puts(
        spark,
        puts_path,
        create_cell_view(spark, data_dir),
        scratch_path(spark, "warehouse"),
    ).rows


UPDATED_CELLS_SQL = f"WITH {sql.MERGED_CELLS} SELECT * FROM merged"


def reconcile_upload_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose counts differ between the uploads and the wide-column table."""
    upload = filter_valid_rows(
        parse_upload_lines(read_archived_lines(spark, data_dir, "loader_lines"))
    )
    return cells.reconcile(
        upload, cells.cells_to_records(read_table(spark, data_dir, "rating_cells"))
    )


RECORD_DIFFERENCES_SQL = f"""
WITH {sql.UPLOAD}, {sql.RECORDS}
SELECT user_text, item_text, rating_text, count(*) FILTER (sent) AS n_upload, count(*) FILTER (NOT sent) AS n_table
FROM (
    SELECT user_text, item_text, rating_text, true AS sent FROM upload
    UNION ALL SELECT coalesce(user_text, ''), coalesce(item_text, ''), coalesce(rating_text, ''), false FROM records
)
GROUP BY ALL HAVING n_upload != n_table
"""


def audit_cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and validity of each column present in the schemaless table."""
    return cells.audit_columns(read_table(spark, data_dir, "rating_cells"))


COLUMN_AUDIT_SQL = """
SELECT col_family, qualifier, count(*) AS n_cells,
       (SELECT count(DISTINCT row_key) FROM rating_cells) - count(*) AS n_rows_without,
       count(*) FILTER (cell_value = '') AS n_empty,
       count(*) FILTER (NOT regexp_full_match(cell_value, '([+-]?[0-9]+([.][0-9]+)?)?')) AS n_not_numeric,
       count(*) FILTER (col_family < top_family) AS n_shadowed, max(length(cell_value)) AS max_length
FROM (SELECT *, max(col_family) OVER (PARTITION BY row_key, qualifier) AS top_family FROM rating_cells)
GROUP BY col_family, qualifier
"""


def recommend_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the co-occurrence recommender end to end on the wide-column table."""
    return jobs.recommend_from_table(
        spark, create_cell_view(spark, data_dir), scratch_path(spark, "run")
    ).rows


TABLE_SCORES_SQL = f"""
WITH {sql.RECORDS}, used AS (SELECT {sql.TYPED_FIELDS} FROM records WHERE {sql.IS_VALID_RATING}), {sql.MATRIX}, {sql.SCORES}
SELECT * FROM scores
"""


def load_verify_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into a wide-column table, verify it, and score every user from it."""
    uploads_path = table_path(data_dir, "loader_lines")
    output = scratch_path(spark, "run")
    return jobs.load_and_recommend(
        spark, uploads_path, _TABLE, output, warehouse=scratch_path(spark, "warehouse")
    ).rows


UPLOAD_SCORES_SQL = f"""
WITH {sql.UPLOAD}, used AS (SELECT {sql.TYPED_FIELDS} FROM upload WHERE {sql.IS_VALID_RATING}), {sql.MATRIX}, {sql.SCORES}
SELECT * FROM scores
"""
