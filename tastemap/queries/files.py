"""Queries on text files: rating files, title files and the stage outputs of earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.profiles import summarize_file_errors, summarize_folders
from tastemap.plans.cooccurrence import merge_stages, transpose_vectors
from tastemap.plans.imports import import_ratings, import_titles
from tastemap.queries import sql
from tastemap.queries.inputs import read_archived_lines
from tastemap.runtime.scratch import scratch_path
from tastemap.sources.lines import read_folders
from tastemap.sources.records import parse_rating_lines
from tastemap.sources.tables import table_path


def scan_ratings_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the tab-separated rating files into a typed table, quarantining invalid lines."""
    return import_ratings(
        spark, table_path(data_dir, "rating_lines"), scratch_path(spark, "import")
    ).rows


TYPED_RATINGS_SQL = f"""
WITH {sql.TYPED_LINES} SELECT file_name, user_id, item_id, rating, ts FROM typed_lines WHERE {sql.IS_VALID_RATING}
"""


def check_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rating files pass strict validation, and the first invalid line of each file that fails."""
    return summarize_file_errors(
        parse_rating_lines(read_archived_lines(spark, data_dir, "rating_lines"))
    )


FILE_ERRORS_SQL = f"""
WITH {sql.TYPED_LINES}, judged AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no,
           CASE WHEN n_fields < 3 THEN 'short' WHEN user_id IS NULL OR item_id IS NULL THEN 'id'
                WHEN rating IS NULL THEN 'rating' END AS fault
    FROM typed_lines
)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (fault = 'short') AS n_short,
       count(*) FILTER (fault = 'id') AS n_bad_id, count(*) FILTER (fault = 'rating') AS n_bad_rating,
       min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line, count(fault) = 0 AS accepted
FROM judged GROUP BY file_name
"""


def last_value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the key-to-title lookup table, keeping the last line for each key."""
    return import_titles(
        spark, table_path(data_dir, "title_lines"), scratch_path(spark, "titles")
    ).rows


LATEST_TITLES_SQL = f"""
SELECT {sql.as_number("f[1]")} + 0 AS lookup_key, f[2] AS title
FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM title_lines)
WHERE lookup_key IS NOT NULL AND len(f) >= 2
QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY file_name DESC, byte_offset DESC) = 1
"""


def scan_tagged_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file, line and byte counts for the output of interrupted runs, grouped by folder name."""
    return summarize_folders(read_folders(spark, [table_path(data_dir, "stage_lines")]))


FOLDER_SIZES_SQL = f"""
WITH {sql.STAGED}
SELECT source, count(DISTINCT file_path) AS n_files, count(*) AS n_lines, sum(strlen(line_text) + 1)::BIGINT AS n_bytes
FROM staged GROUP BY source
"""


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored matrix lines and item-major rating lines into one tagged record set."""
    return merge_stages(
        spark, [table_path(data_dir, "stage_lines")], scratch_path(spark, "records")
    ).rows


TAGGED_RECORDS_SQL = f"""
WITH {sql.STAGED}
SELECT if(source = 'output2', 'CM', 'RL') AS tag, f[1] || ',' || f[2] AS payload
FROM staged WHERE source IN ('output2', 'output3') AND contains(rtrim(line_text, chr(9)), chr(9))
"""


def item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose stored user vectors into item-major rating lines."""
    return transpose_vectors(
        spark, [table_path(data_dir, "stage_lines")], scratch_path(spark, "transposed")
    ).rows


TRANSPOSED_VECTORS_SQL = f"WITH {sql.STAGED}, {sql.VECTOR_ENTRIES} SELECT item_id, user_id, rating FROM entries"
