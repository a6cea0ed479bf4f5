"""File sources for Structured Streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tastemap.runtime.files import is_file
from tastemap.sources.lines import archive_schema, is_archive, source_name
from tastemap.sources.tables import SCHEMAS

# Cap the batch size when processing a backlog, to limit the work lost on failure.
_BATCH_BYTES = 256 * 2**30


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files whose modification time is more than a week older than the newest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _BATCH_BYTES)


def _resolve_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to an exact-match glob, since the file source only accepts directories and globs."""
    parent_dir, _, file_name = path.rpartition("/")
    return f"{parent_dir or '.'}/{{{file_name}}}" if is_file(spark, path) else path


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` using the schema of the standard table ``table_name``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(_resolve_source_path(spark, path))
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from the text files or line archive part files at ``path``."""
    reader = _create_stream_reader(spark, files_per_batch)
    if is_archive(path):
        return (
            reader.schema(archive_schema("file_name"))
            .parquet(_resolve_source_path(spark, path))
            .drop("byte_offset")
        )
    lines_df = reader.text(_resolve_source_path(spark, path), recursiveFileLookup=True)
    return lines_df.select(source_name(spark, path), lines_df.value.alias("line_text"))
