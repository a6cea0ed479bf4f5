"""Read and write headerless text, one row per line.

Input is either plain text files or a line archive: a Parquet table, named ``*.parquet``, that stores the lines of
many files as ``file_name`` (or ``file_path``), ``byte_offset`` and ``line_text``. Both are read the same way. The
``position`` column is only a sort key for the lines within a file.
"""

import itertools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    spark_partition_id,
    struct,
    url_decode,
    when,
)

from tastemap.functions.fields import folder_name
from tastemap.runtime import files
from tastemap.runtime.limits import ROWS_PER_TASK, limit

_WILDCARD = re.compile(r"[*?\[{]")

# Matches the scheme and authority of a URI.
_SCHEME_AND_AUTHORITY = re.compile("[^/]*(?://[^/]*)?")

# For numeric text, higher compression levels are several times slower and save little extra space.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def archive_schema(file_column: str) -> str:
    return f"{file_column} string, byte_offset bigint, line_text string"


def _source_path() -> Column:
    """Return the URL-decoded path of the text file being scanned."""
    path = col("_metadata.file_path")
    return when(
        path.contains("%"), url_decode(replace(path, lit("+"), lit("%2B")))
    ).otherwise(path)


def source_name(spark: SparkSession, path: str) -> Column:
    """Return a ``file_name`` column with the scanned file's path relative to the directory ``path``.

    If ``path`` is a file or glob pattern, the base is the deepest directory that contains all possible matches.
    """
    prefix, *glob_suffix = _WILDCARD.split(files.qualify_path(spark, path), maxsplit=1)
    is_dir = not glob_suffix and not files.is_file(spark, path)
    depth = (prefix.rstrip("/") + "/" if is_dir else prefix)[
        _SCHEME_AND_AUTHORITY.match(prefix).end() :
    ].count("/")
    return regexp_replace(
        _source_path(), f"^{_SCHEME_AND_AUTHORITY.pattern}(?:[^/]*/){{{depth}}}", ""
    ).alias("file_name")


def _read_archives(
    spark: SparkSession, paths: Sequence[str], file_column: str
) -> DataFrame:
    return (
        spark.read.schema(archive_schema(file_column))
        .parquet(*paths)
        .withColumnRenamed("byte_offset", "position")
    )


def _with_line_positions(text_df: DataFrame, file_column: Column) -> DataFrame:
    """Add a ``position`` sort key. One task reads each split sequentially, so generated ids follow line order."""
    position = struct(
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("step"),
    )
    return text_df.select(
        file_column, position.alias("position"), text_df.value.alias("line_text")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, a directory tree or an archive as ``file_name``, ``position`` and ``line_text``."""
    if is_archive(path):
        return _read_archives(spark, [path], "file_name")
    return _with_line_positions(
        spark.read.text(path, recursiveFileLookup=True), source_name(spark, path)
    )


def read_folders(
    spark: SparkSession, paths: Sequence[str], only: Sequence[str] = ()
) -> DataFrame:
    """Read all files under ``paths`` in one scan as ``file_path``, ``position`` and ``line_text``.

    The ``source`` column holds the name of each file's parent directory. If ``only`` is given, files in
    directories with other names are skipped without being opened.
    """

    def is_included(file_path: Column) -> Column:
        return folder_name(file_path).isin(*only) if only else lit(True)

    archive_paths = list(filter(is_archive, paths))
    text_paths = list(itertools.filterfalse(is_archive, paths))
    if text_paths:
        text_df = spark.read.text(text_paths, recursiveFileLookup=True)
        lines_df = _with_line_positions(
            text_df.where(is_included(_source_path())),
            _source_path().alias("file_path"),
        )
        if archive_paths:
            position_struct = expr("named_struct('split_start', position, 'step', 0L)")
            lines_df = lines_df.unionByName(
                _read_archives(spark, archive_paths, "file_path").withColumn(
                    "position", position_struct
                )
            )
    else:
        lines_df = _read_archives(spark, archive_paths, "file_path")
    return lines_df.where(is_included(lines_df.file_path)).withColumn(
        "source", folder_name(lines_df.file_path)
    )


def write_lines(
    df: DataFrame,
    line_expr: Column,
    path: str,
    order: Sequence[Column | str] = (),
    compressed: bool = False,
) -> None:
    """Write ``line_expr`` for each row as text to a new directory.

    If ``order`` is given, the output is globally sorted when the files are read in name order. Ties are broken
    by input partition id, so a skewed key does not have to fit in one task.

    If ``compressed``, the files are gzipped. Gzip is not splittable, so each file is capped at the per-task row limit.
    """
    if order:
        df = df.withColumn("_origin", spark_partition_id()).orderBy(*order, "_origin")
    options = (
        {**_GZIP_OPTIONS, "maxRecordsPerFile": limit(df.sparkSession, ROWS_PER_TASK)}
        if compressed
        else {}
    )
    df.select(line_expr).write.options(**options).text(path)


def write_long_lines(fragments_df: DataFrame, path: str) -> None:
    """Write one ``key<TAB>text,text,...`` line per group of consecutive rows with the same key to a new directory.

    ``fragments_df`` has an integer key column and a text column. Spark's text writer needs each line as one string.
    Here tasks stream fragments to their files instead, so line length is unbounded. Each file is written under a
    temporary name and renamed once complete.
    """
    spark = fragments_df.sparkSession
    files.require_new_path(spark, path)
    uri = files.qualify_path(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, output_dir), task_context = (
            files.get_arrow_filesystem(uri),
            TaskContext.get(),
        )
        temp_path = f"{output_dir}/_attempt-{task_context.taskAttemptId()}"
        last_key = None
        filesystem.create_dir(output_dir)
        with filesystem.open_output_stream(temp_path) as sink:
            for keys, fragments in (batch.columns for batch in batches if len(batch)):
                ids = keys.to_numpy()
                line_prefixes = pc.binary_join_element_wise(
                    "\n", keys.cast(pa.string()), "\t", ""
                )
                separators = pc.if_else(
                    np.append(ids[0] != last_key, ids[1:] != ids[:-1]),
                    line_prefixes,
                    ",",
                )
                text = "".join(
                    pc.binary_join_element_wise(separators, fragments, "").to_pylist()
                )
                sink.write((text[1:] if last_key is None else text).encode())
                last_key = ids[-1]
            sink.write(b"" if last_key is None else b"\n")
        filesystem.move(
            temp_path, f"{output_dir}/part-{task_context.partitionId():07d}.txt"
        )
        return iter(())

    fragments_df.mapInArrow(write_partition, "written boolean").write.format(
        "noop"
    ).mode("append").save()
    files.mark_finished(spark, path)
