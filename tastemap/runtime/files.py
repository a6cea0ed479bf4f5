"""File and directory utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_RUN_FILE = "_run.json"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with Spark's default scheme, authority and working directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from :func:`qualify_path`, for use on executors."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isFile()
    )


def write_json(spark: SparkSession, path: str, content: Mapping[str, Any]) -> None:
    """Write a small JSON file, failing if it exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def is_finished(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{directory}/{_SUCCESS_MARKER}")


def mark_finished(spark: SparkSession, directory: str) -> None:
    filesystem, marker_path = _resolve_hadoop_path(
        spark, f"{directory}/{_SUCCESS_MARKER}"
    )
    filesystem.createNewFile(marker_path)


def require_new_path(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists; choose a new path.")


def claim_or_resume(
    spark: SparkSession, output_dir: str, run_config: Mapping[str, Any]
) -> None:
    """Reserve a new output directory, or reuse one reserved by an earlier run with the same ``run_config``."""
    run_file = f"{output_dir}/{_RUN_FILE}"
    if exists(spark, run_file) and read_json(spark, run_file) == run_config:
        return
    require_new_path(spark, output_dir)
    write_json(spark, run_file, run_config)


def create_temp_dir(
    spark: SparkSession, parent_dir: str, prefix: str
) -> tuple[str, Callable[[], object]]:
    """Create a uniquely named directory under ``parent_dir`` and return its path and a cleanup callback.

    This callback is the only code path that deletes files.
    """
    temp_dir = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    filesystem.mkdirs(hadoop_path)
    return temp_dir, lambda: filesystem.delete(hadoop_path, True)


def write_once(
    spark: SparkSession, output_dir: str, write_fn: Callable[[str], object]
) -> None:
    """Call ``write_fn`` to create ``output_dir``, unless an earlier attempt already completed it.

    Partial output from an interrupted attempt is moved to a hidden directory that readers ignore.
    """
    if is_finished(spark, output_dir):
        return
    filesystem, hadoop_path = _resolve_hadoop_path(spark, output_dir)
    if filesystem.exists(hadoop_path):
        hidden_name = f"_unfinished-{hadoop_path.getName()}-{uuid.uuid4().hex}"
        _, backup_path = _resolve_hadoop_path(
            spark,
            f"{filesystem.makeQualified(hadoop_path).getParent().toString()}/{hidden_name}",
        )
        if not filesystem.rename(hadoop_path, backup_path):
            raise OSError(f"Could not set aside the unfinished folder {output_dir}.")
    write_fn(output_dir)
    mark_finished(spark, output_dir)
