"""Tests for text file ingestion, scratch storage and versioned tables."""

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastemap.operators.cells import trace_row_keys
from tastemap.operators.profiles import summarize_file_errors
from tastemap.operators.ranking import add_line_numbers
from tastemap.plans.imports import import_ratings, import_titles
from tastemap.runtime.files import exists
from tastemap.runtime.limits import ROWS_PER_TASK
from tastemap.runtime.scratch import (
    CHECKPOINT_DIR,
    materialize,
    materialize_table,
    releasing_tables,
    scratch_path,
)
from tastemap.sources.buckets import get_bucket_keys
from tastemap.sources.lines import archive_schema, read_folders, read_lines
from tastemap.sources.quarantine import BadInputError
from tastemap.sources.records import parse_rating_lines, parse_upload_lines
from tastemap.sources.versions import (
    BatchTable,
    upsert_by_key,
    publish,
    read_current,
    sum_by_key,
)
from tests.support import (
    frame,
    collect_sorted_rows,
    settings,
    write_parquet,
    write_text,
)


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    files = {
        name: [f"{name} {number}" for number in range(400)]
        for name in ("a b+c%.txt", "a-10.txt", "a-9.txt")
    }
    for name, lines in files.items():
        write_text(tmp_path / name, lines)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        numbered_df = add_line_numbers(
            read_lines(spark, str(tmp_path)).where("NOT endswith(line_text, '7')"),
            "number",
        ).frame
    expected = [
        (name, line)
        for name, lines in files.items()
        for line in lines
        if not line.endswith("7")
    ]
    assert collect_sorted_rows(
        numbered_df.select("number", "file_name", "line_text")
    ) == [(n, *row) for n, row in enumerate(expected, 1)]


@pytest.mark.parametrize("pattern", ["", "/", "/day=*/part-0.txt"])
def test_distinguishes_same_file_name_in_different_directories(
    spark, tmp_path, pattern
):
    write_text(
        tmp_path / "day=1" / "part-0.txt", [f"{n}\t10\t5\t a b c" for n in range(3)]
    )
    # Synthetic lines with a non-numeric rating.
    write_text(
        tmp_path / "day=2" / "part-0.txt", [f"{n}\t10\tx a b c" for n in range(3)]
    )
    lines_df = read_lines(spark, f"{tmp_path}{pattern}")
    lineage_df = trace_row_keys(parse_upload_lines(lines_df)).select(
        "row_key", "file_name", "line_no"
    )
    assert collect_sorted_rows(lineage_df) == [
        (f"row{n + 1}", f"day={n // 3 + 1}/part-0.txt", n % 3 + 1) for n in range(6)
    ]
    summary_df = summarize_file_errors(parse_rating_lines(lines_df)).select(
        "file_name", "n_lines", "first_bad_line"
    )
    assert collect_sorted_rows(summary_df) == [
        ("day=1/part-0.txt", 3, None),
        ("day=2/part-0.txt", 3, 1),
    ]


def test_reads_directories_and_archives_together(spark, tmp_path):
    write_text(tmp_path / "run" / "output3" / "part-0", ["x"])
    write_text(tmp_path / "run" / "output3" / "backup" / "part-0", ["y"])
    archive_path = write_parquet(
        tmp_path / "old.parquet",
        [("old/output2/part-0", 0, "z")],
        archive_schema("file_path"),
    )
    lines_df = read_folders(spark, [str(tmp_path / "run"), archive_path])
    assert collect_sorted_rows(lines_df.select("source", "line_text")) == [
        ("backup", "y"),
        ("output2", "z"),
        ("output3", "x"),
    ]


def test_files_in_excluded_directories_are_not_opened(spark, tmp_path):
    write_text(tmp_path / "output3" / "part-0", ["x"])
    # Deliberately invalid gzip file, so opening it would fail.
    write_text(tmp_path / "logs" / "job.gz", ["broken"])
    assert collect_sorted_rows(
        read_folders(spark, [str(tmp_path)], only=["output3"]).select("line_text")
    ) == [("x",)]


def test_every_input_line_is_imported_or_quarantined(spark, tmp_path):
    # The malformed lines are synthetic test data.
    write_text(
        tmp_path / "in" / "a.tsv",
        ["1\t10\t5\t100\textra", "", "x\t10\t5", "1\t10\tgood"],
    )
    (tmp_path / "in" / "b.tsv.gz").write_bytes(gzip.compress(b"2\t20\t3.5\r\n"))
    input_path = str(tmp_path / "in")
    output_path = str(tmp_path / "out")

    imported_df = import_ratings(spark, input_path, output_path).rows
    assert collect_sorted_rows(imported_df) == [
        ("a.tsv", 1, 10, 5.0, 100),
        ("b.tsv.gz", 2, 20, 3.5, None),
    ]
    quarantined_df = spark.read.parquet(f"{output_path}/quarantine").select(
        "line_text", "fault"
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("", "short"),
        ("1\t10\tgood", "bad_rating"),
        ("x\t10\t5", "bad_id"),
    ]
    assert collect_sorted_rows(
        summarize_file_errors(parse_rating_lines(read_lines(spark, input_path)))
    ) == [
        ("a.tsv", 4, 1, 1, 1, 2, False),
        ("b.tsv.gz", 1, 0, 0, 0, None, True),
    ]

    with pytest.raises(FileExistsError):
        import_ratings(spark, input_path, output_path)
    with pytest.raises(BadInputError, match="a.tsv"):
        import_ratings(spark, input_path, str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict").exists()


@pytest.mark.parametrize("separator", [" ", "::", "|"])
def test_import_ratings_supports_custom_separator(spark, tmp_path, separator):
    input_path = write_text(
        tmp_path / "in.txt", [separator.join(["1", "10", "4.5", "100"])]
    )
    imported_df = import_ratings(
        spark, input_path, str(tmp_path / "out"), strict=True, separator=separator
    ).rows
    assert collect_sorted_rows(imported_df) == [("in.txt", 1, 10, 4.5, 100)]


def test_import_titles_deduplicates_keeping_last_in_file_order(spark, tmp_path):
    write_text(tmp_path / "in" / "1.tsv", ["12\tOld", "5\tZebra", "05\tApple"])
    write_text(tmp_path / "in" / "2.tsv", ["12.0\tNew\t1999"])
    titles_df = import_titles(spark, str(tmp_path / "in"), str(tmp_path / "out")).rows
    assert collect_sorted_rows(titles_df) == [(5.0, "Apple"), (12.0, "New")]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "step").startswith(spark.conf.get(CHECKPOINT_DIR))
    materialized = materialize(spark.range(5), total=F.sum("id"))
    assert (materialized.rows, materialized.totals["total"]) == (5, 10)


def test_releases_only_tables_created_in_scope(spark):
    outer_table = materialize_table(spark.range(3))
    with releasing_tables():
        paths = materialize_table(outer_table.frame).frame.inputFiles()
        assert paths and all(exists(spark, path) for path in paths)
    assert not any(exists(spark, path) for path in paths)
    assert (
        outer_table.frame.count()
        == materialize_table(outer_table.frame).frame.count()
        == 3
    )


def test_failed_publish_keeps_previous_version_and_can_be_retried(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_current(spark, path)
    publish(spark.range(2), path)
    with pytest.raises(PySparkException):
        publish(spark.range(9).where("id < 8 OR raise_error('stopped') IS NULL"), path)
    assert collect_sorted_rows(read_current(spark, path)) == [(0,), (1,)]
    publish(read_current(spark, path).where("id = 1"), path)
    assert collect_sorted_rows(read_current(spark, path)) == [(1,)]


@pytest.mark.parametrize(
    ("merge", "key", "expected"),
    [
        (sum_by_key("key"), "key", [1, 6, 10, 21]),
        (upsert_by_key("key"), None, [1, 3, 4, 6]),
    ],
)
def test_batches_are_applied_exactly_once_across_compaction(
    spark, tmp_path, merge, key, expected
):
    table = BatchTable(
        spark, str(tmp_path), "key string, value bigint", merge, key, compact_every=2
    )
    assert collect_sorted_rows(table.read()) == []
    for batch_id, value in [(0, 1), (1, 2), (2, 3), (2, 99), (3, 4), (4, 5), (5, 6)]:
        table.commit(batch_id, frame(spark, [("a", value)], table.schema), at_most=1)
    with pytest.raises(ValueError, match="number 6, not 7"):
        table.commit(7, table.read())
    assert [
        table.read(as_of_batch).first().value for as_of_batch in (0, 2, 3, 5)
    ] == expected
    scanned_dirs = {
        path.partition(f"{tmp_path}/")[2].partition("/")[0]
        for path in table.read().inputFiles()
    }
    assert scanned_dirs == {"batch-0000000000", "merged-0000000004", "batch-0000000005"}


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        "value bigint, key bigint",
        sum_by_key("key", count="value"),
        "key",
    )
    with settings(spark, {ROWS_PER_TASK: 400}):
        table.commit(0, spark.range(3000).selectExpr("1L AS value", "id AS key"), 3000)
        table.commit(1, frame(spark, [(5, 7), (-1, 8), (2, 5000)], table.schema), 400)
    matched_df = table.read(
        only=get_bucket_keys(
            frame(spark, [(7,), (7,), (8,), (9,), (None,)], "key bigint"), "key"
        )
    )
    assert collect_sorted_rows(matched_df.select("key", "value")) == [(7, 6), (9, 1)]
    assert len(matched_df.inputFiles()) <= 6 < 32 <= len(table.read().inputFiles())
