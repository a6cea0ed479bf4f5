"""Integration tests for the wide-column table jobs, using real files and a real warehouse."""

import uuid

import pytest
from pyspark.errors import PySparkException

from tastemap.plans import cell_table
from tastemap.sources.catalog import TableNotFoundError, read_cells, replace_cells
from tastemap.sources.quarantine import BadInputError
from tastemap.sources.tables import SCHEMAS
from tests.odd_tables import PUTS
from tests.support import (
    read_output_lines,
    collect_sorted_rows,
    write_parquet,
    write_text,
)
from tests.test_cooccurrence import TINY_RATINGS, TINY_SCORES

TINY_UPLOAD = [f"{user} {item} {rating} 100" for user, item, rating in TINY_RATINGS]


@pytest.fixture
def table():
    return f"films_{uuid.uuid4().hex}:Ratings"


def test_load_overwrites_table_only_on_success(spark, tmp_path, table):
    first_load = cell_table.load_table(
        spark, write_text(tmp_path / "first.txt", TINY_UPLOAD), table
    )
    assert (first_load.report["n_rows"], first_load.rows.count()) == (8, 32)

    second_path = write_text(tmp_path / "second.txt", ["too short", "7 70 1 9 ignored"])
    with pytest.raises(BadInputError):
        cell_table.load_table(spark, second_path, table, strict=True)
    assert read_cells(spark, table).count() == 32

    assert (
        cell_table.load_table(
            spark, second_path, table, str(tmp_path / "rejected")
        ).report["n_rows"]
        == 1
    )
    fields = {"mvId": "70", "rate": "1", "time": "9", "usrId": "7"}
    assert collect_sorted_rows(read_cells(spark, table)) == [
        ("row1", "cf1", *field) for field in fields.items()
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")).select("line_text")
    ) == [("too short",)]


def test_table_resolves_by_name_and_warehouse_and_survives_aborted_load(
    spark, tmp_path, table
):
    warehouse = str(tmp_path / "warehouse")
    with pytest.raises(TableNotFoundError, match=table):
        read_cells(spark, table, warehouse)
    for day in (1, 2):
        write_text(tmp_path / "in" / f"day={day}" / "part-0.txt", TINY_UPLOAD[:3])
    load_result = cell_table.load_table(
        spark, str(tmp_path / "in"), table, warehouse=warehouse
    )
    with pytest.raises(PySparkException, match="stopped"):
        replace_cells(
            load_result.rows.where(
                "row_key != 'row6' OR raise_error('stopped') IS NULL"
            ),
            table,
            warehouse,
        )

    cells_df = read_cells(
        spark.newSession(), table.upper().replace(":", "."), warehouse
    )
    assert not spark.catalog.databaseExists(table.partition(":")[0])
    assert all(load_result.report["folder"] in path for path in cells_df.inputFiles())
    assert collect_sorted_rows(cells_df.groupBy("row_key").count()) == [
        (f"row{n}", 4) for n in range(1, 7)
    ]


def test_export_sorts_row_keys_lexicographically(spark, tmp_path, table):
    cell_table.load_table(
        spark,
        write_text(tmp_path / "in.txt", [f"{n} 0 5 0" for n in range(1, 12)]),
        table,
    )
    assert (
        cell_table.export_table(spark, table, str(tmp_path / "dump")).report["n_rows"]
        == 11
    )
    assert read_output_lines(tmp_path / "dump") == [
        f"{n} 0 5" for n in (1, 10, 11, *range(2, 10))
    ]


def test_table_and_file_sources_produce_same_scores(spark, tmp_path, table):
    upload_path = write_text(
        tmp_path / "in.txt", ["user item rating time", "", *TINY_UPLOAD]
    )
    run_dir = tmp_path / "run"
    result = cell_table.load_and_recommend(spark, upload_path, table, str(run_dir))
    assert (result.report["n_rows"], collect_sorted_rows(result.rows)) == (
        9,
        TINY_SCORES,
    )
    assert [
        spark.read.parquet(str(run_dir / "quarantine" / name)).count()
        for name in ("lines", "rows")
    ] == [1, 1]
    with pytest.raises(BadInputError, match="row1"):
        cell_table.recommend_from_table(
            spark, table, str(tmp_path / "strict"), strict=True
        )


def test_row_count_mismatch_fails_before_scoring(spark, tmp_path, table, monkeypatch):
    original_replace = cell_table.replace_cells
    monkeypatch.setattr(
        cell_table,
        "replace_cells",
        lambda df, *args: original_replace(df.where("row_key != 'row3'"), *args),
    )
    with pytest.raises(cell_table.LoadMismatchError, match="7 rows, but 8 lines"):
        cell_table.load_and_recommend(
            spark,
            write_text(tmp_path / "in.txt", TINY_UPLOAD),
            table,
            str(tmp_path / "run"),
        )
    assert not (tmp_path / "run" / "output4").exists()


def test_apply_puts_is_idempotent(spark, tmp_path, table):
    initial_rows = collect_sorted_rows(
        cell_table.load_table(
            spark, write_text(tmp_path / "in.txt", TINY_UPLOAD), table
        ).rows
    )
    puts_path = write_parquet(tmp_path / "puts", PUTS, SCHEMAS["cell_puts"])
    updated_rows = collect_sorted_rows(
        cell_table.apply_puts(spark, puts_path, table).rows
    )
    assert (
        initial_rows
        != updated_rows
        == collect_sorted_rows(cell_table.apply_puts(spark, puts_path, table).rows)
    )


def test_load_rejects_non_cell_tables_and_malformed_names(spark, tmp_path):
    upload_path = write_text(tmp_path / "in.txt", TINY_UPLOAD)
    spark.range(3).write.saveAsTable("not_cells")
    for name in ("not_cells", "ratings; SELECT 1"):
        with pytest.raises(ValueError):
            cell_table.load_table(spark, upload_path, name, strict=True)
    assert spark.table("not_cells").count() == 3
