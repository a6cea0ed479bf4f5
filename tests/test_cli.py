import json

import pytest

from tastemap.cli import JOBS, build_parser, main
from tastemap.sources.models import load_model
from tests.support import read_output_lines, write_text


def run_cli(capsys, *args):
    main([str(arg) for arg in args])
    return json.loads(capsys.readouterr().out)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_cli_trains_and_serves_model(spark, tmp_path, capsys):
    ratings_path = write_text(
        tmp_path / "in.tsv", ["1\t10\t5", "01\t20\t3", "2\t10\t4"]
    )
    report = run_cli(
        capsys,
        "train-model",
        ratings_path,
        tmp_path / "model",
        "--strict",
        "--rank",
        2,
        "--iterations",
        1,
    )
    assert (report["n_ratings"], report["n_users"], report["n_items"]) == (3, 2, 2)
    assert load_model(spark, str(tmp_path / "model")).rank == 2

    requests_path = write_text(tmp_path / "asking.tsv", ["2\t10", "3\t10"])
    assert (
        run_cli(
            capsys,
            "serve-model",
            requests_path,
            tmp_path / "model",
            tmp_path / "out",
            "--k",
            1,
        )["n_users"]
        == 2
    )
    heading, entry = read_output_lines(tmp_path / "out" / "report")
    assert heading == "Recommended items for user 2:" and entry.startswith(
        "\titem 10, score "
    )

    assert (
        run_cli(
            capsys,
            "serve-items",
            requests_path,
            tmp_path / "model",
            tmp_path / "by-item",
            "--k",
            1,
        )["n_items"]
        == 1
    )
    heading, entry = read_output_lines(tmp_path / "by-item" / "report")
    assert heading == "Recommended users for item 10:" and entry.startswith(
        "\tuser 1, score "
    )


def test_runs_query_by_name_and_prints_one_line_error_if_output_exists(
    spark, odd_dir, tmp_path, capsys
):
    run_cli(capsys, "run-query", "row_count", odd_dir, tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
    with pytest.raises(SystemExit, match="1"):
        run_cli(capsys, "run-query", "row_count", odd_dir, tmp_path / "out")
    assert (
        capsys.readouterr().err
        == f"tastemap: {tmp_path / 'out'} already exists; choose a new path.\n"
    )
