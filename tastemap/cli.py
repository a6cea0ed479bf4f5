"""Command-line interface. Each subcommand maps to a job function, whose signature defines its arguments."""

import argparse
import dataclasses
import inspect
import json
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tastemap.plans import (
    cell_table,
    cooccurrence,
    erasure,
    factors,
    imports,
    lists,
    releases,
    streams,
    studies,
    updates,
)
from tastemap.plans.result import Result
from tastemap.queries.runner import run_query
from tastemap.runtime.scratch import releasing_tables
from tastemap.sources.quarantine import BadInputError

JOBS: tuple[Callable[..., Result], ...] = (
    imports.import_ratings,
    imports.import_titles,
    cooccurrence.recommend_from_files,
    cooccurrence.resume_from_vectors,
    cooccurrence.score_stages,
    cooccurrence.transpose_vectors,
    cooccurrence.merge_stages,
    cooccurrence.write_sorted_stages,
    cell_table.load_table,
    cell_table.export_table,
    cell_table.convert_table,
    cell_table.apply_puts,
    cell_table.recommend_from_table,
    cell_table.load_and_recommend,
    factors.train_model,
    factors.serve_model,
    factors.serve_items,
    factors.train_and_serve,
    factors.export_reports,
    factors.import_model,
    factors.export_model,
    factors.fold_in_users,
    factors.retrain_model,
    factors.train_implicit_model,
    factors.tune_model,
    factors.segment_users,
    releases.release_model,
    lists.publish_matrix_lists,
    lists.publish_model_lists,
    lists.publish_titled_lists,
    lists.publish_blended_lists,
    updates.merge_feed,
    updates.store_matrix,
    updates.update_matrix,
    updates.remove_from_matrix,
    erasure.erase_accounts,
    studies.backtest_matrix,
    studies.backtest_model,
    studies.group_items,
    streams.follow_rating_files,
    streams.follow_puts,
    streams.follow_user_vectors,
    streams.follow_matrix,
    streams.follow_daily_ratings,
    streams.follow_model_error,
    streams.follow_requests,
    streams.follow_attributions,
    streams.follow_recommendations,
    streams.follow_factors,
    run_query,
)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter: positional if required, an option if it has a default, or one option per dataclass field."""
    option = "--" + parameter.name.replace("_", "-")
    if dataclasses.is_dataclass(parameter.annotation):
        for field in inspect.signature(parameter.annotation).parameters.values():
            _add_argument(
                parser, field.replace(default=getattr(parameter.default, field.name))
            )
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        value_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=value_type, nargs=nargs)
        else:
            parser.add_argument(
                option,
                type=value_type,
                nargs=nargs,
                default=parameter.default,
                help="%(default)r",
            )


def _get_job_parameters(job: Callable[..., Result]) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemap", description="Recommendation jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
    return parser


def _get_argument_value(
    args: argparse.Namespace, parameter: inspect.Parameter
) -> object:
    if not dataclasses.is_dataclass(parameter.annotation):
        return getattr(args, parameter.name)
    return parameter.annotation(
        *(
            getattr(args, field.name)
            for field in dataclasses.fields(parameter.annotation)
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report as JSON. Master and resource settings come from ``spark-submit``."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"tastemap {args.job.__name__}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    try:
        with releasing_tables():
            result = args.job(
                spark,
                *(
                    _get_argument_value(args, parameter)
                    for parameter in _get_job_parameters(args.job)
                ),
            )
    except (
        AnalysisException,
        BadInputError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {str(error).splitlines()[0]}\n")
    print(json.dumps(result.report))
