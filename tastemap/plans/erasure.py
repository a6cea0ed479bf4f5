"""Erase accounts from every table that contains their data."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tastemap.operators.cells import row_owners
from tastemap.operators.joins import lookup_join
from tastemap.operators.ratings import get_distinct_users
from tastemap.plans.result import Result, finish
from tastemap.runtime.files import claim_or_resume, write_once
from tastemap.runtime.scratch import Counted, materialize
from tastemap.sources.tables import read_with_schema, table_path


class IncompleteErasureError(RuntimeError):
    """Raised when an output table still contains rows for an erased account."""


def erase_accounts(
    spark: SparkSession,
    removals_path: str,
    ratings_path: str,
    feed_path: str,
    requests_path: str,
    cells_path: str,
    user_factors_path: str,
    output: str,
) -> Result:
    """Copy five Parquet tables to a new data directory, excluding the removed accounts, and verify the copies.

    In the wide-column table, all cells of a row are dropped if its user field matches a removed account. All other
    rows and all columns are preserved. For each ``source``, the result reports the erased accounts (``n_accounts``),
    the erased rows (``n_erased``) and the rows read back from the output (``n_kept``). The inputs are not modified.
    When rerun after an interruption, the job keeps the tables it has already written.
    """
    paths = {
        "ratings": ratings_path,
        "rating_feed": feed_path,
        "serve_requests": requests_path,
        "rating_cells": cells_path,
        "user_factors": user_factors_path,
    }
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    accounts = get_distinct_users(
        read_with_schema(spark, removals_path, "account_removals")
    )
    claim_or_resume(
        spark, output, {"job": "erase_accounts", "removals": removals_path, **paths}
    )

    counts = [
        _erase_from_table(name, rows, accounts, table_path(output, name))
        for name, rows in tables.items()
    ]
    summary = materialize(
        reduce(DataFrame.union, counts),
        n_erased=F.sum("n_erased"),
        n_left=F.sum("n_left"),
    )
    if summary.totals["n_left"]:
        raise IncompleteErasureError(
            f"{summary.totals['n_left']} rows that should have gone are left in {output}."
        )
    return finish(
        "erase_accounts",
        summary.frame.drop("n_left"),
        n_erased=summary.totals["n_erased"],
        output=output,
    )


def _make_account_joiner(
    rows: DataFrame, accounts: Counted
) -> Callable[[str], DataFrame]:
    """Return a function that joins ``rows`` to the ``accounts`` that own them, using a given join type."""
    if "user_id" in rows.columns:
        return lambda how: lookup_join(rows, accounts, ["user_id"], how)
    account_row_keys = materialize(
        lookup_join(row_owners(rows), accounts, ["user_id"], "semi")
    )
    return lambda how: lookup_join(rows, account_row_keys, ["row_key"], how)


def _erase_from_table(
    table_name: str, rows: DataFrame, accounts: Counted, path: str
) -> DataFrame:
    """Write the table without the rows owned by ``accounts`` and return a single-row summary of counts."""
    join_accounts = _make_account_joiner(rows, accounts)
    write_once(
        rows.sparkSession,
        path,
        lambda out_dir: join_accounts("anti").to(rows.schema).write.parquet(out_dir),
    )
    written = rows.sparkSession.read.parquet(path)
    erased_counts = join_accounts("inner").agg(
        count_distinct("user_id").alias("n_accounts"), count("*").alias("n_erased")
    )
    return erased_counts.select(
        lit(table_name).alias("source"),
        "*",
        written.agg(count("*")).scalar().alias("n_kept"),
        _make_account_joiner(written, accounts)("semi")
        .agg(count("*"))
        .scalar()
        .alias("n_left"),
    )
