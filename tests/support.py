"""Helpers for building small test inputs and comparing results."""

import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemap.operators.ratings import materialize_rating_totals
from tastemap.runtime import limits
from tastemap.sources.models import FactorModel

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"

# Disable broadcasts, tile rating histories, and force partitioning and salting even for small tables.
TIGHT_LIMITS = {
    limits.BROADCAST_BYTES: 0,
    limits.ROWS_PER_TASK: 96,
    limits.TILE_SIZE: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def make_arrow_table(rows, schema):
    if isinstance(schema, str):
        schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark, rows, schema=RATING_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def aggregate_ratings(spark, ratings):
    return materialize_rating_totals(frame(spark, ratings))


def make_model(spark, user_factors, item_factors):
    """Build a FactorModel from dicts that map user and item IDs to factor vectors."""
    factor_dfs = [
        frame(
            spark,
            [(key, list(vector)) for key, vector in vectors.items()],
            f"{id_col} bigint, features array<double>",
        )
        for id_col, vectors in (("user_id", user_factors), ("item_id", item_factors))
    ]
    return FactorModel(*factor_dfs, rank=len(next(iter(user_factors.values()))))


def collect_vectors(factors_df):
    return {row[0]: np.array(row.features) for row in factors_df.collect()}


def collect_sorted_rows(df):
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def parse_shuffle_keys(plan):
    """Return the partitioning columns of each Exchange in a plan string, from the last exchange to the first."""
    return [
        re.findall(r"(\w+)#", keys) for keys in re.findall(r"\bExchange (.*)", plan)
    ]


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_text(path, lines):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir):
    """Read the lines of all part files in an output directory, in file name order."""
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text().split("\n")[:-1]
    ]


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def sql_rows(data_dir, statement):
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and comparing floats with rtol=1e-9."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for field, actual_col, expected_col in zip(
        actual.schema, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        assert actual_col.type == expected_col.type or pa.types.is_timestamp(
            actual_col.type
        ), field.name
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def random_ratings(seed, n_users=20, n_items=12, n_ratings=120):
    """Generate ratings with duplicates, skew toward one user and one item, and negative and 64-bit IDs."""
    rng = np.random.default_rng(seed)
    users = [0, -3, 2**62, *range(100, 97 + n_users)]
    items = [7, 0, -(2**40), *range(200, 197 + n_items)]

    def sample_skewed_id(ids):
        return ids[0] if rng.random() < 1 / 3 else ids[rng.integers(len(ids))]

    return [
        (
            sample_skewed_id(users),
            sample_skewed_id(items),
            int(rng.integers(-2, 11)) / 2,
        )
        for _ in range(n_ratings)
    ]
