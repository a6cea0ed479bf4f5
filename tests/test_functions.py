from datetime import date

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tastemap.functions import arrays
from tastemap.functions.dates import utc_date, utc_month
from tastemap.functions.fields import decimal_text, folder_name, parse_id, parse_number
from tests import brute_force
from tests.support import frame

no_deadline = settings(deadline=None, database=None)


def evaluate(spark, column_fn, inputs, input_type="string"):
    df = frame(spark, [(value,) for value in inputs], f"value {input_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_parse_id_accepts_only_64_bit_integers_without_whitespace(spark):
    valid = {
        "0": 0,
        "-0": 0,
        "+07": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys(
        [None, "", "+", " 1", "1 ", "1.0", "1L", "１", "1\u0085", str(2**63)]
    )
    assert evaluate(spark, parse_id, valid | invalid) == valid | invalid


def test_parse_number_accepts_only_plain_finite_decimals(spark):
    valid = {"5": 5.0, "-03.250": -3.25, "+0.5": 0.5}
    invalid = dict.fromkeys(
        [None, "", "5.", ".5", "3,5", "1e3", "5d", "NaN", "Infinity", "5 ", "9" * 400]
    )
    assert evaluate(spark, parse_number, valid | invalid) == valid | invalid


def test_decimal_text_is_compact_and_avoids_scientific_notation(spark):
    expected = {
        5.0: "5.0",
        3.25: "3.25",
        -0.1: "-0.1",
        0.0: "0.0",
        1e-4: "0.0001",
        12345678.0: "12345678.0",
    }
    assert evaluate(spark, decimal_text, expected, "double") == expected


def test_decimal_text_round_trips_exactly(spark):
    numbers = [5e-324, 1.7976931348623157e308, -2e23, 1 / 3, 9.999999e-4, 1e7]
    round_tripped = evaluate(
        spark, lambda value: parse_number(decimal_text(value)), numbers, "double"
    )
    assert round_tripped == dict(zip(numbers, numbers))


def test_folder_name_returns_immediate_parent(spark):
    expected = {"a/b/c": "b", "b/c": "b", "c": "", "/c": ""}
    assert evaluate(spark, folder_name, expected) == expected


def test_date_functions_use_utc(spark):
    expected = {-1: date(1969, 12, 31), 86_399: date(1970, 1, 1)}
    assert evaluate(spark, utc_date, expected, "bigint") == expected
    assert evaluate(spark, utc_month, [31 * 86_400 - 1], "bigint") == {
        31 * 86_400 - 1: "1970-01"
    }


@no_deadline
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(-4, 4)), max_size=80),
    st.integers(1, 4),
)
def test_top_k_per_group_matches_brute_force(rows, k):
    rows.sort(key=lambda row: row[0])
    groups, scores = np.array(rows, dtype=int).reshape(-1, 2).T
    indices, ranks = arrays.top_k_per_group(groups, scores.astype(float), k)
    expected = brute_force.top(
        {(group, index): score for index, (group, score) in enumerate(rows)}, k
    )
    assert list(zip(groups[indices], ranks, indices, scores[indices])) == expected


@no_deadline
@given(st.lists(st.integers(0, 6), max_size=30), st.lists(st.integers(0, 30)))
def test_rebatch_by_key_preserves_rows_and_keeps_each_key_in_one_batch(
    keys, split_points
):
    chunks = np.split(np.array(sorted(keys), dtype=np.int64), sorted(split_points))
    batches = arrays.rebatch_by_key(
        [pa.record_batch({"key": chunk}) for chunk in chunks], "key"
    )
    batch_keys = [batch["key"].to_pylist() for batch in batches]
    assert sum(batch_keys, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batch_keys) == len(set(keys))


@no_deadline
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 5)), min_size=1),
    st.integers(1, 12),
)
def test_slices_cover_all_rows_and_split_on_key_boundaries_by_budget(rows, budget):
    keys, costs = np.array(sorted(rows)).T
    slices = list(arrays.slabs(keys, costs, budget))
    assert (
        np.concatenate([keys[row_slice] for row_slice in slices]).tolist()
        == keys.tolist()
    )
    assert sum(len(set(keys[row_slice])) for row_slice in slices) == len(set(keys))
    assert all(
        costs[row_slice][keys[row_slice] != keys[row_slice][-1]].sum() < budget
        for row_slice in slices
    )
