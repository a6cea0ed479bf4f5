"""Tests for model release, model export and account erasure."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.recommendation import ALSModel

from tastemap.operators.als import AlsSettings
from tastemap.plans import erasure, factors, releases
from tastemap.queries import training
from tastemap.sources.models import ModelNotFoundError, save_model
from tastemap.sources.quarantine import BadInputError
from tastemap.sources.tables import SCHEMAS, table_path
from tests import brute_force
from tests.odd_tables import CELLS, REMOVALS, REQUESTS, at
from tests.support import (
    frame,
    make_model,
    collect_sorted_rows,
    sql_rows,
    collect_vectors,
    write_parquet,
)
from tests.test_cooccurrence import fail
from tests.test_serving import all_scores

ERASED_TABLES = (
    "ratings",
    "rating_feed",
    "serve_requests",
    "rating_cells",
    "user_factors",
)


def test_release_is_atomic_and_promotes_only_better_model(spark, tmp_path, monkeypatch):
    model_path = str(tmp_path / "model")
    save_model(
        make_model(spark, {1: [1.0], 2: [1.0], 9: [1.0]}, {10: [1.0], 20: [2.0]}),
        model_path,
    )
    history = [(user, item, 4.0, 0) for user in (1, 2, 3) for item in (10, 20)]
    holdout = [
        (2, 1, 10, 4.0),
        (2, 1, 10, 4.0),
        (3, 2, 20, 4.0),
        (4, 9, 10, 5.0),
        (5, 3, 30, 4.0),
        (6, 8, 10, 1.0),
    ]
    events = [
        (1, 3, 30, 4.0, at(9), at(4.9)),
        *((*event, at(0), at(5)) for event in holdout),
    ]
    ratings_path = write_parquet(tmp_path / "ratings", history, SCHEMAS["ratings"])
    feed_path = write_parquet(tmp_path / "feed", events, SCHEMAS["rating_feed"])

    def run_release():
        cutoff = int(at(5).timestamp())
        settings = AlsSettings(rank=2, iterations=2)
        return collect_sorted_rows(
            releases.release_model(
                spark, ratings_path, feed_path, cutoff, model_path, settings=settings
            ).rows
        )

    assert run_release() == [
        ("candidate", 3, 3, 3, 2, pytest.approx(0, abs=0.4), True),
        ("saved", 3, 2, 3, 2, pytest.approx(6.5**0.5), False),
    ]
    live_model = releases.load_live_model(spark, model_path)
    expected = brute_force.top(
        all_scores(
            collect_vectors(live_model.users), collect_vectors(live_model.items)
        ),
        10,
    )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(releases, "top_items", fail)
        run_release()
    assert (
        collect_sorted_rows(releases.read_live_recommendations(spark, model_path))
        == expected
    )
    monkeypatch.setattr(releases.als, "train", lambda *_: live_model)
    assert [row[-1] for row in run_release()] == [False, True]
    assert (
        releases.load_live_model(spark, model_path).users.inputFiles()
        == live_model.users.inputFiles()
    )
    assert (
        live_model.rank == 2
        and collect_sorted_rows(releases.read_live_recommendations(spark, model_path))
        == expected
    )


def test_release_query_counts_match_sql(spark, sample_dir):
    candidate, saved = collect_sorted_rows(
        training.als_retrain_and_promote(spark, sample_dir)
    )
    mean_baseline, expected = sorted(
        sql_rows(sample_dir, training.RELEASE_BASELINES_SQL)
    )
    assert saved[:6] == (*expected[:5], pytest.approx(expected[5]))
    assert candidate[:5] == mean_baseline[:5] and candidate[5] < mean_baseline[5]
    assert (candidate[6], saved[6]) == (
        candidate[5] < saved[5],
        saved[5] <= candidate[5],
    )


def test_export_loads_as_native_als_model_and_maps_every_id(spark, tmp_path):
    int32_ids = [-(2**31), 2 - 2**31, 0, 2**31 - 1]
    int64_ids = [-(2**31) - 1, 2**31, 2**63 - 1]
    users = {
        user: [0.1 * index, -1.0] for index, user in enumerate(int32_ids + int64_ids)
    }
    items = {5: [0.0, 0.0], 2**40: [2.0, 1 / 3]}
    model_path = str(tmp_path / "model")
    export_path = str(tmp_path / "export")
    with pytest.raises(ModelNotFoundError):
        factors.export_model(spark, model_path, export_path)
    save_model(make_model(spark, users, items), model_path)
    with pytest.raises(BadInputError, match="32 bits"):
        factors.export_model(spark, model_path, export_path, strict=True)

    rows = factors.export_model(spark, model_path, export_path).rows.collect()
    model_ids = {(row.kind, row.id): row.model_id for row in rows}
    assert (
        len(rows)
        == len(model_ids)
        == len({(row.kind, row.model_id) for row in rows})
        == 9
    )
    for row in rows:
        assert (
            row.renumbered
            == (row.id != row.model_id)
            == (row.id in (*int64_ids, 2**40))
        )
        assert [row.f1, row.f2] == np.float32(
            (users if row.kind == "user" else items)[row.id]
        ).tolist()

    pairs = [(model_ids["user", user], model_ids["item", 2**40]) for user in users]
    predictions_df = ALSModel.load(export_path).transform(
        frame(spark, pairs, "user_id int, item_id int")
    )
    expected = [
        pytest.approx(np.dot(vector, items[2**40]), abs=1e-6)
        for vector in users.values()
    ]
    assert {row[:2]: row[2] for row in predictions_df.collect()} == dict(
        zip(pairs, expected)
    )
    with pytest.raises(FileExistsError):
        factors.export_model(spark, model_path, export_path)


def test_erasure_is_resumable_and_idempotent_and_verifies_output(
    spark, odd_dir, tmp_path, monkeypatch
):
    removals_path = write_parquet(
        tmp_path / "removals", REMOVALS, SCHEMAS["account_removals"]
    )

    def run_erasure(input_dir, output_name):
        paths = (table_path(str(input_dir), name) for name in ERASED_TABLES)
        return erasure.erase_accounts(
            spark, removals_path, *paths, str(tmp_path / output_name)
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(erasure, "row_owners", fail)
        run_erasure(odd_dir, "once")
    assert ("rating_cells", 2, 15, 8) in collect_sorted_rows(
        run_erasure(odd_dir, "once").rows
    )

    def read_output_table(name):
        rows = pq.read_table(table_path(str(tmp_path / "once"), name)).to_pylist()
        return sorted(tuple(row.values())[:3] for row in rows)

    assert read_output_table("rating_cells") == sorted(
        cell[:3] for cell in CELLS if cell[0] in ("row10", "row11", "row12")
    )
    assert read_output_table("serve_requests") == [
        request[:3] for request in REQUESTS[3:9]
    ]
    assert run_erasure(tmp_path / "once", "twice").report["n_erased"] == 0

    write_parquet(removals_path, [(99, 100, None, at(0))], SCHEMAS["account_removals"])
    with pytest.raises(erasure.IncompleteErasureError):
        run_erasure(odd_dir, "once")
