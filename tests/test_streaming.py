"""Streaming jobs, fed shuffled files and crashed in the middle of a batch."""

import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastemap.plans import streams as jobs
from tastemap.queries import streams
from tastemap.queries.inputs import create_cell_view
from tastemap.runtime.limits import ROWS_PER_TASK
from tastemap.sources.models import ModelNotFoundError, save_model
from tastemap.sources.tables import SCHEMAS, table_path
from tastemap.sources.versions import BatchTable
from tastemap.streaming import recommendations
from tastemap.streaming.factors import FactorRefresh
from tastemap.streaming.ingest import RatingImport
from tastemap.streaming.inputs import stream_lines, stream_table
from tests import brute_force
from tests.odd_tables import at
from tests.support import (
    assert_same_table,
    frame,
    make_model,
    random_ratings,
    collect_sorted_rows,
    run_sql,
    settings,
    collect_vectors,
    write_parquet,
    write_text,
)
from tests.test_training import assert_same_vectors

# For each job: the table that it streams, its other inputs given the data folder, and its expected result.
JOBS = {
    jobs.follow_puts: (
        "cell_puts",
        lambda spark, data: [create_cell_view(spark, data)],
        streams.WRITTEN_RECORDS_SQL,
    ),
    jobs.follow_user_vectors: (
        "rating_feed",
        lambda spark, data: [],
        streams.FEED_VECTORS_SQL,
    ),
    jobs.follow_matrix: (
        "rating_feed",
        lambda spark, data: [],
        streams.FEED_MATRIX_SQL,
    ),
    jobs.follow_daily_ratings: (
        "rating_feed",
        lambda spark, data: [],
        streams.DAILY_RATINGS_SQL,
    ),
    jobs.follow_model_error: (
        "rating_feed",
        lambda spark, data: [data],
        streams.DAILY_ERRORS_SQL,
    ),
    jobs.follow_requests: (
        "serve_requests",
        lambda spark, data: [data],
        streams.REQUEST_RECOMMENDATIONS_SQL,
    ),
    jobs.follow_recommendations: (
        "rating_feed",
        lambda spark, data: [table_path(data, "ratings")],
        streams.REFRESHED_LISTS_SQL,
    ),
}


def crash_after_first_commit(monkeypatch, run):
    commit = BatchTable.commit

    def commit_and_crash(*arguments):
        commit(*arguments)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(BatchTable, "commit", commit_and_crash)
        run()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_order_batches_and_a_crash_do_not_change_the_result(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    name, other_inputs, statement = JOBS[job]
    table = pq.read_table(table_path(odd_dir, name))
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def deliver(half):
        """Every second row, so that copies and rivals, which are neighbours, land in different batches."""
        places = list(range(half, len(table), 2))
        random.Random(half).shuffle(places)
        pq.write_table(table.take(places), inbox / f"{half}.parquet")

    def run():
        return job(
            spark, str(inbox), *other_inputs(spark, odd_dir), str(tmp_path / "job")
        ).rows

    deliver(0)
    run()
    deliver(1)
    crash_after_first_commit(monkeypatch, run)
    assert_same_table(run().toArrow(), run_sql(odd_dir, statement))


def test_each_line_of_arriving_files_is_imported_once(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "job")
    job = RatingImport(spark, folder)
    write_text(inbox / "first file.tsv", ["1\t10\t5", "1\t10\t5", "user\titem\trating"])
    running = job.start(
        stream_lines(spark, str(inbox), files_per_batch=1), interval="100 milliseconds"
    )
    running.processAllAvailable()
    assert job.read().count() == 2
    running.stop()

    os.utime(
        write_text(inbox / "year=2001" / "first file.tsv", ["2\t20\t-1\t7", ""]),
        (10**9, 10**9),
    )
    crash_after_first_commit(
        monkeypatch, lambda: jobs.follow_rating_files(spark, str(inbox), folder)
    )
    imported = jobs.follow_rating_files(spark, str(inbox), folder).rows
    assert collect_sorted_rows(imported) == [
        *[("first file.tsv", 1, 10, 5.0)] * 2,
        ("year=2001/first file.tsv", 2, 20, -1.0),
    ]
    assert collect_sorted_rows(job.quarantine.read().select("fault")) == [
        ("bad_id",),
        ("short",),
    ]


def test_a_list_disappears_when_its_user_has_rated_everything(spark, tmp_path):
    ratings = write_parquet(
        tmp_path / "ratings", [(1, 10, 5.0, 0), (1, 20, 3.0, 0)], SCHEMAS["ratings"]
    )

    def rate(item):
        write_parquet(
            tmp_path / "inbox" / f"{item}",
            [(item, 2, item, 4.0, at(0), at(0))],
            SCHEMAS["rating_feed"],
        )
        return collect_sorted_rows(
            jobs.follow_recommendations(
                spark, str(tmp_path / "inbox"), ratings, str(tmp_path / "job")
            ).rows
        )

    assert rate(10) == [(2, 1, 20, 4.0)]
    assert rate(20) == []


def test_a_restart_keeps_its_matrix_and_a_small_batch_reads_little_of_the_past(
    spark, tmp_path, monkeypatch
):
    history = [(user, item, 3.0, 0) for user in range(100, 900) for item in (10, 20)]
    ratings = tmp_path / "ratings"
    scans = []
    read = BatchTable.read
    write_parquet(ratings / "old", history, SCHEMAS["ratings"])

    def rate(user):
        write_parquet(
            tmp_path / "inbox" / f"{user}",
            [(user, user, 10, 4.0, at(0), at(0))],
            SCHEMAS["rating_feed"],
        )
        with settings(spark, {ROWS_PER_TASK: 200}):
            return jobs.follow_recommendations(
                spark, str(tmp_path / "inbox"), str(ratings), str(tmp_path / "job")
            ).rows

    def read_and_note(table, *arguments):
        scans.extend((rows := read(table, *arguments)).inputFiles())
        return rows

    rate(1)
    write_parquet(ratings / "appended", history, SCHEMAS["ratings"])
    monkeypatch.setattr(recommendations, "build_matrix", None)
    monkeypatch.setattr(BatchTable, "read", read_and_note)
    assert collect_sorted_rows(rate(2)) == [(1, 1, 20, 3200.0), (2, 1, 20, 3200.0)]
    past = tmp_path / "job" / "histories" / "batch-0000000000"
    assert (
        sum(str(past) in path for path in scans),
        len(list(past.rglob("*.parquet"))),
    ) == (1, 32)


def test_late_requests_correct_the_ratings_that_followed_them(
    spark, tmp_path, monkeypatch
):
    save_model(
        make_model(spark, {1: [1.0]}, {item: [-float(item)] for item in range(1, 13)}),
        str(tmp_path / "model"),
    )

    def deliver(name, events, requests):
        feed = [
            (event_id, user, item, 4.0, rated_at, at(0))
            for event_id, user, item, rated_at in events
        ]
        write_parquet(tmp_path / "feed" / name, feed, SCHEMAS["rating_feed"])
        write_parquet(tmp_path / "requests" / name, requests, SCHEMAS["serve_requests"])

    def run():
        paths = (str(tmp_path / name) for name in ("feed", "requests", "model", "job"))
        return collect_sorted_rows(jobs.follow_attributions(spark, *paths).rows)

    events = [
        (1, 1, 3, at(1)),
        (2, 1, 11, at(3.0005)),
        (3, 1, 2, at(9)),
        (4, 1, 1, None),
        (5, 2, 1, at(9)),
    ]
    deliver(
        "first",
        events,
        [
            (10, 1, None, at(2)),
            (11, 1, 2, at(8)),
            (12, 2, None, at(8)),
            (13, None, 1, at(0)),
        ],
    )
    settled = [(3, 11, 3600, None), (4, None, None, None), (5, 12, 3600, None)]
    assert run() == [(1, None, None, None), (2, 10, 3601, None), *settled]

    deliver(
        "second",
        [events[0], (6, 1, 5, at(8))],
        [(8, 1, None, at(1)), (9, 1, 1, at(1)), (7, 1, 4, at(3))],
    )
    crash_after_first_commit(monkeypatch, run)
    assert run() == [(1, 9, 0, 2), (2, 7, 1, 10), *settled, (6, 11, 0, 4)]
    assert (
        spark.read.parquet(
            str(tmp_path / "job" / "attributions" / "batch-0000000001")
        ).count()
        == 3
    )


def test_each_model_version_is_an_exact_step_and_old_ones_stay_servable(
    spark, tmp_path, monkeypatch
):
    ratings = random_ratings(14)
    generator = np.random.default_rng(14)
    users, items = (
        {row[side]: generator.normal(size=3) for row in ratings[:40]} for side in (0, 1)
    )
    batches = [
        [(0, 7, 5.0), (555, 777, 4.0), (555, 7, 1.0)],
        [(555, 0, 2.0), (0, 777, 3.0), (0, 777, 3.0)],
    ]

    def run():
        job = FactorRefresh(
            spark,
            str(tmp_path / "job"),
            make_model(spark, users, items),
            frame(spark, ratings),
        )
        job.start(
            stream_table(spark, str(tmp_path / "inbox"), "rating_feed")
        ).awaitTermination()
        return job

    def deliver(number):
        events = [
            (10 * number + index, *row, at(0), at(0))
            for index, row in enumerate(batches[number])
        ]
        write_parquet(
            tmp_path / "inbox" / f"{number}",
            events + events[:1],
            SCHEMAS["rating_feed"],
        )

    deliver(0)
    serving = run().model()
    first_users = collect_vectors(serving.users)
    first_items = collect_vectors(serving.items)
    assert 555 in first_users and 777 in first_items
    deliver(1)
    crash_after_first_commit(monkeypatch, run)
    job = run()

    assert list(job.versions()) == [0, 1, 2]
    assert_same_vectors(collect_vectors(job.model(0).items), items)
    assert_same_vectors(collect_vectors(serving.users), first_users)
    everything = ratings + batches[0] + batches[1]
    touched = [row for row in everything if row[0] in (0, 555)]
    new_users = first_users | brute_force.solve_user_vectors(touched, first_items)
    of_their_items = [
        row
        for row in everything
        if row[0] in new_users and row[1] in {row[1] for row in touched}
    ]
    new_items = first_items | brute_force.solve_user_vectors(
        brute_force.transpose(of_their_items), new_users
    )
    assert_same_vectors(collect_vectors(job.model().users), new_users)
    assert_same_vectors(collect_vectors(job.model().items), new_items)
    with pytest.raises(ModelNotFoundError):
        job.model(3)
