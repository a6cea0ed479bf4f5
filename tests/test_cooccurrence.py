"""Tests for the co-occurrence recommender: operators against a brute-force reference, and jobs end to end on files."""

import gzip

import pytest

from tastemap.operators.cooccurrence import MATRIX_SCHEMA, build_matrix
from tastemap.operators.ratings import get_latest_items
from tastemap.operators.scoring import Scorer, score_users
from tastemap.plans.cooccurrence import (
    recommend_from_files,
    resume_from_vectors,
    score_stages,
)
from tastemap.plans.updates import (
    merge_feed,
    remove_from_matrix,
    store_matrix,
    update_matrix,
)
from tastemap.runtime.limits import PLAIN_SCORES, ROWS_PER_TASK
from tastemap.runtime.scratch import count_frame
from tastemap.sources import stages
from tastemap.sources.quarantine import BadInputError
from tastemap.sources.tables import SCHEMAS
from tastemap.streaming import matrix as stored_matrix
from tastemap.streaming.matrix import StoredMatrix
from tests import brute_force
from tests.odd_tables import FEED, RATINGS, at
from tests.support import (
    frame,
    read_output_lines,
    random_ratings,
    collect_sorted_rows,
    settings,
    aggregate_ratings,
    write_parquet,
    write_text,
)

TINY_RATINGS = [
    (1, 10, 5),
    (1, 20, 3),
    (2, 10, 4),
    (2, 30, 2),
    (3, 20, 1),
    (3, 30, 5),
    (3, 40, 4),
    (4, 50, 2.5),
]

# Computed by hand. User 4 shares no items with other users, so their ratings must not affect user 4's scores.
TINY_SCORES = [
    *[(1, 10, 13.0), (1, 20, 11.0), (1, 30, 8.0), (1, 40, 3.0)],
    *[(2, 10, 10.0), (2, 20, 6.0), (2, 30, 8.0), (2, 40, 2.0)],
    *[(3, 10, 6.0), (3, 20, 11.0), (3, 30, 15.0), (3, 40, 10.0)],
    (4, 50, 2.5),
]


def to_sorted_rows(mapping):
    return sorted((*key, value) for key, value in mapping.items())


def write_rating_file(path, ratings, *extra_lines):
    return write_text(
        path, ["\t".join(map(str, rating)) for rating in ratings] + list(extra_lines)
    )


def test_duplicate_ratings_are_all_counted(spark):
    aggregated = aggregate_ratings(spark, [(1, 10, 5), (1, 10, 3), (1, 20, 1)])
    assert collect_sorted_rows(build_matrix(aggregated)) == [
        (10, 10, 4),
        (10, 20, 2),
        (20, 10, 2),
        (20, 20, 1),
    ]
    assert collect_sorted_rows(Scorer.from_tallies(aggregated).scores(aggregated)) == [
        (1, 10, 34.0),
        (1, 20, 17.0),
    ]


def test_scores_and_top_k_match_brute_force(spark, either_plan):
    ratings = random_ratings(3)
    aggregated = aggregate_ratings(spark, ratings)
    scorer = Scorer.from_tallies(aggregated)
    expected = brute_force.scores(ratings, brute_force.cooccurrence_matrix(ratings))
    seen = {rating[:2] for rating in ratings}
    unseen = {pair: score for pair, score in expected.items() if pair not in seen}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        assert collect_sorted_rows(scorer.scores(aggregated)) == to_sorted_rows(
            expected
        )
        assert collect_sorted_rows(scorer.top(aggregated, 2)) == brute_force.top(
            expected, 2
        )
        assert collect_sorted_rows(
            scorer.top(aggregated, 3, unseen_only=True)
        ) == brute_force.top(unseen, 3)


@pytest.mark.parametrize(
    "asking", [[100, 100, None, 999], [0, -3, *range(100, 112)]], ids=["one", "many"]
)
def test_scores_for_requested_users_match_full_run(spark, either_plan, asking):
    ratings = random_ratings(3)
    expected = [
        row
        for row in to_sorted_rows(
            brute_force.scores(ratings, brute_force.cooccurrence_matrix(ratings))
        )
        if row[0] in asking
    ]
    requests_df = frame(spark, [(user,) for user in asking], "user_id bigint")
    assert (
        expected
        and collect_sorted_rows(score_users(frame(spark, ratings), requests_df))
        == expected
    )


def test_scores_wide_sparse_asymmetric_matrix_without_shuffling_products(
    spark, either_plan, capsys
):
    entries = {
        (item, 3 * item + offset): offset - 1
        for item in range(300)
        for offset in range(3)
    }
    ratings = [
        (user, item, 1.5) for user in range(40) for item in (user, 7 * user, 1000)
    ] + [(99, -5, 2.0)]
    scorer = Scorer(count_frame(frame(spark, to_sorted_rows(entries), MATRIX_SCHEMA)))
    scores_df = scorer.scores(aggregate_ratings(spark, ratings))
    assert collect_sorted_rows(scores_df) == to_sorted_rows(
        brute_force.scores(ratings, entries)
    )
    scores_df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("MapInArrow")[0]


def test_capped_history_keeps_latest_items(spark):
    ratings = [
        (1, 10, 1, None),
        (1, 20, 1, 1),
        (1, 20, 1, 9),
        (1, 30, 1, 5),
        (1, 40, 1, 5),
        (2, 10, 1, None),
    ]
    latest_df = get_latest_items(frame(spark, ratings, SCHEMAS["ratings"]), 2).frame
    assert collect_sorted_rows(latest_df.select("user_id", "item_id", "n_ratings")) == [
        (1, 20, 1),
        (1, 30, 1),
        (2, 10, 1),
    ]


def test_run_writes_all_four_stages_and_can_rescore_from_them(spark, tmp_path):
    input_path = write_rating_file(
        tmp_path / "in.tsv", TINY_RATINGS, "user\titem\trating"
    )
    run_dir = tmp_path / "run"
    assert (
        collect_sorted_rows(recommend_from_files(spark, input_path, str(run_dir)).rows)
        == TINY_SCORES
    )

    vectors = [
        "1\t10:5.0,20:3.0",
        "2\t10:4.0,30:2.0",
        "3\t20:1.0,30:5.0,40:4.0",
        "4\t50:2.5",
    ]
    assert sorted(read_output_lines(run_dir / "output1")) == vectors
    assert sorted(read_output_lines(run_dir / "output2")) == [
        f"{a}:{b}\t{n}"
        for a, b, n in to_sorted_rows(brute_force.cooccurrence_matrix(TINY_RATINGS))
    ]
    assert sorted(read_output_lines(run_dir / "output3")) == sorted(
        f"{item}\t{user}:{rating:.1f}" for user, item, rating in TINY_RATINGS
    )
    assert sorted(read_output_lines(run_dir / "output4")) == [
        f"{user}\t{item},{score}" for user, item, score in TINY_SCORES
    ]
    assert spark.read.parquet(str(run_dir / "quarantine")).count() == 1

    stage_dirs = [str(run_dir / "output2"), str(run_dir / "output3")]
    assert (
        collect_sorted_rows(
            score_stages(spark, stage_dirs, str(tmp_path / "scored"), strict=True).rows
        )
        == TINY_SCORES
    )

    with pytest.raises(FileExistsError):
        recommend_from_files(spark, input_path, str(run_dir))
    with pytest.raises(BadInputError):
        recommend_from_files(spark, input_path, str(tmp_path / "strict"), strict=True)


def test_large_score_output_is_split_into_gzip_files_with_same_lines(spark, tmp_path):
    input_path = write_rating_file(tmp_path / "in.tsv", random_ratings(9, 40, 30, 300))
    uncompressed_dir = tmp_path / "plain"
    scores = collect_sorted_rows(
        recommend_from_files(spark, input_path, str(uncompressed_dir)).rows
    )
    expected_lines = sorted(read_output_lines(uncompressed_dir / "output4"))
    inputs_by_job = {
        recommend_from_files: input_path,
        resume_from_vectors: [str(uncompressed_dir)],
        score_stages: [str(uncompressed_dir)],
    }
    for job, job_input in inputs_by_job.items():
        with settings(spark, {PLAIN_SCORES: 1000, ROWS_PER_TASK: 500}):
            assert (
                collect_sorted_rows(
                    job(spark, job_input, str(tmp_path / job.__name__)).rows
                )
                == scores
            )
        parts = [
            part.read_bytes()
            for part in (tmp_path / job.__name__ / "output4").glob("part-*")
        ]
        assert sum(map(len, parts)) < sum(map(len, expected_lines)) / 2
        decompressed = [gzip.decompress(part).decode().splitlines() for part in parts]
        assert sorted(line for part in decompressed for line in part) == expected_lines
        assert max(map(len, decompressed)) == 500


def test_skewed_user_vector_is_written_as_one_line_and_supports_resume(spark, tmp_path):
    ratings = [(0, 7, 5.0)] * 600 + random_ratings(7)
    with settings(
        spark, {ROWS_PER_TASK: 500, "spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    ):
        scores = collect_sorted_rows(
            recommend_from_files(
                spark,
                write_rating_file(tmp_path / "in", ratings),
                str(tmp_path / "run"),
            ).rows
        )
    expected_lines = [
        f"{user}\t" + ",".join(f"{item}:{rating}" for item, rating in sorted(history))
        for user, history in brute_force.histories(ratings).items()
    ]
    assert sorted(read_output_lines(tmp_path / "run" / "output1")) == sorted(
        expected_lines
    )
    assert (
        collect_sorted_rows(
            resume_from_vectors(
                spark, [str(tmp_path / "run")], str(tmp_path / "again"), True
            ).rows
        )
        == scores
    )


@pytest.mark.parametrize("rows_per_task", [100, 1000])
def test_ordered_stages_are_sorted_across_part_files(spark, tmp_path, rows_per_task):
    input_path = write_rating_file(
        tmp_path / "in.tsv", random_ratings(4) + [(9, 1, 1), (9, 10, 1)]
    )
    run_dir = tmp_path / "run"
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            ROWS_PER_TASK: rows_per_task,
        },
    ):
        recommend_from_files(spark, input_path, str(run_dir), ordered=True)
    for stage, sort_key in [("output1", int), ("output2", str), ("output3", int)]:
        keys = [line.split("\t")[0] for line in read_output_lines(run_dir / stage)]
        assert len(list((run_dir / stage).glob("part-*"))) > 1
        assert keys == sorted(keys, key=sort_key)


def fail(*_):
    raise OSError("disk full")


def test_stage_failure_aborts_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stages, "write_matrix", fail)
    with pytest.raises(OSError, match="disk full"):
        recommend_from_files(
            spark,
            write_rating_file(tmp_path / "in.tsv", TINY_RATINGS),
            str(tmp_path / "run"),
            strict=True,
        )
    assert [path.name for path in (tmp_path / "run").iterdir()] == ["output1"]


def test_restart_skips_completed_stages_and_reruns_partial_stage(
    spark, tmp_path, monkeypatch
):
    vectors = ["1\t20:3,10:5", "2\t10:4,30:2", "3\t20:1,30:5,40:4", "4\t50:2.5"]
    input_paths = [write_text(tmp_path / "old" / "output1" / "part-0", vectors)]
    run_dir = tmp_path / "run"
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            stages,
            "write_item_ratings",
            lambda _, path: fail(write_text(f"{path}/part-0", ["10\t1"])),
        )
        resume_from_vectors(spark, input_paths, str(run_dir))
    completed_files = sorted((run_dir / "output2").iterdir())

    assert (
        collect_sorted_rows(resume_from_vectors(spark, input_paths, str(run_dir)).rows)
        == TINY_SCORES
    )
    assert sorted((run_dir / "output2").iterdir()) == completed_files
    assert len(read_output_lines(run_dir / "output3")) == len(TINY_RATINGS)
    with pytest.raises(FileExistsError):
        resume_from_vectors(spark, [str(tmp_path / "old")], str(run_dir))


def test_incremental_matrix_update_is_idempotent_and_matches_rebuild(spark, tmp_path):
    old_ratings = random_ratings(5)
    new_ratings = random_ratings(6, 25, 15, 40)
    events = [
        (event_id, *rating, at(0), at(0)) for event_id, rating in enumerate(new_ratings)
    ]
    first_batch = write_parquet(tmp_path / "first", events[:25], SCHEMAS["rating_feed"])
    overlapping_batch = write_parquet(
        tmp_path / "second", events[20:], SCHEMAS["rating_feed"]
    )
    ratings_path = write_parquet(
        tmp_path / "ratings",
        [(*rating, 0) for rating in old_ratings],
        SCHEMAS["ratings"],
    )
    matrix_path = str(tmp_path / "matrix")

    store_matrix(spark, ratings_path, matrix_path)
    changed_entries = collect_sorted_rows(
        update_matrix(spark, first_batch, matrix_path, 1).rows
    )
    update_matrix(spark, overlapping_batch, matrix_path, 2)
    assert (
        collect_sorted_rows(update_matrix(spark, first_batch, matrix_path, 1).rows)
        == changed_entries
    )
    assert collect_sorted_rows(
        StoredMatrix(spark, matrix_path).entries.read()
    ) == to_sorted_rows(brute_force.cooccurrence_matrix(old_ratings + new_ratings))
    with pytest.raises(ValueError, match="number 3"):
        update_matrix(spark, first_batch, matrix_path, 4)
    with pytest.raises(FileExistsError):
        store_matrix(spark, ratings_path, matrix_path)


def test_account_removal_applies_exactly_once_across_batches_and_retries(
    spark, tmp_path, monkeypatch
):
    ratings = random_ratings(8) + [(55, 999, 1.0)]
    matrix_path = str(tmp_path / "matrix")
    store_matrix(
        spark,
        write_parquet(
            tmp_path / "ratings", [(*row, 0) for row in ratings], SCHEMAS["ratings"]
        ),
        matrix_path,
    )
    entries = StoredMatrix(spark, matrix_path).entries

    def remove_users(batch_id, users):
        rows = [
            (removal_id, user, None, at(0)) for removal_id, user in enumerate(users)
        ]
        removals_path = write_parquet(
            tmp_path / f"removals-{batch_id}", rows, SCHEMAS["account_removals"]
        )
        return remove_from_matrix(spark, removals_path, matrix_path, batch_id).rows

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stored_matrix, "matrix_increments", fail)
        remove_users(1, [0, 0, None, 55])
    assert collect_sorted_rows(entries.read()) == to_sorted_rows(
        brute_force.cooccurrence_matrix(ratings)
    )
    assert (999, 999, 1, 0) in collect_sorted_rows(remove_users(1, [0, 0, None, 55]))
    remove_users(2, [0, 100, 12345])
    feed_path = write_parquet(
        tmp_path / "feed", [(1, 0, 7, 1.0, at(0), at(0))], SCHEMAS["rating_feed"]
    )
    update_matrix(spark, feed_path, matrix_path, 3)
    remaining = [row for row in ratings if row[0] not in (0, 55, 100)] + [(0, 7, 1.0)]
    assert collect_sorted_rows(entries.read()) == to_sorted_rows(
        brute_force.cooccurrence_matrix(remaining)
    )


def test_merge_feed_is_order_independent_and_idempotent(spark, tmp_path):
    ratings_path = write_parquet(tmp_path / "ratings", RATINGS, SCHEMAS["ratings"])
    full_feed, odd_feed, even_feed = (
        write_parquet(tmp_path / f"feed-{index}", events, SCHEMAS["rating_feed"])
        for index, events in enumerate([FEED, FEED[1::2], FEED[::2]])
    )
    full_result = merge_feed(spark, ratings_path, full_feed, str(tmp_path / "at-once"))
    for feed in (even_feed, odd_feed, odd_feed):
        incremental_result = merge_feed(
            spark, ratings_path, feed, str(tmp_path / "stepwise")
        )
    assert collect_sorted_rows(incremental_result.rows) == collect_sorted_rows(
        full_result.rows
    )
    quarantine_path = full_result.report["quarantine"]
    assert [
        spark.read.parquet(f"{quarantine_path}/{name}").count()
        for name in ("ratings", "rating_feed")
    ] == [5, 3]
