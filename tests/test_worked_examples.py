"""Small cases with expected results calculated by hand, independently of the queries' SQL."""

from fractions import Fraction

from tastemap.operators import cells
from tastemap.operators.evaluation import backtest_all
from tastemap.operators.itemsets import find_frequent_triples
from tastemap.operators.scoring import Scorer
from tastemap.operators.serving import rerank
from tastemap.sources.tables import SCHEMAS
from tests.support import frame, make_model, collect_sorted_rows, aggregate_ratings

CELLS = [
    ("row1", "cf1", "usrId", "1"),
    ("row1", "cf1", "rate", "2"),
    ("row1", "cf2", "rate", "4.5"),
    ("row2", "cf1", "usrId", "1"),
    ("row2", "cf1", "rate", "good"),
    ("row3", "cf1", "rate", ""),
]


def test_frequent_triples(spark):
    baskets = [
        (1, 2, 3),
        (1, 2, 3, 3),
        (1, 2, 3, 4),
        (1, 2),
        (1, 2),
        (2, 3, 4),
        (5,),
        (5,),
    ]
    ratings_df = aggregate_ratings(
        spark,
        [(user, item, 1.0) for user, basket in enumerate(baskets) for item in basket],
    )
    top_triple = (1, 2, 3, 3, 3 / 4, 1.0, 3 / 5)
    assert collect_sorted_rows(
        find_frequent_triples(ratings_df, Fraction(1, 4), min_users=1)
    ) == [top_triple, (2, 3, 4, 2, 1.0, 1.0, 2 / 4)]
    assert collect_sorted_rows(
        find_frequent_triples(ratings_df, Fraction(1, 4), min_users=3)
    ) == [top_triple]


def test_column_audit(spark):
    assert collect_sorted_rows(
        cells.audit_columns(frame(spark, CELLS, SCHEMAS["rating_cells"]))
    ) == [
        ("cf1", "rate", 3, 0, 1, 1, 1, 4),
        ("cf1", "usrId", 2, 1, 0, 0, 0, 1),
        ("cf2", "rate", 1, 2, 0, 0, 0, 3),
    ]


def test_reconciliation(spark):
    upload_rows = [
        ("1", "", "4.5"),
        ("1", "", "4.5"),
        ("1", "", "good"),
        ("01", "", "2"),
    ]
    upload_df = frame(
        spark, upload_rows, "user_text string, item_text string, rating_text string"
    )
    differences_df = cells.reconcile(
        upload_df, cells.cells_to_records(frame(spark, CELLS, SCHEMAS["rating_cells"]))
    )
    assert collect_sorted_rows(differences_df) == [
        ("", "", "", 0, 1),
        ("01", "", "2", 1, 0),
        ("1", "", "4.5", 2, 1),
    ]


def test_reranking(spark):
    other_user_ratings = [(2, item, 1.0) for item in (10, 20, 30, 40, 50)] + [
        (3, item, 1.0) for item in (10, 40, 50)
    ]
    ratings_df = aggregate_ratings(spark, [(1, 10, 2.0), *other_user_ratings])
    model = make_model(spark, {1: [2.0]}, {10: [9.0], 20: [-1.0], 30: [1.0], 40: [1.0]})
    candidates_df = Scorer.from_tallies(ratings_df).top(
        ratings_df, 50, unseen_only=True
    )
    assert collect_sorted_rows(rerank(candidates_df, model)) == [
        *[
            (1, 1, 40, 4.0, 2.0),
            (1, 2, 30, 2.0, 2.0),
            (1, 3, 20, 2.0, -2.0),
            (1, 4, 50, 4.0, None),
        ],
        *[(3, 1, 20, 3.0, None), (3, 2, 30, 3.0, None)],
    ]


def test_leaderboard_includes_recommender_with_no_recommendations(spark):
    ratings_df = frame(
        spark, [(1, 10, 5.0, 0), (2, 20, 5.0, 0), (1, 20, 5.0, 9)], SCHEMAS["ratings"]
    )
    leaderboard_df = backtest_all(ratings_df, cutoff=5, models={})
    assert collect_sorted_rows(leaderboard_df) == [
        ("cooccurrence", 1, 0, 0, 0, 0),
        ("popularity", 1, 1, 1, 1, 1),
    ]
