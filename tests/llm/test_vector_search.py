import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tastemap.llm.mtree import MTree, build_entries
from tastemap.llm.vector_search import build_index, quantize, search
from tests.llm.support import with_clashing_columns
from tests.support import frame, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, queries, k):
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def assert_tree_equals_brute_force(vectors, n_queries, k, page_size):
    ids = np.arange(len(vectors))
    tree = MTree(build_entries(ids, vectors, page_size), vectors.shape[1])
    vectors_by_id = dict(enumerate(vectors.tolist()))
    expected = brute_force_top_k(
        vectors_by_id, dict(enumerate(vectors[:n_queries].tolist())), k
    )
    actual = tree.search(vectors[:n_queries], k, ids[:n_queries])
    assert list(zip(*actual)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]
    return tree


@settings(max_examples=150, deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 70), st.integers(1, 4)),
        elements=st.integers(-4, 4),
    ),
    st.sampled_from([0, 10**9]),
    st.integers(1, 6),
)
def test_mtree_matches_brute_force_with_ties_and_scores_beyond_double_precision(
    vectors, offset, k
):
    assert_tree_equals_brute_force(vectors + offset, 8, k, page_size=4)


def test_mtree_prunes_most_comparisons_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))
    directions = (centroids / np.linalg.norm(centroids, axis=1, keepdims=True))[
        rng.integers(40, size=4000)
    ]
    vectors = (1000 * directions + rng.normal(scale=10, size=(4000, 16))).astype(
        np.int64
    )
    assert (
        assert_tree_equals_brute_force(vectors, 20, 10, page_size=16).comparisons
        < 0.15 * 20 * 4000
    )


def test_raises_when_score_overflows_int64():
    with pytest.raises(OverflowError):
        assert_tree_equals_brute_force(np.full((2, 2), 2**40), 1, 1, page_size=4)


def test_distributed_search_matches_brute_force_on_edge_cases(spark, either_plan):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-9, 10, (50, 3)).tolist(), -5)
    )
    vectors |= {2**62: [9, 9], 100: [], 101: [0, 0, 0]} | dict.fromkeys(
        range(200, 225), [7, 7, 7]
    )
    edge_case_rows = [
        (None, [9, 9, 9]),
        (300, None),
        (301, [9, None, 9]),
        (200, [7, 7, 7]),
    ]
    vectors_df = with_clashing_columns(
        frame(spark, [*vectors.items(), *edge_case_rows], VECTOR_SCHEMA)
    )
    assert collect_sorted_rows(
        search(build_index(vectors_df, page_size=4), vectors_df, k=3)
    ) == list(brute_force_top_k(vectors, vectors, 3))


def test_external_query_returns_all_candidates_when_fewer_than_k(spark):
    index = build_index(frame(spark, [(1, [1, 0]), (2, [0, 2])], VECTOR_SCHEMA))
    result_df = search(
        index, frame(spark, [(1, [3, 1, 99])], VECTOR_SCHEMA), skip_own=False
    )
    assert collect_sorted_rows(result_df) == [(1, 1, 1, 3), (1, 2, 2, 2)]


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.0001],
        [],
        None,
        [None],
        [math.nan],
        [1.0, math.inf],
        [-math.inf],
    ]
    embeddings_df = frame(
        spark, list(enumerate(embeddings)), "vec_id bigint, embedding array<float>"
    )
    assert collect_sorted_rows(quantize(embeddings_df)) == [(0, [512, -1]), (1, [])]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = frame(spark, [], VECTOR_SCHEMA)
    single_row_df = frame(spark, [(1, [1])], VECTOR_SCHEMA)
    assert (
        search(build_index(empty_df), single_row_df).collect()
        == search(build_index(single_row_df), empty_df).collect()
        == []
    )
