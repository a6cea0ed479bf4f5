import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tastemap.functions.arrays import GOLDEN_RATIO_64, mix64
from tastemap.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tastemap.llm.superminhash import build_shingle_sets, compute_signatures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def brute_force_near_dedup(rows, shingle_size):
    shingle_sets = [
        (doc_id, shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(shingle_sets, 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 80 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if root == high else root
                for doc_id, root in component_ids.items()
            }
    return sorted(
        (
            doc_id,
            len(doc_shingles),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = [f"edit{seed}x{edit}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def test_shingle_set_sizes_match_python_sets():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b a b A B",
        "É é",
        "one two three",
        "a\0 a a\0\0 a a",
    ]
    for shingle_size in (1, 4):
        assert build_shingle_sets(pa.array(texts), shingle_size).sizes.tolist() == [
            len(shingles(text, shingle_size)) for text in texts
        ]


def test_early_termination_matches_full_permutation_signatures():
    shingle_sets = build_shingle_sets(
        pa.array(["one", random_text(1, 7), random_text(2, 400)]), 1
    )
    n_slots = 16
    expected = np.full((len(shingle_sets), n_slots), 2**63 - 1)
    for row in range(len(shingle_sets)):
        for shingle_hash in shingle_sets[row]:
            permutation = list(range(n_slots))
            for rank, random_bits in enumerate(
                mix64(
                    shingle_hash
                    + GOLDEN_RATIO_64 * np.arange(1, n_slots + 1, dtype=np.uint64)
                ).tolist()
            ):
                swap_index = rank + ((random_bits >> 40) * (n_slots - rank) >> 24)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[row, permutation[rank]] = min(
                    expected[row, permutation[rank]], (rank << 40) + random_bits % 2**40
                )
    assert np.array_equal(compute_signatures(shingle_sets, n_slots), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pairs = [
        (words[:45], words[15:])
        for words in ([f"{seed}w{n}" for n in range(60)] for seed in range(600))
    ]
    signatures = compute_signatures(
        build_shingle_sets(
            pa.array([" ".join(words) for pair in pairs for words in pair]), 1
        ),
        128,
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_groups_match_brute_force_near_threshold(spark, either_plan):
    base_text = random_text(1, 200)
    shared_prefix = random_text(2, 100)
    chain_words = random_text(3, 400).split()
    texts = [
        *(apply_random_edits(base_text, seed, seed % 13) for seed in range(90)),
        *(apply_random_edits(random_text(4, 150), seed, 4) for seed in range(100, 140)),
        *(
            f"{shared_prefix} {apply_random_edits(random_text(1000 + n // 2, 4 + n // 2), n, 1)}"
            for n in range(120)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *[random_text(5, 30)] * 100,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -20))
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), shingle_words=4)
    ) == brute_force_near_dedup(rows, 4)


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e"), (2, "A b\nc d"), (3, "v w x y z"), (4, "v w x y q")]
    assert [
        row[2]
        for row in collect_sorted_rows(
            find_near_duplicates(documents(spark, rows), shingle_words=1)
        )
    ] == [1, 1, 3, 4]


def test_edge_case_rows_match_brute_force_and_dedup_keeps_one_per_group(spark):
    long_text = random_text(6, 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (2**62, long_text),
        (50, apply_random_edits(long_text, 1, 300)),
        (None, "x"),
    ]
    rows += [
        (60, random_text(7, 50)),
        (60, random_text(7, 50)),
        (61, random_text(8, 50)),
        (61, random_text(9, 50)),
        (62, random_text(9, 50)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    expected = brute_force_near_dedup(rows, 5)
    assert collect_sorted_rows(find_near_duplicates(docs)) == expected

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id")) == [
        (None,),
        *sorted({row[:1] for row in expected if row[3]}),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
