import numpy as np
import pyarrow as pa
import pytest

from tastemap.llm import language
from tastemap.llm.lattice import PieceTrie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import frame

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages that use shared letters at different frequencies.
LETTERS = {"aa": "aaaaeiknnrst", "bb": "aeeeeikkknrt"}

PIECES = [bytes([byte]) for byte in range(256)] + [
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" ab",
    b"babb",
]
WORDS = [b"a", b"abab", b"babba", b"\xc3\xa9b"]


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(seed, 200, letters), lang)
        for seed in range(10)
        for lang, letters in LETTERS.items()
    ]
    edge_case_rows = [
        (None, "cc"),
        ("123 !", "dd"),
        ("", "aa"),
        ("unlabelled", None),
        rows[0],
    ]
    return language.fit(
        with_clashing_columns(frame(spark, rows + edge_case_rows, LABELLED_SCHEMA))
    )


def test_forward_algorithm_sums_all_segmentations():
    probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    expected = [
        sum(probs[path].prod(axis=0) for path in segmentations(b" " + word))
        for word in WORDS
    ]
    lattice = PieceTrie(PIECES).lattice(pa.array(WORDS))
    np.testing.assert_allclose(lattice.log_likelihoods(np.log(probs)), np.log(expected))


def test_expected_counts_weight_segmentations_by_posterior():
    probs = np.random.default_rng(2).dirichlet(np.ones(len(PIECES)))
    counts = np.array([1, 5, 2, 3])
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, counts):
        paths = list(segmentations(b" " + word))
        for path in paths:
            np.add.at(
                expected,
                path,
                count
                * probs[path].prod()
                / sum(probs[other].prod() for other in paths),
            )
    lattice = PieceTrie(PIECES).lattice(pa.array(WORDS))
    np.testing.assert_allclose(lattice.expected_counts(np.log(probs), counts), expected)


def test_fit_ignores_labels_without_words(model):
    assert model.languages == ("aa", "bb")
    np.testing.assert_allclose(np.exp(model.log_probabilities).sum(axis=0), 1)


def test_classifies_unseen_texts_case_insensitively(spark, model):
    rows = [
        (random_text(seed, 30, letters).upper(), lang)
        for seed in range(50, 70)
        for lang, letters in LETTERS.items()
    ]
    result = language.identify_language(
        frame(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.99 for row in result)


def test_classifies_edge_case_rows_using_full_text(spark, model):
    mostly_bb_text = f"{random_text(1, 20_000, LETTERS['aa'])} {random_text(2, 200_000, LETTERS['bb']).replace(' ', '')}"
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, mostly_bb_text)]
    result = language.identify_language(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LETTERS and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert result[-1].lang_pred == "bb"


def test_ties_break_alphabetically_and_fail_confidence_filter(spark):
    ambiguous_docs = frame(
        spark, [("same words", "zz"), ("same words", "yy")], LABELLED_SCHEMA
    )
    tied_model = language.fit(ambiguous_docs, iterations=1)
    assert {
        (row.lang_pred, row.score)
        for row in language.identify_language(ambiguous_docs, tied_model).collect()
    } == {("yy", 0.5)}
    assert (
        language.filter_by_language_confidence(ambiguous_docs, tied_model).collect()
        == []
    )


def test_filter_leaves_retained_rows_unchanged(spark, model):
    docs = with_clashing_columns(
        documents(
            spark, [(1, random_text(99, 40, LETTERS["aa"])), (2, None), (3, "1 2 3")]
        )
    )
    assert language.filter_by_language_confidence(docs, model).collect() == docs.take(1)


def test_filter_drops_unknown_languages_despite_high_confidence(spark, model):
    known_lang_text = random_text(98, 60, LETTERS["aa"])
    unknown_lang_texts = [
        random_text(1, 200, letters)
        for letters in ("абвгдежзиклмн", "日本語文字漢", "bcdfghjlmpqvwxz")
    ]
    texts = [
        known_lang_text,
        f"{known_lang_text} {unknown_lang_texts[0][:40]}",
        *(f"{known_lang_text[:120]} {text}" for text in unknown_lang_texts),
    ]
    docs = documents(spark, list(enumerate(texts)))
    predictions = language.identify_language(docs, model).collect()
    assert all(row.score > 0.9 for row in predictions)
    assert [row.familiarity > 0 for row in predictions] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert [
        row.doc_id
        for row in language.filter_by_language_confidence(docs, model).collect()
    ] == [0, 1]


def test_handles_empty_training_and_prediction_inputs(spark, model):
    empty_model = language.fit(frame(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "words"), (2, "123")])
    assert [
        (row.lang_pred, row.score)
        for row in language.identify_language(docs, empty_model).collect()
    ] == [("und", 0)] * 2
    assert [
        row.doc_id
        for row in language.filter_by_language_confidence(docs, empty_model).collect()
    ] == [1]
    assert language.identify_language(documents(spark, []), model).collect() == []
