import codecs
import itertools

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap.llm import bpe
from tastemap.llm.transducer import Transducer, compile_merges
from tastemap.llm.utf8 import Utf8Stream
from tastemap.llm.vocabulary import (
    SPLIT_PATTERN,
    encode_by_word,
    read_ranks,
    get_tokenizer_path,
)
from tastemap.llm.words import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import frame

# Representative bytes from each UTF-8 byte class.
UTF8_BOUNDARY_BYTES = b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path(bpe.RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_reference_encoder(ranks)


@pytest.fixture(scope="module")
def transducer(ranks):
    return Transducer(ranks, compile_merges(ranks), max_arcs=200)


@settings(max_examples=400, deadline=None)
@given(
    st.text("aeinorstéß語", min_size=1, max_size=60)
    | st.text("=-_*.", min_size=1, max_size=150)
)
def test_transducer_matches_reference_bpe(transducer, expected_ids, piece):
    assert transducer.encode(piece.encode()) == expected_ids(piece)


def test_overlapping_and_tied_merges_match_reference_bpe():
    tokens = [
        bytes([byte]) for byte in range(256)
    ] + b"cd bc aa ab aaaa aab bcd abab dcba".split()
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoder = Transducer(ranks, compile_merges(ranks))
    reference_encode = make_reference_encoder(ranks)
    for piece in (
        "".join(letters)
        for length in range(1, 8)
        for letters in itertools.product("abcd", repeat=length)
    ):
        assert encoder.encode(piece.encode()) == reference_encode(piece)


def test_rejects_ranks_with_invalid_merge_order():
    with pytest.raises(ValueError, match="order of merges"):
        compile_merges({b"a": 0, b"b": 1, b"abb": 2, b"ab": 3})


@pytest.mark.parametrize(
    "piece",
    ["a" * 5000, "-" * 5000, random_text(1, 900).replace(" ", "")],
    ids=["a", "dash", "mixed"],
)
def test_transducer_emits_tokens_with_bounded_lookahead(
    transducer, expected_ids, piece
):
    ids, state = [], b""
    for byte in piece.encode():
        emitted_ids, state = transducer.feed(state, bytes([byte]))
        ids += emitted_ids
        assert len(state) <= 256
    assert [*ids, *transducer.finish(state)] == expected_ids(piece)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.text(" \n\t\r's.a1é  　\u0085語", max_size=14),
        min_size=1,
        max_size=6,
    )
)
def test_encode_by_word_matches_full_text_encoding(expected_ids, texts):
    def encode_words(words):
        return pa.array(
            [
                np.int32(expected_ids(word.decode())).tobytes()
                for word in words.to_pylist()
            ]
        )

    cache = WordCache(encode_words, max_bytes=100)
    for _ in range(2):
        assert encode_by_word(pa.array(texts, pa.string()), cache).to_pylist() == [
            expected_ids(t or "") for t in texts
        ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=5).map(bytes)))
def test_utf8_stream_matches_one_shot_decoding(chunks):
    stream = Utf8Stream()
    assert "".join([*map(stream.feed, chunks), stream.finish()]) == codecs.decode(
        b"".join(chunks), errors="replace"
    )


def test_utf8_stream_emits_character_on_final_byte():
    stream = Utf8Stream()
    assert [stream.feed(bytes([byte])) for byte in "a🙂é".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, expected_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, EDGE_CASE_TEXTS[7]),
        (None, "no id"),
        (99, random_text(2, 250_000, "aebnoté語")),
    ]
    result = (
        bpe.decode(bpe.encode(with_clashing_columns(documents(spark, rows))))
        .toArrow()
        .to_pylist()
    )
    assert [(row["doc_id"], row["text"]) for row in result] == rows
    for row in result:
        assert row["ids"] == expected_ids(row["text"] or "")
        assert (row["decoded"], row["a.b"], row["score"]) == (
            row["text"] or "",
            "extra",
            "extra",
        )


def test_invalid_token_sequences_decode_to_replacement_character(spark, ranks):
    id_sequences = [
        None,
        [],
        [ranks[b"a"], None, -1, 2**40],
        [ranks[b"\xe2"], ranks[b"a"], ranks[b"\xc3"]],
    ]
    decoded = bpe.decode(
        frame(spark, [(ids,) for ids in id_sequences], "ids array<bigint>")
    )
    assert [row.decoded for row in decoded.collect()] == ["", "", "a���", "�a�"]


def test_empty_input_returns_no_rows(spark):
    assert bpe.round_trip(documents(spark, [])).collect() == []
