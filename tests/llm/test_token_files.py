import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from tokenizers import Tokenizer

from tastemap.llm import pfor
from tastemap.llm.token_files import (
    TOKENIZER_FILE,
    TokenFile,
    read_token_files,
    write_token_files,
)
from tastemap.llm.vocabulary import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)


def expected_documents(rows, eos_id, tokenizer_name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    start = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id]
        yield doc_id, start, len(token_ids), token_ids
        start += len(token_ids)


def read_stored_documents(spark, token_dir):
    rows = sorted(
        read_token_files(spark, str(token_dir)).collect(), key=lambda row: row.start
    )
    return [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ]


@settings(max_examples=200, deadline=None)
@given(arrays(np.uint32, (3, pfor.BLOCK_SIZE)), st.sampled_from([1, 50, 90, 100]))
def test_blocks_round_trip(blocks, percentile):
    data, sizes = pfor.pack_blocks(blocks, percentile)
    assert np.array_equal(pfor.unpack(data, np.cumsum(sizes) - sizes), blocks)


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    block = (1000 + np.arange(pfor.BLOCK_SIZE, dtype=np.uint32) % 4)[None]
    block[0, 77] = 1000 + (0x1234 << 2)
    data, _ = pfor.pack_blocks(block, 90)
    header = data[:7].tobytes()
    exceptions = data[7 + 2 * 16 :].tobytes()
    assert header == (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    assert exceptions == bytes([77, 0x34, 0x12])


def test_edge_case_rows_round_trip_in_id_order_across_files(spark, tmp_path):
    long_rows = [(50 + seed, random_text(seed, 170_000, "aebnot")) for seed in range(2)]
    rows = [
        (2**62, "last"),
        *enumerate(EDGE_CASE_TEXTS),
        *long_rows,
        (4, "x"),
        (4, "a tie"),
        (None, "no id"),
        (-5, "first"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    manifest = write_token_files(
        docs_df, str(tmp_path / "a b"), 2**32 - 1, tokens_per_file=100
    ).collect()
    assert read_stored_documents(spark, tmp_path / "a b") == list(
        expected_documents(rows, 2**32 - 1)
    )
    assert len(manifest) > 2
    assert all(
        (tmp_path / "a b" / row.file).stat().st_size == row.n_bytes for row in manifest
    )


def test_supports_range_reads_and_ignores_files_not_in_manifest(spark, tmp_path):
    rows = [(1, random_text(1, 400))]
    token_dir = tmp_path / "tokens"
    path = (
        token_dir
        / write_token_files(documents(spark, rows), str(token_dir), 0).first().file
    )
    (expected,) = expected_documents(rows, 0)
    token_file = TokenFile(pa.BufferReader(path.read_bytes()))
    for start, stop in [(0, 1), (127, 129), (128, 256), (300, 300), (500, 10**6)]:
        assert token_file.read(start, stop).tolist() == expected[3][start:stop]

    # Simulate the truncated file a task leaves behind when its executor is lost.
    (token_dir / "tokens-lost.pfor").write_bytes(truncated := path.read_bytes()[:-3])
    assert read_stored_documents(spark, token_dir) == [expected]
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(truncated))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(token_dir), 0)


def test_tokenizer_with_normalizer_encodes_whole_texts(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    tokenizer_name = "word_bpe_49k.json"
    write_token_files(
        documents(spark, rows),
        str(tmp_path / "tokens"),
        49407,
        get_tokenizer_path(tokenizer_name),
    )
    assert read_stored_documents(spark, tmp_path / "tokens") == list(
        expected_documents(rows, 49407, tokenizer_name)
    )


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path / "tokens"), 0).collect()
        == []
    )
    assert read_stored_documents(spark, tmp_path / "tokens") == []
