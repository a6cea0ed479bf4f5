"""Byte-level BPE encoding and decoding of text DataFrames. Neither operation requires a shuffle."""

from array import array
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemap.llm.tasks import add_columns, cache_per_worker
from tastemap.llm.transducer import Transducer, compile_merges
from tastemap.llm.utf8 import Utf8Stream
from tastemap.llm.vocabulary import (
    SPLIT_PATTERN,
    encode_by_word,
    read_ranks,
    get_tokenizer_path,
)
from tastemap.llm.words import WordCache, flatten_bytes

RANKS_FILE = "byte_bpe_50k.tiktoken"

_STREAM_TOKENS = 4096


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, matching tiktoken without special tokens.

    Null and empty texts produce no ids. Rows are encoded independently, so duplicates are preserved and empty input
    gives empty output. Other columns pass through, including nulls; an existing output column is overwritten.
    """
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path)
    return add_columns(
        docs,
        [col("text").cast("string")],
        lambda texts: [get_codec().encode(texts)],
        "ids array<int>",
    )


def decode(encoded_df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``.

    A null list decodes to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD. Rows and other
    columns are handled as in :func:`encode`.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, ranks_path)
    ids = col("ids").cast("array<bigint>")
    return add_columns(
        encoded_df,
        [ids],
        lambda id_lists: [get_codec().decode(id_lists)],
        "decoded string",
    )


def round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass, so callers can verify that the encoding is lossless."""
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)]

    return add_columns(
        docs,
        [col("text").cast("string")],
        encode_and_decode,
        "ids array<int>, decoded string",
    )


def _broadcast_codec(
    spark: SparkSession, ranks_path: str | None
) -> Callable[[], "_Codec"]:
    ranks = read_ranks(ranks_path or get_tokenizer_path(RANKS_FILE))
    merges = compile_merges(ranks)
    return cache_per_worker(spark, lambda: _Codec(ranks, Transducer(ranks, merges)))


class _Codec:
    """Per-worker BPE codec that wraps a transducer and caches encoded words."""

    def __init__(self, ranks: Mapping[bytes, int], transducer: Transducer) -> None:
        self._transducer = transducer
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._word_ids = WordCache(
            lambda words: pa.array(
                map(self._encode_word, words.to_pylist()), pa.binary()
            )
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            [
                tokens_by_rank.get(rank, "�".encode())
                for rank in range(self._unknown + 1)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_by_word(texts, self._word_ids)

    def _encode_word(self, word: bytes) -> bytes:
        ids = array("i")
        for piece in self._split(word.decode(errors="surrogateescape")):
            ids.fromlist(
                self._transducer.encode(piece.encode(errors="surrogateescape"))
            )
        return ids.tobytes()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        data, offsets = flatten_bytes(
            self._tokens.take(
                np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
            )
        )
        stream = Utf8Stream()

        def decode_chunks(row_start: int, row_end: int) -> Iterator[str]:
            for start in range(row_start, row_end, _STREAM_TOKENS):
                yield stream.feed(
                    data[
                        offsets[start] : offsets[min(start + _STREAM_TOKENS, row_end)]
                    ].tobytes()
                )
            yield stream.finish()

        row_ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()).tolist()
        return pa.array(
            map("".join, map(decode_chunks, [0, *row_ends], row_ends)), pa.string()
        )
