"""Store a corpus as compressed token ids, in files that give training data loaders random access.

The output directory contains ``*.pfor`` files and ``manifest.parquet``, which lists each file with its global token
offset, ``start``. Only files in the manifest are valid: failed tasks may leave orphan files behind. The file layout
is as follows, with integers stored as 64-bit little-endian:

    ``pfor`` blocks, with the last block padded by repeating its final id
    the byte offset of each block, followed by the end offset of the last
    the id of each document
    the token offset of each document, followed by the end offset of the last
    the block count, the document count and the magic bytes ``TOKPFOR1``
"""

import json
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tastemap.functions.arrays import slabs
from tastemap.llm import pfor
from tastemap.llm.tables import select_texts_with_id
from tastemap.llm.tasks import split_batches_by_size, map_batches, cache_per_worker
from tastemap.llm.vocabulary import encode_by_word, get_tokenizer_path
from tastemap.llm.words import WordCache, to_binary_array, sizes_to_offsets
from tastemap.runtime.files import get_arrow_filesystem, qualify_path, require_new_path
from tastemap.runtime.scratch import materialize_table
from tastemap.sources.tables import table_path, write_table

TOKENIZER_FILE = "byte_bpe_50k.json"

_MAGIC = b"TOKPFOR1"
_TRAILER_FORMAT = "<qq8s"
_READ_TOKENS = 1 << 18


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    end_id: int,
    tokenizer_path: str | None = None,
    percentile: float = 90,
    tokens_per_file: int = 1 << 28,
) -> DataFrame:
    """Tokenize each ``text`` without truncation, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Returns the manifest: ``file``, ``n_docs``, ``n_tokens``, ``n_bytes`` and ``start``. ``output_dir`` must be a new
    path. ``tokenizer_path`` is a Hugging Face ``tokenizers`` file; special token strings are encoded as ordinary
    text. Files roll over shortly after reaching ``tokens_per_file``, always at a document boundary.

    A null or empty text is written as just ``end_id``. Rows that share a ``doc_id`` are all written, ordered by
    text; rows with a null ``doc_id`` are dropped. Empty input gives an empty manifest. Other columns are ignored.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100.")
    spark = docs.sparkSession
    require_new_path(spark, output_dir)
    uri = qualify_path(spark, output_dir)
    with open(
        tokenizer_path or get_tokenizer_path(TOKENIZER_FILE), encoding="utf-8"
    ) as file:
        tokenizer_json = file.read()
    get_encoder = cache_per_worker(spark, lambda: _Encoder(tokenizer_json))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = get_arrow_filesystem(uri)
        task_context = TaskContext.get()
        remaining_batches = split_batches_by_size(batches)
        for file_index, first_batch in enumerate(remaining_batches):
            file_name = f"tokens-{task_context.partitionId():07d}-{file_index:05d}-{task_context.taskAttemptId()}.pfor"
            filesystem.create_dir(path)
            with filesystem.open_output_stream(f"{path}/{file_name}") as sink:
                writer = _FileWriter(sink, percentile)
                for batch in chain([first_batch], remaining_batches):
                    writer.add(
                        batch["doc_id"].to_numpy(),
                        get_encoder().encode(batch["text"]),
                        end_id,
                    )
                    if writer.n_tokens >= tokens_per_file:
                        break
                file_stats = writer.finish()
            yield pa.RecordBatch.from_pylist([{"file": file_name, **file_stats}])

    sorted_docs = (
        select_texts_with_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    manifest = map_batches(
        sorted_docs,
        write_partition,
        "file string, n_docs bigint, n_tokens bigint, n_bytes bigint",
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    return write_table(
        materialize_table(manifest).frame.withColumn("start", start),
        table_path(output_dir, "manifest"),
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds the token ids, including the end id, as
    little-endian uint32 values that can be read with ``numpy.frombuffer``.
    """
    uri = qualify_path(spark, input_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = get_arrow_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as source:
                yield from TokenFile(source).documents(entry["start"])

    manifest = spark.read.parquet(table_path(input_dir, "manifest")).select(
        "file", "start"
    )
    repartitioned = manifest.repartition(max(1, manifest.count()))
    return repartitioned.mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file, using the indexes in its footer."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer_offset = source.size() - struct.calcsize(_TRAILER_FORMAT)
        if trailer_offset < 0 or not (
            trailer := source.read_at(source.size() - trailer_offset, trailer_offset)
        ).endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        n_blocks, n_docs, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        index_size = 8 * (n_blocks + 2 * n_docs + 2)
        indexes = np.frombuffer(
            source.read_at(index_size, trailer_offset - index_size), "<i8"
        )
        self._block_starts, self.doc_ids, self.doc_starts = np.split(
            indexes, [n_blocks + 1, n_blocks + 1 + n_docs]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``start:stop``, reading only the blocks that contain them."""
        stop = min(stop, self.doc_starts[-1])
        if start >= stop:
            return np.zeros(0, np.uint32)
        first_block, n_skipped = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._block_starts[first_block : (stop - 1) // pfor.BLOCK_SIZE + 2]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.unpack(data, offsets[:-1] - offsets[0]).ravel()[
            n_skipped : n_skipped + stop - start
        ]

    def documents(self, file_start: int) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(self.doc_starts)
        for row_slice in slabs(np.arange(len(sizes)), sizes, _READ_TOKENS):
            offsets = self.doc_starts[row_slice.start : row_slice.stop + 1]
            ids = to_binary_array(
                self.read(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            columns = [
                self.doc_ids[row_slice],
                file_start + offsets[:-1],
                sizes[row_slice],
                ids,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


class _FileWriter:
    """Streams blocks to a file and keeps only its indexes in memory."""

    def __init__(self, sink: pa.NativeFile, percentile: float) -> None:
        self._sink, self._percentile = sink, percentile
        self._waiting = np.zeros(0, np.uint32)
        self._block_sizes = []
        self._doc_ids = []
        self._doc_sizes = []
        self.n_tokens = 0

    def add(self, doc_ids: np.ndarray, token_lists: pa.ListArray, end_id: int) -> None:
        sizes = token_lists.value_lengths().to_numpy()
        ids = np.insert(
            token_lists.flatten().to_numpy().view(np.uint32), np.cumsum(sizes), end_id
        )
        self._doc_ids.append(doc_ids.copy())
        self._doc_sizes.append(sizes + 1)
        self.n_tokens += len(ids)
        self._write_blocks(np.concatenate([self._waiting, ids]))

    def _write_blocks(self, ids: np.ndarray) -> None:
        full_blocks, self._waiting = np.split(
            ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE]
        )
        if len(full_blocks):
            data, sizes = pfor.pack_blocks(
                full_blocks.reshape(-1, pfor.BLOCK_SIZE), self._percentile
            )
            self._sink.write(data)
            self._block_sizes.append(sizes)

    def finish(self) -> dict[str, int]:
        self._write_blocks(
            np.pad(
                self._waiting, (0, -len(self._waiting) % pfor.BLOCK_SIZE), mode="edge"
            )
        )
        block_sizes, doc_ids, doc_sizes = map(
            np.concatenate, (self._block_sizes, self._doc_ids, self._doc_sizes)
        )
        self._sink.write(
            np.concatenate(
                [sizes_to_offsets(block_sizes), doc_ids, sizes_to_offsets(doc_sizes)]
            ).astype("<i8")
        )
        self._sink.write(
            struct.pack(_TRAILER_FORMAT, len(block_sizes), len(doc_ids), _MAGIC)
        )
        return {
            "n_docs": len(doc_ids),
            "n_tokens": self.n_tokens,
            "n_bytes": self._sink.tell(),
        }


class _Encoder:
    """Wraps a Hugging Face tokenizer, caching token ids per word when words can be encoded independently."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._word_ids = (
            WordCache(self._encode_words)
            if _splits_by_pattern(json.loads(tokenizer_json))
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._word_ids:
            return encode_by_word(texts, self._word_ids)
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = [word.decode(errors="replace") for word in words.to_pylist()]
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(encoding.word_ids, minlength=len(words))
        return to_binary_array(
            np.array(encoding.ids, np.int32), sizes_to_offsets(sizes)
        )


def _splits_by_pattern(config: dict) -> bool:
    """Return whether the byte-level regex split is the only preprocessing step and BPE dropout is disabled."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(token["special"] for token in config["added_tokens"])
    )
