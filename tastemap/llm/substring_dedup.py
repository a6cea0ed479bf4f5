"""Exact substring deduplication across a corpus, using hashes of content-defined chunks.

Matching chunks locate a duplicate, but their boundaries do not align with the duplicate's. Each run of duplicate
chunks therefore becomes an *anchor*, which carries a digest of the source span and a few bytes of surrounding
context, and is then extended in both directions until the texts differ.

This resolves most long duplicates, but an anchor references only one source, and a passage of short words may contain
no chunk. A second pass therefore compares the digests of all windows not contained in an extended anchor.
"""

import re
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tastemap.llm.gear import GUARANTEED_MATCH_BYTES, digest_chunks
from tastemap.llm.tables import select_texts_with_id, prefilter_by_ids
from tastemap.llm.tasks import (
    add_columns,
    split_batches_by_size,
    map_batches,
    make_temp_column_name,
)
from tastemap.llm.windows import (
    BYTE_WINDOW_SIZE,
    WORD_BYTES,
    digest_windows,
    compute_signatures,
)
from tastemap.runtime.scratch import materialize, materialize_table, releasing_tables

_WORD_SUFFIX_PATTERN = re.compile(rb"\S{0,%d}\s" % WORD_BYTES)

# Must match the seed of Spark's xxhash64.
_SEED = 42

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
_RESULT_SCHEMA = "text string, removed_spans array<struct<start: bigint, length: bigint>>, removed_chars bigint"

# Byte spans. ``version`` is a hash of the span's text, because rows with different texts may share a ``doc_id``.
_VERSIONED_SPANS_TYPE = pa.list_(
    pa.struct([("version", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
)


def remove_duplicate_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that duplicates earlier text byte for byte.

    The first occurrence, ordered by ``doc_id`` and then by offset, is kept. Adds ``removed_spans`` (zero-based
    ``start`` and ``length``, in characters of the original text) and ``removed_chars``. Duplicates of at least 1000
    bytes are removed regardless of word count, but a run of identical bytes does not count as a duplicate of itself.
    Duplicates below the threshold are kept, even when adjacent.

    Null and empty texts are unchanged, and long texts are searched without truncation. Identical rows count as one
    document and get the same result. Rows with a null ``doc_id`` are excluded from matching and keep their text.
    Empty input gives empty output. Other columns pass through, unless replaced by a result column of the same name.
    """
    texts = (
        select_texts_with_id(docs)
        .select("doc_id", col("text").cast("binary"))
        .where("text IS NOT NULL")
    )
    spans_col = make_temp_column_name(docs)
    with releasing_tables():
        with releasing_tables():
            runs = materialize(
                _merge_adjacent_chunks(_find_duplicate_chunks(texts))
            ).frame
        scanned = materialize_table(
            _compute_spans_and_signatures(texts, _build_anchors(runs, texts), min_words)
        ).frame
        anchor_spans = scanned.select("doc_id", explode("settled").alias("span"))
        signatures = scanned.select("doc_id", explode("signatures").alias("signature"))
        duplicate_spans = anchor_spans.union(
            _find_duplicate_windows(texts, signatures, anchor_spans, min_words)
        )
        spans_by_doc = materialize(
            duplicate_spans.groupBy("doc_id").agg(collect_list("span").alias(spans_col))
        ).frame

    def remove_batch_spans(
        original_texts: pa.Array, span_lists: pa.Array
    ) -> list[pa.Array]:
        replacements = []
        spans = [[] for _ in range(len(original_texts))]
        for row in pc.indices_nonzero(
            pc.and_(original_texts.is_valid(), span_lists.is_valid())
        ).to_pylist():
            data = original_texts[row].as_buffer().to_pybytes()
            if merged_spans := _merge_spans(
                data, _filter_spans_by_version(data, span_lists[row].as_py())
            ):
                text, spans[row] = _remove_spans(data, merged_spans)
                replacements.append(text)
        changed_mask = pa.array(map(bool, spans), pa.bool_())
        cleaned = pc.replace_with_mask(
            original_texts,
            changed_mask,
            pa.array(replacements, pa.binary()).view(pa.string()),
        )
        removed_chars = [sum(length for _, length in doc_spans) for doc_spans in spans]
        return [
            cleaned,
            pa.array(spans, _SPANS_TYPE),
            pa.array(removed_chars, pa.int64()),
        ]

    joined = docs.join(spans_by_doc, "doc_id", "left")
    return add_columns(
        joined,
        [col("text").cast("string"), col(spans_col)],
        remove_batch_spans,
        _RESULT_SCHEMA,
    ).drop(spans_col)


def deduplicate_and_drop_blank(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Apply :func:`remove_duplicate_substrings` to ``text`` and drop rows that it leaves empty or whitespace-only."""
    packed = docs.select(
        "doc_id",
        "text",
        struct("*").withField("text", lit(None).cast("string")).alias("row"),
    )
    deduplicated = remove_duplicate_substrings(packed, min_words).where(
        (col("removed_chars") == 0) | col("text").rlike(r"\S")
    )
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks. ``back`` is the distance to the text's previous chunk with the same digest, or 0.

    Adjacent chunks with the same nonzero ``back``, such as a word or line repeated many times, merge into one row.
    """
    for batch in split_batches_by_size(batches):
        chunk_columns = list(zip(*map(digest_chunks, batch["text"].to_pylist())))
        starts, ends, digests = map(np.concatenate, chunk_columns)
        row_ids = np.repeat(np.arange(len(batch)), list(map(len, chunk_columns[0])))
        order = np.argsort(digests, kind="stable")
        distances = np.zeros_like(starts)
        distances[order[1:]] = np.diff(starts[order]) * (
            (np.diff(digests[order]) == 0) & (np.diff(row_ids[order]) == 0)
        )
        is_boundary = np.ones(len(distances) + 1, dtype=bool)
        is_boundary[1:-1] = (distances[1:] == 0) | (distances[1:] != distances[:-1])
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        span_columns = np.array(
            [starts[is_first], ends[is_last] - starts[is_first], distances[is_first]],
            np.int32,
        )
        columns = [
            digests[is_first],
            batch["doc_id"].take(row_ids[is_first]),
            *span_columns,
        ]
        yield pa.record_batch(
            columns, names=["digest", "doc_id", "start", "size", "back"]
        )


def _find_duplicate_chunks(texts: DataFrame) -> DataFrame:
    """Return chunks that have an earlier occurrence in document ``source_id``, at byte offset ``start + shift``.

    The first document per digest is found by aggregation, which allows a map-side combine before the shuffle. The
    result is materialized before the join so that adaptive query execution (AQE) can split skewed digests.
    """
    schema = "digest bigint, doc_id bigint, start int, size int, back int"
    chunks = materialize_table(map_batches(texts, _chunk_texts, schema))
    first_in_text = chunks.frame.where("back = 0")
    sources = first_in_text.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"),
        min_by("start", "doc_id").alias("source_start"),
        count("*").alias("n"),
    )
    duplicate_digests = materialize_table(sources.where("n > 1").drop("n")).frame
    span_exprs = "start", "start + size AS end"
    cross_doc = first_in_text.join(duplicate_digests, "digest").where(
        "doc_id > source_id"
    )
    within_doc = chunks.frame.where("back > 0").selectExpr(
        "doc_id", "doc_id AS source_id", "-back AS shift", *span_exprs
    )
    return cross_doc.selectExpr(
        "doc_id", "source_id", "source_start - start AS shift", *span_exprs
    ).union(within_doc)


def _merge_adjacent_chunks(duplicate_chunks: DataFrame) -> DataFrame:
    """Merge contiguous chunks with the same source and shift into runs, with an extension limit for each end."""
    match_keys = ["doc_id", "source_id", "shift"]
    match_window = Window.partitionBy(*match_keys).orderBy("start")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    flagged = duplicate_chunks.repartition("doc_id").withColumn(
        "after_gap", col("start") > lag("end").over(match_window)
    )
    with_run_ids = flagged.withColumn("run", count_if("after_gap").over(match_window))
    runs = with_run_ids.groupBy(*match_keys, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )

    def compute_extension_limit(gap: Column) -> Column:
        max_bytes = lit(GUARANTEED_MATCH_BYTES)
        return greatest(
            least(gap, max_bytes), least(col("end") - col("start"), max_bytes)
        )

    # A run may extend by its own length or up to the run two positions away, keeping anchors proportional to text size.
    gap_before = col("start") - lag("end", 2).over(doc_window)
    gap_after = lead("start", 2).over(doc_window) - col("end")
    return runs.withColumns(
        {
            "room_before": compute_extension_limit(gap_before),
            "room_after": compute_extension_limit(gap_after),
        }
    ).drop("run")


def _build_anchors(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``doc_id`` and one ``anchor`` per run. Anchor size is bounded regardless of run or source length."""
    sources = prefilter_by_ids(
        texts, materialize_table(runs.selectExpr("source_id AS doc_id").distinct())
    )
    source = col("source")
    start = col("start") + col("shift")
    size = col("end") - col("start")
    prefix_size = least(start, "room_before")
    anchor = struct(
        "start",
        "end",
        xxhash64(source.substr(start + 1, size)).alias("digest"),
        source.substr(start - prefix_size + 1, prefix_size).alias("before"),
        source.substr(start + size + 1, col("room_after")).alias("after"),
    )
    return (
        sources.toDF("source_id", "source")
        .join(runs, "source_id")
        .select("doc_id", anchor.alias("anchor"))
    )


def _compute_spans_and_signatures(
    texts: DataFrame, anchors: DataFrame, min_words: int
) -> DataFrame:
    """Return each text's anchor-confirmed spans (``settled``) and the ``signatures`` of windows not contained in one."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            anchor_spans, signatures = [], []
            for data, doc_anchors in zip(
                batch["text"].to_pylist(), batch["anchors"].to_pylist()
            ):
                spans, version = list(
                    _find_long_duplicates(data, doc_anchors or [], min_words)
                ), _hash_text_version(data)
                anchor_spans.append([(version, *span) for span in spans])
                signatures.append(compute_signatures(data, min_words, spans))
            columns = [
                batch["doc_id"],
                pa.array(anchor_spans, _VERSIONED_SPANS_TYPE),
                pa.array(signatures, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, names=["doc_id", "settled", "signatures"])

    with_anchors = texts.join(
        anchors.groupBy("doc_id").agg(collect_list("anchor").alias("anchors")),
        "doc_id",
        "left",
    )
    schema = "doc_id bigint, settled array<struct<version: bigint, start: int, end: int>>, signatures array<bigint>"
    return map_batches(with_anchors, scan_batches, schema)


def _find_duplicate_windows(
    texts: DataFrame, signatures: DataFrame, anchor_spans: DataFrame, min_words: int
) -> DataFrame:
    """Return ``doc_id`` and ``span`` for each window that occurred earlier and is not contained in an anchor span.

    Only windows whose signature occurs more than once are hashed. Skipping windows inside ``anchor_spans`` is safe
    because they are never first occurrences.
    """

    def hash_candidate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            rows = batch.to_pylist()
            windows_by_doc = [
                digest_windows(
                    row["text"],
                    min_words,
                    _filter_spans_by_version(row["text"], row["spans"]),
                    np.array(row["wanted"]),
                )
                for row in rows
            ]
            starts, ends, digests, is_repeat = map(np.concatenate, zip(*windows_by_doc))
            row_ids = np.repeat(
                np.arange(len(batch)),
                [len(doc_windows[0]) for doc_windows in windows_by_doc],
            )
            versions = np.array([_hash_text_version(row["text"]) for row in rows])[
                row_ids
            ]
            columns = [
                digests,
                batch["doc_id"].take(row_ids),
                versions,
                *np.array([starts, ends], np.int32),
                is_repeat,
            ]
            yield pa.record_batch(
                columns, names=["digest", "doc_id", "version", "start", "end", "again"]
            )

    duplicate_signatures = materialize_table(
        signatures.groupBy("signature").count().where("count > 1").drop("count")
    ).frame
    grouped = (
        signatures.join(duplicate_signatures, "signature")
        .unionByName(anchor_spans, allowMissingColumns=True)
        .groupBy("doc_id")
    )
    aggregated = grouped.agg(
        collect_set("signature").alias("wanted"), collect_list("span").alias("spans")
    )
    candidates = materialize_table(aggregated.where("size(wanted) > 0"))
    candidate_texts = prefilter_by_ids(texts, candidates).join(
        candidates.frame, "doc_id"
    )
    schema = "digest bigint, doc_id bigint, version bigint, start int, end int, again boolean"
    windows = materialize_table(
        map_batches(candidate_texts, hash_candidate_windows, schema)
    ).frame
    first_in_text = windows.where("NOT again")
    sources = first_in_text.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), count("*").alias("n")
    )
    cross_doc = first_in_text.join(
        materialize_table(sources.where("n > 1").drop("n")).frame, "digest"
    )
    output_columns = "doc_id", struct("version", "start", "end").alias("span")
    return (
        cross_doc.where("doc_id > source_id")
        .select(*output_columns)
        .union(windows.where("again").select(*output_columns))
    )


def _hash_text_version(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def _filter_spans_by_version(data: bytes, spans: list[dict]) -> list[tuple[int, int]]:
    version = _hash_text_version(data)
    return [
        (span["start"], span["end"]) for span in spans if span["version"] == version
    ]


def _find_long_duplicates(
    data: bytes, anchors: list[dict], min_words: int
) -> Iterator[tuple[int, int]]:
    """Verify and extend a text's anchors, yielding the spans that meet the byte or word threshold."""
    extended_spans = {
        _extend_span(
            data,
            anchor["start"],
            anchor["end"],
            anchor["before"][::-1],
            anchor["after"],
        )
        for anchor in anchors
        if xxhash.xxh64_intdigest(data[anchor["start"] : anchor["end"]], _SEED)
        == anchor["digest"] % 2**64
    }
    for start, end in extended_spans:
        if end - start >= BYTE_WINDOW_SIZE or len(data[start:end].split()) >= min_words:
            yield start, end


def _merge_spans(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and trim them to word and character boundaries."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [_extend_span(data, start, end, b"", b"") for start, end in merged]


def _extend_span(
    data: bytes,
    start: int,
    end: int,
    reversed_left_context: bytes,
    right_context: bytes,
) -> tuple[int, int]:
    """Extend a span in both directions while it matches the context around its source.

    Then trim it to a word boundary in both texts, or to a UTF-8 character boundary if there is no whitespace nearby.
    """
    n_left = len(
        commonprefix(
            [
                data[max(0, start - GUARANTEED_MATCH_BYTES) : start][::-1],
                reversed_left_context,
            ]
        )
    )
    n_right = len(
        commonprefix([data[end : end + GUARANTEED_MATCH_BYTES], right_context])
    )
    start, end = start - n_left, end + n_right
    preceding = (
        data[max(0, start - 1) : start] + reversed_left_context[n_left : n_left + 1]
    )
    following = data[end : end + 1] + right_context[n_right : n_right + 1]
    if preceding.strip() and (
        partial_word := _WORD_SUFFIX_PATTERN.match(data, start, end)
    ):
        start = partial_word.end()
    if following.strip() and (
        partial_word := _WORD_SUFFIX_PATTERN.match(
            data[max(start, end - WORD_BYTES) : end][::-1]
        )
    ):
        end -= partial_word.end() - 1
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _remove_spans(
    data: bytes, spans: list[tuple[int, int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove the byte spans and return the remaining text with each span's start and length in characters."""
    offsets = [0, *(offset for span in spans for offset in span), len(data)]
    parts = [data[start:end] for start, end in zip(offsets, offsets[1:])]
    lengths = [len(part.decode(errors="replace")) for part in parts]
    return b"".join(parts[::2]), list(
        zip(np.cumsum(lengths)[::2].tolist(), lengths[1::2])
    )
