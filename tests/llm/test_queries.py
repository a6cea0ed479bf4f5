"""Validate each built-in corpus query on the sample tables against an independent reference."""

import base64
import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from tastemap.llm import bpe, queries
from tastemap.llm.tables import SCHEMAS, read_corpus_table
from tastemap.llm.vocabulary import read_ranks, get_tokenizer_path
from tests.llm.test_bpe import make_reference_encoder
from tests.llm.test_substring_dedup import brute_force_remove_repeats
from tests.llm.test_token_files import expected_documents
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    sql_rows,
    write_parquet,
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sql_rows(sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_top_k, queries.LARGEST_INNER_PRODUCTS_SQL),
        (queries.near_duplicate_groups, queries.SHINGLE_COMPONENTS_SQL),
    ],
    ids=["inner products", "shingle components"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_same_table(
        query(spark, sample_dir).toArrow(), run_sql(sample_dir, statement)
    )


def test_license_scan(spark, sample_dir, texts):
    licensed_docs = (
        queries.license_scan(spark, sample_dir)
        .where("license IS NOT NULL")
        .select("doc_id")
    )
    assert (
        collect_sorted_rows(licensed_docs)
        == [
            (doc_id,)
            for doc_id, text in texts.items()
            if "icense" in text or "rights reserved" in text
        ]
        != []
    )


def test_substring_dedup(spark, sample_dir, texts):
    deduplicated_texts = [
        text
        for _, text in collect_sorted_rows(
            queries.substring_dedup(spark, sample_dir).select("doc_id", "text")
        )
    ]
    words = [text.split() for text in deduplicated_texts]
    assert list(brute_force_remove_repeats(deduplicated_texts)) == words
    # Adjacent short duplicate spans may be removed together, but words outside a duplicate span must be kept.
    lower_bounds, upper_bounds = (
        list(brute_force_remove_repeats(texts.values(), size)) for size in (3, 50)
    )
    assert all(
        Counter(lower) <= Counter(actual) <= Counter(upper)
        for lower, actual, upper in zip(lower_bounds, words, upper_bounds, strict=True)
    )
    assert (
        np.mean([actual == upper for actual, upper in zip(words, upper_bounds)]) >= 0.95
    )


def test_bpe_round_trip(spark, sample_dir, texts):
    encode = make_reference_encoder(read_ranks(get_tokenizer_path(bpe.RANKS_FILE)))
    encoded = ((doc_id, encode(text), text) for doc_id, text in texts.items())
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == expected


def test_token_file_round_trip(spark, sample_dir, texts):
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4")))
        for row in expected_documents(texts.items(), 0)
    ]
    assert (
        collect_sorted_rows(queries.token_file_round_trip(spark, sample_dir))
        == expected
    )


def test_benchmark_decontamination(spark, sample_dir, texts):
    items = sql_rows(sample_dir, "SELECT item_id, text FROM benchmark ORDER BY item_id")
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in texts.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        collect_sorted_rows(
            queries.benchmark_decontamination(spark, sample_dir).select(
                "doc_id", "item_ids"
            )
        )
        == expected
    )


def test_digest_formatted_chats(spark, sample_dir):
    digests = queries.digest_formatted_chats(
        read_corpus_table(spark, sample_dir, "conversations")
    )
    assert_same_table(
        digests.drop("formatted_chars").toArrow(),
        run_sql(sample_dir, queries.TURN_DIGESTS_SQL),
    )


def test_language_id(spark, sample_dir):
    labels = dict(sql_rows(sample_dir, "SELECT doc_id, lang FROM documents"))
    result = queries.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.95
    )


def test_warc_round_trip(spark, sample_dir, tmp_path):
    rows = sql_rows(
        sample_dir,
        "FROM pages UNION ALL SELECT -1 - page_id, url, html FROM pages WHERE page_id % 3 = 0",
    )
    write_parquet(tmp_path / "pages.parquet", rows, SCHEMAS["pages"])
    pages = sql_rows(
        tmp_path,
        "SELECT page_id, encode(html), max(page_id) OVER (PARTITION BY html) FROM pages",
    )
    expected = [
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        + (("response", None) if page_id == canonical_id else ("revisit", canonical_id))
        for page_id, html, canonical_id in sorted(pages)
    ]
    assert (
        collect_sorted_rows(queries.warc_round_trip(spark, str(tmp_path))) == expected
    )


def test_duplicate_pages_do_not_fan_out_revisit_records(spark, tmp_path):
    # Synthetic pages. The canonical page for the shared payload appears three times.
    rows = [
        *[(9, "https://example.org/9", "same")] * 3,
        *[(2, None, "same")] * 2,
        (1, None, "same"),
    ]
    write_parquet(
        tmp_path / "pages.parquet",
        [*rows, (3, None, None), (4, None, "")],
        SCHEMAS["pages"],
    )
    assert collect_sorted_rows(
        queries.warc_round_trip(spark, str(tmp_path)).drop("payload_digest")
    ) == [
        (1, 4, "revisit", 9),
        *[(2, 4, "revisit", 9)] * 2,
        (3, 0, "revisit", 4),
        (4, 0, "response", None),
        *[(9, 4, "response", None)] * 3,
    ]
