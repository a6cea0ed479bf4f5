"""Tests for reading and writing WARC files. All pages and records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StringType, StructField, StructType

from tastemap.llm.warc import read_warc, write_pages
from tastemap.llm.warc_format import RecordReader, decode_response, pack_record
from tastemap.llm.warc_source import DEFAULT_SCHEMA, WarcReader
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_clashing_columns
from tests.support import frame, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"

BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    random_text(1, 30_000).encode(),
    b"x",
    b"y" * 440,
]


def build_archive(layout):
    records = [
        pack_record({"Number": n}, block, layout == "sized")
        for n, block in enumerate(BLOCKS)
    ]
    data = b"".join(map(gzip.compress, records) if layout == "members" else records)
    return gzip.compress(data) if layout == "whole" else data


@pytest.mark.parametrize("layout", ["plain", "sized", "members", "whole"])
def test_reads_any_block_while_skipping_others(layout):
    for target_index, block in enumerate(BLOCKS):
        reader = RecordReader(io.BytesIO(build_archive(layout)))
        actual = [
            reader.block() if int(headers["number"]) == target_index else None
            for headers in reader
        ]
        assert actual == [
            block if n == target_index else None for n in range(len(BLOCKS))
        ]
    with pytest.raises(ValueError, match="ends inside"):
        list(RecordReader(io.BytesIO(build_archive(layout)[:20_000])))


def test_compressed_archives_are_standard_gzip():
    assert gzip.decompress(build_archive("sized")) == build_archive("plain")


def test_chunked_and_compressed_responses_are_decoded():
    header = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\nContent-Encoding:\r\n gzip\r\n\r\n"
    compressed = gzip.compress(b"the body")
    chunks = b"5;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    assert (
        decode_response(header + chunks)
        == decode_response(header + b"the body")
        == (404, b"the body")
    )
    assert decode_response(b"GET / HTTP/1.1\r\n\r\n") == (
        None,
        b"GET / HTTP/1.1\r\n\r\n",
    )


def test_files_are_packed_into_partitions_by_size(tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc.gz": 40,
        "c.warc": 40,
        "d.warc": 300,
        "e.warc.open": 5,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    schema = StructType([StructField("url", StringType())])
    partitions = WarcReader(
        {"path": f"file:{tmp_path}", "partition_bytes": "100"}, schema
    ).partitions()
    names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in partitions
    ]
    assert names == [["d.warc"], ["a.warc"], ["b.warc.gz", "c.warc"]]


def test_only_header_filters_are_pushed_down():
    schema = StructType(
        [StructField("url", StringType()), StructField("file", StringType())]
    )
    unsupported_filters = [
        ds.IsNotNull(("payload",)),
        ds.Not(ds.EqualTo(("file",), "a")),
        ds.EqualNullSafe(("url",), "a"),
    ]
    assert (
        WarcReader({"path": ""}, schema).pushFilters(
            [ds.StringContains(("url",), "a"), *unsupported_filters]
        )
        == unsupported_filters
    )


def test_filter_pushdown_matches_spark_and_skips_unneeded_payloads(spark, tmp_path):
    schema = "record_type string, url string, page_id bigint"
    rows = [
        ("response", "http://a.example/1", 1),
        ("revisit", "http://b.example/2", -2),
        ("warcinfo", None, None),
    ]
    records = [
        pack_record(
            {
                k: v
                for k, v in zip(["WARC-Type", "WARC-Target-URI", "Page-Id"], row)
                if v
            },
            BLOCKS[2],
            True,
        )
        for row in rows
    ]
    records[0] = records[0][:-5000] + bytes(5000)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    with pytest.raises((zlib.error, gzip.BadGzipFile)):
        gzip.decompress(b"".join(records))

    for condition in [
        "url NOT LIKE '%/1' AND page_id < 0",
        "page_id IS NULL",
        "record_type IN ('revisit', 'other')",
    ]:
        filtered_df = read_warc(
            spark, str(tmp_path), f"{schema}, payload binary", where=condition
        )
        assert collect_sorted_rows(filtered_df) == [
            (*row, BLOCKS[2])
            for row in collect_sorted_rows(frame(spark, rows, schema).where(condition))
        ]
    assert (
        collect_sorted_rows(read_warc(spark, str(tmp_path / "a.warc.gz"), schema))
        == rows
    )
    with pytest.raises(Exception, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(("min_bytes", "compress"), [(0, True), (2, False)])
def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, tight_limits, min_bytes, compress
):
    payloads = {
        n: (html or "").encode()
        for n, html in enumerate([*EDGE_CASE_TEXTS * 2, random_text(2, 200_000)], -3)
    }
    urls = [None, "http://a.example/\r\nWARC-Type: x"]
    rows = [(n, urls[n % 2], data.decode() or None) for n, data in payloads.items()]
    pages_df = with_clashing_columns(
        frame(spark, [*rows, rows[-1], (None, None, EDGE_CASE_TEXTS[6])], PAGE_SCHEMA)
    )
    write_pages(
        pages_df,
        str(tmp_path / "a b"),
        min_bytes,
        datetime(2025, 1, 2, tzinfo=timezone.utc),
        compress,
    )

    records = read_warc(
        spark, str(tmp_path / "a b"), f"{DEFAULT_SCHEMA}, page_id bigint"
    ).collect()
    records_by_id = {record.record_id: record for record in records}
    assert len(records) == len(rows) + 2
    assert {record.date for record in records} == {"2025-01-02T00:00:00Z"}
    assert {record.url for record in records} == {
        "about:blank",
        "http://a.example/%0D%0AWARC-Type: x",
    }
    for record in records:
        payload = payloads.get(record.page_id, EDGE_CASE_TEXTS[6].encode())
        duplicate_ids = [
            n
            for n, other in payloads.items()
            if other == payload and len(payload) >= min_bytes
        ]
        canonical_id = max(duplicate_ids, default=record.page_id)
        response = records_by_id[record.refers_to or record.record_id]
        assert (response.page_id, response.record_type, response.payload) == (
            canonical_id,
            "response",
            payload,
        )
        assert (
            record.payload_digest
            == f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        )
        if record.page_id != canonical_id:
            assert (record.record_type, record.payload) == ("revisit", b"")
            assert record.headers["warc-refers-to-target-uri"] == response.url


def test_loaded_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(build_archive("plain"))
    records_df = read_warc(spark, str(tmp_path), "number int")
    assert [
        df.count()
        for df in (
            records_df.where("number < 2"),
            records_df,
            records_df.where("number > 3"),
        )
    ] == [2, 5, 1]
    assert collect_sorted_rows(
        records_df.where("number < 1").union(records_df.where("number > 3"))
    ) == [(0,), (4,)]


def test_empty_output_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_pages(frame(spark, [], PAGE_SCHEMA), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).collect() == []
    with pytest.raises(FileExistsError):
        write_pages(frame(spark, [], PAGE_SCHEMA), str(tmp_path / "none"))
