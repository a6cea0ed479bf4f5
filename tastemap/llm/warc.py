"""Read WARC archives and write web pages as WARC files."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    spark_partition_id,
    struct,
    substring,
    translate,
    when,
)

from tastemap.llm.warc_source import DEFAULT_SCHEMA, WarcDataSource
from tastemap.operators.joins import broadcast_if_small
from tastemap.runtime.files import qualify_path, require_new_path
from tastemap.runtime.scratch import materialize_table

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

# The base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Estimated size of one digest and its record ID in a broadcast hash table.
_ORIGINAL_BYTES = 768


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = DEFAULT_SCHEMA,
    where: Column | str = "true",
) -> DataFrame:
    """Read records from an archive, or from all archives under a directory. See ``warc_source`` for the columns.

    Header predicates in ``where`` are pushed down to the scan, which skips the content of non-matching records.
    Missing headers are null, and a directory with no archives yields no rows. A corrupt file fails the job with an
    error that names the file.
    """
    _register_data_source(spark)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("min_partitions", spark.sparkContext.defaultParallelism)
    )
    # Spark 4.1 applies the filters last pushed down to a loaded Python source to every other use of that source.
    # A non-deterministic filter blocks further pushdown, so the result is safe to reuse and filter.
    return (
        reader.load(qualify_path(spark, path))
        .where(where)
        .where(spark_partition_id() >= 0)
    )


def write_pages(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compress: bool = True,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory, deduplicating payloads.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the page with the highest ID is written as the
    response record and the rest as revisit records that refer to it. The ID is stored in the ``Page-Id`` header.

    Null ``html`` becomes an empty payload, and HTML is never truncated. A null ``url`` becomes ``about:blank``. A page
    with a null ID has no ``Page-Id`` header and sorts lowest. Identical rows produce identical records. Empty input
    produces a directory with no archives. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    require_new_path(spark, output_dir)
    captures_df = pages_df.select(
        "page_id",
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    captures_df = captures_df.withColumn(
        "record_id", _make_record_id(concat_ws(" ", "page_id", "sha1", "url"))
    )

    # Shuffle digests rather than payloads. Partial aggregation collapses duplicates within each task.
    grouped = captures_df.where(length("payload") >= min_revisit_bytes).groupBy("sha1")
    agg_df = grouped.agg(
        F.max(struct("page_id", "record_id", "url")).alias("original"),
        count("*").alias("copies"),
    )
    avg_url_bytes = expr("coalesce(avg(octet_length(original.url)), 0)")
    originals = materialize_table(
        agg_df.where("copies > 1").drop("copies"), url_bytes=avg_url_bytes
    )
    row_bytes = _ORIGINAL_BYTES + 2 * originals.totals["url_bytes"]
    joined_df = captures_df.join(
        broadcast_if_small(originals, row_bytes), "sha1", "left"
    )

    is_revisit = col("original.record_id") != col("record_id")
    http_header = concat(
        lit(_HTTP_HEAD), length("payload").cast("string"), lit("\r\n\r\n")
    ).cast("binary")
    date = lit(
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    records_df = joined_df.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        date.alias("date"),
        "url",
        "page_id",
        concat(lit("sha1:"), sha1_to_base32(col("sha1"))).alias("payload_digest"),
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        when(is_revisit, col("original.record_id")).alias("refers_to"),
        when(is_revisit, col("original.url")).alias("refers_to_url"),
        when(is_revisit, date).alias("refers_to_date"),
        lit("application/http; msgtype=response").alias("content_type"),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )
    _register_data_source(spark)
    records_df.write.format("warc").option("compress", compress).mode("append").save(
        qualify_path(spark, output_dir)
    )


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to the uppercase base32 encoding used in WARC files."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*groups), _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def _make_record_id(name: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries produce the same ID."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
