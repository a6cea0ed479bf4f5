"""Queries that take ``(spark, data_dir)`` and apply each operator to a full table in a corpus directory.

The SQL statements are simple DuckDB reference implementations; the tests check that the results match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
)

from tastemap.llm import bpe, chat, language, token_files, vector_search, warc
from tastemap.llm.decontamination import flag_leaks
from tastemap.llm.licenses import scan_licenses
from tastemap.llm.near_dedup import find_near_duplicates
from tastemap.llm.reply_trees import to_reply_chains
from tastemap.llm.substring_dedup import remove_duplicate_substrings
from tastemap.llm.tables import read_corpus_table
from tastemap.runtime.scratch import materialize_table, scratch_path


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column | str) -> Column:
    return sha2(text, 256)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document."""
    return scan_licenses(_read_texts(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words from each document, and report the removed spans."""
    return remove_duplicate_substrings(_read_texts(spark, data_dir))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id divisible by 100, return the top 10 other embeddings by inner product after quantization."""
    vectors = vector_search.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return vector_search.search(
        vector_search.build_index(vectors), vectors.where("vec_id % 100 = 0"), k=10
    )


LARGEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(_read_texts(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    token_files.write_token_files(_read_texts(spark, data_dir), output_dir, end_id=0)
    stored_docs = token_files.read_token_files(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain benchmark items, and report the matching items."""
    return flag_leaks(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def digest_formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return sizes and digests of the turns and the loss span text."""
    formatted = chat.format_conversations(to_reply_chains(conversations))
    parsed = formatted.select(
        "conv_id",
        chat.parse_turns(col("formatted")).alias("turns"),
        array_join(
            chat.extract_masked_texts(col("formatted"), col("loss_spans")), ""
        ).alias("trained"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        _sha256("trained").alias("loss_sha256"),
        "formatted_chars",
    )


TURN_DIGESTS_SQL = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS lines,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM joined
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third of the corpus marked ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~is_held_out))
    return language.identify_language(
        docs.select("doc_id", is_held_out.alias("held_out"), "text"), model
    ).drop("text")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, read them back, and return payload sizes and digests with revisits resolved.

    Each row of ``pages`` produces one output row, even if it or its revisit target is duplicated.
    """
    output_dir = scratch_path(spark, "archives")
    warc.write_pages(read_corpus_table(spark, data_dir, "pages"), output_dir)

    def read_records(record_type: str, columns: str) -> DataFrame:
        schema = f"record_type string, page_id bigint, {columns}"
        return warc.read_warc(
            spark, output_dir, schema, where=col("record_type") == record_type
        )

    with_stats = read_records(
        "response", "record_id string, payload binary"
    ).withColumns(
        {"payload_bytes": length("payload").cast("bigint"), "sha1": sha1("payload")}
    )
    with_digest = with_stats.withColumn(
        "payload_digest", warc.sha1_to_base32(col("sha1"))
    ).drop("payload", "sha1")
    responses = materialize_table(with_digest).frame
    targets = responses.selectExpr(
        "record_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    ).distinct()
    revisits = read_records("revisit", "refers_to string").withColumnRenamed(
        "refers_to", "record_id"
    )
    all_pages = responses.unionByName(
        revisits.join(targets, "record_id"), allowMissingColumns=True
    )
    return all_pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 80 percent."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=4, percent=80
    )


SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
