"""From raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output
of the previous stage. All stages except the last preserve the columns of ``docs``. Every stage handles nulls, empty
or long texts, duplicate rows, extra columns and empty input; see the operators' docstrings for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tastemap.llm import bpe, decontamination, language, near_dedup, substring_dedup
from tastemap.llm.tables import read_corpus_table
from tastemap.runtime.files import claim_or_resume, write_once
from tastemap.runtime.scratch import releasing_tables, scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents, then drop texts with no letters or low confidence."""
    return language.filter_by_language_confidence(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping each group's smallest id."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of passages of 50 words or more, drop documents left blank and recompute ``n_chars``."""
    deduped_df = substring_dedup.deduplicate_and_drop_blank(docs, min_words=50)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's ``benchmark`` table."""
    return decontamination.drop_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the token ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text)."""
    return bpe.round_trip(docs.select("doc_id", "text")).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on the corpus's ``documents`` table, checkpointing each result as Parquet.

    Results are written to ``output_dir/<stage>``, by default in the shared scratch directory. Rerunning an
    interrupted pipeline with the same ``output_dir`` skips the completed stages.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    claim_or_resume(spark, output_dir, {"job": "corpus_pipeline", "corpus": sf_dir})
    for name, stage in STAGES:
        with releasing_tables():
            write_once(
                spark,
                f"{output_dir}/{name}",
                lambda path: stage(spark, docs, sf_dir).write.parquet(path),
            )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder, or that of a stopped run")
    options = parser.parse_args()
    encoded = run_pipeline(
        SparkSession.builder.getOrCreate(), options.corpus, options.output
    )
    print(
        encoded.selectExpr(
            "to_json(struct(count(*) AS n_documents, sum(n_tokens) AS n_tokens))"
        ).first()[0]
    )
