import pytest

import corpus_pipeline
from tastemap.llm import bpe, language
from tastemap.llm.tables import SCHEMAS
from tests.llm.support import CLASHING_NAMES, random_text
from tests.support import collect_sorted_rows, write_parquet

# Synthetic languages with disjoint alphabets.
LETTERS = {"aa": "abcdefghijklm", "bb": "nopqrstuvwxyz"}


def write_corpus(data_dir, rows, benchmark_items):
    schema = ", ".join(
        [SCHEMAS["documents"], *(f"`{name}` string" for name in CLASHING_NAMES)]
    )
    full_rows = [
        (doc_id, text, lang, None, text and len(text) or None, *CLASHING_NAMES)
        for doc_id, text, lang in rows
    ]
    write_parquet(data_dir / "documents.parquet", full_rows, schema)
    write_parquet(data_dir / "benchmark.parquet", benchmark_items, SCHEMAS["benchmark"])
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passages = {seed: random_text(seed, 100, LETTERS["aa"]) for seed in range(6)}
    benchmark_text = random_text(10, 20, LETTERS["bb"])
    long_text = random_text(11, 170_000, LETTERS["bb"][:4])
    rows = [
        *[(1, passages[0], "aa")] * 2,
        (2, None, "aa"),
        (3, "", None),
        (4, "12 34 !", "bb"),
        (5, f"{passages[0]} added", "aa"),
        (6, f"{passages[1]} {passages[2]}", None),
        (7, f"{passages[3]} {passages[2]} {passages[4]}", "aa"),
        (8, passages[2], "aa"),
        (9, f"{passages[5]} {benchmark_text}", "aa"),
        (10, long_text, "bb"),
        (None, passages[0], "aa"),
    ]
    data_dir = write_corpus(tmp_path, rows, [(1, benchmark_text), (2, None)])
    source = docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [
        [1, 1, 5, 6, 7, 8, 9, 10],
        [1, 6, 7, 8, 9, 10],
        [1, 6, 7, 9, 10],
        [1, 6, 7, 10],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        result = collect_sorted_rows(docs)
        assert docs.dtypes == source.dtypes
        assert [row[0] for row in result] == [None, *expected_ids]
        assert all(
            row[4] == len(row[1]) and list(row[5:]) == CLASHING_NAMES for row in result
        )

    decoded = bpe.decode(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    expected_texts = {
        None: passages[0],
        1: passages[0],
        6: f"{passages[1]} {passages[2]}",
        7: f"{passages[3]}  {passages[4]}",
        10: long_text,
    }
    assert collect_sorted_rows(decoded.select("doc_id", "decoded", "round_trip")) == [
        (*row, True) for row in expected_texts.items()
    ]


def test_handles_empty_corpus_and_skips_completed_stages_on_resume(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(tmp_path, [], [])
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(bpe, "round_trip", None)
        corpus_pipeline.run_pipeline(spark, data_dir, output_dir)
    monkeypatch.setattr(language, "fit", None)
    result = corpus_pipeline.run_pipeline(spark, data_dir, output_dir)
    assert result.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
    assert result.collect() == []
