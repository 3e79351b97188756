import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgermatch.llm import packing
from ledgermatch.llm.tokens import read_tokenizer
from ledgermatch.sources.scratch import materialize
from tests.llm.support import BENCHMARK_SCHEMA, documents, generate_text, table
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text("item", 15)


def write_corpus(spark, corpus_dir, rows) -> str:
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    table(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = [
        (doc_id, generate_text(doc_id, 200, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 5)
    ] + [(None, generate_text("no id", 50))]
    unknown_language = [(20, None, "aa"), (21, "", "aa"), (22, "12 34", "bb")]
    duplicates = [(30, clean[0][1].upper(), "aa"), clean[1]]
    contaminated = [(40, f"{generate_text(40, 30)} {BENCHMARK_ITEM}", "aa")]
    with_pii = [
        (50, f"{generate_text(50, 30)} ann@example.org", "aa")
    ]  # Synthetic email address
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*clean, *unknown_language, *duplicates, *contaminated, *with_pii],
    )
    redacted = [*clean, (50, f"{generate_text(50, 30)} [email]")]
    expected_by_stage = [
        [*clean, *duplicates, *contaminated, *with_pii],
        [*clean, *contaminated, *with_pii],
        [*clean, *with_pii],
        redacted,
    ]
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id", "text").collect(), [row[:2] for row in expected]
        )
    tokenizer = Tokenizer.from_str(read_tokenizer(packing.TOKENIZER))
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
        .select("doc_id", "length")
        .collect()
    )
    assert_same_rows(
        pieces, [(row[0], len(tokenizer.encode(row[1]).ids) + 1) for row in redacted]
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(spark, tmp_path, [(1, "dropped"), (2, "kept")])
    output_dir = tmp_path / "output"
    calls = []

    def make_filter_stage(condition):
        def stage(spark, docs_df, sf_dir):
            calls.append(condition)
            return docs_df.filter(condition)

        return stage

    first_stage = ("first", make_filter_stage("doc_id > 1"))
    failing_condition = "assert_true(doc_id < 0, 'stopped') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage(failing_condition))],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    assert [path.name for path in output_dir.glob("*.parquet")] == ["first.parquet"]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, ("second", make_filter_stage("true"))]
    )
    assert corpus_pipeline.run(spark, corpus_dir, output_dir).select(
        "doc_id", "text"
    ).collect() == [(2, "kept")]
    assert calls == ["doc_id > 1", failing_condition, "true"]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert packed_df.columns[:2] == ["doc_id", "piece"] and packed_df.collect() == []
