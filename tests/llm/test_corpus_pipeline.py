"""Tests for the pipeline, using a synthetic corpus with a test case for each stage."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditroll.llm.tables import LABELS_SCHEMA, read_documents
from creditroll.llm.tokens import count_text_tokens
from creditroll.runtime.scratch import materialise
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    table,
    apply_random_edits,
)


def write_data_dir(spark, data_dir, texts, labels):
    create_documents_df(spark, list(texts.values()), texts).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    texts = {n: generate_text(rng, 60) + " you idiot" * (n < 20) for n in range(80)}
    texts |= {
        100: f"{generate_text(rng, 30)} 1d10t",
        101: texts[50],
        102: f"{texts[51]}\nits own line",
        103: texts[52].replace(" ", "\n", 30),
        104: "write to someone@example.com",
        105: None,
    }
    data_dir = write_data_dir(
        spark, tmp_path, texts, [(n, 1, int(n < 20)) for n in range(80)]
    )
    docs = read_documents(spark, data_dir).withColumn("n_removed_lines", F.lit("clash"))
    input_dtypes, retained, dropped = docs.dtypes, texts, {}
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs = materialise(stage(spark, docs, data_dir))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars <> length(text)").isEmpty()
        )
        previous, retained = retained, collect_by_doc_id(docs, "text")
        dropped[name] = previous.keys() - retained.keys()

    toxic_ids = {*range(20), 100}
    assert dropped == {
        "toxicity": toxic_ids,
        "line_dedup": {101},
        "near_dedup": {103},
        "pii": set(),
    }
    changed = {
        doc_id: text for doc_id, text in retained.items() if text != texts[doc_id]
    }
    assert changed == {102: "its own line", 104: "write to <EMAIL>"}
    token_counts = collect_by_doc_id(
        docs.withColumn("n_tokens", count_text_tokens("text") + 1), "n_tokens"
    )
    assert collect_by_doc_id(pack(spark, docs, data_dir), "n_tokens") == token_counts
    assert (
        collect_by_doc_id(corpus_pipeline.run(spark, data_dir), "n_tokens")
        == token_counts
    )


def test_removes_near_duplicate_including_edited_lines(spark, tmp_path):
    rng = Random(2)
    lines = [generate_text(rng, 50) for _ in range(12)]
    edited = [apply_random_edits(rng, line, n % 3) for n, line in enumerate(lines)]
    texts = {1: "\n".join(lines), 2: "\n".join(edited)}
    packed = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, texts, []), tmp_path / "out"
    )
    assert collect_by_doc_id(
        spark.read.parquet(f"{tmp_path}/out/line_dedup"), "text"
    ) == {1: texts[1]}
    assert list(collect_by_doc_id(packed, "n_tokens")) == [1]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, {}, [])).collect()
        == []
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_counts = []

    def drop_first(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise OSError("Made-up failure")
        return docs.orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_first), ("two", drop_first)]
    )
    data_dir = write_data_dir(spark, tmp_path, {1: "a", 2: "b", 3: "c"}, [])
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, data_dir, tmp_path / "out")
    assert collect_by_doc_id(
        corpus_pipeline.run(spark, data_dir, tmp_path / "out"), "text"
    ) == {3: "c"}
    assert input_counts == [3, 2, 2]
