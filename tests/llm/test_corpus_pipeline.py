"""End-to-end corpus pipeline tests using synthetic low-quality, toxic and duplicate documents."""

import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import WORD_TOKENIZER, apply_random_edits, generate_prose

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_stages_filter_expected_documents_and_pack_the_rest(
    spark, table, library_ids, tmp_path
):
    rng = random.Random(1)
    clean = {doc_id: generate_prose(rng, rng.randint(100, 900)) for doc_id in range(80)}
    clean |= {None: generate_prose(rng, 300), 80: generate_prose(rng, 120_000)}
    low_quality = {
        100: None,
        101: "",
        102: "echo " * 50,
        103: generate_prose(rng, 99).replace(" ", "### "),
    }
    toxic = {200: f"{generate_prose(rng, 150)} You idiot. I will hurt you."}
    duplicates = {300: clean[3], 301: apply_random_edits(rng, clean[4], 1)}
    documents_df = table(
        [*(clean | low_quality | toxic | duplicates).items(), (5, clean[5])]
    )
    labels = [(doc_id, 1, 0) for doc_id in clean] + [(103, 0, 0), (None, None, None)]
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    table(labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    sequences = corpus_pipeline.run(
        spark, str(tmp_path), target=f"{tmp_path}/out"
    ).collect()
    expected_by_stage = {
        "quality": clean | toxic | duplicates,
        "toxicity": clean | duplicates,
        "near_duplicates": clean,
    }
    for stage, expected in expected_by_stage.items():
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert stage_df.columns == documents_df.columns
        assert dict(stage_df.select("doc_id", "text").collect()) == expected
    token_counts = Counter()
    for row in sequences:
        for doc_id, length in zip(row.doc_ids, row.lengths):
            token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(library_ids(WORD_TOKENIZER, text)) + 1
        for doc_id, text in clean.items()
    }


def test_resumes_after_failure_and_recomputes_on_new_input(
    spark, table, tmp_path, monkeypatch
):
    table([(1, "one")]).write.parquet(f"{tmp_path}/documents.parquet")
    table([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    calls = []

    def flaky_stage(spark, documents_df, input_dir):
        calls.append(documents_df)
        return documents_df.where(
            F.assert_true(F.lit(len(calls) != 2), "lost").isNull()
        )

    def run_pipeline():
        return corpus_pipeline.run(
            spark, str(tmp_path), target=f"{tmp_path}/out"
        ).count()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        run_pipeline()
    assert (run_pipeline(), run_pipeline(), len(calls)) == (1, 1, 3)
    table([(2, "two")]).write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    assert (run_pipeline(), len(calls)) == (2, 5)


def test_empty_corpus_returns_no_sequences(spark, table, tmp_path):
    table([]).write.parquet(f"{tmp_path}/documents.parquet")
    table([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
