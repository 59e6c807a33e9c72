"""Test that incremental token counts match a full re-encoding of the edited texts."""

import random

import pytest
from pyspark.sql import functions as F

from estate_analytics.llm.queries import edited_token_counts, stored_token_trees
from estate_analytics.llm.token_counts import apply_edits, count_tokens
from estate_analytics.llm.tokenizer import tokenizer_path
from tests.llm.texts import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    generate_prose,
    read_parquet_rows,
)

EDITS_TYPE = "array<struct<start: long, deleted: long, inserted: string>>"
DOCUMENTS_SCHEMA = f"doc_id long, text string, edits {EDITS_TYPE}"
INSERTED_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "\n",
    "x",
    "'s",
    "7",
    " ",
    "́",
    "😀 <|endoftext|>",
]


def random_edits(rng: random.Random, text_length: int) -> list[tuple | None]:
    def generate_edit() -> tuple:
        inserted = (
            generate_prose(rng, 150)
            if rng.random() < 0.05
            else rng.choice(INSERTED_TEXTS)
        )
        return (
            rng.randint(-2, text_length + 2),
            rng.choice([None, -1, 0, 1, 2, 9, 300]),
            inserted,
        )

    return [None, (None, 1, "skipped"), *[generate_edit() for _ in range(40)]]


def after(text: str | None, edits: list[tuple | None] | None) -> str:
    text = text or ""
    for start, deleted, inserted in (
        edit for edit in edits or () if edit and edit[0] is not None
    ):
        stop = start + max(deleted or 0, 0)
        text = text[: max(start, 0)] + (inserted or "") + text[max(stop, 0) :]
    return text


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_stored_trees_update_across_two_edit_batches(
    spark, table, odd, library_ids, tmp_path, name
):
    rng, path = random.Random(1), tokenizer_path(name)
    texts = dict(odd) | {1000: "untouched"}
    edits = {doc_id: random_edits(rng, len(text or "")) for doc_id, text in odd} | {
        1000: None
    }
    documents_df = table(
        [(*row, edits[row[0]]) for row in [*odd, (1000, "untouched")]], DOCUMENTS_SCHEMA
    )
    apply_edits(count_tokens(documents_df, path), path).write.parquet(
        str(tmp_path / "trees")
    )
    stored_df = spark.read.parquet(str(tmp_path / "trees"))
    assert stored_df.count() == len(odd) + 1
    for row in stored_df.collect():
        assert row.text == after(texts[row.doc_id], edits[row.doc_id])
        assert row.previous_tokens == len(library_ids(name, texts[row.doc_id]))
        assert row.n_tokens == len(library_ids(name, row.text))
    for row in apply_edits(
        stored_df.join(documents_df.select("doc_id", "edits"), "doc_id"), path
    ).collect():
        assert row.text == after(texts[row.doc_id], (edits[row.doc_id] or []) * 2)
        assert (row.n_tokens, row.char_sums[1]) == (
            len(library_ids(name, row.text)),
            len(row.text),
        )


def test_edit_reencodes_only_nearby_text_even_after_large_insertion(table):
    rng = random.Random(2)
    path = tokenizer_path(BYTE_TOKENIZER)
    text = generate_prose(rng, 20_000)
    small_edit = (50_000, 3, "new")
    documents_df = table(
        [(1, text, [small_edit]), (2, "short", [(2, 0, text), small_edit])],
        DOCUMENTS_SCHEMA,
    )
    first, second = (
        apply_edits(count_tokens(documents_df, path), path).orderBy("doc_id").collect()
    )
    assert first.encoded_chars < 300 and second.encoded_chars < len(text) + 300


def test_recounts_sample_documents_from_stored_trees(
    spark, corpus, library_ids, target
):
    stored_token_trees(spark, corpus, target=target)
    edits = F.expr(
        "array(named_struct('start', 9, 'deleted', 4, 'inserted', ' and so on'))"
    )

    counts = edited_token_counts(
        spark.read.parquet(target).withColumn("edits", edits)
    ).collect()

    def compute_expected_counts(row: dict) -> tuple:
        texts = row["text"], after(row["text"], [(9, 4, " and so on")])
        return row["doc_id"], *[
            len(library_ids(BYTE_TOKENIZER, text)) for text in texts
        ]

    documents = read_parquet_rows(corpus, "documents")
    assert sorted(row[:3] for row in counts) == sorted(
        map(compute_expected_counts, documents)
    )


def test_empty_input_returns_no_counts(table):
    path = tokenizer_path(BYTE_TOKENIZER)
    assert (
        apply_edits(count_tokens(table([], DOCUMENTS_SCHEMA), path), path).collect()
        == []
    )
