"""Tests for cross-entropy difference scoring against in-memory reference n-gram models."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from estate_analytics.llm import lm_scoring
from estate_analytics.llm.lm_scoring import NgramSettings, cross_entropy_difference
from estate_analytics.llm.queries import domain_scores
from tests.llm.brute_force import ngram_losses, split_words
from tests.llm.texts import read_parquet_rows


@pytest.mark.parametrize(
    ("order", "targets", "fan_out"),
    [(1, 60, 512), (2, 60, 512), (4, 1010, 3), (2, -99, 4)],
)
def test_edge_case_losses_match_reference_across_blocks_and_fan_outs(
    table, odd, monkeypatch, order, targets, fan_out
):
    monkeypatch.setattr(lm_scoring, "FAN_OUT", fan_out)
    rng = random.Random(1)
    rows = [row for row in odd if "İ" not in (row[1] or "")]
    rows += [(1000 + n, " ".join(rng.choices("abC", k=n))) for n in range(25)]
    ids, texts = zip(*rows)
    target_mask = [doc_id is not None and doc_id < targets for doc_id in ids]
    target_losses = dict(zip(ids, ngram_losses(texts, target_mask, order, 5.0, 0.2)))
    background_losses = dict(
        zip(ids, ngram_losses(texts, [True] * len(rows), order, 5.0, 0.2))
    )

    settings = NgramSettings(order, 5.0, 0.2)
    in_target = F.col("doc_id") < targets
    actual = cross_entropy_difference(
        table(rows), in_target, settings, block_bytes=20_000
    ).collect()
    assert len(actual) == len(rows)
    for doc_id, n_tokens, *losses in actual:
        assert n_tokens == len(split_words(dict(rows)[doc_id])) + 1
        expected = (
            target_losses[doc_id],
            background_losses[doc_id],
            target_losses[doc_id] - background_losses[doc_id],
        )
        assert losses == pytest.approx(expected, abs=1e-9)


def test_domain_scores_match_reference_and_are_lower_for_high_quality_documents(
    spark, corpus
):
    scores = {row.doc_id: row.score for row in domain_scores(spark, corpus).collect()}
    labels = read_parquet_rows(corpus, "labels")
    low_quality, high_quality = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == q] for q in (0, 1)
    )
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(corpus, "documents")
    }
    target_ids = {row["doc_id"] for row in labels if row["quality"] == 1}
    target_losses, background_losses = (
        ngram_losses(
            list(texts.values()), [doc_id in ids for doc_id in texts], 2, 100.0, 0.1
        )
        for ids in (target_ids, texts)
    )
    assert scores == pytest.approx(
        dict(zip(texts, np.subtract(target_losses, background_losses))), abs=1e-9
    )
    assert np.less.outer(high_quality, low_quality).mean() > 0.75


def test_empty_input_returns_no_scores_and_single_null_text_scores_zero(table):
    assert cross_entropy_difference(table([]), F.lit(True)).collect() == []
    assert cross_entropy_difference(table([(1, None)]), F.lit(True)).collect() == [
        (1, 1, 0, 0, 0)
    ]
