"""Test rule statistics against brute-force counts and the isolation forest on synthetic data."""

import random

import numpy as np
import pytest

from estate_analytics.llm.isolation_forest import IsolationForest, average_path_length
from estate_analytics.llm.quality import SCORE_STEPS, assess_quality, drop_low_quality
from estate_analytics.llm.queries import (
    read_corpus_table,
    is_held_out,
    quality_verdicts,
)
from tests.llm.brute_force import compute_rule_counts
from tests.llm.texts import generate_prose, read_parquet_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_edge_case_statistics_match_brute_force(table, odd):
    rng = random.Random(1)
    repetitive_rows = [
        (1000 + n, " ".join(rng.choices("ab\n", k=n))) for n in range(60)
    ]
    boundary_rows = [
        (2000 + n, "a b c d e " * 2 + " ".join(map(str, range(n)))) for n in (39, 40)
    ]
    rows = [*odd, *repetitive_rows, *boundary_rows]
    verdicts = assess_quality(
        table(rows), table([(None, 1), (1, None)], LABELS_SCHEMA)
    ).collect()
    assert len(verdicts) == len(rows)
    for row in verdicts:
        assert (
            compute_rule_counts(dict(rows)[row.doc_id]).items() <= row.asDict().items()
        )
        assert not (row.kept and row.base_failed)
    assert [row.base_failed for row in verdicts if row.doc_id in (2039, 2040)] == [
        True,
        False,
    ]


def test_drops_unseen_noise_types_and_keeps_long_prose(table):
    rng = random.Random(2)
    clean_texts = [generate_prose(rng, rng.randint(30, 600)) for _ in range(200)] + [
        generate_prose(rng, 20_000)
    ]
    noisy_texts = [generate_prose(rng, 100).replace(" ", " | ") for _ in range(5)]
    unseen_noisy_texts = [
        generate_prose(rng, 100).upper(),
        generate_prose(rng, 100).replace(" ", "?! "),
    ]
    labels = [(doc_id, 1) for doc_id in range(150)] + [
        (len(clean_texts) + n, 0) for n in range(3)
    ]
    documents_df = table(
        list(enumerate(clean_texts + noisy_texts + unseen_noisy_texts))
    )
    filtered_df = drop_low_quality(documents_df, table(labels, LABELS_SCHEMA))
    assert filtered_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean_texts))
    )


def test_accuracy_on_held_out_labels(spark, corpus):
    labels_df = read_corpus_table(spark, corpus, "labels")
    verdicts_df = assess_quality(
        read_corpus_table(spark, corpus, "documents"), labels_df.where(~is_held_out())
    )
    predictions = (
        verdicts_df.where("not base_failed")
        .join(labels_df.where(is_held_out()), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in predictions]) >= 0.98


def test_query_computes_statistics_for_every_document(spark, corpus):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(corpus, "documents")
    }
    rows = {
        row.doc_id: row.asDict() for row in quality_verdicts(spark, corpus).collect()
    }
    assert all(
        compute_rule_counts(text).items() <= rows[doc_id].items()
        for doc_id, text in texts.items()
    )


def test_empty_input_returns_no_verdicts(table):
    assert assess_quality(table([]), table([], LABELS_SCHEMA)).collect() == []


def expected_path_length(tree, point, node=1):
    """Return a point's expected path length in one tree, given its isolation probability per node."""
    dimensions = list(zip(point, tree.low[node], tree.high[node]))
    box_span = sum(high - low for _, low, high in dimensions)
    extended_span = sum(
        max(high, value) - min(low, value) for value, low, high in dimensions
    )
    survival_prob = box_span / extended_span if extended_span > box_span else 1
    if tree.feature[node] < 0:
        return 1 + survival_prob * tree.splits_left[node]
    child = 2 * node + int(point[tree.feature[node]] > tree.split[node])
    return 1 + survival_prob * expected_path_length(tree, point, child)


def test_anomaly_scores_match_recursive_tree_traversal():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 3)).round(1)
    forest = IsolationForest.fit(points, 8, 50, seed=0)
    test_points = np.vstack([points, points * 3])
    means = [
        np.mean([expected_path_length(tree, point) for tree in forest.trees])
        for point in test_points
    ]
    assert forest.anomaly(test_points) == pytest.approx(
        0.5 ** np.divide(means, average_path_length(51))
    )


def test_threshold_minimizes_misclassifications(table):
    rng = random.Random(3)
    noise_levels = [rng.random() for _ in range(300)]
    texts = [
        generate_prose(rng, 200).replace(" ", " | ", int(20 * level))
        for level in noise_levels
    ]
    labels = [
        (doc_id, int(level + rng.gauss(0, 0.2) < 0.5))
        for doc_id, level in enumerate(noise_levels)
    ]

    rows = assess_quality(
        table(list(enumerate(texts))), table(labels, LABELS_SCHEMA)
    ).collect()

    true_labels = np.array([labels[row.doc_id][1] for row in rows], bool)
    thresholds = np.arange(SCORE_STEPS + 1) / SCORE_STEPS
    predictions_by_threshold = np.greater.outer(
        thresholds, [row.anomaly for row in rows]
    )
    min_errors = (predictions_by_threshold != true_labels).sum(axis=1).min()
    assert 0 < ([row.kept for row in rows] != true_labels).sum() == min_errors


def test_anomaly_score_increases_with_distance():
    forest = IsolationForest.fit(
        np.random.default_rng(0).normal(size=(2000, 3)), 64, 256, seed=0
    )
    scores = forest.anomaly(np.outer([0, 2, 5, 50, 500], [1, 0, 0]))
    assert (np.diff(scores) > 0).all() and scores[0] < 0.5 < 0.9 < scores[-1] < 1


@pytest.mark.parametrize("count", [0, 1, 2, 50])
def test_identical_points_are_not_anomalous(count):
    forest = IsolationForest.fit(np.ones((count, 2)), 8, 256, seed=0)
    assert forest.anomaly(np.ones((1, 2))) < 0.5
