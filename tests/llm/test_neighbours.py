"""Tests for approximate nearest-neighbour search on the forest index against brute force."""

import math

import numpy as np

from estate_analytics.llm import neighbours
from estate_analytics.llm.neighbours import (
    build_index,
    nearest_neighbours,
    probes_for_recall,
)
from estate_analytics.llm.queries import similar_vectors
from tests.llm.brute_force import find_nearest_neighbours
from tests.llm.texts import read_parquet_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(rows: list, ground_truth: dict) -> float:
    hits = [row for row in rows if row.vec_id in ground_truth[row.query_id]]
    assert all(
        abs(row.score - ground_truth[row.query_id][row.vec_id]) < 1e-14 for row in hits
    )
    return len(hits) / sum(map(len, ground_truth.values()))


def test_similar_vectors_reaches_90_percent_recall_with_exact_scores(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(input_dir, "embeddings")
    }
    ground_truth = find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    rows = similar_vectors(spark, input_dir).collect()
    assert len(rows) == 5 * len(ground_truth) and recall(rows, ground_truth) >= 0.9


def test_few_probes_suffice_for_clustered_and_duplicate_vectors_across_partitions(
    table, monkeypatch
):
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(60, 24))[rng.integers(60, size=3000)]
        + rng.normal(size=(3000, 24)) / 3
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = table(list(vectors.items()), VECTORS_SCHEMA)
    index = build_index(embeddings_df, trees=8, leaf_rows=12, sample_rows=1500)
    queries_df = embeddings_df.where("vec_id % 100 = 0")
    probes = probes_for_recall(index, queries_df)
    rows = nearest_neighbours(index, queries_df, probes=probes).collect()
    assert probes * 12 <= 0.05 * 3000
    assert (
        recall(rows, find_nearest_neighbours(vectors, range(0, 3000, 100), 5)) >= 0.95
    )
    assert [row.vec_id for row in sorted(rows) if row.query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_probe_count_tuned_on_query_sample_generalizes_on_random_vectors(table):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(3000, 32)).tolist()))
    embeddings_df = table(list(vectors.items()), VECTORS_SCHEMA)
    rows = nearest_neighbours(
        build_index(embeddings_df), embeddings_df.where("vec_id < 1500")
    ).collect()
    assert recall(rows, find_nearest_neighbours(vectors, range(1500), 5)) >= 0.9


def test_search_expands_when_probed_leaves_have_too_few_candidates(table):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(40, 4)).tolist()))
    embeddings_df = table(list(vectors.items()), VECTORS_SCHEMA)
    rows = nearest_neighbours(
        build_index(embeddings_df), embeddings_df, k=20, probes=1
    ).collect()
    assert recall(rows, find_nearest_neighbours(vectors, range(40), 20)) == 1


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(table):
    valid_rows = [
        (0, [1, 0]),
        (7, [2, 0]),
        (3, [1e300, 0]),
        (3, [1e300, 0]),
        (5, [-1e-300, 0]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    embeddings_df = table(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1]), (9, [1, 2, 3])],
        VECTORS_SCHEMA,
    )
    rows = sorted(
        nearest_neighbours(build_index(embeddings_df), embeddings_df).collect()
    )
    assert {row.query_id for row in rows} == {0, 3, 5, 7} and len(rows) == 12
    assert rows[:3] == [(0, 1, 3, 1.0), (0, 2, 7, 1.0), (0, 3, 5, -1.0)]


def test_empty_input_returns_no_neighbours(table):
    empty_df = table([], VECTORS_SCHEMA)
    assert nearest_neighbours(build_index(empty_df), empty_df).collect() == []
