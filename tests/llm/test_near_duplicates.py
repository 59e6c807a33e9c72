"""Tests for near-duplicate clustering and its exact steps, checked against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from estate_analytics.llm import near_duplicates, order_minhash
from estate_analytics.llm.components import connected_components
from estate_analytics.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_classes,
)
from estate_analytics.llm.order_minhash import (
    OrderMinHash,
    banded_lcs_length,
    fold_bitmap,
    parity_bitmap,
)
from estate_analytics.llm.queries import duplicate_classes
from estate_analytics.llm.words import mix64
from estate_analytics.sources.scratch import ScratchDir
from tests.llm import brute_force
from tests.llm.texts import apply_random_edits, generate_prose, read_parquet_rows


def test_duplicate_classes_match_brute_force(spark, corpus):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(corpus, "documents")
    }
    assert dict(
        duplicate_classes(spark, corpus).collect()
    ) == brute_force.cluster_near_duplicates(texts)


def test_small_tiles_preserve_large_clusters_and_shared_passage_matches(
    table, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", 1024)
    monkeypatch.setattr(near_duplicates, "PARTNERS_PER_TRY", 2)
    rng = random.Random(1)
    original = generate_prose(rng, 130)
    passage = generate_prose(rng, 100)
    chain = [generate_prose(rng, 70)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(120)]
    texts += [
        f"{passage} {generate_prose(rng, rng.randint(8, 30))}" for _ in range(50)
    ] + chain
    rng.shuffle(texts)
    actual = dict(near_duplicate_classes(table(list(enumerate(texts)))).collect())
    assert actual == brute_force.cluster_near_duplicates(dict(enumerate(texts)))


def test_clustering_respects_word_order_and_similarity_threshold(table):
    words = [f"w{i}" for i in range(104)]
    texts = [
        words,
        words[:84],
        words[21:],
        words[52:] + words[:52],
        [w.upper() for w in words],
    ]
    actual = near_duplicate_classes(
        table(list(enumerate(map(" ".join, texts))))
    ).collect()
    assert dict(actual) == {0: 0, 1: 0, 2: 2, 3: 3, 4: 0}


def test_keeps_one_row_per_cluster_for_edge_case_documents(table, odd):
    longest_text = max(odd, key=lambda row: len(row[1] or ""))[1]
    documents_df = table(
        [
            *odd,
            (1000, apply_random_edits(random.Random(2), longest_text, 200)),
            (4, "another text"),
        ]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    blank_duplicate_ids = {-2, 1}
    assert deduplicated_df.columns == documents_df.columns
    expected = {row for row in odd if row[0] not in blank_duplicate_ids} | {
        (4, "another text")
    }
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_deduplicates_rows_with_null_ids(table):
    rows = [
        (None, "one text"),
        (None, "ONE text"),
        *[(None, "two")] * 2,
        (7, "two"),
        (7, "three"),
    ]
    actual = drop_near_duplicates(table(rows)).collect()
    assert Counter((row.doc_id, row.text.lower()) for row in actual) == Counter(
        [rows[0], *rows[4:]]
    )


def test_pages_sharing_only_a_template_are_pruned_before_tiling(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", 1024)
    rng = random.Random(5)
    build_tiles = near_duplicates._outsider_tiles
    row_counts = []

    def build_tiles_spy(members_df):
        row_counts.append(build_tiles(members_df).count())
        return build_tiles(members_df)

    monkeypatch.setattr(near_duplicates, "_outsider_tiles", build_tiles_spy)
    template = generate_prose(rng, 90)
    texts = [f"{template} {generate_prose(rng, 35)}" for _ in range(200)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:3]]

    actual = dict(near_duplicate_classes(table(list(enumerate(texts)))).collect())

    assert actual == {doc_id: doc_id % 200 for doc_id in range(203)}
    assert sum(row_counts) < 10_000


def test_empty_input_returns_no_rows(table):
    assert drop_near_duplicates(table([])).collect() == []


def test_banded_lcs_and_bitmap_filter_have_no_false_negatives(monkeypatch):
    monkeypatch.setattr(order_minhash, "ROWS_PER_BAND_STEP", 7)
    rng = np.random.default_rng(3)
    for _ in range(400):
        first = rng.integers(rng.integers(1, 30), size=rng.integers(1, 90)).astype(
            np.uint64
        )
        second = np.delete(first, rng.integers(len(first), size=rng.integers(12)))
        second = np.insert(
            second, rng.integers(len(second) + 1, size=rng.integers(1, 12)), 1
        )
        exact_lcs = brute_force.lcs_length(first, second)
        max_distance = int(rng.integers(30))
        indel_distance = len(first) + len(second) - 2 * exact_lcs
        banded_lcs = banded_lcs_length(first, second, max_distance)
        assert (
            banded_lcs == exact_lcs
            if indel_distance <= max_distance
            else banded_lcs <= exact_lcs
        )
        bitmaps = [
            fold_bitmap(parity_bitmap(mix64(sequence)), 3)
            for sequence in (first, second)
        ]
        assert np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum() <= indel_distance


def test_sketches_are_sensitive_to_kmer_order_and_frequency():
    minhash = OrderMinHash(sketches=400)
    kmers = mix64(np.arange(500, dtype=np.uint64))

    def collision_rate(first: np.ndarray, second: np.ndarray) -> float:
        return np.isin(minhash.buckets(first), minhash.buckets(second)).mean()

    assert collision_rate(kmers, kmers[::-1]) == 0
    assert collision_rate(kmers, kmers[:400]) == pytest.approx(0.8**3, abs=0.08)
    assert (
        collision_rate(np.repeat(kmers[:2], [499, 1]), np.repeat(kmers[:2], [1, 499]))
        < 0.05
    )


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, table, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    nodes = rng.sample(range(-500, 500), 600)
    edges = [
        *zip(nodes[:300], nodes[1:301]),
        *[(nodes[301], node) for node in nodes[301:400]],
    ]
    edges += [tuple(rng.sample(nodes[400:], 2)) for _ in range(120)]
    rng.shuffle(edges)
    with ScratchDir(spark) as scratch:
        components_df = connected_components(
            table(edges, "a long, b long").select("a", "b"), scratch
        )
        roots = dict(components_df.collect())
    assert {node: roots.get(node, node) for node in nodes} == brute_force.components(
        nodes, edges
    )
