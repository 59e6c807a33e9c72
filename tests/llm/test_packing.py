"""Tests for best-two-fit bin packing and packed sequences against reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from estate_analytics.llm.packing import (
    best_two_fit,
    chunk_documents,
    pack_sequences,
    place_pieces,
)
from estate_analytics.llm.queries import packing_layout
from estate_analytics.llm.tokenizer import tokenizer_path
from tests.llm.brute_force import checksum
from tests.llm.texts import WORD_TOKENIZER, read_parquet_rows


def split_into_chunks(ids: list[int], capacity: int) -> list[list[int]]:
    return [ids[start : start + capacity] for start in range(0, len(ids), capacity)]


def test_best_two_fit_swaps_smallest_item_for_a_pair_to_save_a_bin():
    lengths = [5, 4, 3, 3, 3, 2]
    bins = [[lengths[item] for item in items] for items in best_two_fit(lengths, 10)]
    assert bins == [[5, 3, 2], [4, 3, 3]]
    with pytest.raises(ValueError, match="longer"):
        best_two_fit([11], 10)


def test_bin_fill_matches_exhaustive_pair_search():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [
            rng.randint(rng.choice([1, 15]), 70) for _ in range(rng.randint(0, 40))
        ]
        remaining = Counter(lengths)
        for items in best_two_fit(lengths, 100):
            greedy_bin = []
            for length in sorted(remaining.elements(), reverse=True):
                greedy_bin += [length] * (sum(greedy_bin) + length <= 100)
            pairs = (
                combinations((remaining - Counter(greedy_bin)).elements(), 2)
                if greedy_bin[1:]
                else ()
            )
            fills = [
                sum(greedy_bin),
                *[sum(greedy_bin[:-1]) + sum(pair) for pair in pairs],
            ]
            assert sum(lengths[item] for item in items) == max(
                f for f in fills if f <= 100
            )
            remaining.subtract(lengths[item] for item in items)
        assert not any(remaining.values())


def test_sequences_contain_all_edge_case_tokens_at_layout_offsets(
    table, odd, library_ids
):
    chunks_df = chunk_documents(
        table(odd), tokenizer_path(WORD_TOKENIZER), capacity=41, end_id=0
    )
    packed_rows = pack_sequences(chunks_df, capacity=41, pool_pieces=500).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in packed_rows
    }
    assert all(
        row.n_tokens == sum(row.lengths) == len(row.ids) // 4 <= 41
        for row in packed_rows
    )
    actual = Counter(
        (row.doc_id, row.piece, *sequences[row.sequence_id][row.offset :][: row.length])
        for row in place_pieces(
            chunks_df.drop("ids"), capacity=41, pool_pieces=500
        ).collect()
    )
    assert actual == Counter(
        (doc_id, chunk_index, *chunk)
        for doc_id, text in odd
        for chunk_index, chunk in enumerate(
            split_into_chunks([*library_ids(WORD_TOKENIZER, text), 0], 41)
        )
    )


def test_packing_layout_is_complete_contiguous_and_near_optimal(
    spark, data_dir, library_ids
):
    input_dir = str(data_dir / "sf0.001")
    rows = packing_layout(spark, input_dir).orderBy("offset").collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (
            document["doc_id"],
            chunk_index,
            2048 * chunk_index,
            len(chunk),
            checksum(chunk),
        )
        for document in read_parquet_rows(input_dir, "documents")
        for ids in [[*library_ids(WORD_TOKENIZER, document["text"]), 0]]
        for chunk_index, chunk in enumerate(split_into_chunks(ids, 2048))
    )
    sequence_lengths = defaultdict(int)
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id] <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 2048) + 2


def test_empty_input_returns_no_sequences(table):
    chunks_df = chunk_documents(
        table([]), tokenizer_path(WORD_TOKENIZER), capacity=8, end_id=0
    )
    assert pack_sequences(chunks_df, capacity=8).collect() == []
    assert place_pieces(chunks_df, capacity=8).collect() == []
