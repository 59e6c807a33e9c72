"""Pack documents into training sequences with best-two-fit (Friesen and Langston, 1991).

Pieces are hash-partitioned into pools of bounded size, and each pool is packed by one task. Every
pool has the same length distribution as the corpus, so partitioning wastes less than one sequence
per pool.
"""

import math
from bisect import bisect_right, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from estate_analytics.llm.batches import (
    MAX_TASKS,
    Columns,
    build_binary_array,
    get_binary_buffers,
    build_list_array,
    map_batches,
    map_groups,
    lengths_to_offsets,
    select_texts,
)
from estate_analytics.llm.tokenizer import ID_TYPE, SharedEncoder
from estate_analytics.sources.scratch import checkpointed

POOL_COLUMN = "_pool"
PIECES_PER_POOL = 10_000
SEQUENCES_PER_POOL = 2**32


def chunk_documents(
    documents: DataFrame, tokenizer: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces if it exceeds ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` within the document, ``length``, and
    ``ids`` as little-endian 32-bit integers. An empty text yields one piece with one token. Rows
    with a null or duplicate ``doc_id`` are encoded like any other.
    """
    encoder = SharedEncoder(documents.sparkSession, tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        offsets, ids = encoder.get().encode(batch["text"], end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        )
        piece_offsets = np.append(
            offsets[doc_indices] + piece_indices * capacity, len(ids)
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": build_binary_array(piece_offsets * ID_TYPE.itemsize, ids),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_texts(documents), chunk_batch, schema)


def place_pieces(
    pieces: DataFrame, *, capacity: int, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Other columns are passed through, so drop ``ids`` first if only the layout is needed. Ties in
    length are broken by ``doc_id`` and ``piece``.
    """
    pieces = pieces.drop("sequence_id", "offset", POOL_COLUMN)

    def assign_positions(pool: pa.Table) -> Columns:
        packed, sequence_ids, row_offsets = _pack_pool(pool, capacity)
        token_offsets = lengths_to_offsets(packed["length"].to_numpy())
        piece_counts = np.diff(row_offsets)
        return dict(zip(packed.column_names, packed.columns)) | {
            "sequence_id": np.repeat(sequence_ids, piece_counts),
            "offset": token_offsets[:-1]
            - np.repeat(token_offsets[row_offsets[:-1]], piece_counts),
        }

    schema = f"{pieces.schema.toNullable().toDDL()}, sequence_id long, offset long"
    return map_groups(_group_into_pools(pieces, pool_pieces), assign_positions, schema)


def pack_sequences(
    pieces: DataFrame, *, capacity: int, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Build one unpadded row per sequence, using the same layout as ``place_pieces``.

    Returns ``sequence_id``, ``n_tokens``, the ``doc_ids``, ``pieces`` and ``lengths`` of the
    sequence's pieces in order, and their concatenated ``ids``.
    """

    def build_sequences(pool: pa.Table) -> Columns:
        packed, sequence_ids, row_offsets = _pack_pool(pool, capacity)
        byte_offsets, ids = get_binary_buffers(packed["ids"])
        return {
            "sequence_id": sequence_ids,
            "n_tokens": np.diff(byte_offsets[row_offsets]) // ID_TYPE.itemsize,
            "doc_ids": build_list_array(row_offsets, packed["doc_id"]),
            "pieces": build_list_array(row_offsets, packed["piece"]),
            "lengths": build_list_array(row_offsets, packed["length"]),
            "ids": build_binary_array(byte_offsets[row_offsets], ids),
        }

    schema = (
        "sequence_id long, n_tokens long, doc_ids array<long>, pieces array<int>, "
        "lengths array<long>, ids binary"
    )
    return map_groups(_group_into_pools(pieces, pool_pieces), build_sequences, schema)


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return the item indices for each bin.

    Each bin is filled greedily with the longest item that fits. If a bin with several items still
    has free space, its shortest item is swapped for two unpacked items when they fit more tightly.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"A piece is longer than the capacity of {capacity}")
    unpacked, bins = _UnpackedItems(lengths), []
    while unpacked.lengths:
        items, free_space = [], capacity
        while num_fitting := bisect_right(unpacked.lengths, free_space):
            shortest = unpacked.lengths[num_fitting - 1]
            items.append(unpacked.take(shortest))
            free_space -= shortest
        if (
            free_space
            and len(items) > 1
            and sum(pair := unpacked.tightest_pair(shortest + free_space)) > shortest
        ):
            replacements = [unpacked.take(length) for length in pair]
            unpacked.put(items.pop(), shortest)
            items += replacements
        bins.append(items)
    return bins


class _UnpackedItems:
    """Unpacked items indexed by length. ``lengths`` holds their distinct lengths, ascending."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths: list[int] = []
        self._items: dict[int, list[int]] = {}
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, length: int) -> None:
        if not self._items.setdefault(length, []):
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._items[length].pop()

    def tightest_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the lengths of the two items that best fill ``capacity``, or ``()`` if none fit."""
        best = ()
        low = 0
        high = bisect_right(self.lengths, capacity) - 1
        while low <= high and sum(best) < capacity:
            pair = self.lengths[high], self.lengths[low]
            if sum(pair) > capacity:
                high -= 1
                continue
            if sum(pair) > sum(best) and (low < high or len(self._items[pair[0]]) > 1):
                best = pair
            low += 1
        return best


def _group_into_pools(pieces: DataFrame, pool_pieces: int) -> GroupedData:
    pieces = checkpointed(pieces)
    num_pools = max(math.ceil(pieces.count() / pool_pieces), 1)
    pool_id = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_pools))
    return (
        pieces.withColumn(POOL_COLUMN, pool_id)
        .repartition(min(num_pools, MAX_TASKS), POOL_COLUMN)
        .groupBy(POOL_COLUMN)
    )


def _pack_pool(
    pool: pa.Table, capacity: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the pieces in packed order, the sequence IDs, and the sequences' row offsets."""
    order = pc.sort_indices(
        pool, [(name, "ascending") for name in ("doc_id", "piece", "length")]
    )
    bins = best_two_fit(pool["length"].take(order).to_pylist(), capacity)
    (packed,) = (
        pool.take(order.take(np.concatenate(bins))).combine_chunks().to_batches()
    )
    sequence_ids = pool[POOL_COLUMN][0].as_py() * SEQUENCES_PER_POOL + np.arange(
        len(bins)
    )
    return packed, sequence_ids, lengths_to_offsets([len(items) for items in bins])
