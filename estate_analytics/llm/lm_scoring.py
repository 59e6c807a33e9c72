"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is estimated from a subset of the documents and a background model from all
of them. Both use the same order, smoothing and vocabulary: every lowercased word in the corpus plus
an end-of-document token. With c a model's counts and f the word's relative corpus frequency:

    p(w)     = (1 - shared_weight) * c(w) / c() + shared_weight * f(w)
    p(w | h) = (c(h w) + smoothing * p(w | h without its first word)) / (c(h) + smoothing)

Scoring is leave-one-out: the scored token is subtracted from the counts, so a document does not
benefit from being in the training data.

N-grams are never pruned and the models are never collected. Documents are hash-partitioned into
blocks. Each block sends its counts to the shards that own the n-grams' 64-bit hashes, receives the
corpus totals, and scores its own documents. This limits skew: even the most frequent n-gram adds
only one entry per block to its shard.

Each sender writes to at most ``FAN_OUT`` shards. With more shards, counts are aggregated over
several shuffle stages, so the number of messages grows linearly with the corpus, not quadratically.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from estate_analytics.llm.batches import (
    MAX_TASKS,
    Columns,
    map_cogroups,
    map_groups,
    lengths_to_offsets,
    compress_integers,
    total_text_bytes,
    select_texts,
    decompress_integers,
)
from estate_analytics.llm.words import mix64, split_words

BLOCK_BYTES = 6 * 2**20
FAN_OUT = 512
REQUEST_SCHEMA = "shard long, sender long, keys binary, counts binary"
RESPONSE_SCHEMA = "shard long, sender long, counts binary"
# Sentinel keys for the empty n-gram and the end-of-document token.
ANY_TOKEN, END = np.uint64(0), np.uint64(1)


@dataclass(frozen=True)
class NgramSettings:
    """N-gram order and smoothing parameters shared by the target and background models."""

    order: int = 2
    smoothing: float = 100.0
    shared_weight: float = 0.1

    def __post_init__(self) -> None:
        if self.order < 1 or self.smoothing <= 0 or not 0 < self.shared_weight <= 1:
            raise ValueError(
                f"These settings would leave a token without probability: {self}"
            )


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    settings: NgramSettings = NgramSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    Losses are in nats per token, and the score is the target loss minus the background loss. Lower
    scores mean greater similarity to the documents matching ``in_target`` (null counts as false).
    ``n_tokens`` includes the end token, so an empty text has one token. Duplicate rows are each
    counted and scored. A target model with no tokens falls back to corpus word frequencies.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(total_text_bytes(documents) / block_bytes), parallelism)
    stages = _plan_shuffle_stages(shards=math.ceil(num_blocks * settings.order / 4))
    texts = select_texts(
        documents, F.coalesce(in_target, F.lit(False)).alias("in_target")
    )
    texts = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    )
    by_block = texts.repartition(min(num_blocks, MAX_TASKS), "block").groupBy("block")

    def count_block(block: pa.Table) -> Columns:
        ngrams = _BlockNgrams(block, settings.order)
        return stages[0].parcels(
            block["block"][0].as_py(), ngrams.keys, ngrams.counts()
        )

    def score_block(block: pa.Table, responses: pa.Table) -> Columns:
        ngrams = _BlockNgrams(block, settings.order)
        target, background = _concat_counts(responses.sort_by("shard")["counts"])
        corpus_freqs = background[ngrams.places[0]] / background[0]
        target_loss = ngrams.mean_losses(
            target, ngrams.in_target, corpus_freqs, settings
        )
        background_loss = ngrams.mean_losses(background, True, corpus_freqs, settings)
        return {
            "doc_id": block["doc_id"],
            "n_tokens": ngrams.lengths,
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }

    def shuffle_by(key: str, df: DataFrame) -> GroupedData:
        return df.repartition(min(stages[-1].ranges, MAX_TASKS), key).groupBy(key)

    requests = [shuffle_by("shard", map_groups(by_block, count_block, REQUEST_SCHEMA))]
    for stage in stages[1:]:
        requests.append(
            shuffle_by("shard", map_groups(requests[-1], stage.pass_on, REQUEST_SCHEMA))
        )
    totals = map_groups(requests.pop(), _build_responses, RESPONSE_SCHEMA)
    while requests:
        totals = map_cogroups(
            requests.pop(),
            shuffle_by("sender", totals),
            _build_responses,
            RESPONSE_SCHEMA,
        )
    fields = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"
    responses = totals.repartition(min(num_blocks, MAX_TASKS), "sender").groupBy(
        "sender"
    )
    return map_cogroups(by_block, responses, score_block, fields)


class _ShuffleStage(NamedTuple):
    """One level of the aggregation, with a shard for each pair of key range and sender group."""

    ranges: int
    groups: int

    def parcels(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> Columns:
        """Partition sorted keys and their counts into one request per destination shard."""
        range_ids, starts = np.unique(
            (keys >> 32) * self.ranges >> 32, return_index=True
        )
        chunks = np.split(
            np.vstack([keys, counts.astype(np.uint64)]), starts[1:], axis=1
        )
        return {
            "shard": range_ids * self.groups + sender % self.groups,
            "sender": np.full(len(range_ids), sender),
            "keys": [
                compress_integers(np.diff(chunk[0], prepend=ANY_TOKEN))
                for chunk in chunks
            ],
            "counts": [compress_integers(chunk[1:]) for chunk in chunks],
        }

    def pass_on(self, requests: pa.Table) -> Columns:
        """Aggregate a previous-stage shard's requests and partition the sums for this stage."""
        keys, totals, _ = _sum_counts_by_key(requests)
        return self.parcels(requests["shard"][0].as_py(), keys, totals)


def _plan_shuffle_stages(shards: int) -> list[_ShuffleStage]:
    """Plan stages that split key ranges and merge sender groups until shards cover all blocks."""
    num_stages = max(math.ceil(math.log(shards, FAN_OUT)), 1)
    fan_out = math.ceil(shards ** (1 / num_stages))
    return [
        _ShuffleStage(fan_out**i, fan_out ** (num_stages - i))
        for i in range(1, num_stages + 1)
    ]


class _BlockNgrams:
    """A block's hashed n-grams. The order-n key ending at token i is ``keys[places[n - 1][i]]``.

    Keys are sorted and unique, so they do not depend on document order.
    """

    def __init__(self, block: pa.Table, order: int):
        words = split_words(pc.utf8_lower(block["text"].combine_chunks()))
        tokens = np.insert(words.hashes(), words.offsets[1:], END)
        self.lengths = words.counts() + 1
        self.in_target = np.repeat(block["in_target"].to_numpy(), self.lengths)
        self._firsts = lengths_to_offsets(self.lengths)[:-1]
        ngrams = [tokens]
        for length in range(1, order):
            histories = np.roll(ngrams[-1], 1)
            histories[self._firsts] = length
            ngrams.append(mix64(histories) + tokens)
        self.keys, indices = np.unique(
            np.concatenate([[ANY_TOKEN], *ngrams]), return_inverse=True
        )
        self.places = indices[1:].reshape(order, -1)

    def counts(self) -> np.ndarray:
        """Count each key in the block's target documents (row 0) and all its documents (row 1)."""
        counts = np.zeros((2, len(self.keys)), np.uint64)
        for row, indices in zip(counts, (self.places[:, self.in_target], self.places)):
            row[:] = np.bincount(indices.ravel(), minlength=len(self.keys))
            row[0] = indices.shape[1]
        return counts

    def mean_losses(
        self,
        totals: np.ndarray,
        in_model: np.ndarray | bool,
        corpus_freqs: np.ndarray,
        settings: NgramSettings,
    ) -> np.ndarray:
        """Return each document's mean loss. ``in_model`` flags the tokens counted in ``totals``."""
        counts = totals[self.places]
        num_tokens = totals[0] - in_model
        freqs = np.where(
            num_tokens > 0,
            (counts[0] - in_model) / np.maximum(num_tokens, 1),
            corpus_freqs,
        )
        probs = (
            1 - settings.shared_weight
        ) * freqs + settings.shared_weight * corpus_freqs
        for lower_order, higher_order in zip(counts, counts[1:]):
            history_counts = np.roll(lower_order, 1)
            # The start-of-document count equals the end-of-document count.
            history_counts[self._firsts] = counts[0, -1]
            probs = higher_order - in_model + settings.smoothing * probs
            probs /= history_counts - in_model + settings.smoothing
        return np.add.reduceat(-np.log(probs), self._firsts) / self.lengths


def _concat_counts(parcels: pa.ChunkedArray) -> np.ndarray:
    return np.hstack(
        [decompress_integers(blob.as_py()).reshape(2, -1) for blob in parcels],
        dtype=np.float64,
    )


def _sum_counts_by_key(
    parcels: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a shard's distinct keys, their summed counts, and each request's indices into them."""
    request_keys = [
        np.cumsum(decompress_integers(blob.as_py())) for blob in parcels["keys"]
    ]
    keys, indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    totals = np.array(
        [np.bincount(indices, row) for row in _concat_counts(parcels["counts"])]
    )
    return (
        keys,
        totals,
        np.split(
            indices, lengths_to_offsets([len(chunk) for chunk in request_keys])[1:-1]
        ),
    )


def _build_responses(parcels: pa.Table, passed_back: pa.Table | None = None) -> Columns:
    """Return the corpus totals for each request's keys, from the next stage or from local sums."""
    _, totals, request_indices = _sum_counts_by_key(parcels)
    if passed_back is not None:
        totals = _concat_counts(passed_back.sort_by("shard")["counts"])
    responses = [compress_integers(totals[:, indices]) for indices in request_indices]
    return {"shard": parcels["shard"], "sender": parcels["sender"], "counts": responses}
