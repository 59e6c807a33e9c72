"""Encode and decode documents with a SentencePiece model, matching the library's output exactly.

Texts are split into words at boundaries that no piece can span, and ``piece_lattice`` segments the
words. Common words are segmented once and broadcast as a bounded lookup table. The few remaining
rare words of each document are segmented under the document's key. This avoids grouping occurrences
by word, and each document is shuffled only once, as a compact list of word codes.
"""

import math
from contextlib import suppress
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from estate_analytics.llm.batches import (
    Columns,
    get_binary_buffers,
    build_list_array,
    map_batches,
    lengths_to_offsets,
    add_package_to_worker_path,
    compress_integers,
    total_text_bytes,
    select_texts,
    decompress_integers,
    sanitize_text,
)
from estate_analytics.llm.piece_lattice import (
    SPACE_MARK,
    PieceModel,
    segment_words,
    split_between_pieces,
)
from estate_analytics.llm.words import Words, hash_strings

# Bounds the size of the common-word table. Longer words are segmented as rare words.
COMMON_WORD_BYTES = 256
TEXT_BYTES_PER_TASK = 16 * 2**20
WORDS_PER_TASK = 16_384
SPARK_HASH_SEED = 42

# Word codes in a partially encoded document: RARE is a placeholder, and common words are numbered
# from FIRST_COMMON.
RARE, FIRST_COMMON = range(2)


def encode_documents(
    documents: DataFrame,
    model_path: str,
    *,
    common_words: int = 2**20,
    sample_bytes: int = 2**30,
) -> DataFrame:
    """Return the token ``ids`` and a ``round_trip`` flag for each distinct ``doc_id`` and text.

    ``round_trip`` is true if the ids decode to the original text, which fails only when the text
    contains SentencePiece's whitespace marker. A null or empty text has no ids, and duplicate rows
    produce one row. At most ``common_words`` words are broadcast, selected from a sample of about
    ``sample_bytes`` of text; neither setting affects the result.
    """
    sc = documents.sparkSession.sparkContext
    model = PieceModel(model_path)
    prefixed_text = F.concat(
        F.lit(" "), F.replace("text", F.lit(SPACE_MARK), F.lit(" "))
    )
    texts = select_texts(documents, F.xxhash64(sanitize_text()).alias("text_hash"))
    texts = texts.withColumn(
        "text", F.when(F.col("text") == "", "").otherwise(prefixed_text)
    )
    total_bytes = max(total_text_bytes(documents), 1)
    num_partitions = max(
        math.ceil(total_bytes / TEXT_BYTES_PER_TASK), sc.defaultParallelism
    )

    sample = texts.sample(min(sample_bytes / total_bytes, 1.0), seed=0)
    broadcast_vocab = sc.broadcast(
        _build_word_vocabulary(sample, model, common_words, num_partitions)
    )
    schema = "key struct<doc_id: long, text_hash: long>, numbers binary, rare_words array<string>"
    coded_docs = map_batches(
        texts, lambda batch: broadcast_vocab.value.draft(batch), schema
    )
    # Neither consumer of coded_docs may push a filter below this shuffle, or it would run twice.
    coded_docs = (
        coded_docs.where(F.col("key").isNotNull())
        .repartition(num_partitions, "key")
        .dropDuplicates()
    )

    rare_words = coded_docs.select(
        "key", F.posexplode_outer("rare_words").alias("slot", "word")
    )
    # Spark sorts fastest on the first grouping column, so lead with a hash that rarely ties.
    rare_words = segment_words(
        rare_words.select(F.xxhash64("key", "slot").alias("spread"), "*"), model
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("slot", "ids")))["ids"]
    rare_words = rare_words.groupBy("key").agg(ordered_ids.alias("rare_ids"))

    coded_docs = coded_docs.drop("rare_words").join(rare_words, "key", "left")
    schema = "doc_id long, ids array<int>, round_trip boolean"
    return map_batches(
        coded_docs,
        lambda batch: broadcast_vocab.value.fill_in(batch),
        schema,
        "numbers",
    )


def decode_ids(ids: Column | str, model_path: str) -> Column:
    """Decode each array of token ids to text, or null if it is null or has an out-of-range id.

    The result matches the original text, except that SentencePiece's whitespace marker becomes a
    space.
    """
    broadcast_proto = SparkSession.active().sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    add_package_to_worker_path()

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_decode(broadcast_proto.value, row.values) for row in id_lists],
            pa.string(),
        )

    return decode(ids)


class _WordVocabulary(NamedTuple):
    """Broadcast state for splitting texts into words and looking up the ``ids`` of common ``words``.

    ``hashes`` is sorted ascending, and ``hashed_entries`` maps each hash to its index in ``words``.
    """

    proto: bytes
    triple_roles: np.ndarray
    words: pa.Array
    ids: pa.Array
    hashes: np.ndarray
    hashed_entries: np.ndarray

    def draft(self, batch: pa.RecordBatch) -> Columns:
        """Partially encode each document as compressed word codes and a list of its rare words."""
        words, codes = self._number(batch["text"])
        return {
            "key": batch.select(["doc_id", "text_hash"]).to_struct_array(),
            "numbers": [
                compress_integers(codes[start:stop])
                for start, stop in pairwise(words.offsets)
            ],
            "rare_words": build_list_array(
                *_select_flagged_words(words, codes == RARE)
            ),
        }

    def fill_in(self, batch: pa.RecordBatch) -> Columns:
        """Assemble each document's token ids from its word codes and its rare words' ids."""
        doc_codes = [
            decompress_integers(compressed.as_py()) for compressed in batch["numbers"]
        ]
        codes = np.concatenate(doc_codes).astype(np.int64)
        indices = codes - FIRST_COMMON
        rare_ids = batch["rare_ids"].flatten().cast(self.ids.type)
        indices[codes == RARE] = len(self.ids) + np.arange(len(rare_ids))
        ids_per_word = pa.concat_arrays([self.ids, rare_ids]).take(indices)
        offsets = ids_per_word.offsets.to_numpy()[
            lengths_to_offsets([len(doc) for doc in doc_codes])
        ]
        ids, (doc_ids, hashes) = (
            build_list_array(offsets, ids_per_word.values),
            batch["key"].flatten(),
        )
        texts = (_decode(self.proto, row.values).encode() for row in ids)
        decoded_hashes = np.array(
            [xxhash.xxh64_intdigest(text, SPARK_HASH_SEED) for text in texts], "u8"
        )
        return {
            "doc_id": doc_ids,
            "ids": ids,
            "round_trip": pc.equal(hashes, decoded_hashes.view("i8")),
        }

    def _number(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = split_between_pieces(texts, self.triple_roles)
        vocab_codes = np.full(len(words.vocabulary), RARE)
        if len(self.words):
            hash_positions = self.hashes.searchsorted(hash_strings(words.vocabulary))
            indices = self.hashed_entries.take(hash_positions, mode="clip")
            is_common = np.asarray(pc.equal(self.words.take(indices), words.vocabulary))
            vocab_codes[is_common] = FIRST_COMMON + indices[is_common]
        return words, vocab_codes[words.codes]


def _build_word_vocabulary(
    sample: DataFrame, model: PieceModel, max_words: int, max_partitions: int
) -> _WordVocabulary:
    triple_roles = model.triple_roles()

    def count_words(batch: pa.RecordBatch) -> Columns:
        words = split_between_pieces(batch["text"], triple_roles)
        return {"word": words.vocabulary, "count": np.bincount(words.codes)}

    counts = map_batches(sample, count_words, "word string, count long")
    counts = counts.where(F.octet_length("word") <= COMMON_WORD_BYTES)
    repeated = (
        counts.groupBy("word").agg(F.sum("count").alias("count")).where("count > 1")
    )
    top_words = repeated.orderBy(F.desc("count"), "word").limit(max_words)
    common = top_words.withColumn("entry", F.col("word"))
    common = common.repartition(
        min(max_partitions, max_words // WORDS_PER_TASK + 1), "entry"
    )
    # The most frequent words get the smallest codes, which compress best.
    table = segment_words(common, model).toArrow().sort_by([("count", "descending")])
    words = table["entry"].combine_chunks()
    ids = table["ids"].combine_chunks()
    ids = ids.cast(pa.list_(pa.int32()))
    hashes = hash_strings(words)
    return _WordVocabulary(
        model.proto, triple_roles, words, ids, np.sort(hashes), hashes.argsort()
    )


def _select_flagged_words(
    words: Words, mask: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the per-text offsets and the flattened values of the words selected by ``mask``."""
    indices = np.flatnonzero(mask)
    return indices.searchsorted(words.offsets), words.vocabulary.take(
        words.codes[indices]
    )


@lru_cache(maxsize=1)
def _load_processor(proto: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=proto)


@lru_cache(maxsize=1)
def _build_piece_bytes(proto: bytes) -> pa.Array:
    """Build the id-to-bytes lookup table. Special ids map to a byte that is invalid in UTF-8."""
    processor = _load_processor(proto)

    def id_to_bytes(piece_id: int) -> bytes:
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return b"\xff"
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(SPACE_MARK, " ").encode()

    return pa.array(map(id_to_bytes, range(len(processor))), pa.large_binary())


def _decode(proto: bytes, ids: pa.Array | None) -> str | None:
    """Decode ids by concatenating their bytes.

    Falls back to the SentencePiece library for sequences that encoding would never produce.
    """
    if ids is None or ids.null_count:
        return None
    try:
        _, data = get_binary_buffers(_build_piece_bytes(proto).take(ids))
    except IndexError:
        return None
    if len(ids) and not _load_processor(proto).is_byte(ids[0].as_py()):
        with suppress(UnicodeDecodeError):
            return data.tobytes().decode().removeprefix(" ")
    return _load_processor(proto).decode(ids.to_pylist()) or ""
