"""Encode texts with a Hugging Face ``tokenizers`` file, one distinct word at a time.

A word here is the text between two safe boundaries, which no pre-token can span. A safe boundary
lies before a space or newline that follows a visible character, or between a letter and a
punctuation mark. A text's token ids are therefore the concatenation of its words' ids, and the
tokenizer is only called for uncached words. Most of those are plain runs of letters, which take a
fast path straight to the model: normalising and pre-tokenizing them would take four times as long
as the merges.
"""

import os
import re
import string
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from estate_analytics.llm.batches import (
    build_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
)
from estate_analytics.llm.words import Words, split_at

ID_TYPE = np.dtype("<u4")
CACHED_WORDS = 300_000
CACHED_WORD_BYTES = 64
WORDS_PER_CALL = 512

IS_PUNCTUATION = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Latin, Greek and Cyrillic letters. No Unicode normalisation form composes any two of them.
ALPHABET_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
PROBE_TEXT = "It's  12,345 cafés, etc.\n\n  Next\u00a0 line!\nthe end: "


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_at_safe_boundaries(texts: pa.Array) -> Words:
    """Split texts into words at safe boundaries.

    Omitting a boundary is harmless, so none is placed after what may be multi-byte whitespace.
    """
    offsets, data = get_binary_buffers(texts)
    is_boundary = (data == ord(" ")) | (data == ord("\n"))
    is_boundary[1:] &= data[:-1] > ord(" ")
    # In UTF-8, non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    punctuation_indices = np.flatnonzero(IS_PUNCTUATION[data])
    is_boundary[punctuation_indices] = IS_LETTER[data[punctuation_indices - 1]]
    return split_at(offsets, data, is_boundary)


class _SinglePretokenEncoder:
    """Fast path for words that form one pre-token and can be normalised character by character.

    The translation table is built by probing the tokenizer with each letter and with leading
    whitespace. The fast path is disabled if a letter's mapping depends on its neighbours, or if the
    tokenizer has an added token made only of letters.
    """

    def __init__(self, tokenizer: Tokenizer, added: list[str]):
        self._tokenizer = tokenizer
        letter_map = self._spellings("a", ALPHABET_LETTERS)
        prefix_map = self._spellings("", [" ", "\n"])
        self._table = str.maketrans(letter_map | prefix_map)
        ascii_chars = [
            letter for letter in string.ascii_letters if letter in letter_map
        ]
        probes = (
            *letter_map,
            "".join(letter_map),
            "".join(a + b for a in ascii_chars for b in ascii_chars),
        )
        probes_match = all(
            self._pre_tokens(word) == [word.translate(self._table)] for word in probes
        )
        self._usable = probes_match and not any(
            token.strip().isalpha() for token in added
        )
        self._pattern = f"^({'|'.join(prefix_map)})?[{''.join(letter_map)}]+$"

    def among(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words eligible for the fast path."""
        if not self._usable:
            return np.zeros(len(words), bool)
        return np.asarray(pc.match_substring_regex(words, self._pattern))

    def encode(self, words: list[str]) -> pa.Array:
        """Return the packed token ids of each word. All words must be eligible for the fast path."""
        tokenize = self._tokenizer.model.tokenize
        counts = []
        ids = []
        for word in words:
            tokens = tokenize(word.translate(self._table))
            counts.append(len(tokens))
            ids += [token.id for token in tokens]
        return build_binary_array(
            lengths_to_offsets(counts) * ID_TYPE.itemsize, np.array(ids, ID_TYPE)
        )

    def _spellings(self, prefix: str, characters: list[str]) -> dict[str, str]:
        """Map each character to its normalised, pre-tokenized form.

        Characters that do not stay in one pre-token with ``prefix`` and a following letter are
        omitted.
        """
        outputs = {
            char: "\n".join(self._pre_tokens(f"{prefix}{char}a")) for char in characters
        }
        match_probe = re.compile(f"{prefix}(.*)a").fullmatch
        return {
            char: match[1]
            for char, output in outputs.items()
            if (match := match_probe(output))
        }

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class Encoder:
    """A tokenizer with a bounded word cache. It does not add special tokens."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._plain = _SinglePretokenEncoder(self._tokenizer, added)
        probe = PROBE_TEXT + " ".join(added)
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        if self.encode(pa.array([probe]), end_id=0)[1].tolist() != [*expected_ids, 0]:
            raise ValueError("This tokenizer forms tokens across the end of a word")

    def encode_vocabulary(self, words: Words) -> pa.Array:
        """Return the packed token ids of each entry in a batch's vocabulary."""
        if len(words.vocabulary) <= WORDS_PER_CALL:
            # For a small vocabulary, encoding directly is faster than searching the cache.
            return self._ask(words.vocabulary)
        vocab_indices = pc.index_in(self._words, words.vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words.vocabulary)), hit_indices)
        uncached_words = words.vocabulary.take(miss_indices)
        ids = pa.concat_arrays(
            [self._ids.filter(vocab_indices.is_valid()), self._ask(uncached_words)]
        )
        self._uses += np.asarray(vocab_indices.is_valid())
        self._remember(uncached_words, ids[len(hit_indices) :])
        return _scatter(ids, np.concatenate([hit_indices, miss_indices]))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened token ids, with ``end_id`` after each text."""
        words = split_at_safe_boundaries(texts)
        word_offsets, packed = get_binary_buffers(
            self.encode_vocabulary(words).take(words.codes)
        )
        offsets = word_offsets[words.offsets] // ID_TYPE.itemsize
        ids = np.insert(packed.view(ID_TYPE), offsets[1:], end_id)
        return offsets + np.arange(len(offsets)), ids

    def _ask(self, words: pa.Array) -> pa.Array:
        is_fast_path = self._plain.among(words)
        parts = [self._ids[:0]]
        for mask, encode in (
            (~is_fast_path, self._encode_in_full),
            (is_fast_path, self._plain.encode),
        ):
            subset = words.filter(mask)
            chunks = (
                subset[i : i + WORDS_PER_CALL]
                for i in range(0, len(subset), WORDS_PER_CALL)
            )
            parts += [
                encode(chunk.to_numpy(zero_copy_only=False).tolist())
                for chunk in chunks
            ]
        return _scatter(
            pa.concat_arrays(parts), np.argsort(is_fast_path, kind="stable")
        )

    def _encode_in_full(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return build_binary_array(
            offsets * ID_TYPE.itemsize, np.array(encoding.ids, ID_TYPE)
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Add short words to the cache, first evicting the least frequently used if it is full.

        Usage is counted once per batch, and older entries are retained on ties.
        """
        if len(self._words) >= CACHED_WORDS:
            retained = np.argsort(-self._uses, kind="stable")[: CACHED_WORDS * 2 // 3]
            self._words, self._ids = self._words.take(retained), self._ids.take(
                retained
            )
            self._uses = self._uses[retained]
        is_short = pc.less_equal(pc.binary_length(words), CACHED_WORD_BYTES)
        self._words = pa.concat_arrays([self._words, words.filter(is_short)])
        self._ids = pa.concat_arrays([self._ids, ids.filter(is_short)])
        self._uses = np.pad(self._uses, (0, is_short.true_count))


def _scatter(values: pa.Array, target_indices: np.ndarray) -> pa.Array:
    """Reorder the values so that ``values[i]`` ends up at ``target_indices[i]``."""
    source_indices = np.empty_like(target_indices)
    source_indices[target_indices] = np.arange(len(target_indices))
    return values.take(source_indices)


class SharedEncoder:
    """A tokenizer file that is broadcast from the driver and loaded once per Python worker."""

    # A worker drops a broadcast when it moves to another job; weak keys release the encoder too.
    _loaded: WeakKeyDictionary[Broadcast, Encoder] = WeakKeyDictionary()

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def get(self) -> Encoder:
        """Return this process's encoder, loading it on first use."""
        if self._definition not in self._loaded:
            self._loaded[self._definition] = Encoder(self._definition.value)
        return self._loaded[self._definition]
