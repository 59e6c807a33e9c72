"""Tokenize batches of texts into flat arrays, and hash words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from estate_analytics.llm.batches import build_binary_array, lengths_to_offsets

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``. Values that depend
    only on the word are computed once per vocabulary entry.
    """

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word counts or flags within each text."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def distinct_per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, word code) pairs as two parallel arrays."""
        pairs = np.sort(self.owners() << 32 | self.codes)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> 32, pairs & 0xFFFFFFFF


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    return _dictionary_encode_words(tokens, pc.binary_length(tokens.flatten()))


def split_lines(texts: pa.Array) -> Words:
    """Split texts into non-blank lines, treating each line as a single word."""
    lines = pc.split_pattern(texts, "\n")
    return _dictionary_encode_words(
        lines, pc.binary_length(pc.ascii_trim_whitespace(lines.flatten()))
    )


def split_at(offsets: np.ndarray, data: np.ndarray, is_word_start: np.ndarray) -> Words:
    """Split texts, given as bytes, before each flagged byte. No bytes are dropped between words."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = build_binary_array(boundaries, data).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string())
    return Words(
        np.searchsorted(boundaries, offsets), encoded.indices.to_numpy(), vocabulary
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    values = (values ^ values >> 30) * MIX_FACTORS[0]
    values = (values ^ values >> 27) * MIX_FACTORS[1]
    return values ^ values >> 31


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` consecutive hashes."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        windows *= GOLDEN_GAMMA
        windows += hashes[shift : shift + len(windows)]
    return windows


def _dictionary_encode_words(tokens: pa.ListArray, lengths: pa.Array) -> Words:
    is_word = lengths.to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return Words(offsets, encoded.indices.to_numpy(), encoded.dictionary)
