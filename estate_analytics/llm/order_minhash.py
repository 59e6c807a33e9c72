"""Order MinHash sketches (Marçais et al., 2019) and alignment-based text similarity.

A text is represented as a sequence of k-mers: shingles of ``shingle_words`` lowercase words. The
similarity of two texts is the length of their longest common subsequence (LCS) of k-mers divided by
the total number of k-mers, counting each matched pair once. It equals the Jaccard similarity when
edits preserve order, and decreases when passages are moved or repeated.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from estate_analytics.llm.words import GOLDEN_GAMMA, mix64, window_hashes

# A parity bitmap has 2**level 64-bit words. A bucket ID stores its level in the low bits.
BITS_PER_KMER = 8
MIN_LEVEL = 3
LEVELS = 32

MAX_RANKS_IN_MEMORY = 2**21
ROWS_PER_BAND_STEP = 1024


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    A sketch holds the ``minima`` k-mers with the lowest hash values, in text order. Two texts share
    a sketch with probability of about ``similarity ** minima``, so with the defaults a pair exactly
    at the threshold has a false negative rate of about 1 in 100,000.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    minima: int = 3
    sketches: int = 16

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.minima, self.sketches) < 1
        ):
            raise ValueError(
                f"The similarity must be in (0, 1] and the sizes positive: {self}"
            )

    def kmers(self, words: np.ndarray) -> np.ndarray:
        """Return a text's k-mer hashes. An empty text or one under k words yields one k-mer."""
        return window_hashes(words, min(self.shingle_words, len(words)))

    def buckets(self, kmers: np.ndarray) -> np.ndarray:
        """Return LSH bucket IDs per sketch, at this text's level and any shorter near duplicate's."""
        labelled = label_occurrences(kmers)
        minima = min(self.minima, len(kmers))
        batch_size = max(MAX_RANKS_IN_MEMORY // len(kmers), 1)
        positions = np.empty((self.sketches, minima), np.int64)
        for start in range(0, self.sketches, batch_size):
            ranks = self._factors[start : start + batch_size, None] * labelled
            positions[start : start + batch_size] = ranks.argpartition(
                minima - 1, axis=1
            )[:, :minima]
        sketches = self._factors
        for selected_kmers in kmers[np.sort(positions, axis=1)].T:
            sketches = (sketches ^ sketches >> 32) * GOLDEN_GAMMA + selected_kmers
        levels = np.arange(
            level(math.floor(self.similarity * len(kmers))), level(len(kmers)) + 1
        )
        return np.add.outer(levels, sketches.view(np.int64) // LEVELS * LEVELS).ravel()

    def max_unmatched(self, total_length: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum unmatched k-mers for near duplicates of this combined length."""
        return total_length * self._unmatched.numerator // self._unmatched.denominator

    def are_near(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two k-mer sequences meet the similarity threshold."""
        total_length = len(first) + len(second)
        max_distance = self.max_unmatched(total_length)
        return (
            total_length - 2 * banded_lcs_length(first, second, max_distance)
            <= max_distance
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        return mix64(np.arange(self.sketches, dtype=np.uint64)) | 1

    @cached_property
    def _unmatched(self) -> Fraction:
        threshold = Fraction(self.similarity).limit_denominator(10_000)
        return (1 - threshold) / (1 + threshold)


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its count of previous occurrences."""
    order = kmers.argsort(kind="stable")
    sorted_kmers = kmers[order]
    prior_counts = np.empty(len(kmers), np.uint64)
    prior_counts[order] = np.arange(len(kmers)) - sorted_kmers.searchsorted(
        sorted_kmers
    )
    return mix64(kmers + prior_counts)


def level(length: int) -> int:
    """Return the parity bitmap level (log2 of its 64-bit word count) for ``length`` k-mers."""
    return max(MIN_LEVEL, (math.ceil(length * BITS_PER_KMER / 64) - 1).bit_length())


def parity_bitmap(kmers: np.ndarray) -> bytes:
    """Build a bitmap in which each occurrence-labelled k-mer flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of unmatched k-mers.
    This filters out most candidate pairs without reading their texts, with no false negatives.
    """
    num_bits = 64 << level(len(kmers))
    flip_counts = np.bincount(
        (label_occurrences(kmers) % num_bits).astype(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def fold_bitmap(bitmap: bytes, to_level: int) -> np.ndarray:
    """XOR-fold a bitmap into the same text's bitmap at an equal or lower level."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, 2**to_level)
    )


def banded_lcs_length(first: np.ndarray, second: np.ndarray, max_unmatched: int) -> int:
    """Return the LCS length, exact if the LCS leaves at most ``max_unmatched`` items unmatched.

    Otherwise the result is a lower bound. Only a band around the diagonal is computed, since any
    alignment within the limit stays inside it. Each row of the band is a bit vector in one integer
    (Hyyrö, 2004), where each 0 marks one more match, and the band shifts right in steps.
    """
    lower_bandwidth = max(max_unmatched + len(first) - len(second), 0) // 2
    upper_bandwidth = max(max_unmatched - len(first) + len(second), 0) // 2
    prefix_lcs = increment_bits = col_start = 0
    for row_start in range(0, len(first), ROWS_PER_BAND_STEP):
        rows = first[row_start : row_start + ROWS_PER_BAND_STEP]
        shift = max(row_start - lower_bandwidth, 0) - col_start
        prefix_lcs += (increment_bits & (1 << shift) - 1).bit_count()
        col_start += shift
        columns = second[col_start : row_start + len(rows) + upper_bandwidth]
        sorted_rows = np.sort(rows)
        match_cols = np.flatnonzero(
            sorted_rows.take(sorted_rows.searchsorted(columns), mode="clip") == columns
        )
        match_masks: dict[int, int] = {}
        for column, item in zip(match_cols.tolist(), columns[match_cols].tolist()):
            match_masks[item] = match_masks.get(item, 0) | 1 << column
        band_mask = (1 << len(columns)) - 1
        row_bits = band_mask ^ increment_bits >> shift
        for match_mask in filter(None, map(match_masks.get, rows.tolist())):
            matched = row_bits & match_mask
            row_bits = (row_bits + matched | row_bits - matched) & band_mask
        increment_bits = band_mask ^ row_bits
    return prefix_lcs + increment_bits.bit_count()
