"""Map words to toxicity grammar symbols, and learn additional insults from labelled documents."""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.batches import Columns, map_batches, apply_text_udf
from estate_analytics.llm.transducers import Symbol
from estate_analytics.llm.words import mix64, split_words, window_hashes
from estate_analytics.sources.scratch import ScratchDir

WORD = re.compile(r"[^\W\d_]+(?:'(?:t|ll|re)\b)?")

# English words for each role in the grammar.
ENGLISH_WORDS_BY_ROLE = {
    Symbol.INSULT: (
        "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scumbag"
    ),
    Symbol.HARM: "beat burn destroy hurt kill murder punch rape shoot stab strangle",
    Symbol.FATE: "die",
    Symbol.INTENT: "deserve deserves going gonna hope i'll shall should want we'll will",
    Symbol.INFINITIVE: "to",
    Symbol.TARGET: "you you'll you're yourself yourselves",
    Symbol.POSSESSIVE: "your yours",
    Symbol.SPEAKER: "i we",
    Symbol.NEGATION: (
        "aren't cannot didn't don't hardly isn't never nobody not wasn't won't wouldn't"
    ),
    Symbol.REPORT: "alleged called claimed quoted reported said says shouted told wrote",
    Symbol.PAUSE: "although but however yet",
}
ENGLISH_ROLES = {
    word: role
    for role, words in ENGLISH_WORDS_BY_ROLE.items()
    for word in words.split()
}

# An entry is learned if the likelihood ratio of insult (toxic at INSULT_TOXIC_SHARE) to ordinary
# word exceeds the odds below. Stems pool words from the same document, so their bar is higher.
INSULT_TOXIC_SHARE = 0.85
WORD_ODDS = 1e3
STEM_ODDS = 1e5
MIN_TOXIC_DOCUMENTS = 3
MIN_STEM_ENDINGS = 4
STEM_LENGTHS = (3, 12)
NUM_MINHASHES = 7


@dataclass(frozen=True)
class Lexicon:
    """Words with a fixed role, plus insult words and stems with a strength of up to 1."""

    roles: Mapping[str, Symbol] = field(default_factory=ENGLISH_ROLES.copy)
    insults: Mapping[str, float] = field(default_factory=dict)
    stems: Mapping[str, float] = field(default_factory=dict)

    def read(self, word: str) -> tuple[Symbol, float]:
        """Look up the symbol and strength of a lowercase word, using the most specific match."""
        if word in self.roles:
            return self.roles[word], 1.0
        stems = (
            word[:length] for length in range(STEM_LENGTHS[1], STEM_LENGTHS[0] - 1, -1)
        )
        stem_strength = next(
            (self.stems[stem] for stem in stems if stem in self.stems), 0.0
        )
        strength = self.insults.get(word, stem_strength)
        return (Symbol.INSULT, strength) if strength > 0 else (Symbol.WORD, 1.0)

    def triggers(self) -> set[str]:
        """Return the trigger strings. A clause that contains none of them has zero weight."""
        attack_roles = Symbol.INSULT, Symbol.HARM, Symbol.FATE
        attack_words = [
            word for word, role in self.roles.items() if role in attack_roles
        ]
        return {*attack_words, *self.insults, *self.stems}


def compute_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Return a ``share`` weight per ``doc_id``, so that near-duplicates sum to about one.

    Otherwise every rare word in a heavily duplicated toxic document would look like an insult. The
    duplicate count is estimated as the median number of documents sharing each MinHash value.
    """

    def compute_minhashes(texts: pa.Array) -> Columns:
        words = split_words(texts)
        hashes = words.hashes()
        multipliers = mix64(np.arange(NUM_MINHASHES, dtype=np.uint64)) | 1
        doc_hashes = (hashes[start:stop] for start, stop in pairwise(words.offsets))
        shingles = (window_hashes(doc, min(3, len(doc))) for doc in doc_hashes)
        return {
            "all": [
                np.outer(multipliers, doc).min(axis=1).view(np.int64)
                for doc in shingles
            ]
        }

    signature = apply_text_udf(compute_minhashes, "all array<long>", "text")["all"]
    minhashes = sample.select("doc_id", F.explode(signature).alias("hash"))
    with_counts = minhashes.join(minhashes.groupBy("hash").count(), "hash")
    return with_counts.groupBy("doc_id").agg((1 / F.median("count")).alias("share"))


def learn_lexicon(
    sample: DataFrame, roles: Mapping[str, Symbol], scratch: ScratchDir
) -> Lexicon:
    """Learn the words and stems that predict the ``toxic`` label in texts weighted by ``share``.

    A stem is a prefix shared by toxic words with several different endings. Stems let the lexicon
    match forms of an insult that do not appear in the sample.
    """
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    partial_counts = map_batches(
        sample, _count_document_frequencies, "word string, toxic double, clean double"
    )
    counts = scratch.keep(partial_counts.groupBy("word").agg(*sums))
    total_toxic, total_clean = counts.agg(*sums).first()
    if not (total_toxic and total_clean):
        return Lexicon(roles)

    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = total_toxic / (total_toxic + total_clean)
    evidence_for = toxic * math.log(INSULT_TOXIC_SHARE / base_rate)
    evidence_against = clean * math.log((1 - base_rate) / (1 - INSULT_TOXIC_SHARE))

    def is_significant(odds: float) -> Column:
        return (toxic >= MIN_TOXIC_DOCUMENTS) & (
            evidence_for - evidence_against > math.log(odds)
        )

    def estimate_strength(prior: Column | float) -> Column:
        """Estimate the fraction of an entry's occurrences not explained by ordinary usage."""
        return (toxic - clean * (total_toxic / total_clean) + prior) / (
            toxic + clean + 1
        )

    lengths = F.explode(F.sequence(*map(F.lit, STEM_LENGTHS))).alias("length")
    prefixes = counts.select("*", lengths).where(F.col("length") <= F.length("word"))
    prefixes = prefixes.withColumn("stem", F.left("word", "length"))
    next_char = F.when(toxic > 0, F.substring("word", F.col("length") + 1, 1))
    stems = prefixes.groupBy("stem").agg(
        *sums, F.count_distinct(next_char).alias("endings")
    )
    stems = stems.where(
        is_significant(STEM_ODDS) & (F.col("endings") >= MIN_STEM_ENDINGS)
    )
    stems = scratch.keep(stems.select("stem", estimate_strength(0.0).alias("prior")))

    priors = prefixes.join(stems, "stem").groupBy("word")
    words = counts.join(
        priors.agg(F.max_by("prior", "length").alias("prior")), "word", "left"
    )
    insults = words.where(is_significant(WORD_ODDS) | F.col("prior").isNotNull())
    insults = insults.select("word", estimate_strength(F.coalesce("prior", F.lit(0.0))))
    return Lexicon(roles, dict(insults.collect()), dict(stems.collect()))


def _count_document_frequencies(batch: pa.RecordBatch) -> Columns:
    """Return each word's toxic and clean document frequencies, weighted by ``share``."""
    normalized = [
        " ".join(WORD.findall(text.lower())) for text in batch["text"].to_pylist()
    ]
    words = split_words(pa.array(normalized, pa.string()))
    doc_indices, word_ids = words.distinct_per_text()
    weights = np.asarray(batch["share"])[doc_indices]
    is_toxic = np.asarray(batch["toxic"])[doc_indices]
    return {
        "word": words.vocabulary,
        "toxic": np.bincount(word_ids, weights * is_toxic),
        "clean": np.bincount(word_ids, weights * ~is_toxic),
    }
