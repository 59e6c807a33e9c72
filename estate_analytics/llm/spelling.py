"""Group rare spelling variants in a corpus under more frequent words at edit distance 1."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.batches import select_texts
from estate_analytics.llm.trie_frontier import find_one_edit_pairs
from estate_analytics.operators.joins import skew_join
from estate_analytics.sources.scratch import ScratchDir, checkpointed

LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_letter_runs(
    documents: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters.

    Words are normalised with ``ascii_lower``. A null or empty text produces no rows, and duplicate
    input rows produce duplicate output rows.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{max(min_length, 1)},}}"), 0)
    words = select_texts(documents).select("doc_id", F.explode(runs).alias("word"))
    return words.withColumn("word", ascii_lower("word"))


def group_variants(
    occurrences: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    ratio: int = 10,
) -> DataFrame:
    """Map each ``word`` that meets ``min_length`` and ``min_count`` to its canonical form.

    Returns one row per word, with its count ``n`` and its number of neighbours at edit distance 1,
    ``n_near``. The most frequent neighbour (lexicographically smallest on ties) is the word's
    ``form`` if its count ``form_n`` is at least ``ratio`` times ``n``; otherwise both are null.
    ``root`` is the last word reached by following ``form`` transitively.

    Every input row counts as one occurrence. Null and empty words and other columns are ignored.
    Words are compared in full regardless of length, and an empty input gives an empty result.
    """
    if ratio <= 1:
        raise ValueError(
            f"A form must be more common than its variants, not {ratio} times as"
        )
    eligible = occurrences.where(F.length("word") >= max(min_length, 1))
    word_counts = eligible.groupBy("word").agg(F.count("*").alias("n"))
    with ScratchDir(occurrences.sparkSession) as scratch:
        words = scratch.keep(word_counts.where(F.col("n") >= min_count))
        with_forms = scratch.keep(
            _with_canonical_forms(words, find_one_edit_pairs(words, scratch), ratio)
        )
        with_roots = with_forms.join(
            _resolve_roots(with_forms, scratch), "word", "left"
        )
        root = F.coalesce("root", "word").alias("root")
        return checkpointed(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def _with_canonical_forms(words: DataFrame, pairs: DataFrame, ratio: int) -> DataFrame:
    """Add ``n_near``, ``form`` and ``form_n`` to each word.

    A word has a bounded number of neighbours per letter, so these joins have no hot keys.
    """
    symmetric_pairs = pairs.select(
        F.stack(F.lit(2), "word", "near", "near", "word")
    ).toDF("word", "near")
    neighbours = symmetric_pairs.join(words.toDF("near", "near_n"), "near")
    most_frequent = F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias(
        "commonest"
    )
    neighbour_stats = neighbours.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent
    )
    form = F.when(F.col("commonest.near_n") >= ratio * F.col("n"), F.col("commonest"))
    return words.join(neighbour_stats, "word", "left").select(
        "word",
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        form["near"].alias("form"),
        form["near_n"].alias("form_n"),
    )


def _resolve_roots(with_forms: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Find the ``root`` of each word that has a form, doubling the hops followed on each pass."""
    edges = with_forms.select("word", F.col("form").alias("root")).dropna()
    while True:
        joined = skew_join(
            edges, edges.toDF("root", "further"), ["root"], spread_by=["word"]
        )
        joined = scratch.keep(joined)
        edges = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.dropna().isEmpty():
            return edges
