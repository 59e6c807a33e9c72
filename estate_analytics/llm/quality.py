"""Quality filtering: fixed length and repetition rules, followed by an isolation forest.

The forest is trained on the rule statistics of good documents, so it also rejects kinds of
low-quality text that have not been labelled. Labels are used only to select the training sample and
calibrate the threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.batches import (
    Columns,
    get_binary_buffers,
    lengths_to_offsets,
    apply_text_udf,
)
from estate_analytics.llm.isolation_forest import IsolationForest
from estate_analytics.llm.words import mix64, split_lines, split_words, window_hashes
from estate_analytics.sources.scratch import checkpointed

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
EMPHASIS = b"!?"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_emphasis",
    "n_upper_words",
    "n_echo_words",
)
STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)

# Additive smoothing: ratios assume this many extra plain words, reducing noise for short texts.
PRIOR_WORDS = 10
PRIOR_WORD_CHARS = 5
SCORE_STEPS = 1000
UNCALIBRATED_THRESHOLD = 0.8


def rule_statistics(text: Column | str = "text") -> Column:
    """Return a struct of counts over the whole text, all 0 for null or empty input.

    ``n_words`` counts words delimited by ASCII whitespace and ``word_chars`` their code points.
    ``n_symbols`` and ``n_emphasis`` count characters in ``SYMBOLS`` and ``EMPHASIS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words in a five-word window that occurs more than once in the text. ``n_upper_words`` counts
    uppercase words, and ``n_echo_words`` counts words equal to the previous word.
    """
    return apply_text_udf(_compute_rule_counts, STATISTICS_SCHEMA, text)


def base_failed(statistics: Column) -> Column:
    """Return whether the text is too short or too repetitive, regardless of its anomaly score."""
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest over rule statistics and the anomaly threshold for rejecting documents."""

    forest: IsolationForest
    threshold: float = UNCALIBRATED_THRESHOLD

    def anomaly(self, statistics: Column) -> Column:
        """Return an anomaly score from 0 to 1. Higher means fewer splits isolate the document."""

        @F.arrow_udf("double")
        def anomaly(counts: pa.Array) -> pa.Array:
            return pa.array(
                self.forest.anomaly(_build_features(pa.Table.from_struct_array(counts)))
            )

        return anomaly(statistics)

    def keeps(self, text: Column | str = "text") -> Column:
        """Return whether the text passes the fixed rules and is not anomalous, in one UDF pass."""

        def score_batch(texts: pa.Array) -> Columns:
            counts = _compute_rule_counts(texts)
            return counts | {"anomaly": self.forest.anomaly(_build_features(counts))}

        scored = apply_text_udf(
            score_batch, f"{STATISTICS_SCHEMA}, anomaly double", text
        )
        return ~base_failed(scored) & (scored["anomaly"] < self.threshold)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and rule ``statistics``, checkpointed to avoid recomputation."""
    return checkpointed(
        documents.select("doc_id", rule_statistics().alias("statistics"))
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 16_384,
    trees: int = 64,
    tree_rows: int = 256,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on documents that pass the fixed rules. A ``quality`` label of 1 means good.

    The forest is trained on at most ``sample_rows`` good documents, with the threshold chosen to
    minimize misclassifications over all labelled documents. If fewer than two are labelled good, it
    samples from all passing documents and uses the default threshold. Null labels are ignored, and
    the worst label is used when an ID has several.
    """
    statistics = F.col("statistics")
    passing = doc_stats.where(~base_failed(statistics))
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(F.col("quality") == 1).alias("good"))
        .dropna()
    )
    labelled = passing.join(doc_labels, "doc_id")

    def sample_features(df: DataFrame) -> np.ndarray:
        sampled = df.orderBy(F.xxhash64("doc_id", F.lit(seed)), statistics).limit(
            sample_rows
        )
        return _build_features(sampled.select("statistics.*").toArrow())

    features = sample_features(labelled.where("good"))
    if len(features) < 2:
        return QualityModel(
            IsolationForest.fit(sample_features(passing), trees, tree_rows, seed)
        )
    model = QualityModel(IsolationForest.fit(features, trees, tree_rows, seed))
    score_bin = F.floor(model.anomaly(statistics) * SCORE_STEPS).alias("step")
    histogram = np.zeros((2, SCORE_STEPS), np.int64)
    for is_good, bin_index, count in (
        labelled.select("good", score_bin).groupBy("good", "step").count().collect()
    ):
        histogram[int(is_good), bin_index] = count
    return QualityModel(model.forest, _best_threshold(*histogram))


def assess_quality(
    documents: DataFrame, labels: DataFrame, **fit_kwargs: int
) -> DataFrame:
    """Return each row's ``doc_id``, rule statistics, ``base_failed``, ``kept`` and ``anomaly``.

    The result depends only on the text, so duplicate rows and rows with a null ID are scored too.
    ``fit_kwargs`` is passed to ``fit_quality_model``.
    """
    doc_stats = compute_document_statistics(documents)
    statistics = F.col("statistics")
    model = fit_quality_model(doc_stats, labels, **fit_kwargs)
    failed = base_failed(statistics)
    anomaly = model.anomaly(statistics)
    is_kept = ~failed & (anomaly < model.threshold)
    result_columns = {"base_failed": failed, "kept": is_kept, "anomaly": anomaly}
    return doc_stats.withColumns(result_columns).select(
        "doc_id", "statistics.*", *result_columns
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, **fit_kwargs: int
) -> DataFrame:
    """Filter to the rows that ``assess_quality`` keeps. Texts are read twice but not shuffled."""
    model = fit_quality_model(
        compute_document_statistics(documents), labels, **fit_kwargs
    )
    return documents.where(model.keeps())


def _build_features(counts: Columns | pa.Table) -> np.ndarray:
    """Convert counts to smoothed ratios so length and language do not make a document an outlier."""
    n_words, n_chars, *other_counts = (np.asarray(counts[name]) for name in STATISTICS)
    n_words, n_chars = n_words + PRIOR_WORDS, n_chars + PRIOR_WORDS * PRIOR_WORD_CHARS
    return np.column_stack(
        [n_words / n_chars, *[count / n_words for count in other_counts]]
    )


def _best_threshold(bad_histogram: np.ndarray, good_histogram: np.ndarray) -> float:
    """Return the score threshold with the fewest misclassifications, taking the middle of any ties."""
    errors = (
        lengths_to_offsets(bad_histogram)
        + good_histogram.sum()
        - lengths_to_offsets(good_histogram)
    )
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2]) / SCORE_STEPS


def _compute_rule_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = split_lines(texts)
    offsets, data = get_binary_buffers(words.vocabulary)
    text_word_keys = words.owners() << 32 | words.codes

    def sum_by_text(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return words.sum_per_text(np.asarray(vocab_values)[words.codes])

    def count_chars(charset: bytes) -> np.ndarray:
        return sum_by_text(
            np.diff(lengths_to_offsets(np.isin(data, list(charset)))[offsets])
        )

    distinct_lines = np.bincount(lines.distinct_per_text()[0], minlength=len(texts))
    return {
        "n_words": words.counts(),
        "word_chars": sum_by_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": lines.counts() - distinct_lines,
        "n_repeat_words": words.sum_per_text(_flag_repeated_windows(text_word_keys)),
        "n_emphasis": count_chars(EMPHASIS),
        "n_upper_words": sum_by_text(pc.utf8_is_upper(words.vocabulary)),
        "n_echo_words": words.sum_per_text(np.diff(text_word_keys, prepend=-1) == 0),
    }


def _flag_repeated_windows(text_word_keys: np.ndarray) -> np.ndarray:
    """Flag words in repeated windows. Keys include the text index, so none match across texts."""
    hashes = window_hashes(mix64(text_word_keys.view(np.uint64)), REPEAT_WINDOW)
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    first, second = (
        order[indices, None] + np.arange(REPEAT_WINDOW)
        for indices in (hash_matches, hash_matches + 1)
    )
    is_equal = (text_word_keys[first] == text_word_keys[second]).all(axis=1)
    is_repeated = np.zeros(len(text_word_keys), bool)
    is_repeated[first[is_equal]] = is_repeated[second[is_equal]] = True
    return is_repeated
