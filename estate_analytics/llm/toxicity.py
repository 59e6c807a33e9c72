"""Toxicity scoring with a weighted finite-state grammar applied to each clause of a text.

The grammar in ``transducers`` scores each clause: an insult weighs more when it targets someone
and less when it is negated or quoted, and a harm verb counts only as part of a threat. A logistic
regression converts the total clause weight and the text length into a score.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.batches import Columns, apply_text_udf, select_texts
from estate_analytics.llm.lexicon import (
    ENGLISH_ROLES,
    WORD,
    Lexicon,
    compute_duplicate_weights,
    learn_lexicon,
)
from estate_analytics.llm.transducers import Symbol, score_clause
from estate_analytics.sources.scratch import ScratchDir

THRESHOLD = 0.7

QUOTES, PAUSES = '"“”„«»', ",:()—"
PUNCTUATION_SYMBOLS = dict.fromkeys(QUOTES, (Symbol.QUOTE, 1.0)) | dict.fromkeys(
    PAUSES, (Symbol.PAUSE, 1.0)
)
TOKEN = re.compile(f"{WORD.pattern}|[{QUOTES}{PAUSES}]")
# Matches a pair of quotes whose opening quote does not directly follow a word character, or else
# an unpaired quote such as an inch mark.
QUOTATION = re.compile(rf"[{QUOTES}](?:(?<!\w.)([^{QUOTES}]*)[{QUOTES}])?")
PARAGRAPH_END = re.compile(r"\n\s*\n")
CLAUSE_END = re.compile(r"[.!?;]+")

# Coefficients used without labels, and the strength of the L2 regularization towards them. The
# features are an intercept, the log of the total clause weight, and the log of the text length in
# units of ``TEXT_LENGTH_SCALE`` words.
DEFAULT_COEFFICIENTS = (-6.5, 7.5, -2.5)
REGULARIZATION_STRENGTH = 0.5
TEXT_LENGTH_SCALE = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients. The defaults work on English text."""

    lexicon: Lexicon = Lexicon()
    curve: tuple[float, ...] = DEFAULT_COEFFICIENTS

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score``, ``weight``, ``n_clauses`` and ``n_words``.

        ``weight`` is the total weight of the ``n_clauses`` matched clauses. A null or empty text
        matches no clause and scores close to 0.
        """
        return apply_text_udf(
            self._assess,
            "score double, weight double, n_clauses long, n_words long",
            text,
        )

    def _assess(self, texts: pa.Array) -> Columns:
        matcher = _ClauseMatcher(self.lexicon)
        strings = texts.to_pylist()
        clause_weights = [
            [weight for weight in matcher.weigh(text) if weight] for text in strings
        ]
        total_weights = np.array(
            [sum(weights) for weights in clause_weights], np.float64
        )
        word_counts = np.array([len(text.split()) for text in strings], np.int64)
        return {
            "score": _logistic(
                _build_features(total_weights, word_counts) @ self.curve
            ),
            "weight": total_weights,
            "n_clauses": [len(weights) for weights in clause_weights],
            "n_words": word_counts,
        }


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 20_000,
    roles: Mapping[str, Symbol] = ENGLISH_ROLES,
) -> ToxicityModel:
    """Fit the insult lexicon and the coefficients on at most ``sample_rows`` labelled rows.

    Insults can be learned in any language. A ``toxic`` label of 1 marks a toxic document. Null
    labels are ignored, and if an id has several labels the highest is used. Without labels, the
    default model is returned. ``roles`` supplies the grammar's pronouns, negations and verbs, which
    are not learned.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(F.max(F.col("toxic") == 1).alias("toxic")).dropna()
    )
    matched_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_rows
    )
    texts = select_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
    with ScratchDir(documents.sparkSession) as scratch:
        sample = scratch.keep(
            texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        )
        sample = sample.join(
            F.broadcast(scratch.keep(compute_duplicate_weights(sample))), "doc_id"
        )
        lexicon = learn_lexicon(sample, roles, scratch)
        assessment = ToxicityModel(lexicon).assess()
        training_data = sample.select(
            assessment["weight"], assessment["n_words"], "toxic", "share"
        ).toArrow()
    total_weights, word_counts, is_toxic, sample_weights = (
        column.to_numpy() for column in training_data.columns
    )
    return ToxicityModel(
        lexicon,
        _fit_logistic_regression(
            _build_features(total_weights, word_counts), is_toxic, sample_weights
        ),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``n_clauses`` for each row.

    ``predicted`` is 1 if the score is at or above the threshold. The score depends only on the
    text, so duplicate rows and rows with a null id are scored too.
    """
    scored = documents.select("doc_id", model.assess().alias("found"))
    predicted = (F.col("found.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "found.score", predicted, "found.n_clauses")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return documents.where(model.assess()["score"] < threshold)


class _ClauseMatcher:
    """Runs the grammar only on clauses that contain a trigger word; all others have zero weight."""

    def __init__(self, lexicon: Lexicon):
        self._read = cache(
            lambda token: PUNCTUATION_SYMBOLS.get(token) or lexicon.read(token)
        )
        self._triggers = ahocorasick.Automaton()
        for trigger in lexicon.triggers():
            self._triggers.add_word(trigger, None)
        self._triggers.make_automaton()

    def weigh(self, text: str) -> Iterator[float]:
        """Yield the clause weights. A quotation can span clauses but not paragraphs."""
        normalized = text.lower().replace("’", "'")
        for paragraph in (
            PARAGRAPH_END.split(normalized) if self._has_trigger(normalized) else ()
        ):
            balanced = QUOTATION.sub(
                lambda match: f'"{match[1]}"' if match[1] else " ", paragraph
            )
            quote_count = 0
            for clause in CLAUSE_END.split(balanced):
                if self._has_trigger(clause):
                    yield score_clause(
                        map(self._read, TOKEN.findall('"' * (quote_count % 2) + clause))
                    )
                quote_count += clause.count('"')

    def _has_trigger(self, text: str) -> bool:
        return len(self._triggers) > 0 and any(self._triggers.iter(text))


def _build_features(total_weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(total_weights)),
            np.log1p(total_weights),
            np.log1p(word_counts / TEXT_LENGTH_SCALE),
        ]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a weighted logistic regression by majorization-minimization, which cannot diverge."""
    coefficients = prior = np.array(DEFAULT_COEFFICIENTS)
    penalty = REGULARIZATION_STRENGTH * np.eye(len(prior))
    rhs = features.T @ (sample_weights * (labels - 0.5)) + penalty @ prior
    while True:
        margins = np.maximum(np.abs(features @ coefficients), 1e-9)
        curvature = sample_weights * np.tanh(margins / 2) / (2 * margins)
        previous = coefficients
        coefficients = np.linalg.solve(
            (features.T * curvature) @ features + penalty, rhs
        )
        if np.abs(coefficients - previous).max() < 1e-5:
            return tuple(coefficients.round(3).tolist())
