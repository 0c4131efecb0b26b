"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Labels are used to learn a lexicon of insulting words and stems in any language, and the coefficients that map clause
scores to a probability. Without labels, the model uses a small English lexicon and default coefficients.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.abuse_grammar import (
    COMMON_INSULTS,
    ClauseMatches,
    compose_grammar,
    match_clauses,
)
from tallyhouse.llm.arrays import list_array, lengths_to_offsets, struct_array
from tallyhouse.llm.batches import apply_batched_udf
from tallyhouse.llm.frames import (
    unique_column_name,
    sanitized_text,
    with_struct_fields,
    workspace,
)
from tallyhouse.llm.lexicon import learn_insults
from tallyhouse.llm.training import (
    DEFAULT_MAX_EXAMPLES,
    sample_labelled_texts,
    log_loss,
    sigmoid,
)
from tallyhouse.sources.scratch import materialize

# Intercept, score density, total score and max clause score. One targeted insult or threat is enough to flag a text.
_DEFAULT_COEFFICIENTS = (-3.0, 2.0, 0.0, 2.5)
# Regularization strength toward each default. The last is highest because training data may have no targeted abuse.
_PRIOR_PRECISION = (0.3, 0.1, 0.5, 100.0)
# Smoothing term added to the word count so that very short texts don't get an extreme density.
_PADDING_WORDS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity model parameters. ``insults`` maps each word, or stem with a trailing ``*``, to its severity."""

    insults: Mapping[str, float] = field(default_factory=lambda: dict(COMMON_INSULTS))
    coefficients: tuple[float, ...] = _DEFAULT_COEFFICIENTS


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = DEFAULT_MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the insult lexicon and coefficients on at most ``max_examples`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for toxic). Null labels and ids are ignored, and texts are
    deduplicated. Returns the default model unless both classes are present.
    """
    with workspace(docs.sparkSession):
        examples = materialize(sample_labelled_texts(docs, labels, max_examples))
        if examples.select("label").distinct().count() < 2:
            return ToxicityModel()
        insults = {**learn_insults(examples), **COMMON_INSULTS}
        training_table = (
            examples.select("example", "label", _features_column(insults))
            .toArrow()
            .sort_by("example")
        )
    features = (
        training_table["inputs"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(training_table), -1)
    )
    return ToxicityModel(
        insults, fit_coefficients(features, training_table["label"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and the matched ``clauses`` with their own scores.

    Both depend only on the text. Null and empty texts have no matches and get the lowest score. No shuffle is required.
    """
    return with_struct_fields(docs, _toxicity_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input schema."""
    score_col = unique_column_name(docs, "_score")
    return (
        docs.withColumn(score_col, _toxicity_column(model)["score"])
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _toxicity_column(model: ToxicityModel) -> Column:
    grammar = compose_grammar()

    def score_batch(texts: pa.Array) -> pa.Array:
        clauses = match_clauses(grammar, model.insults, texts)
        offsets = lengths_to_offsets(np.bincount(clauses.texts, minlength=len(texts)))
        clauses_by_text = list_array(
            offsets, struct_array(clause=clauses.wording, score=clauses.scores)
        )
        return struct_array(
            score=sigmoid(_extract_features(clauses) @ model.coefficients),
            clauses=clauses_by_text,
        )

    return apply_batched_udf(
        score_batch,
        "score double, clauses array<struct<clause: string, score: double>>",
        sanitized_text(),
    )


def _extract_features(clauses: ClauseMatches) -> np.ndarray:
    """Build per-text features: intercept, score density, total score, and max score in excess of a plain insult."""
    total_score = np.bincount(clauses.texts, clauses.scores, len(clauses.n_words))
    max_score = np.zeros(len(clauses.n_words))
    np.maximum.at(max_score, clauses.texts, clauses.scores)
    density = 100 * total_score / (clauses.n_words + _PADDING_WORDS)
    return np.column_stack(
        [
            np.ones(len(total_score)),
            np.sqrt(density),
            total_score.clip(max=3),
            (max_score - 1).clip(0, 5),
        ]
    )


def _features_column(insults: Mapping[str, float]) -> Column:
    grammar = compose_grammar()

    def featurize_batch(texts: pa.Array) -> pa.Array:
        features = _extract_features(match_clauses(grammar, insults, texts))
        return list_array(
            lengths_to_offsets(np.full(len(features), features.shape[1])),
            features.ravel(),
        )

    return apply_batched_udf(featurize_batch, "array<double>", col("text")).alias(
        "inputs"
    )


def fit_coefficients(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with a Gaussian prior around the defaults, using Newton's method with line search."""
    prior = np.array(_DEFAULT_COEFFICIENTS)
    precision = np.array(_PRIOR_PRECISION)

    def loss(candidate: np.ndarray) -> float:
        return (
            log_loss(features @ candidate, labels)
            + precision @ (candidate - prior) ** 2 / 2
        )

    coefficients = prior
    for _ in range(30):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - labels) + precision * (
            coefficients - prior
        )
        step = np.linalg.solve(
            features.T * (predicted * (1 - predicted)) @ features + np.diag(precision),
            gradient,
        )
        coefficients = min(
            (coefficients - step_size * step for step_size in (1, 0.25, 0.05, 0)),
            key=loss,
        )
    return tuple(coefficients.tolist())
