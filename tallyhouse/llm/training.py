"""Shared classifier training utilities: holdout folds, bounded sampling of labelled texts, sigmoid and log loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tallyhouse.llm.frames import sanitized_text

DEFAULT_MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class Holdout:
    """A split that excludes one fold from training on the ``label`` column. Folds are assigned by CRC-32 of the id."""

    label: str
    folds: int
    fold: int

    def is_held_out(self) -> Column:
        """Return whether a row is in the holdout fold. False for a null id."""
        return (
            crc32(col("doc_id").cast("string").cast("binary")) % self.folds
        ).eqNullSafe(self.fold)

    def training_labels(self, labels: DataFrame) -> DataFrame:
        return labels.filter(~self.is_held_out()).select(
            "doc_id", col(self.label).alias("label")
        )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(example, text, label)`` for at most ``max_examples`` distinct texts, sampled by id hash.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, as are those with no
    matching document. Conflicting labels for an id or text resolve to 1, and an id with several texts uses the minimum.
    ``example`` is a hash of the text, which provides a deterministic sort key regardless of partitioning.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = broadcast(
        labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    distinct_texts = texts.groupBy(sanitized_text()).agg(F.max("label").alias("label"))
    return distinct_texts.select(xxhash64("text").alias("example"), "text", "label")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0, logits) - targets * logits))
