"""A quality classifier on word vectors from random indexing (Sahlgren, "An introduction to random indexing", 2005).

Each word has a fixed, sparse, random **index vector**. Its **word vector** is the sum of the index vectors of its
neighbours across the corpus, so words in similar contexts get similar vectors in a single unsupervised pass.
Runs of punctuation count as words and case is preserved, since both are strong quality signals. Words are hashed to a
fixed number of rows, which bounds the model size regardless of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import list_array, lengths_to_offsets, salt_hashes
from tallyhouse.llm.batches import apply_batched_udf, rebatch_by_text_size
from tallyhouse.llm.frames import sanitized_text
from tallyhouse.llm.network import Network
from tallyhouse.llm.training import DEFAULT_MAX_EXAMPLES, sample_labelled_texts
from tallyhouse.llm.words import LETTERS_AND_MARKS, Words

# The nonzero entries of an index vector, placed at random positions.
_INDEX_ENTRIES = (1, -1, 1, -1)
_POOL_STATISTICS = 4


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: Network


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = DEFAULT_MAX_EXAMPLES,
    *,
    rows: int = 1 << 15,
    dimensions: int = 48,
    hidden_units: int = 32,
) -> QualityModel:
    """Learn word vectors from all ``docs``, then train the network on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``, where 1 means high quality. Null labels and ids are ignored, and examples
    are deduplicated by text. Unless both classes are present, the model predicts the smoothed positive rate for every
    text, or 0.5 if there are no examples.
    """
    vectors = learn_word_vectors(docs, rows, dimensions)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(texts: pa.Array) -> pa.Array:
        features = pool_word_vectors(broadcast_vectors.value, texts)
        return list_array(
            lengths_to_offsets(np.full(len(features), features.shape[1])),
            features.ravel(),
        )

    sample_df = sample_labelled_texts(docs, labels, max_examples)
    features_df = sample_df.select(
        "example",
        "label",
        apply_batched_udf(extract_features, "array<float>", col("text")).alias(
            "inputs"
        ),
    )
    examples = features_df.toArrow().sort_by("example")
    feature_matrix = (
        examples["inputs"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions + _POOL_STATISTICS)
    )
    return QualityModel(
        vectors, Network.fit(feature_matrix, examples["label"].to_numpy(), hidden_units)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that the text is high quality. It depends only on the text.

    Null and empty texts are scored as having no words. Does not shuffle.
    """
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.word_vectors)
    network = model.network

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            network.probabilities(pool_word_vectors(broadcast_vectors.value, texts))
        )

    return docs.withColumn(
        "score", apply_batched_udf(score_batch, "double", sanitized_text())
    )


def learn_word_vectors(docs: DataFrame, rows: int, dimensions: int) -> np.ndarray:
    """Return a unit or zero vector for each row of the hashed vocabulary, aggregated from per-task partial sums."""
    names = [f"dimension_{i}" for i in range(dimensions)]
    schema = ", ".join(f"{name} long" for name in ["word", *names])
    partial_sums_df = docs.select(sanitized_text()).mapInArrow(
        partial(_sum_context_vectors, rows, names), schema
    )
    sums = (
        partial_sums_df.groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    vectors = np.zeros((rows, dimensions))
    vectors[sums["word"].to_numpy()] = np.column_stack(
        [sums[name].to_numpy() for name in names]
    )
    return (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
    ).astype(np.float32)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean-pool each text's word vectors and append four summary statistics.

    These are the norm of the mean, the log word count, lexical diversity, and the rate of consecutive repeated words.
    """
    words, word_indices = _hash_word_indices(texts, len(vectors))
    features = np.zeros((len(texts), vectors.shape[1] + _POOL_STATISTICS), np.float32)
    for row, indices in zip(features, np.split(word_indices, words.offsets[1:-1])):
        if len(indices):
            distinct, counts = np.unique(indices, return_counts=True)
            row[:-_POOL_STATISTICS] = mean = (counts / len(indices)).astype(
                np.float32
            ) @ vectors[distinct]
            diversity = np.log1p(len(distinct)) / np.log1p(len(indices))
            n_repeats = np.count_nonzero(indices[1:] == indices[:-1])
            row[-_POOL_STATISTICS:] = (
                np.sqrt(mean @ mean),
                np.log(len(indices)),
                diversity,
                n_repeats / len(indices),
            )
    return features


def _hash_word_indices(texts: pa.Array, rows: int) -> tuple[Words, np.ndarray]:
    words = Words.of(texts, LETTERS_AND_MARKS)
    return words, (words.hashes() % np.uint64(rows)).view(np.int64)


def _sum_context_vectors(
    rows: int, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    salts = np.arange(1, len(_INDEX_ENTRIES) + 1)[:, None]
    index_positions = (
        salt_hashes(np.arange(rows, dtype=np.uint64), salts) % np.uint64(len(names))
    ).view(np.int64)
    sums = np.zeros((rows, len(names)), np.int64)
    for batch in rebatch_by_text_size(batches):
        words, word_indices = _hash_word_indices(batch["text"], rows)
        bigram_starts, _ = words.windows(2)
        left = word_indices[bigram_starts]
        right = word_indices[bigram_starts + 1]
        for row_offsets, neighbours in (
            (len(names) * left, right),
            (len(names) * right, left),
        ):
            for positions, sign in zip(index_positions, _INDEX_ENTRIES):
                np.add.at(sums.ravel(), row_offsets + positions[neighbours], sign)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {
            "word": nonzero_rows,
            **dict(zip(names, np.ascontiguousarray(sums[nonzero_rows].T))),
        }
    )
