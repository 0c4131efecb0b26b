"""Vectorized local alignment of pairs of short word sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import struct_array

# Score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, EDIT = 2, 1


def align(passages: pa.ListArray, queries: pa.ListArray) -> pa.StructArray:
    """Return each pair's best alignment score (``points``) and its earliest ``end`` position in the passage.

    Words are encoded as 32-bit integers. The scoring matrix is filled one query word at a time. The gap penalty is
    linear, so a cumulative maximum resolves all gaps within a row.
    """
    passage_words = _pad_sequences(passages, 1 << 32)
    query_words = _pad_sequences(queries, 2 << 32)
    gap_penalties = EDIT * np.arange(passage_words.shape[1] + 1, dtype=np.int32)
    row_scores = np.zeros((len(passages), len(gap_penalties)), np.int32)
    best_scores = row_scores.copy()
    for word in query_words.T:
        match_scores = np.where(
            passage_words == word[:, None], np.int32(MATCH), np.int32(-EDIT)
        )
        row_scores[:, 1:] = np.maximum(
            row_scores[:, :-1] + match_scores, row_scores[:, 1:] - EDIT
        ).clip(min=0)
        row_scores = (
            np.maximum.accumulate(row_scores + gap_penalties, axis=1) - gap_penalties
        )
        np.maximum(best_scores, row_scores, out=best_scores)
    return struct_array(points=best_scores.max(axis=1), end=best_scores.argmax(axis=1))


def _pad_sequences(sequences: pa.ListArray, pad_value: int) -> np.ndarray:
    lengths = sequences.value_lengths().to_numpy()
    matrix = np.full((len(sequences), lengths.max(initial=0)), pad_value)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        sequences.flatten().to_numpy()
    )
    return matrix
