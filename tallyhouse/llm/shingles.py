"""Weighted sets of word shingles, with ProbMinHash signatures and the exact probability Jaccard index.

For weights x and y the index is the sum, over shared elements i, of 1 / sum_j max(x_j / x_i, y_j / y_i) (Moulton and
Jiang, "Maximally consistent sampling and the Jaccard index of probability distributions", 2018). If no shingle
repeats within a text, it reduces to the standard Jaccard index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    split_by_size,
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    salt_hashes,
)
from tallyhouse.llm.words import PhraseHasher, Words

# Floating-point tolerance, so that a pair exactly at the threshold still matches.
_TOLERANCE = 1e-9
# Maximum number of matrix cells or element pairs processed at once.
_CHUNK_SIZE = 1 << 20


@dataclass(frozen=True)
class Shingles:
    """Shingles weighted by occurrence count. The sorted, distinct ``hashes`` of text ``t`` start at ``offsets[t]``."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array, length: int) -> Shingles:
        """Build lowercase shingles of ``length`` words. A shorter text yields one, or none if it has no words."""
        words = Words.of(pc.utf8_lower(texts))
        lengths = words.counts().clip(1, length)
        counts = words.counts() - lengths + 1
        hashes = PhraseHasher(words.hashes()).hashes(
            concat_ranges(words.offsets[:-1], counts), np.repeat(lengths, counts)
        )
        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        run_starts = np.flatnonzero(run_start_mask(hashes, parent_indices(offsets)))
        return Shingles(
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
            np.searchsorted(run_starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def signatures(self, size: int) -> np.ndarray:
        """Return a signature of ``size`` shingle hashes per text.

        The collision probability of two signatures in each slot equals their texts' probability Jaccard index.

        This is the first algorithm of Ertl, "ProbMinHash" (2020). Each shingle seeds a Poisson process with its weight
        as the rate, each arrival is assigned to a random slot, and each slot keeps its earliest arrival. A shingle is
        dropped once its arrival time exceeds every slot minimum of its text. Each round increases the total number of
        draws by about half.
        """
        min_times = np.full(len(self) * size, np.inf)
        slot_hashes = np.zeros(len(self) * size, np.uint64)
        hashes = self.hashes
        weights = self.weights
        text_indices = parent_indices(self.offsets)
        last_times, total_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            n_draws = max(1, total_draws // 2)
            random_bits = salt_hashes(
                hashes, np.arange(total_draws + 1, total_draws + n_draws + 1)[:, None]
            )
            uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40)
            times = last_times - np.log(uniform).cumsum(axis=0) / weights
            slots = text_indices * size + (
                (random_bits.view(np.int64) & 0xFFFFFF) * size >> 24
            )
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            min_indices = np.flatnonzero(times == min_times[slots])
            slot_hashes[slots.ravel()[min_indices]] = hashes[min_indices % len(hashes)]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, size).max(axis=1)[text_indices]
            )
            hashes = hashes[active]
            weights = weights[active]
            text_indices = text_indices[active]
            last_times = times[-1][active]
            total_draws += n_draws
        return slot_hashes.reshape(-1, size)

    def similarity(self, left_index: int, right_index: int) -> float:
        """Compute two texts' probability Jaccard index in one pass over their shared shingles, sorted by weight ratio."""
        left, right = (
            slice(self.offsets[i], self.offsets[i + 1])
            for i in (left_index, right_index)
        )
        _, left_matches, right_matches = np.intersect1d(
            self.hashes[left], self.hashes[right], True, return_indices=True
        )
        x = self.weights[left][left_matches]
        y = self.weights[right][right_matches]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_above = self.weights[left].sum() - x.cumsum()
        y_below = self.weights[right].sum() - y.sum() + y.cumsum()
        return float((1 / (x_above / x + y_below / y)).sum())

    def merge_classes(self, cluster_ids: np.ndarray, threshold: float) -> np.ndarray:
        """Merge clusters linked by similar texts, giving each text the lowest cluster id in its connected component."""
        cluster_ids = cluster_ids.copy()
        overlap = self._shared_weights()
        for i in range(len(self)):
            # If two texts share fractions a and b of their weight, their similarity is at most ab / (a + b - ab).
            a, b = overlap[i, :i], overlap[:i, i]
            candidates = np.flatnonzero(
                a * b > (threshold - _TOLERANCE) * (a + b - a * b)
            )
            while len(
                candidates := candidates[cluster_ids[candidates] != cluster_ids[i]]
            ):
                j, candidates = candidates[0], candidates[1:]
                if self.similarity(i, j) >= threshold - _TOLERANCE:
                    lower_id, higher_id = sorted(cluster_ids[[i, j]])
                    cluster_ids[cluster_ids == higher_id] = lower_id
        return cluster_ids

    def _shared_weights(self) -> np.ndarray:
        """Return a matrix whose entry (i, j) is the fraction of text i's weight on shingles shared with text j."""
        n_texts = len(self)
        text_indices = parent_indices(self.offsets)
        order = np.argsort(self.hashes)
        normalized_weights = (
            self.weights
            / np.bincount(text_indices, self.weights, n_texts)[text_indices]
        )[order]
        text_indices = text_indices[order]
        run_starts = np.flatnonzero(run_start_mask(self.hashes[order]))
        doc_freqs = np.diff(run_starts, append=len(order))
        overlap = np.zeros((n_texts, n_texts))

        # Use a matrix product for shingles with a high document frequency, and accumulate the rest pairwise.
        is_frequent = doc_freqs > max(1, n_texts // 16)
        frequent = np.flatnonzero(is_frequent)
        rare = np.flatnonzero(~is_frequent & (doc_freqs > 1))
        for chunk in (
            frequent[part]
            for part in split_by_size(np.full(len(frequent), n_texts), _CHUNK_SIZE)
        ):
            entries = concat_ranges(run_starts[chunk], doc_freqs[chunk])
            matrix = np.zeros((n_texts, len(chunk)))
            matrix[
                text_indices[entries],
                parent_indices(lengths_to_offsets(doc_freqs[chunk])),
            ] = normalized_weights[entries]
            overlap += matrix @ np.sign(matrix).T
        for chunk in (
            rare[part] for part in split_by_size(doc_freqs[rare] ** 2, _CHUNK_SIZE)
        ):
            pair_counts = np.repeat(doc_freqs[chunk], doc_freqs[chunk])
            entries = np.repeat(
                concat_ranges(run_starts[chunk], doc_freqs[chunk]), pair_counts
            )
            paired_entries = concat_ranges(
                np.repeat(run_starts[chunk], doc_freqs[chunk]), pair_counts
            )
            np.add.at(
                overlap.ravel(),
                text_indices[entries] * n_texts + text_indices[paired_entries],
                normalized_weights[entries],
            )
        return overlap
