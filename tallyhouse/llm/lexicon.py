"""Learn a lexicon of insulting words and stems from labelled texts.

Spark counts the occurrences of each possible entry in toxic and clean texts, and entries skewed towards toxic texts
become candidates for selection. An **occurrence** (the ``uses`` column) is one distinct word in one text, so a repeated
word counts once per text, while a stem counts once for each of its word forms. Near duplicates with the same label form
a **cluster**, whose texts share a total **weight** (the ``vote`` column) of 1 in every count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, log, log2, octet_length

from tallyhouse.llm.abuse_grammar import STEM_LENGTHS, Symbol, Tokens
from tallyhouse.llm.arrays import list_array, lengths_to_offsets
from tallyhouse.llm.batches import apply_batched_udf, flat_map_batches
from tallyhouse.llm.shingles import Shingles
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# A candidate's minimum occurrences in toxic texts, as a count and as a share of all its occurrences.
_MIN_USES, _MIN_PRECISION = 4, 0.6
# Number of candidates whose occurrences are fetched per page. Does not affect which are selected.
_PAGE_CANDIDATES = 4096
# A text's support for an entry saturates once the entry makes up this share of its words.
_SATURATION_DENSITY = 0.01
# The share of a text explained by a fully supported entry, and the minimum residual support to select an entry.
_EXPLAINED_SHARE, _MIN_SUPPORT = 0.4, 1.0
# Near-duplicate detection: words per shingle, number of MinHash values, and the share of them that must match.
_FAMILY_WORDS = 3
_FAMILY_HASHES = 32
_FAMILY_AGREEMENT = 0.5
# Round weighted sums to this many digits so that results don't depend on summation order.
_DIGITS = 6
_COUNTING_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class _Occurrences:
    """Parallel arrays: occurrence ``i`` is of ``entries[numbers[i]]`` in text ``texts[i]``, with ``densities[i]``."""

    entries: pa.Array
    numbers: np.ndarray
    texts: np.ndarray
    densities: np.ndarray


def learn_insults(examples: DataFrame) -> dict[str, float]:
    """Return lexicon entries mapped to their severity, the share of their occurrences that are in toxic texts.

    ``examples`` must have ``example``, ``text`` and ``label`` columns and contain both labels.
    """
    weights = _compute_example_weights(examples)
    weighted_examples = examples.join(
        broadcast(materialize(examples.sparkSession.createDataFrame(weights))),
        "example",
    )
    candidates = materialize(_find_candidates(weighted_examples))
    schema = "example long, vote double, entry string, uses long, density double"
    occurrences = materialize(
        lookup_join(
            flat_map_batches(
                weighted_examples.filter("label = 1"), _compute_support, schema
            ),
            candidates,
            "entry",
        )
    )
    return _select_entries(_shortlist_candidates(occurrences), occurrences, weights)


def _compute_example_weights(examples: DataFrame) -> pa.Table:
    """Return ``(example, vote)`` sorted by example, where ``vote`` is the inverse of the example's cluster size."""
    signature = apply_batched_udf(
        _compute_signatures, "array<long>", col("text")
    ).alias("signature")
    signature_table = (
        examples.select("example", "label", signature).toArrow().sort_by("example")
    )
    signatures = (
        signature_table["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _FAMILY_HASHES)
    )
    labels = signature_table["label"].to_numpy()
    weights = np.zeros(len(signature_table))
    for label in (0, 1):
        cluster_ids = _cluster_by_signature(signatures[labels == label])
        weights[labels == label] = 1 / np.bincount(cluster_ids)[cluster_ids]
    return pa.table({"example": signature_table["example"], "vote": weights})


def _compute_signatures(texts: pa.Array) -> pa.Array:
    signatures = (
        Shingles.of(texts, _FAMILY_WORDS).signatures(_FAMILY_HASHES).view(np.int64)
    )
    return list_array(
        lengths_to_offsets(np.full(len(texts), _FAMILY_HASHES)), signatures.ravel()
    )


def _cluster_by_signature(signatures: np.ndarray) -> np.ndarray:
    """Return the lowest index in each text's cluster. A text is compared with the first text in each of its buckets."""
    edges = []
    for hashes in signatures.T:
        _, first_indices, buckets = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        matches = np.flatnonzero(
            (signatures == signatures[first_indices[buckets]]).mean(axis=1)
            >= _FAMILY_AGREEMENT
        )
        edges.append(np.stack([matches, first_indices[buckets[matches]]]))
    src, dst = np.concatenate(edges, axis=1)
    cluster_ids = np.arange(len(signatures))
    while (cluster_ids[src] != cluster_ids[dst]).any():
        np.minimum.at(cluster_ids, src, cluster_ids[dst])
        np.minimum.at(cluster_ids, dst, cluster_ids[src])
        cluster_ids = cluster_ids[cluster_ids]
    return cluster_ids


def _find_candidates(weighted_examples: DataFrame) -> DataFrame:
    """Return each ``entry`` skewed to toxic texts, with its ``precision`` and log-likelihood ratio (``evidence``)."""
    weighted_size = F.round(F.sum(col("vote") * (octet_length("text") + 1)))
    size_by_label = dict(
        weighted_examples.groupBy("label").agg(weighted_size).collect()
    )
    toxic_share = size_by_label[1] / (size_by_label[0] + size_by_label[1])
    partial_counts = flat_map_batches(
        weighted_examples,
        _count_occurrences,
        "entry string, uses double, toxic double",
        _COUNTING_BATCH_BYTES,
    )
    totals = partial_counts.groupBy("entry").agg(
        *(F.round(F.sum(name), _DIGITS).alias(name) for name in ("uses", "toxic"))
    )
    total_count = col("uses")
    toxic_count = col("toxic")
    candidates = totals.filter(
        (toxic_count >= _MIN_USES)
        & (toxic_count >= max(_MIN_PRECISION, (1 + toxic_share) / 2) * total_count)
    )
    precision = toxic_count / (total_count + 1)
    evidence = toxic_count * log(precision / toxic_share) + (
        total_count - toxic_count
    ) * log((1 - precision) / (1 - toxic_share))
    return candidates.select(
        "entry", precision.alias("precision"), evidence.alias("evidence")
    )


def _shortlist_candidates(occurrences: DataFrame) -> pa.Table:
    """Return the eligible candidates with their initial gain (``reach``), an upper bound on any later gain."""
    support = least(col("density") / _SATURATION_DENSITY, lit(1)) * log2(
        1 + col("uses")
    )
    max_gain = (2 * col("precision") - 1) * F.sum(
        support * col("vote")
    ) + 10.0**-_DIGITS
    scored = occurrences.groupBy("entry", "precision", "evidence").agg(
        max_gain.alias("reach")
    )
    # On equal evidence, sort the most specific entry first so that it is the one selected.
    tiebreak_cols = {"is_stem": col("entry").endswith("*"), "length": F.length("entry")}
    sort_keys = [
        ("evidence", "descending"),
        ("is_stem", "ascending"),
        ("length", "descending"),
        ("entry", "ascending"),
    ]
    candidates = (
        scored.filter(col("reach") >= _MIN_SUPPORT).withColumns(tiebreak_cols).toArrow()
    )
    return candidates.sort_by(sort_keys).select(["entry", "precision", "reach"])


def _select_entries(
    candidates: pa.Table, occurrences: DataFrame, weights: pa.Table
) -> dict[str, float]:
    """Greedily select entries by their support from toxic texts that earlier selections have not explained.

    This excludes the many rare words that appear in a toxic text by chance. Another page of candidates is fetched
    whenever a pending one could have the highest gain, so the result is the same as loading all candidates at once.
    """
    entries = candidates["entry"].to_pylist()
    precisions = candidates["precision"].to_numpy()
    entry_to_id = {entry: entry_id for entry_id, entry in enumerate(entries)}

    def get_stem_ids(ids: np.ndarray) -> np.ndarray:
        stems = {
            f"{entries[entry_id][:length]}*"
            for entry_id in ids
            for length in STEM_LENGTHS
        }
        return np.array(
            [entry_to_id[stem] for stem in stems if stem in entry_to_id], int
        )

    margins = 2 * precisions - 1
    pending_bounds = candidates["reach"].to_numpy().copy()
    entry_ids, text_indices, counts, densities = (
        np.zeros(0, dtype) for dtype in (int, int, int, float)
    )
    residual_weights = weights["vote"].to_numpy().copy()
    selected = {}
    while entries:
        support = (densities / _SATURATION_DENSITY).clip(0, 1) * np.log2(1 + counts)
        gains = margins * np.bincount(
            entry_ids, support * residual_weights[text_indices], len(entries)
        )
        if pending_bounds.max() >= max(gains.max(), _MIN_SUPPORT):
            page = np.argsort(-pending_bounds)[:_PAGE_CANDIDATES]
            # Fetch an entry's stems along with it, because selecting the entry reduces their counts.
            page = np.intersect1d(
                np.union1d(page, get_stem_ids(page)), np.flatnonzero(pending_bounds)
            )
            pending_bounds[page] = 0
            retained = [
                values[gains[entry_ids] >= _MIN_SUPPORT]
                for values in (entry_ids, text_indices, counts, densities)
            ]
            entry_ids, text_indices, counts, densities = map(
                np.concatenate,
                zip(
                    retained, _fetch_occurrences(candidates, page, occurrences, weights)
                ),
            )
            continue
        if gains.max() < _MIN_SUPPORT:
            break
        best_id = gains.argmax()
        entry, entry_mask = entries[best_id], entry_ids == best_id
        selected[entry] = float(precisions[best_id])
        residual_weights[text_indices[entry_mask]] *= (1 - _EXPLAINED_SHARE) ** support[
            entry_mask
        ]
        # Entries covered by this one are now redundant, and broader stems keep only their other occurrences.
        covered_ids = (
            np.flatnonzero(pc.starts_with(candidates["entry"], entry[:-1]))
            if entry.endswith("*")
            else best_id
        )
        margins[covered_ids] = pending_bounds[covered_ids] = 0
        stem_mask = np.isin(entry_ids, get_stem_ids(np.array([best_id])))
        for values in (counts, densities):
            values[stem_mask] -= np.bincount(
                text_indices[entry_mask], values[entry_mask], len(weights)
            ).astype(values.dtype)[text_indices[stem_mask]]
    return selected


def _fetch_occurrences(
    candidates: pa.Table, page: np.ndarray, occurrences: DataFrame, weights: pa.Table
) -> tuple[np.ndarray, ...]:
    """Collect the entry id, text index, count and density for each entry of ``page`` in each toxic text."""
    page_df = occurrences.sparkSession.createDataFrame(
        pa.table({"entry": candidates["entry"].take(page), "number": page})
    )
    table = (
        lookup_join(occurrences, page_df, "entry")
        .select("number", "example", "uses", "density")
        .toArrow()
    )
    entry_ids, example_ids, counts, densities = (
        column.to_numpy() for column in table.sort_by("example").columns
    )
    return (
        entry_ids,
        np.searchsorted(weights["example"].to_numpy(), example_ids),
        counts,
        densities,
    )


def _uses(texts: pa.Array) -> Iterator[_Occurrences]:
    """Yield the occurrences of whole words, then of stems of each length. Grammar keywords are excluded."""
    tokens = Tokens.of(texts)
    is_plain_word = (tokens.symbols() == Symbol.WORD)[tokens.codes]
    pairs, counts = np.unique(
        (tokens.words.owners() << 32 | tokens.codes)[is_plain_word], return_counts=True
    )
    text_indices = pairs >> 32
    codes = pairs & 0xFFFFFFFF
    densities = counts / tokens.words.counts()[text_indices]
    for covered, entries in tokens.entries():
        encoded = entries.dictionary_encode()
        entry_ids = np.full(len(tokens.distinct), -1)
        entry_ids[covered] = encoded.indices.to_numpy()
        has_entry = entry_ids[codes] >= 0
        yield _Occurrences(
            encoded.dictionary,
            entry_ids[codes[has_entry]],
            text_indices[has_entry],
            densities[has_entry],
        )


def _count_occurrences(batch: pa.RecordBatch) -> dict:
    weights = batch["vote"].to_numpy()
    entries = []
    counts = []
    toxic_counts = []
    toxic_weights = weights * (batch["label"].to_numpy() == 1)
    for occurrences in _uses(batch["text"]):
        entries.append(occurrences.entries)
        counts.append(
            np.bincount(
                occurrences.numbers,
                weights[occurrences.texts],
                len(occurrences.entries),
            ).astype(float)
        )
        toxic_counts.append(
            np.bincount(
                occurrences.numbers,
                toxic_weights[occurrences.texts],
                len(occurrences.entries),
            ).astype(float)
        )
    return {
        "entry": pa.concat_arrays(entries),
        "uses": np.concatenate(counts),
        "toxic": np.concatenate(toxic_counts),
    }


def _compute_support(batch: pa.RecordBatch) -> dict:
    text_indices = []
    entries = []
    counts = []
    densities = []
    for occurrences in _uses(batch["text"]):
        pairs, pair_indices, pair_counts = np.unique(
            occurrences.texts << 32 | occurrences.numbers,
            return_inverse=True,
            return_counts=True,
        )
        text_indices.append(pairs >> 32)
        entries.append(occurrences.entries.take(pairs & 0xFFFFFFFF))
        counts.append(pair_counts)
        densities.append(np.bincount(pair_indices, occurrences.densities).astype(float))
    return {
        **{
            name: batch[name].take(np.concatenate(text_indices))
            for name in ("example", "vote")
        },
        "entry": pa.concat_arrays(entries),
        "uses": np.concatenate(counts),
        "density": np.concatenate(densities),
    }
