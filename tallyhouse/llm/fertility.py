"""Text quality filters based on the fertility of public tokenizers.

Prose in a given language has a stable number of characters per token. Markup, all-caps text, noise and encoding errors
produce shorter tokens or raw bytes, while padding and lists use few distinct tokens. Each text is therefore measured
with each vocabulary and checked against thresholds around the medians for its language and script.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    median,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyhouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    struct_array,
    totals,
)
from tallyhouse.llm.batches import apply_batched_udf
from tallyhouse.llm.frames import sanitized_text, with_struct_fields
from tallyhouse.llm.text_statistics import STATISTICS_SCHEMA, text_statistics
from tallyhouse.llm.vocabularies import Vocabulary, broadcast_vocabulary
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

ENTROPY_BLOCK_TOKENS = 128

_METRICS = ("chars_per_token", "fallback_share", "entropy")
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class FertilityThresholds:
    """Allowed deviations from a text's group medians, and the limits for the two base rules.

    Characters per token may differ by a factor of ``fertility_ratio`` in either direction, the share of byte fallback
    tokens may be higher by ``fallback_margin``, and entropy may be lower by ``entropy_margin``. Texts with fewer than
    ``steady_tokens`` tokens have higher variance, so their tolerances scale by ``sqrt(steady_tokens / tokens)``. A
    group's medians are used only if it has at least ``min_group_texts`` texts.
    """

    fertility_ratio: float = 1.25
    fallback_margin: float = 0.1
    entropy_margin: float = 0.05
    steady_tokens: int = 128
    min_group_texts: int = 20
    min_words: int = 10
    max_repeat_percent: int = 20


def evaluate_fertility(
    docs: DataFrame,
    vocabulary_files: Mapping[str, str],
    thresholds: FertilityThresholds = FertilityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, ``lang``, text metrics and a ``kept`` flag for each row of ``docs``.

    In addition to the ``text_statistics``, each named vocabulary adds four columns: ``<name>_tokens``,
    ``<name>_chars_per_token``, ``<name>_fallback_share`` and ``<name>_entropy``. The last is the Shannon entropy within
    blocks of 128 tokens, normalized by its maximum, so it doesn't drift with text length.

    ``base_failed`` flags texts with too few words or too many repeated words. Medians are exact to three decimal places
    and computed over the remaining texts with the same ``lang`` and script. If the language is null, missing or rare,
    the script's medians are used instead. If the script is also rare, only the base rules apply. ``rejected_for`` lists
    the out-of-range metrics. Null and empty texts have metrics of 0 and fail the base rules. Duplicate rows are counted
    and returned individually.
    """
    metric_cols = [
        f"{name}_{metric}" for name in vocabulary_files for metric in _METRICS
    ]
    too_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < thresholds.min_words) | too_repetitive
    metrics_df = materialize(
        _compute_metrics(docs, vocabulary_files).withColumn("base_failed", base_failed)
    )

    # Rounding bounds the number of distinct values an exact median has to track, regardless of group size.
    medians = struct(
        *(median(F.round(metric, 3)).alias(metric) for metric in metric_cols)
    )
    with_medians = metrics_df
    for group_cols, name in (
        (["lang", "script"], "of_language"),
        (["script"], "of_script"),
    ):
        group_stats = (
            metrics_df.filter("NOT base_failed")
            .groupBy(group_cols)
            .agg(medians.alias(name), count("*").alias("size"))
        )
        eligible_groups = materialize(
            group_stats.filter(col("size") >= thresholds.min_group_texts).drop("size")
        )
        with_medians = lookup_join(with_medians, eligible_groups, group_cols, "left")

    baseline = coalesce("of_language", "of_script")
    violations = [
        when(is_outlier, metric)
        for name in vocabulary_files
        for metric, is_outlier in _threshold_violations(name, baseline, thresholds)
    ]
    rejected_for = array_compact(array(*violations).cast("array<string>"))
    is_kept = ~col("base_failed") & (size(rejected_for) == 0)
    return with_medians.select(
        *metrics_df.columns, rejected_for.alias("rejected_for"), is_kept.alias("kept")
    )


def _threshold_violations(
    name: str, baseline: Column, thresholds: FertilityThresholds
) -> list[tuple[str, Column]]:
    fertility_col, fallback_col, entropy_col = (
        f"{name}_{metric}" for metric in _METRICS
    )
    tolerance_scale = sqrt(
        greatest(
            try_divide(lit(thresholds.steady_tokens), col(f"{name}_tokens")), lit(1)
        )
    )
    ratio = try_divide(col(fertility_col), baseline[fertility_col])
    return [
        (
            fertility_col,
            F.abs(log(ratio)) > tolerance_scale * log(lit(thresholds.fertility_ratio)),
        ),
        (
            fallback_col,
            col(fallback_col)
            > baseline[fallback_col] + tolerance_scale * thresholds.fallback_margin,
        ),
        (
            entropy_col,
            col(entropy_col)
            < baseline[entropy_col] - tolerance_scale * thresholds.entropy_margin,
        ),
    ]


def _compute_metrics(docs: DataFrame, vocabulary_files: Mapping[str, str]) -> DataFrame:
    vocabularies = {
        name: broadcast_vocabulary(docs.sparkSession, path)
        for name, path in vocabulary_files.items()
    }

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        columns = text_statistics(texts)
        for name, vocabulary in vocabularies.items():
            metrics = compute_token_metrics(
                vocabulary.get(), texts, columns["word_chars"]
            )
            columns |= {
                f"{name}_{metric}": values for metric, values in metrics.items()
            }
        return struct_array(**columns)

    field_types = {"tokens": "long", **dict.fromkeys(_METRICS, "double")}
    fields = [
        f"{name}_{field} {data_type}"
        for name in vocabularies
        for field, data_type in field_types.items()
    ]
    return_schema = ", ".join([STATISTICS_SCHEMA, *fields])
    language = (
        (col("lang") if "lang" in docs.columns else lit(None))
        .cast("string")
        .alias("lang")
    )
    input_df = docs.select("doc_id", language, sanitized_text())
    return with_struct_fields(
        input_df,
        apply_batched_udf(
            compute_batch_metrics, return_schema, col("text"), batch_bytes=_BATCH_BYTES
        ),
    ).drop("text")


def compute_token_metrics(
    vocabulary: Vocabulary, texts: pa.Array, word_chars: np.ndarray
) -> dict[str, np.ndarray]:
    offsets, token_ids = vocabulary.encoder.ids(texts)
    token_counts = np.diff(offsets)
    return {
        "tokens": token_counts,
        "chars_per_token": word_chars / token_counts.clip(min=1),
        "fallback_share": totals(vocabulary.is_fallback[token_ids], offsets)
        / token_counts.clip(min=1),
        "entropy": _block_entropy(token_counts, token_ids),
    }


def _block_entropy(token_counts: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    block_offsets = lengths_to_offsets(-(-token_counts // ENTROPY_BLOCK_TOKENS))
    text_indices = parent_indices(block_offsets)
    block_starts = ENTROPY_BLOCK_TOKENS * (
        np.arange(len(text_indices)) - block_offsets[text_indices]
    )
    block_sizes = (token_counts[text_indices] - block_starts).clip(
        max=ENTROPY_BLOCK_TOKENS
    )
    # Pad short blocks with distinct negative values so that padding never counts as a repeated token.
    positions = np.arange(ENTROPY_BLOCK_TOKENS, dtype=np.int32)
    blocks = np.tile(~positions, (len(block_sizes), 1))
    blocks[positions < block_sizes[:, None]] = token_ids
    blocks.sort(axis=1)
    is_run_start = run_start_mask(blocks.ravel())
    is_run_start[::ENTROPY_BLOCK_TOKENS] = True
    run_starts = np.flatnonzero(is_run_start)

    # The total entropy of n tokens with counts c is n log n - sum(c log c) bits, with a maximum of n log n.
    counts = np.arange(ENTROPY_BLOCK_TOKENS + 1)
    n_log_n = counts * np.log2(counts.clip(min=1))
    redundant_bits = np.bincount(
        text_indices[run_starts // ENTROPY_BLOCK_TOKENS],
        n_log_n[np.diff(run_starts, append=blocks.size)],
        len(token_counts),
    )
    max_bits = np.bincount(text_indices, n_log_n[block_sizes], len(token_counts))
    return (max_bits - redundant_bits) / max_bits.clip(min=1)
