"""Substring deduplication: remove every long word sequence that occurs more than once in a corpus.

The corpus is matched against itself. Running each document through an automaton for every part of the corpus would be
quadratic, so the reference data is sharded by content:

1. A **window** is a word sequence of the minimum repeat length. Its **anchor** is the minimum hash of the shorter
   sequences inside it (a minimizer), so equal windows have equal anchors. A **passage** is a run of consecutive windows
   with the same anchor. Anchors are only a prefilter: an anchor that occurs once rules out a repeat.
2. The distinct passages of the remaining anchors form the **reference**, which is partitioned into shards by anchor.
   Each shard gets a suffix automaton that covers every window with its anchors. Its symbols are overlapping word
   **n-grams**, which unlike single words rarely match by chance, so it branches only where passages really overlap.
3. The automata of the most frequently used shards are broadcast, up to a size limit, and all documents are streamed
   through them. This avoids joining boilerplate back to its documents, however common it is. Each remaining shard is
   matched against its own passages within the task that builds its automaton.
4. Wherever the matching statistic reaches the window length, the words of the window ending there are removed.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
)

from tallyhouse.llm.arrays import (
    run_start_mask,
    window_coverage_mask,
    find,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
    totals,
)
from tallyhouse.llm.batches import WorkerSingleton, apply_batched_udf, flat_map_batches
from tallyhouse.llm.frames import (
    left_join_by_key,
    text_key,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
    workspace,
)
from tallyhouse.llm.suffix_automata import RepeatAutomaton
from tallyhouse.llm.words import (
    PhraseHasher,
    Words,
    extract_substrings,
    from_utf8_buffers,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# A passage's repeated windows are encoded as a bitmask in a single long.
_MAX_PASSAGE_WINDOWS = 63
# Sentinel ``heat`` or ``shard`` value for a skewed anchor, which has too many distinct passages for one shard.
_SKEWED_SHARD = -1
_NGRAM_WORDS = 4
_STREAM_BATCH_BYTES = 4 << 20
# Serialization dtypes for a shard's anchors and automaton arrays.
_SHARD_ARRAYS = {
    "anchors": "<i8",
    "links": "<i4",
    "lengths": "<i4",
    "moves": "<i8",
    "targets": "<i4",
}

_Automata = WorkerSingleton[list[tuple[np.ndarray, RepeatAutomaton]]]


@dataclass(frozen=True)
class _SizeConfig:
    """Size parameters, all measured in words."""

    window: int
    anchor: int
    shard: int
    broadcast: int

    @property
    def gram(self) -> int:
        return min(_NGRAM_WORDS, self.window)


@dataclass(frozen=True)
class _Passages:
    """The passages of a batch of texts.

    ``recurs`` flags passages that contain their anchor more than once, and so may have an internal repeat.
    """

    texts: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray
    recurs: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 35,
    *,
    shard_words: int = 1 << 17,
    broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Add ``kept_text``: the text with every sequence of ``min_words`` words that also occurs elsewhere removed.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. All occurrences are removed,
    including those within one document, and repeats are detected on the original input. Also adds ``n_words``,
    ``n_removed`` and ``spans``: the maximal removed spans as word positions from ``start`` to ``end`` (exclusive).
    The whitespace after a span is removed with it.

    Null and empty texts, and texts without repeats, are left unchanged. Ids are ignored, so duplicate rows also count
    as repeats. ``shard_words`` and ``broadcast_words`` limit memory use and never affect the result.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}")
    spark = docs.sparkSession
    sizes = _SizeConfig(min_words, ceil(min_words / 3), shard_words, broadcast_words)
    repeats_col = unique_column_name(docs, "_repeats")
    with workspace(spark) as materialize_result:
        automata, repeats_df = _find_repeats(
            docs.select(text_key(), sanitized_text(), lit(1).alias("copies")), sizes
        )
        repeats_by_text_df = materialize_result(
            repeats_df.groupBy("key").agg(
                collect_set(struct("start", "repeated")).alias(repeats_col)
            )
        )
    result = apply_batched_udf(
        partial(_match_texts, automata, sizes),
        "n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept_text string",
        sanitized_text(),
        col(repeats_col),
        batch_bytes=_STREAM_BATCH_BYTES,
    )
    result_df = with_struct_fields(
        left_join_by_key(docs, text_key(), repeats_by_text_df), result
    ).drop(repeats_col)
    return result_df.withColumn(
        "kept_text", when(col("text").isNotNull(), col("kept_text"))
    )


def _find_repeats(
    texts: DataFrame, sizes: _SizeConfig
) -> tuple[_Automata | None, DataFrame]:
    """Find repeats in ``(key, text, copies)`` rows.

    Return the broadcast automata, and the matches of all other shards as ``(key, start, repeated)``.
    """
    schema = "key binary, start int, size int, anchor long, content long, copies int, recurs boolean"
    passages_df = materialize(flat_map_batches(texts, partial(_index, sizes), schema))
    anchors_df = passages_df.groupBy("anchor").agg(
        F.sum(col("copies") + col("recurs").cast("int")).alias("uses")
    )
    candidates_df = materialize(
        lookup_join(
            passages_df.drop("recurs"),
            anchors_df.filter("uses > 1").drop("uses"),
            "anchor",
        )
    )
    reference_df, has_skew = _build_reference(texts, candidates_df, sizes)

    n_broadcast = _count_broadcast_shards(reference_df, sizes)
    automata = (
        _broadcast_automata(
            reference_df.filter(col("shard").between(0, n_broadcast - 1)), sizes
        )
        if n_broadcast
        else None
    )
    non_broadcast_df = reference_df.filter(col("shard") >= n_broadcast)
    matches_df = non_broadcast_df.groupBy("shard").applyInArrow(
        lambda shard: _match_within_shard(shard, sizes),
        "anchor long, content long, repeated long",
    )
    if has_skew:
        matches_df = matches_df.unionByName(
            _search_skewed_anchors(
                reference_df.filter(col("shard") == _SKEWED_SHARD), sizes
            )
        )
    repeats_df = lookup_join(
        candidates_df, matches_df.filter("repeated != 0"), ["anchor", "content"]
    )
    return automata, repeats_df.select("key", "start", "repeated")


def _build_reference(
    texts: DataFrame, candidates_df: DataFrame, sizes: _SizeConfig
) -> tuple[DataFrame, bool]:
    """Return ``(shard, anchor, content, copies, size, text)`` per distinct passage, and whether any anchor is skewed."""
    distinct_df = materialize(
        candidates_df.groupBy("anchor", "content", "size")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "start")).alias("place"),
        )
        .select("anchor", "content", "size", "copies", "place.*")
    )
    is_skewed = (F.sum("size") > sizes.shard // 8) & lit(sizes.anchor < sizes.window)
    frequency_bucket = when(is_skewed, _SKEWED_SHARD).otherwise(
        floor(log2(avg("copies")))
    )
    anchors_df = materialize(
        distinct_df.groupBy("anchor").agg(
            frequency_bucket.alias("heat"), F.sum("size").alias("words")
        )
    )
    # Safe to collect: a frequency bucket (``heat``) is the logarithm of a count, so there are at most 65.
    words_by_bucket = dict(anchors_df.groupBy("heat").agg(F.sum("words")).collect())

    sharded_df = lookup_join(
        distinct_df,
        anchors_df.select(
            "anchor", _assign_shard(words_by_bucket, sizes).alias("shard")
        ),
        "anchor",
    )
    fields = "shard long, anchor long, content long, copies long, size int"
    passages_by_text_df = sharded_df.groupBy("key").agg(
        collect_list(
            struct("shard", "anchor", "content", "copies", "size", "start")
        ).alias("passages")
    )
    sources_df = (
        texts.select("key", "text")
        .dropDuplicates(["key"])
        .join(passages_by_text_df, "key")
    )
    return (
        materialize(
            flat_map_batches(
                sources_df, _extract_passage_text, f"{fields}, text string"
            )
        ),
        _SKEWED_SHARD in words_by_bucket,
    )


def _assign_shard(words_by_bucket: dict[int, int], sizes: _SizeConfig) -> Column:
    """Hash-partition anchors into shards of about the target size, numbered by descending passage frequency."""
    shard = when(col("heat") == _SKEWED_SHARD, col("heat"))
    shard_offset = 0
    for bucket in sorted(words_by_bucket.keys() - {_SKEWED_SHARD}, reverse=True):
        n_shards = ceil(words_by_bucket[bucket] / sizes.shard)
        shard = shard.when(
            col("heat") == bucket, shard_offset + pmod("anchor", lit(n_shards))
        )
        shard_offset += n_shards
    return shard


def _count_broadcast_shards(reference_df: DataFrame, sizes: _SizeConfig) -> int:
    """Count the leading shards that fit within the broadcast limit.

    An automaton has at most 2 states and 3 transitions per word.
    """
    leading_df = reference_df.filter(
        col("shard").between(0, sizes.broadcast // sizes.shard + 64)
    )
    n_shards, total_words = 0, 0
    for shard, size in sorted(
        leading_df.groupBy("shard").agg(F.sum("size")).collect()
        if sizes.broadcast
        else []
    ):
        total_words += size
        if total_words > sizes.broadcast:
            break
        n_shards = shard + 1
    return n_shards


def _broadcast_automata(shards_df: DataFrame, sizes: _SizeConfig) -> _Automata:
    """Build the shards' automata in parallel and broadcast them together. They are deserialized only on the workers."""
    schema = ", ".join(f"{name} binary" for name in _SHARD_ARRAYS)
    serialized_df = shards_df.groupBy("shard").applyInArrow(
        lambda shard: _serialize_shard(shard, sizes), schema
    )
    automata = WorkerSingleton(
        shards_df.sparkSession, _deserialize_shards, serialized_df.toArrow()
    )
    pa.default_memory_pool().release_unused()
    return automata


def _search_skewed_anchors(passages_df: DataFrame, sizes: _SizeConfig) -> DataFrame:
    """Search the passages of skewed anchors again, with each window as its own anchor.

    This spreads a common phrase that occurs in many different contexts across shards.
    """
    texts = passages_df.withColumn("key", text_key())
    copies = least("copies", lit(2)).cast("int").alias("copies")
    _, repeats_df = _find_repeats(
        texts.select("key", "text", copies),
        replace(sizes, anchor=sizes.window, broadcast=0),
    )
    merged_df = repeats_df.groupBy("key").agg(
        expr("bit_or(shiftleft(repeated, start))").alias("repeated")
    )
    return texts.join(merged_df, "key").select("anchor", "content", "repeated")


def _split_passages(
    words: Words, hasher: PhraseHasher, sizes: _SizeConfig
) -> _Passages:
    n_candidates = sizes.window - sizes.anchor + 1
    window_starts, text_indices = words.windows(sizes.window)
    min_hashes = candidates = hasher.sliding(sizes.anchor).view(np.int64)
    n_covered = 1
    while step := min(n_covered, n_candidates - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    anchors = min_hashes[window_starts]

    is_run_start = run_start_mask(anchors, text_indices)
    run_starts = np.flatnonzero(is_run_start)
    max_windows = min(n_candidates, _MAX_PASSAGE_WINDOWS)
    passages_per_run = -(-np.diff(run_starts, append=len(window_starts)) // max_windows)
    first_windows = np.repeat(
        run_starts, passages_per_run
    ) + max_windows * concat_ranges(np.zeros_like(passages_per_run), passages_per_run)
    offsets = np.append(first_windows, len(window_starts))
    anchor_recurs = (
        totals(
            (candidates[window_starts + n_candidates - 1] == anchors) & ~is_run_start,
            offsets,
        )
        > 0
    )
    lengths = np.diff(offsets) + sizes.window - 1
    content_hashes = hasher.hashes(window_starts[first_windows], lengths).view(np.int64)
    return _Passages(
        text_indices[first_windows],
        window_starts[first_windows],
        lengths,
        anchors[first_windows],
        content_hashes,
        anchor_recurs,
    )


def _index(sizes: _SizeConfig, batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    passages = _split_passages(words, PhraseHasher(words.hashes()), sizes)
    return {
        "key": batch["key"].take(passages.texts),
        "start": (passages.firsts - words.offsets[passages.texts]).astype(np.int32),
        "size": passages.sizes.astype(np.int32),
        "anchor": passages.anchors,
        "content": passages.contents,
        "copies": batch["copies"].take(passages.texts),
        "recurs": passages.recurs,
    }


def _extract_passage_text(batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    passages = batch["passages"].flatten()
    columns = dict(zip(passages.type.names, passages.flatten()))
    first_words = (
        np.repeat(words.offsets[:-1], batch["passages"].value_lengths())
        + columns.pop("start").to_numpy()
    )
    last_words = first_words + columns["size"].to_numpy() - 1
    return {
        **columns,
        "text": extract_substrings(
            words.data, words.starts[first_words], words.ends[last_words]
        ),
    }


def _passage_ngrams(
    hasher: PhraseHasher, starts: np.ndarray, lengths: np.ndarray, sizes: _SizeConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram hashes of the passages, and the per-passage offsets."""
    counts = lengths - sizes.gram + 1
    return hasher.hashes(concat_ranges(starts, counts), sizes.gram), lengths_to_offsets(
        counts
    )


def _build(
    shard: pa.Table, sizes: _SizeConfig
) -> tuple[RepeatAutomaton, np.ndarray, np.ndarray]:
    """Build a shard's automaton, and return it with the n-grams and offsets from ``_passage_ngrams``."""
    words = Words.of(shard["text"].combine_chunks())
    ngrams, offsets = _passage_ngrams(
        PhraseHasher(words.hashes()), words.offsets[:-1], words.counts(), sizes
    )
    return (
        RepeatAutomaton.of(ngrams, offsets, shard["copies"].to_numpy()),
        ngrams,
        offsets,
    )


def _serialize_shard(shard: pa.Table, sizes: _SizeConfig) -> pa.Table:
    arrays = {
        "anchors": np.unique(shard["anchor"].to_numpy()),
        **vars(_build(shard, sizes)[0]),
    }
    return pa.table(
        {
            name: [_compress_array(arrays[name].astype(dtype))]
            for name, dtype in _SHARD_ARRAYS.items()
        }
    )


def _deserialize_shards(exported: pa.Table) -> list[tuple[np.ndarray, RepeatAutomaton]]:
    """Deserialize the anchors and automaton of each shard."""
    columns = [
        [_decompress_array(cell.as_py(), dtype) for cell in exported[name]]
        for name, dtype in _SHARD_ARRAYS.items()
    ]
    return [
        (anchors, RepeatAutomaton(*automaton_arrays))
        for anchors, *automaton_arrays in zip(*columns)
    ]


def _compress_array(values: np.ndarray) -> bytes:
    """Compress an array after grouping its bytes by position (byte shuffle), because the high bytes rarely change."""
    return zlib.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _decompress_array(data: bytes, dtype: str) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.ravel().view(dtype)


def _match_within_shard(shard: pa.Table, sizes: _SizeConfig) -> pa.Table:
    repeat_masks = _repeated_windows(*_build(shard, sizes), sizes)
    return shard.select(["anchor", "content"]).append_column(
        "repeated", pa.array(repeat_masks)
    )


def _repeated_windows(
    automaton: RepeatAutomaton,
    ngrams: np.ndarray,
    offsets: np.ndarray,
    sizes: _SizeConfig,
) -> np.ndarray:
    """Return a bitmask per passage, with a bit set for each window whose n-grams all match."""
    ngrams_per_window = sizes.window - sizes.gram + 1
    matches = (
        automaton.matching_statistics(ngrams, offsets[:-1], np.diff(offsets))[
            :, ngrams_per_window - 1 :
        ]
        >= ngrams_per_window
    )
    return matches @ (1 << np.arange(matches.shape[1]))


def _match_texts(
    automata: _Automata | None, sizes: _SizeConfig, texts: pa.Array, routed: pa.Array
) -> pa.Array:
    words = Words.of(texts)
    known_repeats = routed.flatten()
    starts = [
        np.repeat(words.offsets[:-1], routed.value_lengths().fill_null(0))
        + known_repeats.field("start").to_numpy()
    ]
    repeat_masks = [known_repeats.field("repeated").to_numpy()]

    hasher = PhraseHasher(words.hashes())
    passages = _split_passages(words, hasher, sizes)
    for anchors, automaton in automata.get() if automata else []:
        in_shard = find(anchors, passages.anchors) >= 0
        starts.append(passages.firsts[in_shard])
        ngrams, offsets = _passage_ngrams(
            hasher, starts[-1], passages.sizes[in_shard], sizes
        )
        repeat_masks.append(_repeated_windows(automaton, ngrams, offsets, sizes))

    set_bits = np.flatnonzero(
        np.unpackbits(
            np.concatenate(repeat_masks).astype("<i8").view(np.uint8), bitorder="little"
        )
    )
    return _summarize_removal(
        words,
        window_coverage_mask(
            np.concatenate(starts)[set_bits // 64] + set_bits % 64,
            sizes.window,
            len(words),
        ),
    )


def _summarize_removal(words: Words, is_removed: np.ndarray) -> pa.Array:
    text_indices = parent_indices(words.offsets)
    run_offsets = np.append(
        np.flatnonzero(run_start_mask(is_removed, text_indices)), len(words)
    )
    starts = run_offsets[:-1][is_removed[run_offsets[:-1]]]
    ends = run_offsets[1:][is_removed[run_offsets[:-1]]]
    span_text_indices = text_indices[starts]
    span_offsets = np.searchsorted(starts, words.offsets)

    end_bytes = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.bounds[span_text_indices + 1],
    )
    span_bytes = end_bytes - words.starts[starts]
    run_lengths = np.diff(
        np.column_stack([words.starts[starts], end_bytes]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    kept_bytes = words.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    return struct_array(
        n_words=words.counts(),
        n_removed=totals(ends - starts, span_offsets),
        spans=list_array(
            span_offsets,
            struct_array(
                start=starts - words.offsets[span_text_indices],
                end=ends - words.offsets[span_text_indices],
            ),
        ),
        kept_text=from_utf8_buffers(
            kept_bytes, words.bounds - lengths_to_offsets(span_bytes)[span_offsets]
        ),
    )
