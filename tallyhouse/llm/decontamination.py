"""Detect benchmark items in training documents, allowing for word substitutions, insertions and deletions.

Items are split into overlapping **excerpts** and documents into overlapping **passages**, which bounds the size of each
alignment regardless of text length. An excerpt's **seeds** are its word n-grams that are rare across all excerpts. A
passage that shares two seeds with an excerpt (or one, if the excerpt has only one) is aligned with it using the
Smith-Waterman algorithm. The corpus is scanned once, and only passages containing seeds are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.alignment import MATCH, align
from tallyhouse.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tallyhouse.llm.batches import apply_batched_udf, flat_map_batches
from tallyhouse.llm.frames import (
    left_join_by_key,
    text_key,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
    workspace,
)
from tallyhouse.llm.words import LETTERS_ONLY, PhraseHasher, Words, normalize_texts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

_EXCERPT_WORDS, _EXCERPT_STRIDE = 64, 32
# Passages overlap by two excerpt lengths, so a match fits in one passage unless insertions more than double its length.
_PASSAGE_WORDS, _PASSAGE_STRIDE = 320, 192
_MIN_SEEDS = 2
_ALIGNMENT_BATCH_WORDS = 1 << 16

# The bitmap filter that prunes most n-grams before the joins is capped at 32 MiB. More items only add false positives.
_FILTER_BITS_PER_GRAM = 4096
_MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for accepting an alignment as a match and for selecting rare n-grams as seeds.

    A match needs at least ``min_score`` of the excerpt's maximum score. A score worth ``enough_words`` matching words
    always qualifies. A score worth fewer than ``least_words`` never does, unless a shorter item matches in full.

    An n-gram of ``seed_words`` words is rare if its count across excerpts is at most ``rare_count``, or at most
    ``rare_factor`` times that of its excerpt's rarest n-gram. This keeps question templates from becoming seeds. Corpus
    frequencies are not used, so a text's result depends neither on other texts nor on how often it is duplicated.
    """

    min_score: float = 0.5
    enough_words: int = 13
    least_words: int = 8
    seed_words: int = 3
    rare_count: int = 100
    rare_factor: int = 4


def find_contamination(
    docs: DataFrame, items: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the ``doc_id``, a ``contaminated`` flag and the best match for each row of ``docs``.

    ``items`` must have ``item_id`` and ``text``. Words are lowercased runs of letters and digits. The best match is
    reported as its ``item_id`` (the lowest on ties), its ``score`` from 0 to 1, and ``end_word``, the number of words
    in the document up to the end of the match. Clean documents have score 0 and nulls in the other match columns.

    Null and empty texts are clean, and items no longer than a seed never match. In both tables, duplicate rows and rows
    with a null id are matched on their text like any other row.
    """
    with workspace(docs.sparkSession) as save_result:
        best_matches = save_result(_find_best_matches(docs, items, overlap))
    joined = left_join_by_key(
        docs.select("doc_id", text_key()), col("key"), best_matches
    )
    contaminated = col("score").isNotNull().alias("contaminated")
    return joined.select(
        "doc_id",
        contaminated,
        "item_id",
        zeroifnull("score").alias("score"),
        "end_word",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    key_col = unique_column_name(docs, "_key")
    with workspace(docs.sparkSession) as save_result:
        contaminated_keys = save_result(
            _find_best_matches(docs, items, overlap).select(col("key").alias(key_col))
        )
    return lookup_join(
        docs.withColumn(key_col, text_key()), contaminated_keys, key_col, "left_anti"
    ).drop(key_col)


def _find_best_matches(
    docs: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return ``(key, item_id, score, end_word)`` for the best match in each contaminated text."""
    excerpts = _build_excerpts(items, overlap)
    seeds = materialize(_build_seed_index(excerpts, overlap))
    min_seeds = seeds.agg(F.min("needed")).first()[0] or _MIN_SEEDS
    texts = docs.select(text_key(), sanitized_text())
    find_candidates = partial(
        _find_candidate_passages, _broadcast_ngram_filter(seeds), min_seeds, overlap
    )
    candidates = flat_map_batches(
        texts,
        find_candidates,
        "key binary, start long, words array<int>, grams array<long>",
    )
    passages = materialize(candidates.distinct())

    hits = lookup_join(
        passages.select("key", "start", explode(array_distinct("grams")).alias("gram")),
        seeds,
        "gram",
    )
    pairs = (
        hits.groupBy("key", "start", "excerpt", "needed")
        .count()
        .filter(col("count") >= col("needed"))
    )
    queries = excerpts.select("excerpt", "item_id", col("words").alias("query"))
    alignment_inputs = lookup_join(
        lookup_join(pairs, passages.drop("grams"), ["key", "start"]), queries, "excerpt"
    )
    scores = apply_batched_udf(
        align,
        "points int, end long",
        col("words"),
        col("query"),
        batch_bytes=_ALIGNMENT_BATCH_WORDS,
    )
    matches = with_struct_fields(alignment_inputs, scores).filter(
        col("points") >= MATCH * _required_words(F.size("query"), overlap)
    )

    score = col("points") / (MATCH * F.size("query"))
    end_word = col("start") + col("end")
    sort_key = struct(
        -score, "item_id", score.alias("score"), end_word.alias("end_word")
    )
    best_matches = matches.groupBy("key").agg(F.min(sort_key).alias("best"))
    return best_matches.select("key", "best.item_id", "best.score", "best.end_word")


def _required_words(excerpt_length: Column, overlap: OverlapConfig) -> Column:
    required = greatest(
        overlap.min_score * excerpt_length,
        least(excerpt_length, lit(overlap.least_words)),
    )
    return least(required, lit(overlap.enough_words))


def _build_excerpts(items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return ``(excerpt, words, grams, item_id)`` for each distinct excerpt, keeping the lowest item id."""
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, words array<int>, grams array<long>"
    excerpts = flat_map_batches(
        items.select("item_id", sanitized_text()),
        partial(_extract_excerpts, overlap),
        schema,
    )
    grouped = excerpts.groupBy(xxhash64("words").alias("excerpt"), "words", "grams")
    return materialize(grouped.agg(F.min("item_id").alias("item_id")))


def _build_seed_index(excerpts: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return ``(gram, excerpt)`` for each rare n-gram occurrence, with the hits ``needed`` to align the excerpt."""
    ngrams = excerpts.select("excerpt", explode("grams").alias("gram"))
    with_counts = lookup_join(
        ngrams, ngrams.groupBy("gram").agg(count("*").alias("in_items")), "gram"
    )
    excerpt_window = Window.partitionBy("excerpt")
    with_min_count = with_counts.withColumn(
        "rarest", F.min("in_items").over(excerpt_window)
    )
    is_rare = col("in_items") <= greatest(
        lit(overlap.rare_count), overlap.rare_factor * col("rarest")
    )
    required_hits = least(count("*").over(excerpt_window), lit(_MIN_SEEDS))
    return with_min_count.filter(is_rare).select(
        "gram", "excerpt", required_hits.alias("needed")
    )


def _broadcast_ngram_filter(ngrams: DataFrame) -> Broadcast:
    """Broadcast a bitmap, stored as 64-bit cells, with a bit set at the index given by each ``gram``'s low bits."""
    num_cells = (
        min(
            1 << (_FILTER_BITS_PER_GRAM * (ngrams.count() + 1)).bit_length(),
            _MAX_FILTER_BITS,
        )
        // 64
    )
    cell_index = shiftright("gram", 6).bitwiseAND(num_cells - 1).alias("cell")
    nonzero_cells = (
        ngrams.groupBy(cell_index)
        .agg(expr("bit_or(shiftleft(1L, int(gram & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return ngrams.sparkSession.sparkContext.broadcast(bitmap)


class _FilteredNgrams:
    """A batch's words, plus the hashes and start positions of the n-grams that pass an optional bitmap filter."""

    def __init__(
        self,
        batch: pa.RecordBatch,
        overlap: OverlapConfig,
        wanted: Broadcast | None = None,
    ):
        self._length = overlap.seed_words
        self._words = Words.of(normalize_texts(batch["text"]), LETTERS_ONLY)
        self._word_hashes = self._words.hashes()
        self._firsts, _ = self._words.windows(self._length)
        self.hashes = (
            PhraseHasher(self._word_hashes)
            .hashes(self._firsts, self._length)
            .view(np.int64)
        )
        if wanted is not None:
            cells = wanted.value[(self.hashes >> 6) & (len(wanted.value) - 1)]
            hit_indices = np.flatnonzero((cells >> (self.hashes & 63)) & 1)
            self._firsts, self.hashes = (
                self._firsts[hit_indices],
                self.hashes[hit_indices],
            )

    def pieces(
        self, size: int, stride: int, min_ngrams: int
    ) -> tuple[np.ndarray, np.ndarray, dict[str, pa.Array]]:
        """Return the text index, start, words and n-grams of each chunk with at least ``min_ngrams`` n-grams.

        The last chunk of a text is aligned to the end of that text.
        """
        word_counts = self._words.counts()
        last_starts = (word_counts - size).clip(min=0)
        chunk_counts = -(-last_starts // stride) + 1
        text_indices = parent_indices(lengths_to_offsets(chunk_counts))
        starts = np.minimum(
            stride * concat_ranges(np.zeros_like(chunk_counts), chunk_counts),
            last_starts[text_indices],
        )
        word_starts = self._words.offsets[text_indices] + starts
        lengths = word_counts[text_indices].clip(max=size)
        ngram_starts = np.searchsorted(self._firsts, word_starts)
        ngram_counts = (
            np.searchsorted(self._firsts, word_starts + lengths - self._length, "right")
            - ngram_starts
        )
        mask = ngram_counts >= min_ngrams
        words = self._word_hashes[
            concat_ranges(word_starts[mask], lengths[mask])
        ].astype(np.int32)
        columns = {
            "words": list_array(lengths_to_offsets(lengths[mask]), words),
            "grams": list_array(
                lengths_to_offsets(ngram_counts[mask]),
                self.hashes[concat_ranges(ngram_starts[mask], ngram_counts[mask])],
            ),
        }
        return text_indices[mask], starts[mask], columns


def _extract_excerpts(overlap: OverlapConfig, batch: pa.RecordBatch) -> dict:
    text_indices, _, columns = _FilteredNgrams(batch, overlap).pieces(
        _EXCERPT_WORDS, _EXCERPT_STRIDE, _MIN_SEEDS
    )
    return {"item_id": batch["item_id"].take(text_indices), **columns}


def _find_candidate_passages(
    seeds: Broadcast, min_seeds: int, overlap: OverlapConfig, batch: pa.RecordBatch
) -> dict:
    text_indices, starts, columns = _FilteredNgrams(batch, overlap, seeds).pieces(
        _PASSAGE_WORDS, _PASSAGE_STRIDE, min_seeds
    )
    return {"key": batch["key"].take(text_indices), "start": starts, **columns}
