"""Jobs that run the operators on a directory of tables, with production parameters and compact results.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text). ``vocabularies`` is the directory of tokenizer files, and defaults to ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tallyhouse.llm.byte_pairs import encode_and_decode
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.fertility import evaluate_fertility
from tallyhouse.llm.frames import read_table
from tallyhouse.llm.near_duplicates import near_duplicate_classes
from tallyhouse.llm.quality import fit_quality, score_quality
from tallyhouse.llm.substrings import remove_repeated_substrings
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.llm.training import Holdout
from tallyhouse.llm.vocabularies import vocabulary_path
from tallyhouse.sources.scratch import new_scratch_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

QUALITY_HOLDOUT = Holdout("quality", folds=4, fold=2)
TOXICITY_HOLDOUT = Holdout("toxic", folds=5, fold=0)


def fertility_rules(
    spark: SparkSession, source: str, vocabularies: str | None = None
) -> DataFrame:
    """Return each document's word statistics and whether it meets the base rules and two tokenizers' fertility bounds."""
    filenames = {"pieces": "piece_bpe_32k.model", "bytes": "byte_bpe_50k.json"}
    paths = {
        label: vocabulary_path(filename, vocabularies)
        for label, filename in filenames.items()
    }
    evaluated_df = evaluate_fertility(read_table(spark, source, "documents"), paths)
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(
        *leading_columns, *evaluated_df.drop(*leading_columns).columns
    )


def token_counts(
    spark: SparkSession, source: str, vocabularies: str | None = None, limit: int = 2048
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    counts_df = count_tokens(
        read_table(spark, source, "documents"),
        vocabulary_path("word_bpe_49k.json", vocabularies),
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def byte_pair_round_trip(
    spark: SparkSession, source: str, vocabularies: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and of the decoded bytes."""
    ranks_path = vocabulary_path(MULTILINGUAL_RANKS, vocabularies)
    return encode_and_decode(read_table(spark, source, "documents"), ranks_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return near_duplicate_classes(read_table(spark, source, "documents"))


def quality_scores(
    spark: SparkSession, source: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality, holding out the labels of one of four folds from training."""
    docs = read_table(spark, source, "documents")
    model = fit_quality(
        docs, QUALITY_HOLDOUT.training_labels(read_table(spark, source, "labels"))
    )
    return _select_predictions(
        score_quality(docs, model), QUALITY_HOLDOUT.is_held_out(), threshold
    )


def token_file_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    vocabularies: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read them back to return each document's offset, length and checksum.

    If no ``output`` directory is given, the files are written to scratch space.
    """
    output_dir = output or new_scratch_path(spark)
    docs = read_table(spark, source, "documents")
    write_token_files(
        docs, vocabulary_path("byte_bpe_50k.json", vocabularies), output_dir, end_id=0
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_substrings(
    spark: SparkSession, source: str, min_words: int = 35
) -> DataFrame:
    """Count each document's words in repeated spans of at least ``min_words`` words, and hash the remaining words."""
    deduplicated_df = remove_repeated_substrings(
        read_table(spark, source, "documents"), min_words
    )
    normalized_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a verbatim or edited copy of a benchmark item, and identify the item."""
    return find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_table(spark, source, "documents")
    model = fit_toxicity(
        docs, TOXICITY_HOLDOUT.training_labels(read_table(spark, source, "labels"))
    )
    return _select_predictions(
        score_toxicity(docs, model), TOXICITY_HOLDOUT.is_held_out(), threshold
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
