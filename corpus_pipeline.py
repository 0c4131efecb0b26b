"""Five-stage pipeline from raw documents to training token ids. Each stage consumes the previous stage's full output.

A stage takes a SparkSession, the current documents, and the directory containing ``labels`` and ``benchmark``. All
stages but the last preserve their input columns, including extra ones. Null and empty texts pass every filter and
produce no tokens. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from tallyhouse.llm.byte_pairs import encode_and_decode
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.frames import (
    read_table,
    unique_column_name,
    sanitized_text,
    workspace,
)
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import MULTILINGUAL_RANKS, TOXICITY_HOLDOUT
from tallyhouse.llm.substrings import remove_repeated_substrings
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity
from tallyhouse.llm.vocabularies import vocabulary_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a grammar fitted to the labels in ``sf_dir``."""
    labels = TOXICITY_HOLDOUT.training_labels(read_table(spark, sf_dir, "labels"))
    return drop_toxic(
        docs, fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates. Identical rows collapse to one."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated 35-word span, update ``n_chars``, and drop documents whose words were all removed."""
    row_col = unique_column_name(docs, "_row")
    trimmed_df = remove_repeated_substrings(
        docs.select(struct("*").withField("text", lit("")).alias(row_col), "text")
    )
    is_trimmed = col("n_removed") > 0
    updated_row = col(row_col).withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars", when(is_trimmed, n_chars).otherwise(col(row_col)["n_chars"])
        )
    filtered_df = trimmed_df.filter(~is_trimmed | (col("n_removed") < col("n_words")))
    return filtered_df.select(updated_row.alias(row_col)).select(f"{row_col}.*")


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids, round_trips)``. ``round_trips`` is true if the ids decode back to the text."""
    decoded_df = encode_and_decode(
        docs.select("doc_id", "text"), vocabulary_path(MULTILINGUAL_RANKS)
    )
    round_trips = (col("decoded") == sanitized_text().cast("binary")).alias(
        "round_trips"
    )
    return decoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", round_trips
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeats),
    ("decontamination", without_test_items),
    ("byte_pair_encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with workspace(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
