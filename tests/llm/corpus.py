"""Helpers for building small test corpora. All text is synthetic, and any malformed text is intentional."""

from __future__ import annotations

import re
from itertools import accumulate, product
from random import Random

import duckdb
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from tests.tables import make_df

_SYLLABLES = "ka lo mi ne tu ra si do ve pa".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

_FRAGMENTS = [
    *" \t\n\r\v\f\x00\x1c\x85\xa0  　▁́﻿",
    *[
        "  ",
        " ",
        " ",
        "a",
        "the",
        "The",
        "'s",
        "'",
        "ll",
        "12",
        "é",
        "ß",
        "Σ",
        "日本",
        "😀",
        ".",
        "!!",
        "#",
        "<",
        "|",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<s>", "x" * 70],
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join), max_size=6
)


class TextGenerator(Random):
    """Generates text from a synthetic vocabulary with Zipf-distributed word frequencies."""

    def words(self, n_words: int) -> list[str]:
        return self.choices(VOCABULARY, cum_weights=_ZIPF, k=n_words)

    def text(self, n_words: int) -> str:
        return " ".join(
            word + self.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0]
            for word in self.words(n_words)
        )

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split()
        for index in self.sample(range(len(words)), n_edits):
            words[index] = f"new{self.randrange(10**6)}"
        return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's list index as its ``doc_id``."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ``doc_id`` order, as plain values for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def query_documents(docs: DataFrame, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        return (
            connection.register("documents", docs.toArrow()).sql(sql).to_arrow_table()
        )
