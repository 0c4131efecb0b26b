"""Tests for substring deduplication, checked against brute-force n-gram counting."""

import pickle
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import mix64, lengths_to_offsets
from tallyhouse.llm.frames import read_table
from tallyhouse.llm.queries import repeated_substrings
from tallyhouse.llm.statements import REPEATED_SUBSTRINGS_SQL
from tallyhouse.llm.substrings import remove_repeated_substrings
from tallyhouse.llm.suffix_automata import RepeatAutomaton
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    TextGenerator,
    collect_by_id,
    documents,
    query_documents,
    words_of,
)


def to_word_hashes(passages):
    return mix64(
        np.array([ord(char) for char in chain(*passages)], np.uint64)
    ), lengths_to_offsets(list(map(len, passages)))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=12), st.integers(1, 2)),
        min_size=1,
        max_size=4,
    ),
    st.lists(st.text("abcd", max_size=12), min_size=1, max_size=4),
)
def test_matching_statistics(reference, queries):
    passages, copy_counts = zip(*reference)
    counts = Counter(
        passage[start:end]
        for passage, n_copies in reference
        for end in range(len(passage) + 1)
        for start in [*range(end)] * n_copies
    )
    word_hashes, offsets = to_word_hashes(queries)
    automaton = RepeatAutomaton.of(*to_word_hashes(passages), np.array(copy_counts))
    for query, actual in zip(
        queries,
        automaton.matching_statistics(word_hashes, offsets[:-1], np.diff(offsets)),
    ):
        for end in range(1, len(query) + 1):
            lengths = [
                end - start for start in range(end) if counts[query[start:end]] > 1
            ]
            assert actual[end - 1] == max(lengths, default=0)


def reference_kept_words(texts, length):
    corpus = list(map(words_of, texts))
    ngrams = [
        [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        for words in corpus
    ]
    counts = Counter(chain(*ngrams))
    for words, doc_ngrams in zip(corpus, ngrams):
        removed = {
            start + i
            for start, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for i in range(length)
        }
        yield [word for index, word in enumerate(words) if index not in removed]


def texts_with_repeats(length):
    """Generate repeats at and just under ``length``, within and across texts, overlapping, and inside boilerplate."""
    gen = TextGenerator(length)
    long, short, boilerplate, duplicate = (
        gen.text(size) for size in (length, length - 1, length * 2 // 3, 4 * length)
    )
    return [
        *(f"x{n} {long} y{n} {short} z{n}" for n in range(3)),
        *(
            f"p{n % 3} {gen.text(n % 4)} {boilerplate} {long[: n * 3]} {gen.text(length)}"
            for n in range(50)
        ),
        *(gen.edited(duplicate, n_edits) for n_edits in range(4)),
        *(" ".join(gen.choices("ab", k=60)) for _ in range(6)),
        *[
            duplicate,
            duplicate,
            "one " * length,
            "two " * (length + 1),
            "tic tac toe " * length,
            None,
            "",
            " \n ",
        ],
        "{0} middle {0}".format(gen.text(length)),
    ]


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (35, {}),
        (35, {"shard_words": 1500, "broadcast_words": 1500}),
        (7, {"shard_words": 400, "broadcast_words": 0}),
        (120, {"broadcast_words": 0}),
        (1, {}),
    ],
)
def test_removes_only_repeated_ngrams_regardless_of_sharding(spark, length, sizes):
    texts = texts_with_repeats(length)
    actual = collect_by_id(
        remove_repeated_substrings(documents(spark, texts), length, **sizes),
        "n_words",
        "n_removed",
        "kept_text",
    )
    for text, expected, (n_words, n_removed, kept_text) in zip(
        texts, reference_kept_words(texts, length), actual, strict=True
    ):
        assert (n_words, n_words - n_removed, words_of(kept_text)) == (
            len(words_of(text)),
            len(expected),
            expected,
        )


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    texts = ["Hi,\n a b c d  there\tnow b c d", "a b\nc\n", " left\n\nalone ", None]
    deduped_df = remove_repeated_substrings(documents(spark, texts), 3)
    expected = [
        ([(1, 5), (7, 10)], "Hi,\n there\tnow "),
        ([(0, 3)], ""),
        ([], texts[2]),
        ([], None),
    ]
    assert collect_by_id(deduped_df, "spans", "kept_text") == expected


def test_automata_use_single_compressed_broadcast(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def record_broadcast(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    texts = [" ".join(f"w{doc_id}x{i}" for i in range(35)) for doc_id in range(600)]
    deduped_df = remove_repeated_substrings(
        documents(spark, texts * 2), shard_words=6000
    )
    assert_same_rows(deduped_df.groupBy("n_removed").count(), [(35, 1200)])
    assert len(broadcast_sizes) == 1 and sum(broadcast_sizes) < 20 * 35 * len(texts)


def test_job_matches_reference_sql(spark, sample):
    expected = query_documents(
        read_table(spark, sample("sf0.001"), "documents"), REPEATED_SUBSTRINGS_SQL
    )
    assert_same_rows(repeated_substrings(spark, sample("sf0.001")), expected)
