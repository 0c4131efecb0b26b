"""Test batched word splitting, hashing and counting against per-text reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings

from tallyhouse.llm.arrays import split_by_size
from tallyhouse.llm.text_statistics import text_statistics
from tallyhouse.llm.words import (
    LETTERS_AND_MARKS,
    LETTERS_ONLY,
    PhraseHasher,
    Words,
    normalize_texts,
)
from tests.llm.corpus import edge_case_texts, words_of


def to_strings(words):
    return words.spellings().to_pylist()


@settings(deadline=None, database=None)
@given(edge_case_texts)
def test_word_splitting_and_hashing(texts):
    words = Words.of(pa.array(["skipped", *texts, None], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert to_strings(words) == expected
    assert words.counts().tolist() == [*(len(words_of(text)) for text in texts), 0]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_word_hash_depends_on_every_byte():
    texts = [
        "a" * position + "b" + "a" * (size - position - 1)
        for size in range(1, 80)
        for position in range(size)
    ]
    assert len(set(Words.of(pa.array(texts)).hashes())) == len(texts)


def test_phrase_hash_is_position_independent_and_order_sensitive():
    first, second, swapped = PhraseHasher(
        Words.of(pa.array(["a b c", "a\nb a"])).hashes()
    ).hashes(np.array([0, 3, 4]), 2)
    assert first == second != swapped


def test_sliding_window_hashes_match_phrase_hashes():
    hasher = PhraseHasher(Words.of(pa.array(["a b c", "a b"])).hashes())
    for length in range(1, 8):
        assert (
            hasher.sliding(length).tolist()
            == hasher.hashes(np.arange(6 - length), length).tolist()
        )


def test_alternative_split_modes():
    texts = pa.array(["Don’t—STOP, café#1!"])
    assert to_strings(Words.of(normalize_texts(texts), LETTERS_ONLY)) == [
        "don",
        "t",
        "stop",
        "café",
        "1",
    ]
    assert to_strings(Words.of(pa.array(["So, it's ###"]), LETTERS_AND_MARKS)) == [
        "So",
        ",",
        "it",
        "'",
        "s",
        "###",
    ]


def test_batches_are_balanced_by_size():
    sizes = np.array([1, 1, 1, 50, 4, 4, 4, 1])
    assert [sizes[batch].tolist() for batch in split_by_size(sizes, 10)] == [
        [1, 1, 1, 50],
        [4, 4],
        [4, 1],
    ]
    assert list(split_by_size(np.array([], int), 10)) == []


def plain_statistics(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(edge_case_texts)
def test_text_statistics_match_reference(texts):
    texts = [*texts, "\n".join(texts * 2), "a a a a a a b"]
    *counts, _ = text_statistics(pa.array(texts)).values()
    assert list(zip(*counts)) == list(map(plain_statistics, texts))


def test_detects_dominant_script_by_letter_count():
    expected_scripts = {
        "éèà ok мир": "Latin",
        "привет, web": "Cyrillic",
        "漢字とは漢": "Han",
        "1 😀": "Other",
        "": "Other",
    }
    assert text_statistics(pa.array(list(expected_scripts)))[
        "script"
    ].to_pylist() == list(expected_scripts.values())
