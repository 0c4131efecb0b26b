"""Tests for decontamination, checked against brute-force alignment of every document with every benchmark item."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.alignment import align
from tallyhouse.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import TextGenerator, collect_by_id, documents
from tests.tables import make_df

ITEM_SCHEMA = "item_id long, text string"
sequences = st.lists(st.integers(-1, 2), max_size=15)


def smith_waterman(passage, query):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for word in query:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(sequences, sequences), min_size=1, max_size=5))
def test_alignment_matches_smith_waterman(pairs):
    passages, queries = (
        pa.array(column, pa.list_(pa.int32())) for column in zip(*pairs)
    )
    assert align(passages, queries).field("points").to_pylist() == [
        smith_waterman(*pair) for pair in pairs
    ]


def test_seeded_search_matches_brute_force_alignment(spark):
    gen = TextGenerator(5)
    items = [gen.words(size) for size in (20, 30, 45, 60)]

    def perturb(words, edit_rate):
        edits = ([], ["changed"], ["added", "words"])
        return [
            new_word
            for word in words
            for new_word in (gen.choice(edits) if gen.random() < edit_rate else [word])
        ]

    copies = [
        perturb(item, edit_rate)
        for item in items
        for edit_rate in (0, 0.1, 0.2, 0.3, 0.8, 1)
    ]
    texts = [
        [*gen.words(gen.randrange(400)), *copy, *gen.words(gen.randrange(200))]
        for copy in copies
    ]

    def find_best_match(text):
        scores = [smith_waterman(text, item) for item in items]
        hits = [
            (s / (2 * len(item)), i)
            for i, (s, item) in enumerate(zip(scores, items))
            if s >= min(len(item), 26)
        ]
        return (True, *max(hits)) if hits else (False, 0.0, None)

    docs = documents(spark, list(map(" ".join, texts)))
    benchmark = make_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    expected = list(map(find_best_match, texts))
    assert (
        collect_by_id(
            find_contamination(docs, benchmark), "contaminated", "score", "item_id"
        )
        == expected
    )
    assert 14 <= sum(contaminated for contaminated, _, _ in expected) <= 16


def test_handles_edge_case_items_and_partial_matches(spark):
    long_item_words = [f"w{i}" for i in range(1000)]
    short_item = "What is six times seven?"
    items = [
        (9, short_item),
        (4, short_item),
        (5, " ".join(long_item_words)),
        (None, "an item with no id"),
    ]
    items += [(6, "too short"), (7, None), (8, "")]
    cases = {
        "Quiz — WHAT is six, times “seven”": (True, 4, 6),
        "what is six times eight": (False, None, None),
        " ".join(long_item_words[700:713]): (True, 5, 13),
        " ".join(long_item_words[700:712]): (False, None, None),
        "filler " * 5000 + "an item with no id": (True, None, 5005),
        "too short": (False, None, None),
    }
    result_df = find_contamination(
        documents(spark, list(cases)), make_df(spark, ITEM_SCHEMA, items)
    )
    assert collect_by_id(result_df, "contaminated", "item_id", "end_word") == list(
        cases.values()
    )


def test_detects_widely_copied_item_but_ignores_shared_template(spark):
    gen = TextGenerator(6)
    template = " ".join(f"instruction{i}" for i in range(15))
    questions = [gen.text(40) for _ in range(8)]
    leaked = [f"{gen.text(20)} {gen.edited(questions[0], 4)}" for _ in range(40)]
    docs = documents(spark, [f"{template} and more", *leaked])
    benchmark = make_df(
        spark,
        ITEM_SCHEMA,
        enumerate(f"{template} {question}" for question in questions),
    )
    assert [
        row.doc_id
        for row in drop_contaminated(
            docs, benchmark, OverlapConfig(rare_count=3)
        ).collect()
    ] == [0]


@pytest.mark.parametrize(
    "endings",
    [[""], [""] * 1000, range(1000)],
    ids=["once", "exact copies", "near copies"],
)
def test_detection_is_independent_of_duplicate_count(spark, endings):
    items = [[f"{letter}{i}" for i in range(64)] for letter in "abc"]
    # Replace two of every five words, so that no matching n-gram is longer than three.
    perturbed = [word if i % 5 < 3 else "changed" for i, word in enumerate(items[1])]
    cases = [
        (items[0][20:33], (True, 0)),
        (perturbed, (True, 1)),
        (items[2][20:32], (False, None)),
    ]
    docs = documents(
        spark,
        [f"{' '.join(words)} {ending}" for words, _ in cases for ending in endings],
    )
    result_df = find_contamination(
        docs, make_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    )
    assert collect_by_id(result_df, "contaminated", "item_id") == [
        expected for _, expected in cases for _ in endings
    ]


def test_detects_templated_items_that_differ_by_one_word(spark):
    templates = ("What is the capital of land{}?", "Town{} lies on which river?")
    items = [template.format(i) for template in templates for i in range(150)]
    docs = documents(
        spark,
        [
            *items,
            "What is the capital of nowhere?",
            "She left the old capital of land7 behind",
        ],
    )
    actual = collect_by_id(
        find_contamination(docs, make_df(spark, ITEM_SCHEMA, enumerate(items))),
        "item_id",
        "score",
    )
    assert actual == [
        *((item_id, 1) for item_id in range(len(items))),
        (None, 0),
        (None, 0),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, ["a b c d e"]), make_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_by_id(result_df, "contaminated") == [False]
