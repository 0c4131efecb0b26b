"""Edge cases for all text operators and stages: nulls, duplicates, huge texts, column name collisions, empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from tallyhouse.llm.byte_pairs import decode_bytes, encode_bytes
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.fertility import evaluate_fertility
from tallyhouse.llm.frames import read_table
from tallyhouse.llm.near_duplicates import near_duplicate_classes
from tallyhouse.llm.quality import fit_quality, score_quality
from tallyhouse.llm.queries import MULTILINGUAL_RANKS
from tallyhouse.llm.substrings import remove_repeated_substrings
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.llm.vocabularies import vocabulary_path
from tallyhouse.sources.scratch import new_scratch_path
from tests.llm.corpus import TextGenerator
from tests.tables import make_df

REPEATED_TEXT = TextGenerator(10).text(60)
ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t", "", "a", 3),
    (None, "no id \0 😀", None, "a", 9),
    (4, REPEATED_TEXT, "en", "a", len(REPEATED_TEXT)),
    (4, REPEATED_TEXT, "en", "a", len(REPEATED_TEXT)),
    (4, "same id, other text", "en", None, None),
    (5, TextGenerator(11).text(150_000), "en", "a", 0),
    (6, "x" * 20_000, "en", "a", 20_000),
]
ALL_IDS = [1, 2, 3, 4, 4, 4, 5, 6, None]
# Names that collide with the operators' intermediate or output columns, plus two that need quoting.
EXTRA_COLUMNS = "key _key _row _result _found _repeats _score _goes _copy_of__key label start score ids spans n_words".split()
EXTRA_COLUMNS += ["a.b", "a b"]


def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))


def round_trip(_, docs, __):
    return decode_bytes(
        encode_bytes(docs, vocabulary_path(MULTILINGUAL_RANKS)),
        vocabulary_path(MULTILINGUAL_RANKS),
    )


def through_files(spark, docs, _):
    write_token_files(
        docs,
        vocabulary_path("byte_bpe_50k.json"),
        output_dir := new_scratch_path(spark),
        0,
    )
    return read_token_files(spark, output_dir)


OPERATORS = {
    "fertility": lambda _, docs, __: evaluate_fertility(
        docs, {"pieces": vocabulary_path("piece_bpe_32k.model")}
    ),
    "counts": lambda _, docs, __: count_tokens(
        docs, vocabulary_path("word_bpe_49k.json")
    ),
    "round_trip": round_trip,
    "classes": lambda _, docs, __: near_duplicate_classes(docs),
    "quality": lambda _, docs, __: score_quality(
        docs, fit_quality(docs, labels(docs), rows=256)
    ),
    "files": through_files,
    "repeats": lambda _, docs, __: remove_repeated_substrings(docs),
    "contamination": lambda spark, docs, data_dir: find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ),
    "toxicity_score": lambda _, docs, __: score_toxicity(
        docs, fit_toxicity(docs, labels(docs))
    ),
    **dict(STAGES),
}
# Expected output of each operator for the row in which every column but the id is null.
EXPECTED_FOR_NULL_TEXT = {
    "fertility": {
        "n_words": 0,
        "pieces_entropy": 0,
        "base_failed": True,
        "kept": False,
    },
    "counts": {"n_bytes": 0, "n_tokens": 0},
    "round_trip": {"ids": [], "decoded": b""},
    "classes": {"class_id": 1},
    "files": {"ids": [0], "n_tokens": 1},
    "repeats": {"n_words": 0, "n_removed": 0, "spans": [], "kept_text": None},
    "contamination": {"contaminated": False, "score": 0},
    "toxicity_score": {"clauses": []},
    "byte_pair_encoding": {"ids": [], "round_trips": True},
}
REMAINING_IDS = {
    "near_dedup": [1, 2, 3, 4, 4, 5, 6, None],
    "substring_dedup": [1, 2, 3, 4, 5, 6, None],
}


@pytest.fixture(scope="module")
def results(request, spark, sample):
    """Submit the selected tests' operators up front and yield their futures, as planning dominates on tiny tables."""

    def run_operator(name, rows):
        session = spark.newSession()
        docs = make_df(
            session,
            "doc_id long, text string, lang string, source string, n_chars long",
            rows,
        )
        input_df = docs.select("*", *(lit("mine").alias(col) for col in EXTRA_COLUMNS))
        return OPERATORS[name](session, input_df, sample("sf0.001")).toArrow()

    names = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, bool(rows)): pool.submit(run_operator, name, rows)
            for rows in (ROWS, [])
            for name in names
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows(results, name):
    result = results[name, True].result().sort_by("doc_id")
    assert result["doc_id"].to_pylist() == REMAINING_IDS.get(name, ALL_IDS)
    null_row, empty_row = result.slice(0, 2).to_pylist()
    assert EXPECTED_FOR_NULL_TEXT.get(name, {}).items() <= null_row.items()
    if name in ("quality", "toxicity_score"):
        assert (
            0 <= null_row["score"] == pytest.approx(empty_row["score"])
            and null_row["score"] <= 1
        )
    if name in dict(STAGES[:-1]):
        assert list(null_row.values()) == [*ROWS[0], *["mine"] * len(EXTRA_COLUMNS)]
        assert list(null_row)[len(ROWS[0]) :] == EXTRA_COLUMNS
    elif "text" in null_row:
        assert {
            null_row[col]
            for col in EXTRA_COLUMNS
            if col not in ("score", "ids", "spans", "n_words")
        } == {"mine"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_same_columns(results, name):
    empty, non_empty = (results[name, has_rows].result() for has_rows in (False, True))
    assert empty.num_rows == 0 and empty.column_names == non_empty.column_names
