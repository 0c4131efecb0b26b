"""Tests for the quality classifier, the tokenizer fertility rules, and training data sampling."""

import zlib
from collections import Counter
from math import log2

import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.fertility import evaluate_fertility
from tallyhouse.llm.frames import read_table
from tallyhouse.llm.network import Network, fit_temperature
from tallyhouse.llm.quality import learn_word_vectors
from tallyhouse.llm.queries import QUALITY_HOLDOUT, fertility_rules, quality_scores
from tallyhouse.llm.statements import TEXT_STATISTICS_SQL
from tallyhouse.llm.training import sample_labelled_texts, sigmoid
from tallyhouse.llm.vocabularies import vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import TextGenerator, documents, query_documents, words_of
from tests.tables import make_df


def test_training_labels_exclude_holdout(spark):
    labels_df = make_df(
        spark, "doc_id long, quality int", [(doc_id, 1) for doc_id in range(-5, 50)]
    )
    expected = [
        (doc_id, 1)
        for doc_id in range(-5, 50)
        if zlib.crc32(str(doc_id).encode()) % 4 != 2
    ]
    assert_same_rows(QUALITY_HOLDOUT.training_labels(labels_df), expected)


def test_sampling_respects_limit_and_handles_conflicting_or_null_labels(spark):
    texts = [(1, "a"), (1, "z"), (2, "b"), (3, "b"), (4, None), (5, "c"), (None, "d")]
    labels = [(1, 0), (2, 0), (3, 1), (4, 0), (4, 1), (5, None), (None, 1), (9, 1)]
    docs = make_df(spark, "doc_id long, text string", texts)
    labels_df = make_df(spark, "doc_id long, label int", labels)
    assert_same_rows(
        sample_labelled_texts(docs, labels_df, 10).drop("example"),
        [("a", 0), ("b", 1), ("", 1)],
    )
    assert sample_labelled_texts(docs, labels_df, 1).count() == 1


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (inputs.prod(axis=1) > 0).astype(int)
    network = Network.fit(inputs[:2000], labels[:2000], 16)
    assert np.mean((network.probabilities(inputs[2000:]) > 0.5) == labels[2000:]) > 0.95


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.5), ([1, 1], 0.75), ([0] * 8, 0.1)]
)
def test_network_predicts_constant_when_a_class_is_missing(labels, share):
    network = Network.fit(np.zeros((len(labels), 3)), np.array(labels, int), 4)
    assert network.probabilities(np.eye(3)) == pytest.approx([share] * 3)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs = documents(spark, ["the cat sat", "the dog sat", "alone", None])
    vectors = learn_word_vectors(docs, 1024, 16)
    assert sorted(Counter(map(tuple, vectors[vectors.any(axis=1)])).values()) == [2, 2]
    assert (learn_word_vectors(docs.coalesce(1), 1024, 16) == vectors).all()


def test_holdout_accuracy_on_sample_data(spark, sample):
    scored_df = quality_scores(spark, sample("sf0.01")).join(
        read_table(spark, sample("sf0.01"), "labels"), "doc_id"
    )
    acceptance_rates = dict(
        scored_df.filter("held_out").groupBy("quality").agg(avg("predicted")).collect()
    )
    assert acceptance_rates[1] >= 0.95 and acceptance_rates[0] <= 0.15


def test_fertility_thresholds_are_per_language_or_script(spark):
    gen = TextGenerator(9)
    path = vocabulary_path("piece_bpe_32k.model")

    def generate_ethiopic_text():
        return "".join(
            chr(0x1200 + ord(char) - 97) if char.isalpha() else char
            for char in gen.text(300)
        )

    cases = [
        (gen.text(300), None, []),
        (generate_ethiopic_text(), "rare", []),
        (" ".join(f"{word} |" for word in gen.words(300)), "xx", ["pieces_entropy"]),
        (
            " ".join(f"{gen.getrandbits(64):x}" for _ in range(99)),
            "xx",
            ["pieces_chars_per_token"],
        ),
        (
            " ".join(f"{word}🧿" for word in gen.words(300)),
            None,
            ["pieces_fallback_share"],
        ),
        *((gen.text(300), "xx", []) for _ in range(25)),
        *((generate_ethiopic_text(), "am", []) for _ in range(25)),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, lang string",
        [(n, *case[:2]) for n, case in enumerate(cases)],
    )
    model = SentencePieceProcessor(model_file=path)
    for (text, _, reasons), row in zip(
        cases, sorted(evaluate_fertility(docs, {"pieces": path}).collect()), strict=True
    ):
        assert row.kept == (not reasons) and set(reasons) <= set(row.rejected_for)
        token_ids = model.encode(text)
        blocks = [
            token_ids[start : start + 128] for start in range(0, len(token_ids), 128)
        ]
        bits = sum(
            count * log2(len(block) / count)
            for block in blocks
            for count in Counter(block).values()
        )
        assert row.pieces_entropy == pytest.approx(
            bits / sum(len(block) * log2(len(block)) for block in blocks)
        )
        assert row.pieces_chars_per_token == pytest.approx(
            len("".join(words_of(text))) / len(token_ids)
        )
        assert row.pieces_fallback_share == pytest.approx(
            np.mean(list(map(model.is_byte, token_ids)))
        )


def test_fertility_rules_on_sample_data(spark, sample):
    result_df = fertility_rules(spark, sample("sf0.01"))
    expected = query_documents(
        read_table(spark, sample("sf0.01"), "documents"), TEXT_STATISTICS_SQL
    )
    assert_same_rows(result_df.select(expected.column_names), expected)
    grouped = result_df.join(
        read_table(spark, sample("sf0.01"), "labels"), "doc_id"
    ).groupBy("base_failed", "quality")
    pass_rate = {
        (failed, label): rate
        for failed, label, rate in grouped.agg(avg(col("kept").cast("int"))).collect()
    }
    assert (
        pass_rate[False, 1] >= 0.98
        and pass_rate[False, 0] <= 0.3
        and pass_rate[True, 0] == pass_rate[True, 1] == 0
    )
