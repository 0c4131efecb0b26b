"""Test the abuse grammar and lexicon learning from labels. All insults and threats are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from tallyhouse.llm.abuse_grammar import (
    COMMON_INSULTS,
    Symbol,
    build_cascade,
    compose_grammar,
    match_clauses,
)
from tallyhouse.llm.frames import read_table
from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import TextGenerator, collect_by_id, documents
from tests.tables import make_df

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def grammar():
    return compose_grammar()


def test_composed_grammar_matches_sequential_transducers(grammar):
    symbols = output_symbols = np.random.default_rng(0).integers(
        Symbol.STOP + 1, size=20_000
    )
    weights = np.ones(len(symbols))
    for transducer in build_cascade():
        output_symbols, factors = transducer.run(output_symbols)
        weights *= factors
    np.testing.assert_allclose(grammar.run(symbols), (output_symbols, weights))
    assert not grammar.next_states[:, Symbol.STOP].any()


def test_clause_scores(grammar):
    cases = {
        "What a stupid rule": [1],
        "You're such an IDIOT!": [3],
        "you ### stupid, stupid moron": [3 + 4.5 + 4.5],
        "You are not an idiot": [3 * 0.05],
        "I'm not joking, you idiots": [3],
        "He called me an idiot": [3 * 0.08],
        "The word “moron” is rude, jerk": [0.08 + 1],
        "I will kill you": [6],
        "Hang them all": [5],
        "I won't ever hurt you": [],
        "I will never hurt you": [6 * 0.05],
        "She said I will hurt you": [6 * 0.08],
        "I will kill the process for you": [],
        "Thank you. Stupid weather; moron\njerk": [1, 1, 1],
        "It is not for you": [],
        "idiot": [1],
        "": [],
    }
    clauses = match_clauses(grammar, COMMON_INSULTS, pa.array(list(cases)))
    for index, (text, expected_scores) in enumerate(cases.items()):
        assert clauses.scores[clauses.texts == index].tolist() == pytest.approx(
            expected_scores
        ), text


def test_default_model_flags_threats_in_long_texts_but_not_mentions(spark):
    prose = TextGenerator(7).text(50_000)
    texts = [
        f"{prose}. I will stab you.",
        f"{prose}. He called me a moron.",
        "You are not stupid",
        None,
    ]
    docs_df = documents(spark, texts)
    model = fit_toxicity(
        docs_df, make_df(spark, LABEL_SCHEMA, [(0, None), (None, 1), (99, 1), (2, 0)])
    )
    assert model == ToxicityModel()
    assert collect_by_id(drop_toxic(docs_df, model), "doc_id") == [1, 2, 3]
    assert collect_by_id(score_toxicity(docs_df, model), "clauses")[::3] == [
        [("i will stab you.", 6)],
        [],
    ]


def test_learns_stems_but_not_rare_words_from_near_duplicates(spark):
    generator = TextGenerator(8)

    def make_toxic_text():
        return " ".join(
            f"{generator.text(40)} zork{generator.words(1)[0]}" for _ in range(3)
        )

    duplicated_text = f"{make_toxic_text()} harmless"
    texts = [
        *(make_toxic_text() for _ in range(30)),
        *(f"{duplicated_text} {n}" for n in range(8)),
    ]
    texts += [generator.text(120) for _ in range(150)]
    model = fit_toxicity(
        documents(spark, texts),
        make_df(spark, LABEL_SCHEMA, [(n, int(n < 38)) for n in range(len(texts))]),
    )
    assert model.insults.keys() - COMMON_INSULTS.keys() == {"zork*"}
    unseen_texts = [
        f"zorkish {generator.text(60)} zorkful",
        f"harmless {generator.text(60)}",
    ]
    assert [
        score >= 0.5
        for score in collect_by_id(
            score_toxicity(documents(spark, unseen_texts), model), "score"
        )
    ] == [True, False]


def learn_extra_insults(spark, toxic_texts, clean_texts):
    labels_df = make_df(
        spark, LABEL_SCHEMA, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    )
    insults = fit_toxicity(
        documents(spark, toxic_texts + clean_texts), labels_df
    ).insults
    return {
        entry: severity
        for entry, severity in insults.items()
        if entry not in COMMON_INSULTS
    }


def rare_words(generator, count):
    return ["".join(generator.choices("bcdfghjqwxy", k=10)) for _ in range(count)]


def test_near_duplicates_of_long_text_count_once(spark):
    generator = TextGenerator(9)
    toxic_texts = [
        f"{generator.text(40)} zork{word}" for word in rare_words(generator, 30)
    ]
    clean_texts = [generator.text(120) for _ in range(150)]
    long_text = " ".join(rare_words(generator, 2500))
    near_duplicates = [f"{generator.edited(long_text, 25)} zorkish" for _ in range(300)]
    baseline = learn_extra_insults(
        spark, toxic_texts + near_duplicates[:1], clean_texts
    )
    assert baseline.keys() == {"zork*"}
    assert (
        learn_extra_insults(spark, toxic_texts + near_duplicates, clean_texts)
        == baseline
    )


def test_learns_insult_ranked_below_thousands_of_candidates(spark):
    generator = TextGenerator(10)
    harmless_words = rare_words(generator, 2500)
    toxic_texts = [
        " ".join(generator.sample(harmless_words, len(harmless_words)))
        for _ in range(6)
    ]
    toxic_texts += [f"{generator.text(40)} zork" for _ in range(5)]
    assert "zork" in learn_extra_insults(
        spark, toxic_texts, [generator.text(500) for _ in range(150)]
    )


def test_learned_lexicon_is_independent_of_page_size(spark, monkeypatch):
    generator = TextGenerator(11)
    insults = [
        stem + suffix
        for stem in ("zork", "grue", "blarg")
        for suffix in ("", "ish", "ishly")
    ]
    toxic_texts = [
        " ".join([generator.text(60), *generator.sample(insults, 2)]) for _ in range(40)
    ]
    clean_texts = [
        f"{generator.text(60)} {'gruel' * (index < 8)}" for index in range(150)
    ]
    baseline = learn_extra_insults(spark, toxic_texts, clean_texts)
    monkeypatch.setattr("tallyhouse.llm.lexicon._PAGE_CANDIDATES", 2)
    assert len(baseline) >= 3 and list(
        learn_extra_insults(spark, toxic_texts, clean_texts).items()
    ) == list(baseline.items())


def test_held_out_accuracy_on_sample_data(spark, sample):
    scored_df = toxicity_scores(spark, sample("sf0.01")).join(
        read_table(spark, sample("sf0.01"), "labels"), "doc_id"
    )
    flag_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert flag_rate_by_label[1] >= 0.8 and flag_rate_by_label[0] <= 0.03
