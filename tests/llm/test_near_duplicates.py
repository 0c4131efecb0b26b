"""Tests for near-duplicate clustering, checked against exact all-pairs similarity."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallyhouse.llm.shingles import Shingles
from tests.compare import assert_same_rows
from tests.llm.corpus import TextGenerator, collect_by_id, documents, words_of
from tests.row_by_row import components
from tests.tables import make_df


def shingles(text, length=5):
    words = words_of((text or "").lower())
    return Counter(
        tuple(words[start : start + length])
        for start in range(max(1, len(words) - length + 1))
        if words
    )


def probability_jaccard(x, y):
    pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    shared = [(a, b) for a, b in pairs if a and b]
    return sum(
        pairs[a, b] / sum(n * max(c / a, d / b) for (c, d), n in pairs.items())
        for a, b in shared
    )


def reference_clusters(texts):
    shingle_counts = list(map(shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(shingle_counts[a], shingle_counts[b]) > 0.8 - 1e-9
    ]
    component_ids = components(edges)
    return [component_ids.get(doc_id, doc_id) for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def texts():
    """Generate many variants straddling the threshold, an edit chain, duplicates, boilerplate and unrelated texts."""
    gen = TextGenerator(3)
    original = gen.text(120)
    boilerplate = gen.text(80)
    edit_chain = [gen.text(100)]
    for _ in range(12):
        edit_chain.append(gen.edited(edit_chain[-1], 2))
    corpus = [
        *(gen.edited(original, gen.randrange(5)) for _ in range(90)),
        *edit_chain,
        *(f"{boilerplate} {gen.text(gen.randrange(4, 30))}" for _ in range(25)),
        *(gen.text(size) for size in range(1, 25)),
        *[
            None,
            "",
            " \n",
            "",
            "Short text",
            "short  TEXT",
            "short",
            "ha " * 50,
            "ha " * 500 + "end",
        ],
    ]
    return gen.sample(corpus, len(corpus))


def test_similarity_and_signature_estimate_match_probability_jaccard():
    rng, sizes = Random(0), range(1, 90, 8)
    texts = [
        " ".join(rng.choices("abcdefgh", [rng.random() ** 3 for _ in range(8)], k=size))
        for size in sizes
    ]
    shingle_sets = Shingles.of(pa.array(texts), 2)
    signatures = shingle_sets.signatures(4096)
    for a, b in combinations(range(len(texts)), 2):
        expected = probability_jaccard(shingles(texts[a], 2), shingles(texts[b], 2))
        assert shingle_sets.similarity(a, b) == pytest.approx(expected)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.035
        )


def test_signature_is_independent_of_batch(texts):
    batch_signatures = Shingles.of(pa.array(texts), 5).signatures(64)
    for i in range(0, len(texts), 7):
        assert (
            Shingles.of(pa.array([texts[i]], pa.string()), 5).signatures(64)
            == batch_signatures[i]
        ).all()


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(15)]
    shingle_sets = Shingles.of(
        pa.array([" ".join(words[:12]), " ".join(words[:14]), " ".join(words[2:])]), 5
    )
    assert shingle_sets.merge_classes(np.arange(3), 0.8).tolist() == [0, 0, 2]


@pytest.mark.parametrize("tile_texts", [2048, 12])
def test_clusters_match_all_pairs_reference_for_any_tile_size(spark, texts, tile_texts):
    clusters_df = near_duplicate_classes(
        documents(spark, texts), SimilarityConfig(tile_texts=tile_texts)
    )
    expected = reference_clusters(texts)
    assert collect_by_id(clusters_df, "class_id") == expected
    assert max(Counter(expected).values()) > 40 and len(set(expected)) > 50


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    gen = TextGenerator(4)
    a, b, c = (gen.text(100) for _ in range(3))
    expected = [(2, a), (2, b), (None, c), (7, None), (8, "")]
    duplicates = [
        (2, a),
        (None, a),
        (3, gen.edited(a, 1)),
        (4, b),
        (None, c),
        (7, None),
    ]
    assert_same_rows(
        drop_near_duplicates(
            make_df(spark, "doc_id long, text string", expected + duplicates)
        ),
        expected,
    )
