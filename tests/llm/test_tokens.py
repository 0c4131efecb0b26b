"""Test token counting and byte-level BPE against reference tokenizer libraries run on unsegmented texts."""

import hashlib
import json
import sys
from functools import cache
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import segments
from tallyhouse.llm.arrays import list_array
from tallyhouse.llm.byte_pairs import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    decode_bytes,
    encode_bytes,
    read_ranks,
    text_encoder,
)
from tallyhouse.llm.queries import (
    MULTILINGUAL_RANKS,
    byte_pair_round_trip,
    token_counts,
)
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.vocabularies import (
    load_vocabulary,
    read_vocabulary_bytes,
    vocabulary_path,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import TextGenerator, edge_case_texts, collect_by_id, documents
from tests.tables import make_df

VOCABULARY_FILES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "piece_bpe_32k.model",
    MULTILINGUAL_RANKS,
    "byte_bpe_50k.tiktoken",
]


def make_bpe_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@cache
def library(name):
    path = vocabulary_path(name)
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return (
        SentencePieceProcessor(model_file=path).encode
        if name.endswith(".model")
        else make_bpe_encoder(read_ranks(path))
    )


@cache
def encoder(name):
    path = vocabulary_path(name)
    if name.endswith(".tiktoken"):
        return text_encoder(read_ranks(path), SPLIT_PATTERN)
    return load_vocabulary(Path(path).suffix, read_vocabulary_bytes(path)).encoder


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@settings(deadline=None, database=None, max_examples=200)
@given(edge_case_texts)
def test_segmented_encoding_matches_reference_tokenizer(name, texts):
    expected = list(map(library(name), texts))
    batch = pa.array(texts, pa.string())
    assert list_array(*encoder(name).ids(batch)).to_pylist() == expected
    assert encoder(name).lengths(batch).tolist() == list(map(len, expected))


def test_byte_level_vocabulary_uses_concatenating_encoder():
    assert isinstance(encoder("byte_bpe_50k.json"), segments.ConcatenatingEncoder)


def test_segments_are_cached_up_to_memory_limit(monkeypatch):
    encoded_segments = []

    def encode(new_segments):
        encoded_segments.extend(new_segments)
        return [list(segment.encode()) for segment in new_segments]

    byte_encoder = segments.SegmentEncoder(encode)
    byte_encoder.ids(pa.array(["a b b\n b"]))
    byte_encoder.ids(pa.array(["a b c"]))
    assert encoded_segments == ["a", " b", "\n b", " c"]
    monkeypatch.setattr(segments, "_MEMORY_BYTES", 500)
    for text in (TextGenerator(seed).text(200) for seed in range(5)):
        assert bytes(byte_encoder.ids(pa.array([text]))[1].tolist()) == text.encode()


def test_vocabulary_with_cross_word_merges_skips_segmentation():
    model = {"type": "BPE", "vocab": {"e": 0, " ": 1, "e ": 2}, "merges": [["e", " "]]}
    vocabulary = load_vocabulary(
        ".json", json.dumps({"version": "1.0", "model": model}).encode()
    )
    assert vocabulary.encoder.ids(pa.array(["e e"]))[1].tolist() == [2, 0]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_for_random_ranks(seed):
    """Random ranks cover unreachable tokens and merges that rank ahead of their constituent tokens."""
    rng = Random(seed)
    multibyte_tokens = rng.sample(
        [
            bytes(token)
            for size in (2, 3, 4, 5)
            for token in product(b"ab", repeat=size)
        ],
        25,
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
        )
    }
    backtracking = BacktrackingEncoder(ranks)
    reference_encode = make_bpe_encoder(ranks)
    for piece in ("".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(300)):
        assert backtracking.encode(piece.encode()) == reference_encode(piece)


def test_very_long_pieces_match_reference_tokenizer():
    texts = [
        "a" * 50_001,
        " " * 20_000,
        "".join(TextGenerator(0).words(20_000)),
        "日本語" * 5000,
    ]
    assert list_array(
        *encoder(MULTILINGUAL_RANKS).ids(pa.array(texts))
    ).to_pylist() == [library(MULTILINGUAL_RANKS)(text) for text in texts]


def test_recent_unicode_alphanumerics_split_like_reference_tokenizer():
    """A trailing contraction reveals whether a character is treated as alphanumeric: other characters absorb the apostrophe."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    recent_chars = [
        character
        for character in regex.findall(r"[\p{L}\p{N}]", all_chars)
        if not character.isalnum()
    ]
    texts = [
        f"a{character}'s 1{character}'ll"
        for character in ["é", "\uffff", *recent_chars]
    ]
    expected = list(map(library(MULTILINGUAL_RANKS), texts))
    assert (
        list_array(*encoder(MULTILINGUAL_RANKS).ids(pa.array(texts))).to_pylist()
        == expected
    )


def test_token_counts_are_independent_of_batching(spark):
    texts = [
        None,
        "",
        " ",
        TextGenerator(1).text(30_000),
        *(TextGenerator(size).text(size) for size in range(40)),
    ]
    name = VOCABULARY_FILES[2]
    counts_df = count_tokens(
        documents(spark, texts), vocabulary_path(name), batch_bytes=700
    )
    expected = [
        (len((text or "").encode()), len(library(name)(text or ""))) for text in texts
    ]
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == expected


def test_round_trip_with_custom_split_pattern(spark):
    texts = [None, "", "End.\n\nnext 12345 😀\0"]
    path = vocabulary_path(VOCABULARY_FILES[4])
    pattern = r"\d{1,3}|\w+|\W+"
    decoded_df = decode_bytes(
        encode_bytes(documents(spark, texts), path, pattern), path
    )
    reference_encode = make_bpe_encoder(read_ranks(path), pattern)
    assert collect_by_id(decoded_df, "ids", "decoded") == [
        (reference_encode(text or ""), (text or "").encode()) for text in texts
    ]


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark):
    path = vocabulary_path(VOCABULARY_FILES[4])
    assert (
        decode_bytes(make_df(spark, "ids array<long>", [(None,)]), path).first()[
            "decoded"
        ]
        == b""
    )
    with pytest.raises(PythonException):
        decode_bytes(
            make_df(spark, "ids array<long>", [([1, 60_000],)]), path
        ).collect()


def test_token_jobs_match_reference_on_sample_data(spark, sample):
    data_dir = sample("sf0.001")
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()

    def expected_counts(text):
        n_tokens = len(library(VOCABULARY_FILES[0])(text))
        return len(text.encode()), n_tokens, n_tokens > 2048

    def expected_digests(text):
        ids = library(MULTILINGUAL_RANKS)(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    assert_same_rows(
        token_counts(spark, data_dir),
        [(doc["doc_id"], *expected_counts(doc["text"])) for doc in docs],
    )
    assert_same_rows(
        byte_pair_round_trip(spark, data_dir),
        [(doc["doc_id"], *expected_digests(doc["text"])) for doc in docs],
    )
