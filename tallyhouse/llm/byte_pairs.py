"""Linear-time byte-level BPE using longest-match backtracking. Produces the same ids as rank-based merging.

Two tokens are **compatible** if applying BPE merges to their concatenated bytes yields the same two tokens. Exactly one
tokenization of a piece has all adjacent tokens compatible, and it is the one that merging produces (van Antwerpen
and Neubeck, "So many tokens, so little time", 2024). It can therefore be found left to right without a priority queue.
"""

from __future__ import annotations

import sys
from base64 import b64decode
from collections import defaultdict
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tallyhouse.llm.arrays import list_array, lengths_to_offsets, struct_array
from tallyhouse.llm.batches import WorkerSingleton, apply_batched_udf
from tallyhouse.llm.frames import sanitized_text, with_struct_fields
from tallyhouse.llm.segments import ENCODING_BATCH_BYTES, SegmentEncoder
from tallyhouse.llm.vocabularies import read_vocabulary_bytes
from tallyhouse.llm.words import WHITESPACE, from_utf8_buffers, to_utf8_buffers

# Pre-tokenization pattern used with the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ALPHANUMERIC = r"[\p{L}\p{N}]+"
_NONCHARACTER = "\uffff"
_PAIR_CACHE_SIZE = 1 << 20
_ROUND_TRIP_BATCH_BYTES = ENCODING_BATCH_BYTES // 2


def encode_bytes(
    docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each ``pattern`` match in the text, without special tokens.

    Each line of ``ranks_file`` holds a Base64-encoded token and its rank. Null and empty texts produce no ids. Rows
    are encoded independently, regardless of id or duplicates, with no shuffle. For consistency with the tokenizer
    libraries, letters and numbers added to Unicode after those libraries were built are treated as unassigned.
    """
    encoder = WorkerSingleton(
        docs.sparkSession, text_encoder, read_ranks(ranks_file), pattern
    )

    def encode(texts: pa.Array) -> pa.Array:
        return list_array(*encoder.get().ids(texts))

    return docs.withColumn(
        "ids",
        apply_batched_udf(
            encode, "array<int>", sanitized_text(), batch_bytes=ENCODING_BATCH_BYTES
        ),
    )


def decode_bytes(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. A null list gives empty bytes; an unknown id raises an error."""
    vocabulary = WorkerSingleton(
        encoded_df.sparkSession, _tokens_by_id, read_ranks(ranks_file)
    )
    return encoded_df.withColumn(
        "decoded",
        apply_batched_udf(
            lambda ids: _decode(vocabulary.get(), ids), "binary", col("ids")
        ),
    )


def encode_and_decode(
    docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine ``encode_bytes`` and ``decode_bytes`` in one Arrow UDF, which halves the number of Python workers."""
    spark = docs.sparkSession
    ranks = read_ranks(ranks_file)
    encoder = WorkerSingleton(spark, text_encoder, ranks, pattern)
    vocabulary = WorkerSingleton(spark, _tokens_by_id, ranks)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = list_array(*encoder.get().ids(texts))
        return struct_array(ids=ids, decoded=_decode(vocabulary.get(), ids))

    result_struct = apply_batched_udf(
        round_trip,
        "ids array<int>, decoded binary",
        sanitized_text(),
        batch_bytes=_ROUND_TRIP_BATCH_BYTES,
    )
    return with_struct_fields(docs, result_struct)


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    lines = map(
        bytes.split, filter(None, read_vocabulary_bytes(ranks_file).splitlines())
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} must have a token for every single byte")
    return ranks


class BacktrackingEncoder:
    """Encodes one piece at a time. Tokens are stored as Latin-1 strings (one character per byte) for the automaton."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._longest = max(map(len, self._ranks))
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_match(token[:-1], 0)
            for token in self._ranks
            if len(token) > 1
        }
        self._followers: dict[str, dict[str, bool]] = defaultdict(dict)
        self._remembered = 0

    def encode(self, piece: bytes) -> list[int]:
        text = piece.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        # Each prefix has exactly one valid encoding, so dead-end positions never need to be retried.
        tokens, position, dead_ends = [""], 0, set()
        token = self._longest_match(text, 0)
        while True:
            end = position + len(token)
            if end not in dead_ends and self._compatible(tokens[-1], token):
                tokens.append(token)
                if end == len(text):
                    return [self._ranks[token] for token in tokens[1:]]
                position, token = end, self._longest_match(text, end)
            elif len(token) > 1:
                token = self._shorter[token]
            else:
                dead_ends.add(position)
                token = tokens.pop()
                position -= len(token)

    def _longest_match(self, text: str, position: int) -> str:
        return next(
            self._automaton.iter_long(text[position : position + self._longest])
        )[1]

    def _compatible(self, left: str, right: str) -> bool:
        is_compatible = self._followers[left].get(right)
        if is_compatible is None:
            self._remembered += 1
            if self._remembered % _PAIR_CACHE_SIZE == 0:
                self._followers.clear()
            is_compatible = self._followers[left][right] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether merging two tokens' bytes yields the same tokens. ``left`` is empty at the start of a piece."""
        parts = list(left + right)
        while merges := [
            (self._ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in self._ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])


def text_encoder(ranks: dict[bytes, int], pattern: str) -> SegmentEncoder:
    """Build a batch text encoder that encodes each ``pattern`` match independently."""
    encode_piece = BacktrackingEncoder(ranks).encode
    find_matches = regex.compile(pattern).finditer
    translation_table = dict.fromkeys(
        map(ord, _new_unicode_alphanumerics()), _NONCHARACTER
    )

    def encode(segment: str) -> list[int]:
        spans = (
            match.span()
            for match in find_matches(
                segment if segment.isascii() else segment.translate(translation_table)
            )
        )
        return [
            token_id
            for start, end in spans
            if start < end
            for token_id in encode_piece(segment[start:end].encode())
        ]

    # A custom pattern may match across word boundaries, so only the default pattern allows splitting on whitespace.
    return SegmentEncoder(
        lambda segments: list(map(encode, segments)),
        WHITESPACE if pattern == SPLIT_PATTERN else b"",
    )


def _new_unicode_alphanumerics() -> str:
    """Return the letters and numbers known to ``regex`` but missing from the older Unicode tables in ``tokenizers``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    return Replace(Regex(_ALPHANUMERIC), "").normalize_str(
        "".join(regex.findall(_ALPHANUMERIC, all_chars))
    )


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )


def _decode(tokens_by_id: pa.Array, ids: pa.Array) -> pa.Array:
    tokens = tokens_by_id.take(ids.flatten())
    if tokens.null_count:
        raise ValueError(f"{tokens.null_count} ids have no token in the vocabulary")
    data, byte_offsets = to_utf8_buffers(tokens)
    return from_utf8_buffers(
        data,
        byte_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ],
        pa.binary(),
    )
