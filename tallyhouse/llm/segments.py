"""Segment-level tokenization with caching, so long texts need little memory and common words are encoded once.

A **segment** is a word together with its leading whitespace. Tokenizers that never merge the end of a word with the
following whitespace produce the same ids for the segments as for the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    split_by_size,
    find,
    list_array,
    lengths_to_offsets,
    totals,
)
from tallyhouse.llm.words import WHITESPACE, from_utf8_buffers, to_utf8_buffers

# Use larger batches than elsewhere, because each batch scans the entire segment cache.
ENCODING_BATCH_BYTES = 4 << 20

_BYTES_PER_CALL = 1 << 14
_JOINED_SEGMENTS = 64
_MEMORY_BYTES = 48 << 20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character, and of SentencePiece's word marker U+2581.
_MULTIBYTE_WHITESPACE_BYTES = [0x80, 0x81, 0x96, 0x9A, 0xC2]


def find_segment_offsets(
    data: np.ndarray, text_offsets: np.ndarray, delimiters: bytes
) -> np.ndarray:
    """Return the segment offsets: every text boundary, and every delimiter that directly follows a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = np.isin(data[1:], list(delimiters), kind="sort") & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _MULTIBYTE_WHITESPACE_BYTES
    )
    # Keep a text's trailing delimiter with its word: on its own, it could be mistaken for a prefix space.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class SegmentEncoder:
    """Encodes batches of texts with a function that encodes lists of segments, caching the most frequently used ones.

    Texts are split before ``delimiters``. If ``spaced`` is set, a space is first prepended to every non-empty text.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[list[int]]],
        delimiters: bytes = WHITESPACE,
        *,
        spaced: bool = False,
    ):
        self._encode = encode
        self._blanks = delimiters
        self._spaced = spaced
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        cache_indices, offsets = self._entries(texts)
        return totals(np.diff(self._ids.offsets.to_numpy())[cache_indices], offsets)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids of all texts."""
        cache_indices, offsets = self._entries(texts)
        ids_by_segment = self._ids.take(cache_indices)
        return (
            ids_by_segment.offsets.to_numpy()[offsets].astype(np.int64),
            ids_by_segment.values.to_numpy(),
        )

    def _entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new segments, then return each segment's cache index and the per-text segment offsets."""
        self._forget_least_used()
        if self._spaced:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, text_offsets = to_utf8_buffers(texts)
        segment_offsets = find_segment_offsets(data, text_offsets, self._blanks)
        segments = from_utf8_buffers(data, segment_offsets).dictionary_encode()

        dictionary_indices = (
            pc.index_in(self._segments, segments.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(segments.dictionary), -1)
        cache_indices[dictionary_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._segments) + np.arange(len(misses))
        self._remember(segments.dictionary.take(misses))
        return cache_indices[segments.indices.to_numpy()], np.searchsorted(
            segment_offsets, text_offsets
        )

    def _remember(self, segments: pa.Array) -> None:
        chunks = split_by_size(pc.binary_length(segments).to_numpy(), _BYTES_PER_CALL)
        self._ids = pa.concat_arrays(
            [self._ids, *(self._encode_segments(segments[chunk]) for chunk in chunks)]
        )
        self._segments = pa.concat_arrays([self._segments, segments])
        self._uses = np.concatenate([self._uses, np.ones(len(segments), np.int32)])

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        encoded = self._encode(segments.to_numpy(zero_copy_only=False).tolist())
        offsets = lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded))
        )
        return list_array(
            offsets, np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1])
        )

    def _forget_least_used(self) -> None:
        while self._segments.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._segments, self._ids, self._uses = (
                self._segments.take(most_used),
                self._ids.take(most_used),
                self._uses[most_used],
            )
            self._uses -= self._uses // 2


class ConcatenatingEncoder(SegmentEncoder):
    """A segment encoder for tokens that concatenate back to their input. ``widths`` holds each token's byte length.

    Tokenizer libraries take twice as long on individual words as on a whole line, so uncached segments are concatenated
    where that is safe, and the byte lengths are used to map the tokens back to their segments.
    """

    def __init__(
        self, encode: Callable[[list[str]], Sequence[list[int]]], widths: np.ndarray
    ):
        super().__init__(encode)
        self._widths = widths

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        data, segment_offsets = to_utf8_buffers(segments)
        can_merge = (
            find(
                find_segment_offsets(data, segment_offsets[[0, -1]], self._blanks),
                segment_offsets,
            )
            >= 0
        )
        can_merge[::_JOINED_SEGMENTS] = can_merge[-1] = False
        ids = (
            super()
            ._encode_segments(from_utf8_buffers(data, segment_offsets[~can_merge]))
            .values.to_numpy()
        )
        token_offsets = lengths_to_offsets(self._widths[ids])
        if token_offsets[-1] != len(data):
            return super()._encode_segments(segments)
        return list_array(np.searchsorted(token_offsets, segment_offsets), ids)
