"""Vectorized word splitting and hashing for a batch of texts, without allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"

_LETTERS = (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))

# Lookup tables that map each byte to a class. A word is a run of bytes of the same nonzero class.
NON_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))
LETTERS_ONLY = bytes(byte in _LETTERS for byte in range(256))
LETTERS_AND_MARKS = bytes(
    0 if byte in WHITESPACE else 1 if byte in _LETTERS else 2 for byte in range(256)
)

# Hashing is vectorized for words up to this many bytes. Longer words are hashed individually.
_SHORT_WORD_BYTES = 64
_PHRASE_HASH_BASE = 0xD1342543DE82EF95


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Null texts are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from buffers, inverting ``to_utf8_buffers``. Offsets must be on character boundaries."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the given byte ranges of ``data`` as strings."""
    raw = data.tobytes()
    return pa.array(
        [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.string(),
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-ASCII character that isn't a letter, mark or number with a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\p{L}\p{M}\p{N}]", " "
    )


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at word ``offsets[t]`` and byte ``bounds[t]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array, byte_class_table: bytes = NON_WHITESPACE) -> Words:
        data, bounds = to_utf8_buffers(texts)
        byte_classes = np.frombuffer(
            data.tobytes().translate(byte_class_table), np.uint8
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[bounds] = True
        in_word = byte_classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of every n-gram of ``length`` words within a single text."""
        window_counts = (self.counts() - length + 1).clip(min=0)
        return concat_ranges(self.offsets[:-1], window_counts), parent_indices(
            lengths_to_offsets(window_counts)
        )

    def spellings(self) -> pa.Array:
        """Return the words as strings."""
        words_and_gaps = from_utf8_buffers(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        sizes = self.ends - self.starts
        hashes = mix64(
            mix64(sizes.astype(np.uint64))
            ^ (uint64_view[self.starts] & masks[sizes.clip(max=8)])
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    uint64_view[self.starts[pending] + offset]
                    & masks[remaining_bytes.clip(max=8)]
                )
            )
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


class PhraseHasher:
    """Polynomial rolling hash that uses prefix sums to hash any word n-gram in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        n_words = len(word_hashes)
        self._sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(n_words, _PHRASE_HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(
            n_words, pow(_PHRASE_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )

    def sliding(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` words, including those that span texts. ``length`` must be positive."""
        sums = self._sums[length:] - self._sums[:-length]
        return mix64(sums * self._inverse_powers[: len(sums)])
