"""Word and line statistics and Unicode script detection for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    run_start_mask,
    window_coverage_mask,
    salt_hashes,
    totals,
)
from tallyhouse.llm.words import PhraseHasher, Words

STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string"

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

# The main non-ASCII Unicode blocks of widely used scripts, as (first code point, last code point, script name).
_SCRIPT_BLOCKS = [
    (0x00C0, 0x024F, "Latin"),
    (0x0370, 0x03FF, "Greek"),
    (0x0400, 0x052F, "Cyrillic"),
    (0x0530, 0x058F, "Armenian"),
    (0x0590, 0x05FF, "Hebrew"),
    (0x0600, 0x06FF, "Arabic"),
    (0x0900, 0x097F, "Devanagari"),
    (0x0980, 0x09FF, "Bengali"),
    (0x0B80, 0x0BFF, "Tamil"),
    (0x0C00, 0x0C7F, "Telugu"),
    (0x0E00, 0x0E7F, "Thai"),
    (0x10A0, 0x10FF, "Georgian"),
    (0x1200, 0x137F, "Ethiopic"),
    (0x1E00, 0x1EFF, "Latin"),
    (0x3040, 0x30FF, "Kana"),
    (0x3400, 0x9FFF, "Han"),
    (0xAC00, 0xD7AF, "Hangul"),
]


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """Compute the ``STATISTICS_SCHEMA`` fields for non-null texts. Words are delimited by ASCII whitespace.

    - ``word_chars``: number of code points in words;
    - ``n_symbols``: number of characters that are in ``SYMBOLS``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words covered by a 5-gram that repeats in the text, including its first occurrence;
    - ``script``: the script with the most letters, or "Other" if no letter belongs to a supported script.
    """
    words = Words.of(texts)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.bounds))

    return {
        "n_words": words.counts(),
        "word_chars": totals(words.ends - words.starts, words.offsets)
        - count_per_text(words.data >> 6 == 0b10),
        "n_symbols": count_per_text(np.isin(words.data, list(SYMBOLS), kind="sort")),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        "script": _detect_scripts(
            words, count_per_text((words.data | 0x20) - np.uint8(ord("a")) < 26)
        ),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    line_ids = lines.dictionary_encode().indices.to_numpy()
    sorted_keys = np.sort((text_indices << 32 | line_ids)[has_word])
    return np.bincount(
        sorted_keys[~run_start_mask(sorted_keys)] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    window_starts, text_indices = words.windows(REPEAT_WINDOW_WORDS)
    window_hashes = salt_hashes(
        PhraseHasher(words.hashes()).hashes(window_starts, REPEAT_WINDOW_WORDS),
        text_indices,
    )
    order = np.argsort(window_hashes)
    duplicate_positions = np.flatnonzero(~run_start_mask(window_hashes[order]))
    repeated_starts = window_starts[
        order[np.concatenate([duplicate_positions - 1, duplicate_positions])]
    ]
    return totals(
        window_coverage_mask(repeated_starts, REPEAT_WINDOW_WORDS, len(words)),
        words.offsets,
    )


def _detect_scripts(words: Words, ascii_letter_counts: np.ndarray) -> pa.Array:
    block_starts, block_ends, block_scripts = map(np.array, zip(*_SCRIPT_BLOCKS))
    script_names = ["Other", *dict.fromkeys(block_scripts.tolist())]
    code_points = np.frombuffer(
        words.data[words.data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    text_indices = (
        np.searchsorted(words.bounds, np.flatnonzero(words.data >= 0xC0), "right") - 1
    )
    block_indices = np.searchsorted(block_starts, code_points, "right") - 1
    in_known_block = (block_indices >= 0) & (code_points <= block_ends[block_indices])
    letter_counts = np.zeros((len(ascii_letter_counts), len(script_names)), np.int64)
    letter_counts[:, script_names.index("Latin")] = ascii_letter_counts
    script_ids = np.array([script_names.index(script) for script in block_scripts])
    np.add.at(
        letter_counts.ravel(),
        (text_indices * len(script_names) + script_ids[block_indices])[in_known_block],
        1,
    )
    return pa.array(script_names).take(letter_counts.argmax(axis=1))
