"""Load and broadcast public vocabularies: Hugging Face tokenizers ``.json`` and SentencePiece ``.model`` files."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.batches import WorkerSingleton
from tallyhouse.llm.segments import ConcatenatingEncoder, SegmentEncoder
from tallyhouse.llm.words import WHITESPACE

# Size limit for broadcasting a vocabulary file. Public vocabularies are well below it.
MAX_VOCABULARY_BYTES = 128 << 20

# Covers every type of boundary at which a text may be split into segments.
_PROBE_TEXT = " It's one of the\tfew, in a way.\n\nSo:  12 345 \n (café)\r\n- 日本 語  of the end. "


@dataclass(frozen=True)
class Vocabulary:
    """A loaded vocabulary. ``is_fallback`` marks token ids that represent raw bytes rather than whole characters."""

    encoder: SegmentEncoder
    is_fallback: np.ndarray

    def __len__(self) -> int:
        return len(self.is_fallback)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def read_vocabulary_bytes(path: str) -> bytes:
    """Read a vocabulary file, which only needs to exist on the machine that submits the job."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_bytes()


def broadcast_vocabulary(spark: SparkSession, path: str) -> WorkerSingleton[Vocabulary]:
    """Broadcast a vocabulary file for use in tasks. Special tokens, truncation and padding are disabled."""
    if Path(path).suffix not in (".json", ".model"):
        raise ValueError(f"{path} is neither a .json nor a .model file")
    return WorkerSingleton(
        spark, load_vocabulary, Path(path).suffix, read_vocabulary_bytes(path)
    )


def load_vocabulary(suffix: str, content: bytes) -> Vocabulary:
    return (
        _from_tokenizers(content) if suffix == ".json" else _from_sentencepiece(content)
    )


def _from_tokenizers(content: bytes) -> Vocabulary:
    # Disable tokenizer parallelism because each Spark task has a single core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    token_ids = range(max(tokenizer.get_vocab().values()) + 1)
    pre_tokenizer = tokenizer.pre_tokenizer
    encoders = [SegmentEncoder(encode, WHITESPACE), SegmentEncoder(encode, b" ")]
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and not pre_tokenizer.add_prefix_space
    ):
        # Byte-level vocabularies represent each byte as one character.
        token_byte_lengths = np.array(
            [len(tokenizer.id_to_token(token_id) or "") for token_id in token_ids]
        )
        encoders.insert(0, ConcatenatingEncoder(encode, token_byte_lengths))
    decoded_tokens = tokenizer.decode_batch([[token_id] for token_id in token_ids])
    is_fallback = np.array(
        ["\N{REPLACEMENT CHARACTER}" in text for text in decoded_tokens]
    )
    return Vocabulary(_select_compatible_encoder(encode, *encoders), is_fallback)


def _from_sentencepiece(content: bytes) -> Vocabulary:
    model = SentencePieceProcessor(model_proto=content)

    def encode(texts: list[str]) -> list[list[int]]:
        return model.encode(texts, num_threads=1)

    # Strip each segment's leading space because SentencePiece prepends its own.
    word_encoder = SegmentEncoder(
        lambda segments: encode([segment[1:] for segment in segments]),
        b" ",
        spaced=True,
    )
    is_fallback = np.array(
        [
            model.is_byte(token_id) or model.is_unknown(token_id)
            for token_id in range(len(model))
        ]
    )
    return Vocabulary(_select_compatible_encoder(encode, word_encoder), is_fallback)


def _select_compatible_encoder(
    encode: Callable[[list[str]], list[list[int]]], *encoders: SegmentEncoder
) -> SegmentEncoder:
    """Return the first encoder that matches ``encode`` on the probe text, falling back to one that doesn't split."""
    (expected_ids,) = encode([_PROBE_TEXT])
    compatible = (
        encoder
        for encoder in encoders
        if encoder.ids(pa.array([_PROBE_TEXT]))[1].tolist() == expected_ids
    )
    return next(compatible, SegmentEncoder(encode, b""))
