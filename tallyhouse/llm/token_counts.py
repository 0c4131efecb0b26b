"""Token counting that avoids returning token ids to Spark."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tallyhouse.llm.batches import apply_batched_udf
from tallyhouse.llm.frames import sanitized_text
from tallyhouse.llm.segments import ENCODING_BATCH_BYTES
from tallyhouse.llm.vocabularies import broadcast_vocabulary


def count_tokens(
    docs: DataFrame, vocabulary_file: str, batch_bytes: int = ENCODING_BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, which matches the tokenizer library's count for the full text.

    An Arrow UDF processes about ``batch_bytes`` of text at a time. It splits texts at boundaries that no token can
    span, batch-encodes previously unseen segments, and returns only the token counts. No shuffle is required.

    Null and empty texts have counts of 0. Each row is counted independently, including duplicate rows and ids.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(vocabulary.get().encoder.lengths(texts))

    n_tokens = apply_batched_udf(
        count_batch_tokens, "long", sanitized_text(), batch_bytes=batch_bytes
    )
    return docs.withColumns(
        {"n_bytes": octet_length(sanitized_text()).cast("long"), "n_tokens": n_tokens}
    )
