"""Run NumPy code on texts inside Spark tasks, in batches of roughly equal byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from tallyhouse.llm.arrays import split_by_size

Built = TypeVar("Built")

# A task's working memory is proportional to this batch size or its longest text, whichever is larger.
BATCH_BYTES = 1 << 20
# Added to each row's size so that batches of very short texts are also bounded.
_ROW_OVERHEAD_BYTES = 128


def _split_by_bytes(values: pa.Array, batch_bytes: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return split_by_size(
        length_func(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, batch_bytes
    )


def apply_batched_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to the columns as an Arrow UDF, batching by the size of the first column's values."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch.flatten()
            for row_slice in _split_by_bytes(arguments[0], batch_bytes):
                yield func(*(argument[row_slice] for argument in arguments))

    args_struct = struct(
        *(column.alias(f"argument_{index}") for index, column in enumerate(columns))
    )
    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it twice when filtering on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(args_struct)


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _split_by_bytes(batch["text"], batch_bytes)
    )


def flat_map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over batches sized by the ``text`` column. ``func`` returns a dict of output columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch))
            for batch in rebatch_by_text_size(batches, batch_bytes)
        )

    return df.mapInArrow(apply, schema)


class WorkerSingleton(Generic[Built]):
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
            del state["arguments"]
        return state["built"]
