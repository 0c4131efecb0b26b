"""Read and write token ids as flat binary files that a training data loader can memory-map.

A folder contains shards, each consisting of three headerless little-endian files:

- ``<shard>.tokens``: the documents' concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``<shard>.offsets``: uint64 token offsets into that file, one per document plus a final end offset;
- ``<shard>.docs``: an int64 ``doc_id`` per document, followed by a flag byte that is 1 if the id is null.

The ``manifest`` Parquet table lists each shard with its ``base``, the total token count of all preceding shards. It is
written last and readers only use the shards it lists, so orphaned files from failed or retried tasks are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64, zeroifnull

from tallyhouse.llm.arrays import split_by_size, list_array, lengths_to_offsets
from tallyhouse.llm.batches import BATCH_BYTES, WorkerSingleton, rebatch_by_text_size
from tallyhouse.llm.frames import sanitized_text, workspace
from tallyhouse.llm.segments import ENCODING_BATCH_BYTES
from tallyhouse.llm.vocabularies import Vocabulary, broadcast_vocabulary
from tallyhouse.llm.words import from_utf8_buffers
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import materialize

_DOC_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_SHARD_SCHEMA = (
    "partition long, part long, shard string, id_bytes long, n_docs long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    vocabulary_file: str,
    folder: str,
    end_id: int,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Write each text's token ids followed by ``end_id``, in ascending ``doc_id`` order, and return the manifest.

    ``folder`` must be an absolute path mounted on all executors or a URI that PyArrow can write to, and must not
    already contain a manifest. Spark range-partitions and sorts the documents, and each task streams its partition into
    shards of up to roughly ``shard_tokens`` tokens. Base offsets are prefix sums over one row per shard.

    A null or empty text produces only ``end_id``. Null document ids sort first, ties are broken by text hash,
    and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    vocabulary = broadcast_vocabulary(spark, vocabulary_file)
    hashed_docs = docs.select(col("doc_id").cast("long"), sanitized_text()).withColumn(
        "tie", xxhash64("text")
    )
    sorted_docs = hashed_docs.orderBy("doc_id", "tie")
    preceding_window = Window.orderBy("partition", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    write_partition = partial(_write_shards, vocabulary, folder, end_id, shard_tokens)
    with workspace(spark):
        shards = materialize(sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA))
        shards.withColumn(
            "base", zeroifnull(F.sum("n_tokens").over(preceding_window))
        ).write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` per document, where ``start`` is its global token offset.

    ``ids`` is an array, or a binary value of little-endian uint32 ids if ``packed`` is set. Tokens are read one batch
    at a time, using memory mapping for mounted files and range reads otherwise.
    """
    shards = _read_manifest(spark, folder)
    repartitioned = shards.repartition(max(shards.count(), 1))
    output_schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
    return repartitioned.mapInArrow(
        partial(_read_shards, folder, packed), output_schema
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder.removeprefix("file://").removeprefix("file:"))


def _write_shards(
    vocabulary: WorkerSingleton[Vocabulary],
    folder: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(folder)
    partition_id = TaskContext.get().partitionId()
    pending_batches = rebatch_by_text_size(
        batches, min(ENCODING_BATCH_BYTES, shard_tokens)
    )
    batch = next(pending_batches, None)
    for part in count():
        if batch is None:
            return
        id_bytes = 2 if max(len(vocabulary.get()) - 1, end_id) < 1 << 16 else 4
        # Use a unique name so that task attempts never overwrite each other's files.
        shard_name = f"{partition_id:06d}-{part:04d}-{uuid4().hex}"
        lengths, docs, n_tokens = [], [], 0
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{shard_name}.tokens") as file:
            while batch is not None and n_tokens < shard_tokens:
                offsets, ids = vocabulary.get().encoder.ids(batch["text"])
                file.write(
                    np.insert(
                        ids.astype(f"<u{id_bytes}"), offsets[1:], end_id
                    ).tobytes()
                )
                lengths.append(np.diff(offsets) + 1)
                docs.append(
                    np.rec.fromarrays(
                        [batch["doc_id"].fill_null(0), batch["doc_id"].is_null()],
                        _DOC_DTYPE,
                    )
                )
                n_tokens += len(ids) + len(batch)
                batch = next(pending_batches, None)
        index = {
            "offsets": lengths_to_offsets(np.concatenate(lengths)).astype("<u8"),
            "docs": np.concatenate(docs),
        }
        for suffix, values in index.items():
            with fs.open_output_stream(f"{path}/{shard_name}.{suffix}") as file:
                file.write(values.tobytes())
        sizes = {
            "id_bytes": id_bytes,
            "n_docs": len(index["docs"]),
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist(
            [{"partition": partition_id, "part": part, "shard": shard_name, **sizes}]
        )


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(folder)
    return (pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file)(
        f"{path}/{name}"
    )


def _read_shards(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        name, id_bytes = shard["shard"], shard["id_bytes"]
        with (
            _open_input_file(folder, f"{name}.offsets") as offsets_file,
            _open_input_file(folder, f"{name}.docs") as docs_file,
            _open_input_file(folder, f"{name}.tokens") as tokens_file,
        ):
            offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
            docs, lengths = np.frombuffer(docs_file.read_buffer(), _DOC_DTYPE), np.diff(
                offsets
            )
            if (
                not len(docs) == len(lengths) == shard["n_docs"]
                or tokens_file.size() != id_bytes * shard["n_tokens"]
            ):
                raise OSError(
                    f"Shard {name} in {folder} doesn't have the size that the manifest gives"
                )
            for rows in split_by_size(lengths, BATCH_BYTES):
                batch_offsets = lengths_to_offsets(lengths[rows])
                ids = np.frombuffer(
                    tokens_file.read_buffer(id_bytes * batch_offsets[-1]),
                    f"<u{id_bytes}",
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            docs["doc_id"][rows].copy(),
                            mask=docs["is_null"][rows].copy(),
                        ),
                        "start": shard["base"] + offsets[rows],
                        "n_tokens": lengths[rows],
                        "ids": (
                            _pack_ids(batch_offsets, ids)
                            if packed
                            else list_array(batch_offsets, ids.astype(np.int64))
                        ),
                    }
                )


def _pack_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    return from_utf8_buffers(ids.astype("<u4").view(np.uint8), 4 * offsets, pa.binary())
