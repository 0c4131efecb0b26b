"""Tests for writing token files and reading them back with plain NumPy and with Spark."""

import os
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyhouse.llm.queries import token_file_index
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.vocabularies import vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import TextGenerator, collect_by_id, documents
from tests.tables import make_df


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text, end_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.mark.parametrize(("end_id", "id_bytes"), [(0, 2), (70_000, 4)])
def test_shards_form_contiguous_stream_in_doc_id_order(
    spark, configure, vocabulary, encode, output, end_id, id_bytes
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 3,
        }
    )
    texts = [None, "", *(TextGenerator(size).text(size) for size in range(60))]
    expected = [encode(text, end_id) for text in texts]
    manifest_df = write_token_files(
        documents(spark, texts), vocabulary, output, end_id, shard_tokens=500
    )
    shards = manifest_df.orderBy("base").collect()
    assert len(shards) > 3 and {shard.id_bytes for shard in shards} == {id_bytes}

    token_arrays = [
        np.memmap(f"{output}/{shard.shard}.tokens", f"<u{id_bytes}", "r")
        for shard in shards
    ]
    doc_offsets = [
        shard.base + np.fromfile(f"{output}/{shard.shard}.offsets", "<u8")[:-1]
        for shard in shards
    ]
    assert np.concatenate(token_arrays).tolist() == list(chain(*expected))
    assert np.concatenate(doc_offsets).tolist() == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )

    Path(output, "000000-0000-lost-attempt.tokens").write_bytes(b"half a file")
    assert collect_by_id(read_token_files(spark, output), "ids") == expected


def test_null_ids_sort_first_and_duplicates_are_preserved(spark, vocabulary, output):
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(5, "a"), (None, "b"), (5, "a"), (-(2**63), "c")],
    )
    write_token_files(docs, vocabulary, f"file://{output}", 0)
    stored_df = read_token_files(spark, output).select("doc_id", "start")
    assert_same_rows(stored_df, [(None, 0), (-(2**63), 2), (5, 4), (5, 6)])


def test_rejects_overwrites_and_truncated_files(spark, vocabulary, output):
    docs = documents(spark, ["some words"])
    (shard,) = write_token_files(docs, vocabulary, output, 0).collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs, vocabulary, output, 0)
    os.truncate(f"{output}/{shard.shard}.tokens", 2)
    with pytest.raises(PythonException, match="size that the manifest gives"):
        read_token_files(spark, output).collect()


def test_token_file_index_on_sample_data(spark, sample, encode):
    expected, offset = [], 0
    for doc in (
        pq.read_table(f"{sample('sf0.001')}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        token_ids = np.array(encode(doc["text"], 0), "<u4")
        expected.append(
            (doc["doc_id"], offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    assert_same_rows(token_file_index(spark, sample("sf0.001")), expected)
