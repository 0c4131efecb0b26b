"""Intermediate tables stored in the cluster's shared directory, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import SMALL_TABLE_BYTES
from tallyhouse.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet options for the stored tables: increasing ids and timestamps are delta-encoded, and wallets are entropy-coded.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_options: ContextVar[Mapping[str, str]] = ContextVar("scratch_options")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return Path(_local_temp_folder().name).as_uri()


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def _application_folder(spark: SparkSession) -> str:
    shared_path = shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_path)
    if key not in _application_folders:
        folder = ManagedFolder(spark, shared_path, "tallyhouse")
        folder.remove_at_exit()
        _application_folders[key] = folder.address
    return _application_folders[key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope`` or the application ends."""
    return f"{_scope.get() or _application_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Write the block's intermediate tables with the given ``options`` and delete them on exit."""
    folder = ManagedFolder(spark, _application_folder(spark), "step")
    scope_token = _scope.set(folder.address)
    options_token = _options.set(options or {})
    try:
        yield
    finally:
        _options.reset(options_token)
        _scope.reset(scope_token)
        folder.remove()


def materialize(
    df: DataFrame, session: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back in ``session``, which defaults to the DataFrame's own session.

    This truncates the lineage, enables downstream column pruning, and gives the optimizer accurate size statistics.
    """
    spark = session or df.sparkSession
    path = new_scratch_path(spark)
    df.write.options(**_options.get({})).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized = materialize(df)
    return materialized, materialized.count()


def is_small(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is at most ``SMALL_TABLE_BYTES``. Does not trigger a Spark job."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= SMALL_TABLE_BYTES.of(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize an aggregate of large tables, so that a join knows its actual size before shuffling the other side."""
    return df if is_small(df) else materialize(df)
