"""Exports for downstream consumers. Each is a plain Parquet directory, ``<output>/<name>``, holding the current data.

New data is written to a staging directory and then moved into place, so a failed job leaves the previous export intact.
Nothing is deleted: replaced data is archived under ``<output>/_replaced``, subject to the owner's retention policy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.store import Store


class Exports:
    """The Parquet exports in one output directory. Defaults to a scratch path that lasts until the application ends."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = str(output_dir or new_scratch_path(spark)).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def replace(self, results: Mapping[str, DataFrame]) -> None:
        """Overwrite each named export. All are staged before any is moved into place."""
        run_id = self._new_run(*results)
        run_concurrently(
            self.spark,
            lambda name: results[name].write.parquet(self._pending(run_id, name)),
            results,
        )
        for name in results:
            self._swap(run_id, name)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one export and read it back."""
        self.replace({name: rows})
        return self._read_like(name, rows)

    def write_partitions(
        self, name: str, rows: DataFrame, partition_col: str, values: Sequence[str] = ()
    ) -> DataFrame:
        """Write an export partitioned by ``partition_col`` and read it back in full.

        If ``values`` is given, overwrite only those partitions and any present in ``rows``; otherwise overwrite all.
        """
        run_id = self._new_run(name)
        rows.hint("rebalance", partition_col).write.parquet(
            self._pending(run_id, name), partitionBy=partition_col
        )
        paths = [name]
        if values and Location(self.spark, f"{self.folder}/{name}").exists():
            staged = [
                entry
                for entry in Location(self.spark, self._pending(run_id, name)).names()
                if "=" in entry
            ]
            paths = [
                f"{name}/{entry}"
                for entry in {
                    *staged,
                    *(f"{partition_col}={value}" for value in values),
                }
            ]
        for path in paths:
            self._swap(run_id, path)
        return self._read_like(name, rows)

    def add_batch(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Idempotently write a micro-batch to the partition ``batch=<batch_id>``, skipping it if it already exists."""
        path = f"{name}/batch={batch_id}"
        if not Location(self.spark, f"{self.folder}/{path}").exists():
            rows.write.parquet(
                staging_path := f"{self.folder}/_pending/{self._new_run(name)}"
            )
            Location(self.spark, staging_path).move_to(f"{self.folder}/{path}")

    def _new_run(self, *names: str) -> str:
        store = Store(self.spark, self.folder)
        if conflicts := [name for name in names if name in store]:
            raise ValueError(
                f"{self.folder} holds the books' own {', '.join(conflicts)}; export to another folder"
            )
        return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"

    def _pending(self, run_id: str, path: str) -> str:
        return f"{self.folder}/_pending/{run_id}-{path}"

    def _swap(self, run_id: str, path: str) -> None:
        current_path = f"{self.folder}/{path}"
        archive_path = f"{self.folder}/_replaced/{run_id}/{path}"
        for src, dst in (
            (current_path, archive_path),
            (self._pending(run_id, path), current_path),
        ):
            if (location := Location(self.spark, src)).exists():
                location.move_to(dst)

    def _read_like(self, name: str, rows: DataFrame) -> DataFrame:
        return (
            self.spark.read.schema(rows.schema)
            .parquet(f"{self.folder}/{name}")
            .select(rows.columns)
        )
