"""Shared streaming infrastructure: the file source, deduplication, and an exactly-once sink.

No watermark is set, because late rows must never be dropped. Deduplication state therefore never expires,
so it is stored in RocksDB rather than on the heap. Each micro-batch's changes and batch id are committed
as a single version of the output, so a batch that Spark replays after a failure is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import TABLES, Table
from tallyhouse.session import default_settings
from tallyhouse.sources.books import Books, Ledger, open_books
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tallyhouse.sources.store import Changes, Store
from tallyhouse.streaming.reach import within_reach

BatchStep = Callable[[DataFrame, Books], Changes]

# Number of upserts a table accumulates before they are compacted into it.
MAX_PATCHES = 8
# Batch size limit when processing a backlog. Does not apply to jobs that need ordered input.
BACKLOG_BATCH_BYTES = 2**38

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and rate limit for a streaming job.

    If ``every`` is set, e.g. to ``"10 seconds"``, the job runs until its query is stopped. ``files_per_batch``
    caps the number of new files per batch, oldest first. It is ignored by jobs that process rows in id order,
    since they must read all available files.
    """

    every: str | None = None
    files_per_batch: int | None = None


class StreamJob:
    """A single streaming query, checkpointed under its output directory."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: str,
        output: str | None,
        pace: TriggerConfig,
    ):
        self.spark = spark
        self.name = name
        self.source = source
        self.pace = pace
        self.output = output or new_scratch_path(spark)
        self._mark = f"{name} batch"

    def ledger(self) -> Ledger:
        """Return the current output, layered over a fresh view of the source's static tables."""
        return Ledger(self.spark, self.source, self.output)

    def rows(self, table: Table, *, in_order: bool = False) -> DataFrame:
        """Read the table's files as a stream, using its declared schema.

        Input files are not necessarily ordered by id. With ``in_order``, all available files are therefore
        read as a single batch so that the job can sort it.
        """
        reader = self.spark.readStream.schema(table.schema)
        if not in_order:
            max_files = self.pace.files_per_batch
            rate_limit = (
                {"maxFilesPerTrigger": max_files}
                if max_files
                else {"maxBytesPerTrigger": BACKLOG_BATCH_BYTES}
            )
            reader = reader.options(**rate_limit)
        return reader.parquet(self._pattern(table))

    def unique_rows(self, table: Table, *, in_order: bool = False) -> DataFrame:
        """Return the ``rows`` stream, deduplicated on the table's key."""
        return self.rows(table, in_order=in_order).dropDuplicates([table.key])

    def run(
        self, stream_df: DataFrame, step: BatchStep, output_mode: str = "append"
    ) -> Books:
        """Apply ``step`` to each batch and the current books, commit its changes, and return the updated books."""

        def commit(batch_df: DataFrame, commit_markers: dict[str, int]) -> None:
            ledger = self.ledger()
            ledger.commit(
                step(batch_df, self._books_for(batch_df, ledger)),
                marks=commit_markers,
                patches=MAX_PATCHES,
            )

        return self.each_batch(stream_df, commit, output_mode)

    def share(
        self,
        stream_df: DataFrame,
        name: str,
        transform: Callable[[DataFrame, Books], DataFrame],
    ) -> DataFrame:
        """Append each transformed batch to a plain export directory exactly once, and return all exported rows."""
        exports = Exports(self.spark, self.output)

        def commit(batch_df: DataFrame, commit_markers: dict[str, int]) -> None:
            ledger = self.ledger()
            exports.add_batch(
                name,
                transform(batch_df, self._books_for(batch_df, ledger)),
                commit_markers[self._mark],
            )
            ledger.commit({}, marks=commit_markers, patches=MAX_PATCHES)

        self.each_batch(stream_df, commit)
        return exports.read(name).drop("batch")

    def each_batch(
        self,
        stream_df: DataFrame,
        commit: Callable[[DataFrame, dict[str, int]], None],
        output_mode: str = "append",
    ) -> Books:
        """Call ``commit`` with each uncommitted batch and the commit markers it must record."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark, COMPACT_PARQUET_OPTIONS):
                # Even a replayed batch must be consumed for Spark to commit its state. Reading it back in the
                # job's own session also restores adaptive query execution, which stateful queries disable.
                materialized_df = materialize(batch_df, self.spark)
                if batch_id > self.ledger().version.marks.get(self._mark, -1):
                    commit(materialized_df, {self._mark: batch_id})

        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        # A query snapshots the session config when it starts.
        with default_settings(self.spark, _STATE_SETTINGS):
            query = writer.start(
                checkpointLocation=f"{self.output}/_checkpoints/{self.name}"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self._mark not in self.ledger().version.marks:
            commit(self.spark.createDataFrame([], stream_df.schema), {self._mark: -1})
        return self.ledger().books

    def _pattern(self, table: Table) -> str:
        """Return a glob for the table's file or directory, or the directories an upstream job has committed so far."""
        store = Store(self.spark, self.source, drafts=False)
        if table.name in store:
            return f"{store.folder}/{table.name}/{{{','.join(map(basename, store.folders(table.name)))}}}"
        if not Location(self.spark, f"{store.folder}/{table.name}.parquet").exists():
            raise LookupError(f"{store.folder} holds no table {table.name!r}")
        return f"{store.folder}/{{{table.name}}}.parquet"

    def _books_for(self, batch_df: DataFrame, ledger: Ledger) -> Books:
        """Return only this job's tables and the static source tables, to avoid double-counting other jobs' output.

        The first batch initializes the job's tables and sees all data; later batches see only the data relevant to them.
        """
        static_books = open_books(self.spark, self.source)
        job_books = ledger.books
        books = Books(
            lambda name: (static_books if name in TABLES else job_books).find(name)
        )
        return (
            within_reach(books, batch_df)
            if self._mark in ledger.version.marks
            else books
        )


def union_previous_totals(
    totals_df: DataFrame, books: Books, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Union a batch's totals with the table's previous totals for the same keys, ready for aggregation."""
    previous_df = books.find(table_name)
    if previous_df is None:
        return totals_df
    totals_df = materialize(totals_df)
    return totals_df.unionByName(
        previous_df.join(totals_df.select(*keys), list(keys), "left_semi").select(
            totals_df.columns
        )
    )
