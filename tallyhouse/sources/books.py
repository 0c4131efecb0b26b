"""Table snapshots (``Books``) and the versioned ``Ledger`` that commits changes on top of them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from copy import copy
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import open_end
from tallyhouse.model import (
    COMPLETED,
    DENIED,
    ORDER_STATUSES,
    REQUESTS,
    STORED_TABLES,
    TABLES,
)
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import COMPACT_PARQUET_OPTIONS, scratch_scope
from tallyhouse.sources.store import Changes, Store


def _table_property(name: str) -> property:
    return property(lambda books: books.table(name), doc=f"The {name} table.")


class Books:
    """A lazily loaded table catalog. ``loader`` is called once per name and returns None for a missing table."""

    def __init__(self, loader: Callable[[str], DataFrame | None]):
        self.find = cache(loader)

    def table(self, name: str) -> DataFrame:
        df = self.find(name)
        if df is None:
            raise LookupError(f"these books hold no table {name!r}")
        return df

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Books:
        """Return a copy with the given tables overridden, e.g. to replace a feed with a single batch."""
        return Books(
            lambda name: overrides[name] if name in overrides else self.find(name)
        )

    def register(self) -> None:
        """Register each stored table, unmasked, as a temporary view of the same name."""
        for table in STORED_TABLES:
            if (df := self.find(table.name)) is not None:
                df.createOrReplaceTempView(table.name)

    traders = _table_property("traders")
    currencies = _table_property("currencies")
    fee_rates = _table_property("fee_rates")
    accounts = _table_property("accounts")
    client_statuses = _table_property("client_statuses")
    transfers = _table_property("transfers")
    spot_orders = _table_property("spot_orders")
    order_statuses = _table_property("order_statuses")
    trades = _table_property("trades")


Source = str | Books
Step = Callable[[Books], Changes]


def open_books(spark: SparkSession, source: Source) -> Books:
    """Open the tables in a directory of ``<table>.parquet`` files or directories, or in a previous job's output.

    Files are read with their declared schemas. A ``Books`` instance is returned as is, so every job also accepts one.
    """
    if isinstance(source, Books):
        return source
    store = Store(spark, source, drafts=False)

    def load_table(name: str) -> DataFrame | None:
        if name in store:
            return store.read(name)
        path = f"{store.folder}/{name}.parquet"
        if (table_def := (TABLES | REQUESTS).get(name)) and Location(
            spark, path
        ).exists():
            return spark.read.schema(table_def.schema).parquet(path)
        return None

    return Books(load_table)


class Ledger(Store):
    """A writable store over a read-only source. A table is written to the output when it is first modified.

    Jobs that share an output therefore see each other's commits, while feeds are always read from the source.
    """

    def __init__(self, spark: SparkSession, source: Source, output: str | None = None):
        super().__init__(spark, output)
        self._opening = open_books(spark, source)

    def opening_rows(self, name: str) -> DataFrame | None:
        return self._opening.find(name)

    def final_rows(self, name: str) -> Column | None:
        """Return a predicate for closed or terminal order status rows, which make up nearly all of the history."""
        if name != ORDER_STATUSES.name:
            return None
        return (
            (col("valid_to") != open_end())
            | col("order_status_code").isin(COMPLETED, DENIED)
        ).eqNullSafe(True)

    @property
    def books(self) -> Books:
        """A snapshot of the tables at the current version, unaffected by later commits."""
        snapshot = copy(self)
        return Books(
            lambda name: (
                snapshot.read(name) if name in snapshot else self._opening.find(name)
            )
        )

    def run(self, step: Step, **commit_options) -> Books:
        """Run ``step`` on the current snapshot, commit its changes and return the new snapshot."""
        with scratch_scope(self.spark, COMPACT_PARQUET_OPTIONS):
            self.commit(step(self.books), **commit_options)
        return self.books
