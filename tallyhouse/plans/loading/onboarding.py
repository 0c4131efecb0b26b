"""Incremental onboarding of clients and their accounts into existing books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tallyhouse.model import (
    ACCOUNT_REQUESTS,
    ACCOUNTS,
    CLIENT_REQUESTS,
    ORPHAN,
    TRADERS,
    Table,
)
from tallyhouse.operators.constraints import validate_fields
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.keys import with_surrogate_keys
from tallyhouse.sources.books import Books, Ledger, Source
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Append, Changes

# Table recording the outcome of every processed request.
ONBOARDING_RECEIPTS = "onboarding_receipts"


def onboard_clients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the source's ``client_requests`` and ``account_requests`` with new surrogate keys in a single commit.

    An account's owner is resolved by ``client_request_id``, from this run or an earlier one, or by ``client_id`` if
    that is null. Invalid requests are quarantined, along with the accounts of rejected clients. Each ``request_id``
    is processed only once, so resubmit a corrected request with a new ID. Both input tables are optional.

    Returns one row per request: its rejection ``reason``, or its ``new_id`` and the new row's ``client_id``.
    """
    return Ledger(spark, source, output).run(add_requested).table(ONBOARDING_RECEIPTS)


def add_requested(books: Books) -> Changes:
    """Ledger step: process pending client requests, then pending account requests."""
    clients = _validate_and_assign_keys(
        _get_pending_requests(books, CLIENT_REQUESTS, TRADERS), TRADERS, books
    )
    new_traders = clients.filter(isnull("reason")).select(TRADERS.columns)

    receipts = [
        df
        for df in (books.find(ONBOARDING_RECEIPTS), _build_receipts(clients, TRADERS))
        if df is not None
    ]
    owners = (
        union_all(receipts)
        .filter(col("table_name") == TRADERS.name)
        .select("source_id", "new_id")
    )
    requests = _get_pending_requests(books, ACCOUNT_REQUESTS, ACCOUNTS)
    has_client_request = col("client_request_id").isNotNull()
    requests_with_owner = lookup_join(
        requests,
        owners.toDF("client_request_id", "owner_id"),
        "client_request_id",
        "left",
    ).withColumns(
        {
            "client_id": when(has_client_request, col("owner_id")).otherwise(
                col("client_id")
            ),
            "lacks_owner": has_client_request & isnull("owner_id"),
        }
    )
    accounts = _validate_and_assign_keys(
        requests_with_owner,
        ACCOUNTS,
        books.replacing({TRADERS.name: books.traders.union(new_traders)}),
    )

    changes = {
        ONBOARDING_RECEIPTS: Append(
            _build_receipts(clients, TRADERS).union(_build_receipts(accounts, ACCOUNTS))
        )
    }
    for processed, target_table, request_table in (
        (clients, TRADERS, CLIENT_REQUESTS),
        (accounts, ACCOUNTS, ACCOUNT_REQUESTS),
    ):
        changes[target_table.name] = Append(
            processed.filter(isnull("reason")).select(target_table.columns)
        )
        changes[request_table.quarantine] = Append(
            processed.filter(isnotnull("reason")).select("sent.*", "reason")
        )
    return changes


def _get_pending_requests(
    books: Books, request_table: Table, target_table: Table
) -> DataFrame:
    """Return the target table's deduplicated requests that have no receipt, with raw values copied to ``sent``."""
    requests = books.find(request_table.name)
    if requests is None:
        requests = books.traders.sparkSession.createDataFrame([], request_table.schema)
    if (receipts := books.find(ONBOARDING_RECEIPTS)) is not None:
        processed_ids = receipts.filter(col("table_name") == target_table.name).select(
            col("source_id").alias(request_table.key)
        )
        requests = requests.join(processed_ids, request_table.key, "left_anti")
    deduplicated = requests.dropDuplicates([request_table.key])
    return deduplicated.withColumns(
        {"sent": struct(*request_table.columns), "lacks_owner": lit(False)}
    )


def _validate_and_assign_keys(
    requests: DataFrame, target_table: Table, books: Books
) -> DataFrame:
    """Add a rejection ``reason`` to invalid requests and assign the table's next surrogate keys to valid ones."""
    reason = coalesce("reason", when(col("lacks_owner"), ORPHAN))
    validated = materialize(
        validate_fields(requests, target_table.fields[1:], books.table).withColumn(
            "reason", reason
        )
    )
    existing_rows = books.table(target_table.name)
    return materialize(
        with_surrogate_keys(
            validated,
            existing_rows,
            target_table.key,
            ["request_id"],
            only=isnull("reason"),
        )
    )


def _build_receipts(processed: DataFrame, target_table: Table) -> DataFrame:
    client_id = when(isnull("reason"), col("client_id"))
    receipts = processed.select(
        lit(target_table.name), "request_id", "reason", target_table.key, client_id
    )
    return receipts.toDF("table_name", "source_id", "reason", "new_id", "client_id")
