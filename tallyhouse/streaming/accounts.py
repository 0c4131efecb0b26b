"""Live account balances computed from the transfer and trade streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.money import signed_transfer_amount, total, to_wide_decimal
from tallyhouse.model import TRADES, TRANSFER_FEED
from tallyhouse.operators.constraints import validate_feed
from tallyhouse.plans.ledger.settlement import outstanding_sides, postings_of
from tallyhouse.plans.loading.intake import ValidatedFeed
from tallyhouse.plans.sharing.views import masked_transfers
from tallyhouse.sources.books import Books
from tallyhouse.sources.store import Changes, Upsert
from tallyhouse.streaming.runner import TriggerConfig, StreamJob, union_previous_totals

LIVE_BALANCES = "live_balances"
SETTLED_BALANCES = "settled_balances"
MASKED_TRANSFERS = "masked_transfers"


def stream_balances(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update balances from the transfer feed. Overdrafts are not rejected; ``overdrawn`` flags a negative balance.

    Returns the accounts with at least one valid transfer.
    """
    job = StreamJob(spark, "balances", source, output, pace)
    return job.run(job.unique_rows(TRANSFER_FEED), _add_transfers).table(LIVE_BALANCES)


def stream_settlement(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply the postings of incoming unsettled trades to the stored balances, exactly once per trade.

    Returns the accounts with at least one posting.
    """
    job = StreamJob(spark, "settlement", source, output, pace)
    return (
        job.run(job.unique_rows(TRADES), _add_postings)
        .table(SETTLED_BALANCES)
        .drop("balance_delta", "frozen_delta")
    )


def stream_masked_transfers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write the valid rows of the transfer feed to a plain Parquet directory for sharing, with both wallets masked.

    Quarantining invalid rows is left to the loaders, so that no unmasked wallet reaches this output.
    """
    job = StreamJob(spark, "masked_transfers", source, output, pace)
    return job.share(
        job.unique_rows(TRANSFER_FEED), MASKED_TRANSFERS, _mask_valid_transfers
    )


def _add_transfers(batch: DataFrame, books: Books) -> Changes:
    feed = ValidatedFeed.of(batch, TRANSFER_FEED, books)
    transfers = feed.valid.select(
        "account_id", lit(1), signed_transfer_amount(), "operation_dttm"
    )

    def aggregate_by_account(df: DataFrame) -> DataFrame:
        return df.groupBy("account_id").agg(
            F.sum("transfer_count").alias("transfer_count"),
            total(F.sum("net_amt")).alias("net_amt"),
            F.max("last_dttm").alias("last_dttm"),
        )

    batch_totals = aggregate_by_account(
        transfers.toDF("account_id", "transfer_count", "net_amt", "last_dttm")
    )
    totals = aggregate_by_account(
        union_previous_totals(batch_totals, books, LIVE_BALANCES, ["account_id"])
    )
    balance = total(to_wide_decimal("balance_amt") + to_wide_decimal("net_amt"))
    balances = totals.join(books.accounts, "account_id").select(
        "account_id",
        "transfer_count",
        "net_amt",
        balance.alias("balance_amt"),
        "last_dttm",
        (balance < 0).alias("overdrawn"),
    )
    return {LIVE_BALANCES: Upsert(balances, ["account_id"]), **feed.quarantine()}


def _add_postings(batch: DataFrame, books: Books) -> Changes:
    postings = postings_of(outstanding_sides(books.replacing({TRADES.name: batch})))

    def aggregate_by_account(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in ("posting_count", "balance_delta", "frozen_delta")
        ]
        return df.groupBy("account_id").agg(*sums)

    batch_totals = aggregate_by_account(postings.withColumn("posting_count", lit(1)))
    totals = aggregate_by_account(
        union_previous_totals(batch_totals, books, SETTLED_BALANCES, ["account_id"])
    )
    balances = totals.join(books.accounts, "account_id").select(
        *totals.columns,
        total(to_wide_decimal("balance_amt") + to_wide_decimal("balance_delta")).alias(
            "balance_amt"
        ),
        total(
            to_wide_decimal("frozen_balance_amt") + to_wide_decimal("frozen_delta")
        ).alias("frozen_balance_amt"),
    )
    return {SETTLED_BALANCES: Upsert(balances, ["account_id"])}


def _mask_valid_transfers(batch: DataFrame, books: Books) -> DataFrame:
    valid_transfers = validate_feed(batch, TRANSFER_FEED, books.table).filter(
        col("reason").isNull()
    )
    return masked_transfers(valid_transfers, books, "feed_id")
