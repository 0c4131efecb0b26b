"""Streaming order admission and matching.

Balances and resting orders are persisted between micro-batches in the output tables rather than in per-key state,
which would send a hot client's or order book's entire batch to one task. Both jobs process by id, not arrival order:
when an order arrives late, its client or order book is rolled back to that id and replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    min_by,
    when,
)

from tallyhouse.functions.money import amount_or_zero, to_wide_decimal
from tallyhouse.model import ACCOUNTS, ACTIVE, ORDER_FEED, SPOT_ORDERS
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.matching import BOOK, match_on_arrival
from tallyhouse.plans.ledger.admission import decide_orders
from tallyhouse.plans.loading.intake import ValidatedFeed
from tallyhouse.plans.terms import resting_orders, with_owner
from tallyhouse.sources.books import Books
from tallyhouse.sources.scratch import materialize, materialize_with_count
from tallyhouse.sources.store import Append, Changes, Upsert
from tallyhouse.streaming.runner import TriggerConfig, StreamJob

LIVE_DECISIONS = "live_decisions"
# Each account's available balance after its latest admission decision.
LIVE_FUNDS = "live_funds"
# The trade executed by each order on arrival. A trade reverted by a late order retains only its ``taker_id``.
LIVE_MATCHES = "live_matches"
# Every order that has reached an order book, with the id of the taker order whose arrival filled it.
ARRIVED_ORDERS = "arrived_orders"

_ORDER_COLUMNS = [
    "feed_id",
    "account_id",
    "order_type_code",
    "order_amt",
    "order_currency_id",
    "price_rate",
]
_UNMATCHED_SENTINEL = 2**63 - 1


def stream_admission(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Admit or reject each valid feed order based on its client's available funds. Stored PENDING orders are ignored.

    Orders are processed by ``feed_id``, so a late order corrects its client's subsequent decisions. The job tracks its own
    balances and leaves the stored accounts unchanged. Returns each order's ``decision`` and the resulting account balance.
    """
    job = StreamJob(spark, "admission", source, output, pace)
    decisions = job.run(
        job.unique_rows(ORDER_FEED, in_order=True), _admit_orders
    ).table(LIVE_DECISIONS)
    return decisions.select(
        "feed_id", "account_id", "required_amt", "decision", "balance_after"
    )


def stream_matching(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Match each incoming active, unfilled order against the best resting order it crosses, or add it to the book.

    Order books start empty. Orders are processed by ``order_id``, so a late order corrects its book's subsequent trades.
    Returns the trades.
    """
    job = StreamJob(spark, "matching", source, output, pace)
    matches = job.run(job.rows(SPOT_ORDERS, in_order=True), _match_orders).table(
        LIVE_MATCHES
    )
    return matches.filter(col("order_a_id").isNotNull()).drop("taker_id")


def _admit_orders(batch: DataFrame, books: Books) -> Changes:
    feed = ValidatedFeed.of(batch, ORDER_FEED, books)
    orders = feed.valid.select(_ORDER_COLUMNS)
    replayed_count = 0
    if (existing_decisions := books.find(LIVE_DECISIONS)) is not None:
        stale_decisions = _rows_after_first_arrival(
            existing_decisions,
            "feed_id",
            with_owner(orders, books),
            "feed_id",
            ["client_id"],
        )
        replayed, replayed_count = materialize_with_count(stale_decisions)
        orders = orders.union(replayed.select(_ORDER_COLUMNS))
        books = books.replacing({ACCOUNTS.name: _roll_back_balances(books, replayed)})
    decisions = materialize(decide_orders(orders, books, "feed_id")).drop(
        "frozen_after"
    )
    funds = decisions.groupBy("account_id").agg(
        max_by("balance_after", "feed_id").alias("left_amt")
    )
    return {
        LIVE_DECISIONS: (
            Upsert(decisions, ["feed_id"]) if replayed_count else Append(decisions)
        ),
        LIVE_FUNDS: Upsert(funds.dropna(), ["account_id"]),
        **feed.quarantine(),
    }


def _roll_back_balances(books: Books, replayed: DataFrame) -> DataFrame:
    """Return the accounts with their live balances rolled back to before the replayed orders."""
    balance_before = to_wide_decimal("balance_after") + amount_or_zero(
        when(col("decision") == ACTIVE, col("required_amt"))
    )
    prior_balances = replayed.groupBy("account_id").agg(
        min_by(balance_before, "feed_id").alias("earlier_amt")
    )
    accounts = books.accounts.join(books.table(LIVE_FUNDS), "account_id", "left").join(
        prior_balances, "account_id", "left"
    )
    return accounts.withColumn(
        "balance_amt", coalesce("earlier_amt", "left_amt", "balance_amt")
    )


def _match_orders(batch: DataFrame, books: Books) -> Changes:
    """Match a batch of orders. Redeliveries are deduplicated against ``ARRIVED_ORDERS``, so no extra state is needed."""
    orders = batch.dropDuplicates(["order_id"])
    existing_orders = books.find(ARRIVED_ORDERS)
    if existing_orders is not None:
        recent_orders = existing_orders.filter(
            col("order_id") >= batch.agg(F.min("order_id")).scalar()
        )
        orders = orders.join(recent_orders, "order_id", "left_anti")
    incoming = materialize(resting_orders(books.replacing({SPOT_ORDERS.name: orders})))
    candidates = incoming.withColumn("left_at", lit(None).cast("long"))
    resting = None
    replayed_count = 0
    if existing_orders is not None:
        affected_orders = _rows_after_first_arrival(
            existing_orders, "left_at", incoming, "order_id", BOOK
        )
        replayed, replayed_count = materialize_with_count(
            affected_orders.filter("order_id > first_id").select(incoming.columns)
        )
        resting = affected_orders.filter("order_id < first_id").select(incoming.columns)
        candidates = candidates.unionByName(affected_orders.drop("first_id"))
        incoming = incoming.union(replayed)

    trades = match_on_arrival(incoming, resting)
    fills = trades.select(
        explode(array("order_a_id", "order_b_id")).alias("order_id"), "taker_id"
    )
    left_at = coalesce("taker_id", lit(_UNMATCHED_SENTINEL))
    order_updates = candidates.join(fills, "order_id", "left").filter(
        ~left_at.eqNullSafe(col("left_at"))
    )
    reverted_trades = order_updates.filter("left_at = order_id").select(
        col("order_id").alias("taker_id")
    )
    return {
        LIVE_MATCHES: (
            Upsert(union_all([trades, reverted_trades], fill=True), ["taker_id"])
            if replayed_count
            else Append(trades)
        ),
        ARRIVED_ORDERS: Upsert(
            order_updates.withColumn("left_at", left_at).drop("taker_id"), ["order_id"]
        ),
    }


def _rows_after_first_arrival(
    existing: DataFrame,
    sequence_col: str,
    incoming: DataFrame,
    key: str,
    by: Sequence[str],
) -> DataFrame:
    """Return the existing rows whose ``sequence_col`` exceeds ``first_id``, the minimum incoming ``key`` in their group."""
    first_ids = incoming.groupBy(*by).agg(F.min(key).alias("first_id"))
    recent_rows = existing.filter(col(sequence_col) > incoming.agg(F.min(key)).scalar())
    return lookup_join(recent_rows, first_ids, by).filter(
        col(sequence_col) > col("first_id")
    )
