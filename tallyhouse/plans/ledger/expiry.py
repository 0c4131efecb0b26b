"""Cancel expired orders. This is a separate job because admission and matching do not check expiry."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, when

from tallyhouse.functions.money import WIDE_DECIMAL, total, to_wide_decimal
from tallyhouse.functions.times import timestamp_literal, open_end
from tallyhouse.model import DENIED, ORDER_STATUSES
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.keys import with_surrogate_keys
from tallyhouse.operators.ordered import max_before, running_sum, with_ordered
from tallyhouse.plans.defaults import BOOKS_DATE
from tallyhouse.plans.ledger.balances import post
from tallyhouse.plans.terms import expired_orders, order_history
from tallyhouse.sources.books import Books, Ledger, Source
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Append, Changes, Upsert

CANCELLATIONS = "cancellations"


def release_expired_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    at: str = BOOKS_DATE,
) -> DataFrame:
    """Cancel active, untraded orders that had expired by ``at`` and move their funds from frozen to available.

    There is no expired status, so they become DENIED. Each account's orders are processed by id, each releasing its
    locked amount capped at the remaining frozen balance. Returns each order's new status and the resulting balances.
    """
    return (
        Ledger(spark, source, output)
        .run(partial(cancel_expired, at=at))
        .table(CANCELLATIONS)
    )


def cancel_expired(books: Books, at: str) -> Changes:
    """Build the ledger changes that cancel expired orders, close their status rows and release their funds."""
    key = ORDER_STATUSES.key
    cutoff = timestamp_literal(at)
    expired = materialize(
        expired_orders(books, cutoff).select("order_id", "account_id", "locked_amt")
    )
    status_columns = {"order_status_code": lit(DENIED), "valid_from": cutoff}
    statuses = with_surrogate_keys(
        expired.select("order_id"), books.order_statuses, key, ["order_id"]
    ).withColumns(status_columns)
    amounts = [
        total(name).alias(name)
        for name in ("locked_amt", "released_amt", "balance_after", "frozen_after")
    ]
    cancelled = _with_release_amounts(expired, books).join(statuses, "order_id")
    cancelled = materialize(
        cancelled.select("order_id", "account_id", key, *status_columns, *amounts)
    )

    closed_statuses = order_history(books).closed_by(cancelled, key, cutoff)
    new_statuses = cancelled.withColumn("valid_to", open_end()).select(
        ORDER_STATUSES.columns
    )
    postings = cancelled.withColumns(
        {"balance_delta": col("released_amt"), "frozen_delta": -col("released_amt")}
    )
    return {
        ORDER_STATUSES.name: Upsert(closed_statuses.unionByName(new_statuses), [key]),
        CANCELLATIONS: Append(cancelled),
        **post(books, postings),
    }


def _with_release_amounts(expired: DataFrame, books: Books) -> DataFrame:
    """Add each order's released amount and the resulting account balances.

    The frozen balance is floored at zero, computed as ``max(opening balance, peak running total) - running total``.
    """
    with_account_window = partial(with_ordered, by=["account_id"], order=["order_id"])
    running_totals = materialize(
        with_account_window(expired, so_far=running_sum("locked_amt", WIDE_DECIMAL))
    )
    orders = lookup_join(
        with_account_window(running_totals, peak=max_before("so_far")),
        books.accounts,
        "account_id",
        "left",
    )
    opening_frozen = to_wide_decimal("frozen_balance_amt")
    locked_amount = col("locked_amt")
    frozen_before = greatest(opening_frozen, "peak") - (col("so_far") - locked_amount)
    released_amount = when(
        opening_frozen.isNotNull(), least(locked_amount, frozen_before)
    )
    frozen_after = to_wide_decimal(frozen_before - released_amount)
    balance_after = to_wide_decimal("balance_amt") + opening_frozen - frozen_after
    return orders.withColumns(
        {
            "released_amt": released_amount,
            "balance_after": balance_after,
            "frozen_after": frozen_after,
        }
    )
