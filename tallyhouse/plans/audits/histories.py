"""Audits of the validity intervals in the status history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    bitwise_not,
    coalesce,
    col,
    lit,
    size,
    sort_array,
    when,
)

from tallyhouse.model import ACTIVE
from tallyhouse.operators.constraints import explode_where
from tallyhouse.operators.history import History, is_open
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.ordered import last_non_null_before, running_sum, with_ordered
from tallyhouse.plans.terms import (
    client_history,
    has_status,
    order_history,
    trade_sides,
)
from tallyhouse.sources.books import Source, open_books


def status_history_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per status row and violation in the client and order histories.

    A row is flagged ``inverted`` if it ends before it starts, ``gap`` or ``overlap`` relative to its owner's
    next row by id, ``extra_open`` if both it and a later row are open, and ``no_owner`` if its owner id is null.
    """
    books = open_books(spark, source)
    statuses = union_all(
        [
            _label_history(client_history(books), "client"),
            _label_history(order_history(books), "order"),
        ]
    )
    windowed = with_ordered(
        statuses,
        ["owner_id", "history"],
        [bitwise_not("status_id")],
        next_from=last_non_null_before("valid_from"),
        open_rows=running_sum(is_open().cast("int")),
    )
    has_owner = col("owner_id").isNotNull()
    valid_to = col("valid_to")
    violation = explode_where(
        [
            (valid_to < col("valid_from"), "inverted"),
            (has_owner & (valid_to < col("next_from")), "gap"),
            (has_owner & (valid_to > col("next_from")), "overlap"),
            (has_owner & is_open() & (col("open_rows") > 1), "extra_open"),
            (~has_owner, "no_owner"),
        ]
    )
    return windowed.select(
        "history",
        "status_id",
        violation.alias("problem"),
        "owner_id",
        "valid_from",
        "valid_to",
    )


def order_status_at_trade(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's statuses as of trade time, and flag orders that traded before becoming active."""
    books = open_books(spark, source)
    sides = trade_sides(books.trades).filter(col("order_id").isNotNull())
    sides = order_history(books).with_covering(
        sides, "transaction_dttm", "order_status_code", "covering"
    )
    activations = books.order_statuses.filter(has_status(ACTIVE)).groupBy("order_id")
    sides = lookup_join(
        sides,
        activations.agg(F.min("valid_from").alias("active_from")),
        "order_id",
        "left",
    )
    zero = lit(0).cast("long")
    status_codes = sort_array(array_distinct("covering.value"))
    return sides.select(
        "transaction_id",
        when(col("as_buyer"), "buy").otherwise("sell").alias("side"),
        "order_id",
        coalesce(aggregate("covering.rows", zero, lambda acc, x: acc + x), zero).alias(
            "covering_rows"
        ),
        when(size("covering") > 0, array_join(status_codes, ",")).alias("status_codes"),
        "active_from",
        coalesce(col("active_from") > col("transaction_dttm"), lit(True)).alias(
            "before_active"
        ),
    )


def _label_history(history: History, label: str) -> DataFrame:
    df = history.rows.select(
        lit(label), history.row_id, history.owner, "valid_from", "valid_to"
    )
    return df.toDF("history", "status_id", "owner_id", "valid_from", "valid_to")
