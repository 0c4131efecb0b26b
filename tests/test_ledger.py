"""Tests for jobs that modify the ledger, checked against a row-by-row reference implementation."""

import pytest
from tallyhouse.plans.audits.balances import expired_order_funds
from tallyhouse.plans.ledger.expiry import release_expired_orders
from tallyhouse.sources.books import Ledger, open_books
from tallyhouse.sources.store import Store
from tests.compare import assert_same_rows, sorted_rows
from tests.row_by_row import ReferenceVenue


def assert_same_tables(spark, output, venue, *table_names):
    for name in table_names:
        assert_same_rows(Store(spark, output).read(name), venue.rows(name))


def contents(spark, output):
    store = Store(spark, output)
    return {name: sorted_rows(store.read(name)) for name in store.version.tables}


def closed_venue(folder):
    venue = ReferenceVenue(folder)
    venue.close(
        venue.valid("statuses"), venue.valid("transfers"), venue.valid("orders")
    )
    return venue


def test_cancelling_expired_orders_releases_funds_and_preserves_account_totals(
    spark, messy, output
):
    cancelled_df = release_expired_orders(
        spark, messy, output, at="2019-07-01 12:30:00"
    )
    before = open_books(spark, messy)
    after = Ledger(spark, messy, output).books
    statuses_df = after.order_statuses.join(
        cancelled_df, "order_id", "left_semi"
    ).filter("year(valid_to) = 9999")
    assert_same_rows(
        statuses_df.select("order_status_id"), cancelled_df.select("order_status_id")
    )
    assert expired_order_funds(spark, after, at="2019-07-01 12:30:00").isEmpty()

    final_balances = {row[1]: row[-2:] for row in sorted_rows(cancelled_df)}
    for old, new in zip(
        sorted_rows(before.accounts), sorted_rows(after.accounts), strict=True
    ):
        assert new[-2:] == final_balances.get(old[0], old[-2:]) and sum(
            new[-2:]
        ) == sum(old[-2:])
