"""Tests for reports and audits against hand-calculated results on a small synthetic dataset.

Client 1 bids for 2 ltc at 0.5 on the 1% fee tier, and has moved to the 0.5% tier when client 2 sells at 0.4. Client 2
also has an overpriced sell order that has expired, and a frozen balance that is 0.01 short. Client 3 is frozen, has a
duplicate deposit, and holds 1 btc more than the recorded deposits account for.
"""

from decimal import Decimal

import pytest

from tests.compare import sorted_rows
from tests.tables import OPEN_END_DATE, write_books

JUNE, TRADED = "2019-06-01", "2019-07-01 12:40:03"

BOOKS = {
    "traders": [
        (n, "A", "B", None, "a@b.test", country, "1", "2")
        for n, country in enumerate(["XA", "XA", "XB"], 1)
    ],
    "currencies": [(1, "coin", "btc"), (2, "token", "ltc")],
    "fee_rates": [(1, "BASE", 1.0), (2, "GOLD", 0.5)],
    "client_statuses": [
        (1, 1, True, False, 1, JUNE, "2019-07-01 12:00:00"),
        (2, 1, True, False, 2, "2019-07-01 12:00:00", OPEN_END_DATE),
        (3, 2, True, False, 1, JUNE, OPEN_END_DATE),
        (4, 3, True, True, 1, JUNE, OPEN_END_DATE),
    ],
    "accounts": [
        (11, 1, "", 1, "2", "0"),
        (12, 1, "", 2, "8.99", "0.005"),
        (21, 2, "", 1, "1.97", "1"),
        (22, 2, "", 2, "0.8", "0"),
        (31, 3, "", 1, "3", "0"),
    ],
    "transfers": [
        (1, 12, "REPLENISHMENT", "10", "a", "2019-06-30 09:00:00"),
        (2, 21, "WITHDRAWAL", "1", "b", "2019-06-30 10:00:00"),
        (3, 21, "REPLENISHMENT", "6", "b", "2019-06-30 08:00:00"),
        (4, 31, "REPLENISHMENT", "1", "c", "2019-07-01"),
        (5, 31, "REPLENISHMENT", "1", "c", "2019-07-01"),
    ],
    "spot_orders": [
        (1, 12, "BUY", "2", 1, "0.5", "2019-07-01 11:00:00", None),
        (2, 21, "SELL", "2", 2, "0.4", "2019-07-01 12:40:00", "2019-07-02"),
        (3, 21, "SELL", "1", 2, "9", "2019-07-01 12:10:00", "2019-07-02"),
        (4, 12, "BUY", "500", 1, "0.6", "2019-07-01 12:20:00", None),
    ],
    "order_statuses": [
        (1, 1, "ACTIVE", "2019-07-01 11:00:05", TRADED),
        (2, 3, "ACTIVE", "2019-07-01 12:10:05", OPEN_END_DATE),
        (3, 4, "DENIED", "2019-07-01 12:20:05", OPEN_END_DATE),
        (4, 2, "PENDING", "2019-07-01 12:40:00", "2019-07-01 12:40:05"),
        (5, 2, "ACTIVE", "2019-07-01 12:40:05", TRADED),
        (6, 1, "COMPLETED", TRADED, OPEN_END_DATE),
        (7, 2, "COMPLETED", TRADED, OPEN_END_DATE),
    ],
    "trades": [(1, 1, 2, TRADED)],
}
BAD_TRADES = [
    (2, 3, 1, "2019-07-01 11:30:00"),
    (3, None, 4, "2019-07-02"),
    (4, 4, 4, "2019-07-02"),
]
# Additional input rows for specific jobs.
EXTRA_ROWS = {
    "trade_integrity_audit": {"trades": BAD_TRADES},
    "self_trade_report": {"trades": BAD_TRADES[1:]},
    "trade_profit_asof": {"fee_rates": [(3, "UNUSED", 1000.0)]},
}

EXPECTED = {
    "account_statement": """
        buy_credit  1 11 2019-07-01 12:40:03     2    2
        transfer    1 12 2019-06-30 09:00:00    10   10
        freeze      1 12 2019-07-01 11:00:00 -1.01 8.99
        transfer    3 21 2019-06-30 08:00:00     6    6
        transfer    2 21 2019-06-30 10:00:00    -1    5
        freeze      3 21 2019-07-01 12:10:00 -1.01 3.99
        freeze      2 21 2019-07-01 12:40:00 -2.02 1.97
        sell_credit 1 22 2019-07-01 12:40:03   0.8  0.8
        transfer    4 31 2019-07-01 00:00:00     1    1
        transfer    5 31 2019-07-01 00:00:00     1    2""",
    "balance_reconciliation": "31 3 2 0 0 1",
    "currency_trial_balance": """
        btc 3  7.97  7   0.97
        ltc 2 9.795 10 -0.205""",
    "custody_by_country": """
        XA btc 2 2 3.97     1 0
        XA ltc 2 2 9.79 0.005 0
        XB btc 1 1    3     0 3""",
    "daily_currency_flows": """
        btc 2019-06-30 2 1  6 1  5
        btc 2019-07-01 2 1  2 0  7
        ltc 2019-06-30 1 1 10 0 10""",
    "daily_fee_revenue_by_tier": """
        2019-07-01 1 ltc 1 2 0.02    0
        2019-07-01 2 btc 1 2 0.01 0.01""",
    "expired_order_funds": "21 1 2019-07-02 00:00:00 1.01 1",
    "frozen_balance_reconciliation": "21 1 3.03 2.02 -0.01",
    "frozen_residuals": "1 12 1 1.01 1.005 0.005 True",
    "mistyped_prices": "3 2019-07-01 ltc btc SELL 9 0.55",
    "net_transfers": """
        12 1 10 0 10
        21 2  6 1  5
        31 2  2 0  2""",
    "order_book_depth_asof": """
        ltc btc BUY  0.5 1 2 1 2
        ltc btc SELL   9 1 1 1 1""",
    "order_funnel": """
        2019-07-01 ltc btc BUY  2 0 0 1 1 0 1 6003
        2019-07-01 ltc btc SELL 2 0 1 0 1 0 1    3""",
    "order_status_at_trade": """
        1 buy  1 1 COMPLETED         2019-07-01 11:00:05 False
        1 sell 2 2 COMPLETED,PENDING 2019-07-01 12:40:05 True""",
    "overdraft_audit": "21 2 2019-06-30 10:00:00 1 1 -1 5",
    "release_expired_orders": "3 21 8 DENIED 2019-07-03 00:00:00 1.01 1 2.97 0",
    "repeated_entries": "transfers 4 5 2",
    "self_trade_report": "1 1 2 0.5 2019-07-02 00:00:00 2019-07-02 00:00:00",
    "trade_integrity_audit": """
        2 order_reused
        2 wrong_side
        2 unequal_amount
        2 before_order
        3 missing_order
        4 order_reused
        4 wrong_side
        4 wrong_pair""",
    "trade_profit": "coin 0.2 0.07 0.27",
    "trade_profit_asof": "2019-07-01 coin 1 0.1 0.03 0.13",
    "trader_leaderboard": """
        1 1 1.4975 2
        2 2  -1.63 2""",
}


@pytest.fixture(scope="module")
def results(request, start_job, tmp_path_factory):
    def write_job_input(name):
        tables = {
            table: rows + EXTRA_ROWS.get(name, {}).get(table, [])
            for table, rows in BOOKS.items()
        }
        return write_books(tmp_path_factory.mktemp(name), **tables)

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    return {name: start_job(name, write_job_input(name)) for name in job_names}


def as_text(value):
    return (
        f"{value:.12f}".rstrip("0").rstrip(".")
        if isinstance(value, Decimal | float)
        else str(value)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_calculated_rows(results, name):
    actual = [
        " ".join(map(as_text, row)) for row in sorted_rows(results[name].result())
    ]
    assert sorted(actual) == sorted(
        " ".join(line.split()) for line in EXPECTED[name].strip().splitlines()
    )
