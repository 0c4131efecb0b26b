"""Tests for onboarding, edits, merges and SQL script loading. All names, wallets and invalid SQL are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from tallyhouse.plans.loading.editing import Delete, Update, edit_stored_tables
from tallyhouse.plans.loading.inserts import load_insert_scripts
from tallyhouse.plans.loading.merging import merge_duplicate_accounts
from tallyhouse.plans.loading.onboarding import onboard_clients
from tallyhouse.sources.books import open_books
from tests.compare import assert_same_rows, sorted_rows
from tests.tables import write_books

DAY = "2019-07-01"


def make_trader_row(client_id, first_nm="A", phone_no=None):
    return client_id, first_nm, "B", phone_no, "a@b.test", "XA", "1", "2"


def test_edits_apply_in_order_enforce_constraints_and_are_idempotent(
    spark, tmp_path, output
):
    source = write_books(
        tmp_path / "source",
        traders=[
            make_trader_row(1),
            make_trader_row(2),
            make_trader_row(3, phone_no="7"),
        ],
        accounts=[
            (1, 1, "a", None, "0.5", "0"),
            (2, 2, "b", None, "600", "0"),
            (3, 3, "c", None, "2", "0"),
        ],
        transfers=[(1, 2, "WITHDRAWAL", "1", "w", DAY)],
    )
    edits = [
        Update("accounts", {"balance_amt": "2 * balance_amt - 3"}),
        Update(
            "accounts",
            {"client_id": "client_id + 1", "wallet_no": "'moved'"},
            "account_id > 1",
        ),
        json.dumps({"update": "transfers", "values": {"operation_dttm": "'soon'"}}),
        json.dumps({"delete": "accounts", "where": "account_id < 3"}),
        Delete("traders", "phone_no != '' OR client_id = 2"),
    ]
    expected = [
        (1, 1, "check", "0.500000000000"),
        (1, 2, "out_of_range", "600.000000000000"),
        (1, 3, "applied", "1.000000000000"),
        (2, 2, "applied", '{"client_id":3,"wallet_no":"moved"}'),
        (2, 3, "orphan", '{"client_id":3,"wallet_no":"c"}'),
        (3, 1, "unreadable", "2019-07-01 00:00:00"),
        (4, 1, "applied", None),
        (4, 2, "referenced", None),
        (5, 2, "applied", None),
        (5, 3, "referenced", None),
    ]
    for _ in range(2):
        assert_same_rows(
            edit_stored_tables(spark, source, output, edits=edits), expected
        )
    books = open_books(spark, output)
    assert_same_rows(
        books.accounts, [(2, 3, "moved", None, 600, 0), (3, 3, "c", None, 1, 0)]
    )
    assert_same_rows(books.traders.select("client_id"), zip([1, 3]))
    rejected_df = books.table("edits_quarantine").select("step_no", "row_id", "reason")
    assert_same_rows(rejected_df, [row[:3] for row in expected if row[2] != "applied"])


@pytest.mark.parametrize(
    "edit", [Update("accounts", {"account_id": "1"}), Delete("order_feed", "true")]
)
def test_primary_keys_and_feeds_cannot_be_edited(spark, messy, edit):
    with pytest.raises(ValueError, match=edit.table):
        edit_stored_tables(spark, messy, edits=[edit])


def test_merge_consolidates_balances_and_remaps_foreign_keys_idempotently(
    spark, tmp_path, output
):
    holdings = {1: (1, 1, "2"), 2: (1, 1, "3"), 3: (1, 2, "600"), 4: (1, 2, "400")}
    holdings |= dict.fromkeys([5, 6], (None, 1, "1"))
    source = write_books(
        tmp_path / "source",
        accounts=[
            (k, client, f"w{k}", currency, balance, "1")
            for k, (client, currency, balance) in holdings.items()
        ],
        transfers=[
            (key, account, "WITHDRAWAL", "1", "w", DAY)
            for key, account in enumerate([1, 2, 2, 4, None])
        ],
        spot_orders=[(1, 2, "BUY", "1", 1, "1", DAY, None)],
    )
    expected = [
        (1, "survivor", 1, 5, 2, 3, 1),
        (2, "merged", 1, None, None, None, None),
        (3, "refused", 3, 600, 1, 0, 0),
        (4, "refused", 4, 400, 1, 1, 0),
        *((key, "untouched", key, 1, 1, 0, 0) for key in (5, 6)),
    ]
    for _ in range(2):
        assert_same_rows(merge_duplicate_accounts(spark, source, output), expected)
    books = open_books(spark, output)
    assert_same_rows(books.transfers.select("account_id"), zip([1, 1, 1, 4, None]))
    assert_same_rows(books.table("refused_merges"), [(1, 2, 2, 1000, 2)])


def test_insert_scripts_load_in_order_and_invalid_input_is_quarantined(
    spark, tmp_path, output
):
    malformed_rows = [
        "('short')",
        "('a', 'b', 'c')",
        "(upper('a, b'), 'x')",
        "(coin, 'btc')",
    ]
    unsupported_sql = [
        "DELETE FROM account",
        "INSERT INTO ledger (a) VALUES (1)",
        "INSERT INTO trades SELECT 1",
    ]
    bulk_values = ",\n".join(
        f"({i}, NULL, '2019-07-01 12:00:00')" for i in range(20_000)
    )
    scripts = {
        "1.sql": f"""SET SEARCH_PATH = venue; /* it's; a
            comment */ insert into venue.Currency (currency_nm, "currency_cd") values -- so's this;
            (' it''s; /* no */ -- (a, \\', ''), {", ".join(malformed_rows)}, ('two\r\nlines 𝒜', 'NULL');
            {";".join(unsupported_sql)};
            INSERT INTO fee_rate (status_nm, rate) VALUES ('X', 1)""",
        "2.sql": f"""INSERT INTO currencies (currency_cd) VALUES (NULL);INSERT INTO currencies VALUES (7e1, 'a', 'b');
            INSERT INTO "order" (order_amt, order_dttm) VALUES (5e-07, '3-7-2019 0:0:0'),
            (1000, NULL), (1, '31-6-2019');
            INSERT INTO transaction (order_a_id, order_b_id, transaction_dttm) VALUES {bulk_values};""",
    }
    Path(tmp_path, "scripts").mkdir()
    for name, script in scripts.items():
        Path(tmp_path, "scripts", name).write_bytes(script.encode())
    loaded_df = load_insert_scripts(spark, str(tmp_path / "scripts"), output)
    assert sorted_rows(loaded_df.filter("table_name != 'trades'")) == [
        ("currencies", 1, [" it's; /* no */ -- (a, \\", ""]),
        ("currencies", 2, ["two\r\nlines 𝒜", "NULL"]),
        ("currencies", 3, [None, None]),
        ("currencies", 70, ["a", "b"]),
        (
            "spot_orders",
            1,
            [None, None, "0.000000500000", None, None, "2019-07-03 00:00:00", None],
        ),
    ]
    books = open_books(spark, output)
    assert_same_rows(
        books.trades,
        [(i + 1, i, None, datetime(2019, 7, 1, 12)) for i in range(20_000)],
    )
    expected_quarantined = [
        *malformed_rows,
        *unsupported_sql,
        "('X', 1)",
        "(1000, NULL)",
        "(1, '31-6-2019')",
    ]
    assert_same_rows(
        books.table("scripts_quarantine").select("raw_text"), zip(expected_quarantined)
    )
