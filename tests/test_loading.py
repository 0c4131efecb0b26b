"""Tests for bulk loads, CSV I/O and table maintenance. All names, addresses and invalid records are synthetic."""

from itertools import product
from pathlib import Path

import pytest

from tallyhouse.model import ACCOUNTS, STORED_TABLES
from tallyhouse.plans.loading.bulk import bulk_load_books, export_accounts, load_csv
from tallyhouse.plans.loading.maintenance import (
    delete_unused_accounts,
    fee_tier_maintenance,
    insert_rows,
)
from tallyhouse.sources.books import open_books
from tallyhouse.sources.delimited import write_csv
from tallyhouse.sources.store import Store
from tests.compare import assert_same_rows, sorted_rows
from tests.tables import OPEN_END_DATE, read_books, write_books

DAY = "2019-07-01"


def trader(client_id, first_nm="A", email="a@b.test"):
    return client_id, first_nm, "B", None, email, "XA", "1", "2"


def test_bulk_load_preserves_valid_data(spark, sample, output):
    source_tables = read_books(sample("sf0.001"))
    report_df = bulk_load_books(spark, sample("sf0.001"), output)

    def build_expected_row(table):
        rows = source_tables[table.name]
        null_fk_row_count = sum(
            any(row[fk.name] is None for fk in table.links) for row in rows
        )
        return (
            table.name,
            len(rows),
            len(rows),
            0,
            null_fk_row_count,
            max(row[table.key] for row in rows) + 1,
        )

    assert_same_rows(report_df, map(build_expected_row, STORED_TABLES))
    for table in STORED_TABLES:
        assert_same_rows(
            open_books(spark, output).table(table.name),
            [r.values() for r in source_tables[table.name]],
        )


def test_bulk_load_quarantines_invalid_rows_and_cascades_to_child_rows(
    spark, tmp_path, output
):
    source = write_books(
        tmp_path / "source",
        traders=[
            trader(1, "𝒜" * 50),
            trader(2, "x" * 51),
            trader(3),
            trader(3, "C"),
            trader(None),
            trader(4, email=None),
        ],
        currencies=[(1, "coin", "btc")],
        accounts=[
            (1, 1, "", 1, "0", "0"),
            (2, 2, "", 1, "0", "0"),
            (3, None, "", 1, "1", "0"),
            (4, 1, "", 1, "-1", "0"),
        ],
        spot_orders=[
            (1, 1, "BUY", "1", 1, "1", DAY, None),
            (2, 2, "BUY", "1", 1, "1", DAY, None),
            (3, 1, "buy", "1", 1, "1", DAY, None),
            (4, 1, "SELL", "0", 1, "1", DAY, None),
        ],
        order_statuses=[
            (1, 1, "ACTIVE", DAY, OPEN_END_DATE),
            (2, 2, "ACTIVE", DAY, OPEN_END_DATE),
        ],
        trades=[(7, 1, None, DAY), (8, 1, 2, DAY)],
    )
    expected = [
        ("traders", 6, 1, 5, 0, 2),
        ("currencies", 1, 1, 0, 0, 2),
        ("accounts", 4, 2, 2, 1, 4),
        ("spot_orders", 4, 1, 3, 0, 2),
        ("order_statuses", 2, 1, 1, 0, 2),
        ("trades", 2, 1, 1, 1, 8),
        *(
            (name, 0, 0, 0, 0, 1)
            for name in ("fee_rates", "client_statuses", "transfers")
        ),
    ]
    assert_same_rows(bulk_load_books(spark, source, output), expected)

    store = Store(spark, output)
    reasons = [
        (None, "missing"),
        (2, "too_long"),
        (3, "duplicate_key"),
        (3, "duplicate_key"),
        (4, "missing"),
    ]
    assert_same_rows(
        store.read("traders_quarantine").select("client_id", "reason"), reasons
    )
    reasons = [(2, "orphan"), (3, "check"), (4, "check")]
    assert_same_rows(
        store.read("spot_orders_quarantine").select("order_id", "reason"), reasons
    )

    assert_same_rows(bulk_load_books(spark, source, output), expected)
    assert Store(spark, output).version == store.version


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "007",
        "null",
        "\\N",
        "𝒜",
        "﻿",
        "\0",
    ]
    values = [None, *sorted({"".join(parts) for parts in product(tokens, repeat=3)})]
    traders = [
        (n, value, "", value, "a@b.test", None, "x", value)
        for n, value in enumerate(values)
    ]
    write_csv(
        open_books(spark, write_books(tmp_path / "source", traders=traders)).traders,
        str(tmp_path / "csv"),
    )
    assert_same_rows(load_csv(spark, str(tmp_path / "csv")), traders)


def test_malformed_csv_records_are_quarantined_with_raw_text(spark, tmp_path, output):
    malformed = ['x2,"two\nlines",ltc', "3,short", "4,too,many,fields"]
    Path(tmp_path, "in.csv").write_text(
        "\n".join(["currency_id,currency_nm,currency_cd", *malformed, "5,coin,btc\n"])
    )
    assert_same_rows(
        load_csv(spark, str(tmp_path / "in.csv"), output, table="currencies"),
        [(5, "coin", "btc")],
    )
    assert_same_rows(Store(spark, output).read("currencies_malformed"), zip(malformed))


def test_export_overwrites_previous_output(spark, sample, messy, output):
    export_accounts(spark, sample("sf0.001"), output)
    export_accounts(spark, messy, output)
    assert_same_rows(
        spark.read.parquet(f"{output}/accounts"), open_books(spark, messy).accounts
    )


def test_delete_unused_accounts_is_idempotent(spark, sample, output):
    remaining = sorted_rows(delete_unused_accounts(spark, sample("sf0.001"), output))
    assert len(remaining) < open_books(spark, sample("sf0.001")).accounts.count()
    assert_same_rows(
        delete_unused_accounts(spark, sample("sf0.001"), output), remaining
    )


def test_fee_tier_violating_constraint_is_not_inserted(spark, messy, output):
    with pytest.raises(ValueError, match="too_long"):
        fee_tier_maintenance(spark, messy, output, name="X" * 21)
    assert not Store(spark, output).version.tables


@pytest.mark.parametrize(
    ("account", "reason"),
    [
        ((1, 1, "", None, "0", "0"), "duplicate_key"),
        ((2, 9, "", None, "0", "0"), "orphan"),
        ((None, 1, "", None, "0", "0"), "missing"),
    ],
)
def test_insert_rows_enforces_primary_and_foreign_keys(
    spark, tmp_path, account, reason
):
    books = open_books(
        spark,
        write_books(
            tmp_path / "old", traders=[trader(1)], accounts=[(1, 1, "", None, "0", "0")]
        ),
    )
    with pytest.raises(ValueError, match=reason):
        insert_rows(
            books,
            ACCOUNTS,
            open_books(
                spark, write_books(tmp_path / "new", accounts=[account])
            ).accounts,
        )
