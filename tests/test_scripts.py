"""Tests for the INSERT script parser's fast paths and the edge-case rows that must bypass them."""

from datetime import datetime
from decimal import Decimal

from tallyhouse.model import TRANSFERS
from tallyhouse.plans.loading import inserts
from tallyhouse.sources.books import open_books
from tests.compare import assert_same_rows


def test_row_numbering_uses_integer_sort_keys_and_edge_cases_parse_correctly(
    spark, tmp_path, output, monkeypatch
):
    """The wallets and malformed rows are synthetic test data."""
    sort_key_types = set()
    original_with_ordered = inserts.with_ordered

    def with_ordered_spy(df, by, order, **measures):
        sort_key_types.update(dtype for _, dtype in df.select(*order).dtypes)
        return original_with_ordered(df, by, order, **measures)

    monkeypatch.setattr(inserts, "with_ordered", with_ordered_spy)
    insert_prefix = f"INSERT INTO transfers ({', '.join(TRANSFERS.columns[1:])}) VALUES"
    malformed_rows = [
        f"(1, 'a', 1, 'w', '{timestamp}')"
        for timestamp in ("31-06-2019 00:00:00", "01-07-2019 24:00:00")
    ]
    malformed_rows += ["(1, 'a' 'b', 1, 'w', NULL)", "()", "é"]
    scripts = {
        "b 2.sql": f"{insert_prefix} (null, '''', '2', '', '2019-07-01'), {', '.join(malformed_rows)};",
        "a.sql": f"""﻿/* é */ -- ü\n {insert_prefix}(1,'é,',1e-3,'/* x */','01-07-2019 23:59:59') /* end */ \n;
            {insert_prefix} ( 2 \t, 'b' , 3 , -- why\n 'w' , '01-07-2019 23:59:59.5'\n) """,
    }
    (tmp_path / "scripts").mkdir()
    for name, script in scripts.items():
        (tmp_path / "scripts" / name).write_bytes(script.encode())
    inserts.load_insert_scripts(spark, str(tmp_path / "scripts"), output)

    books = open_books(spark, output)
    expected = [
        (1, 1, "é,", Decimal("0.001"), "/* x */", datetime(2019, 7, 1, 23, 59, 59)),
        (2, 2, "b", 3, "w", datetime(2019, 7, 2)),
        (3, None, "'", 2, "", datetime(2019, 7, 1)),
    ]
    assert_same_rows(books.transfers, expected)
    quarantined_df = books.table("scripts_quarantine").selectExpr(
        "right(script, 5)", "statement_no", "row_no", "raw_text"
    )
    assert_same_rows(
        quarantined_df,
        [("2.sql", 0, row_no, text) for row_no, text in enumerate(malformed_rows, 1)],
    )
    assert sort_key_types == {"int", "bigint"}
