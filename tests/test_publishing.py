"""Tests for published outputs: views, the report suite and date-partitioned tables."""

from pathlib import Path

import pytest

from tallyhouse.jobs import all_jobs
from tallyhouse.plain_sql import plain_sql
from tallyhouse.plans.reports.suite import run_report_suite
from tallyhouse.plans.sharing.publication import register_views, publish_views
from tallyhouse.plans.sharing.views import fee_rate_view
from tallyhouse.sources.books import open_books
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    query_folder,
    sorted_rows,
)
from tests.tables import read_books, write_books

CONTROL_COLUMNS = {
    "trade_profit": "total",
    "pair_day_stats": "volume",
    "trader_pnl": "btc",
    "order_book": "order_amt",
    "price_correlation": "pearson_corr",
}


def test_published_views_are_queryable_from_new_session(spark, sample, messy, output):
    publish_views(spark, sample("sf0.001"), output)
    view_shapes = sorted_rows(publish_views(spark, messy, output))
    new_session = spark.newSession()
    assert (
        sorted(register_views(new_session, output))
        == [name for name, _, _ in view_shapes]
        and len(view_shapes) == 11
    )
    for name, row_count, column_count in view_shapes:
        assert query_folder(messy, plain_sql()[name]).shape == (row_count, column_count)
        assert spark.read.parquet(f"{output}/{name}").count() == row_count
        assert_matches_sql(
            new_session.sql(f"SELECT * FROM {name}"), messy, plain_sql()[name]
        )
    assert_same_rows(
        new_session.sql("SELECT mask_text('abcdef'), mask_email(NULL)"),
        [("ab**ef", None)],
    )


def test_registered_tables_are_queryable_with_sql(spark, messy):
    new_session = spark.newSession()
    sql = "SELECT * FROM accounts JOIN traders USING (client_id)"
    open_books(new_session, messy).register()
    assert new_session.sql(sql).count() == query_folder(messy, sql).num_rows


def test_report_suite_overwrites_output_and_returns_control_totals(
    spark, sample, messy, output
):
    run_report_suite(spark, sample("sf0.001"), output)
    summary = run_report_suite(spark, messy, output)
    expected = []
    for name, column in CONTROL_COLUMNS.items():
        assert_matches_sql(
            spark.read.parquet(f"{output}/{name}"), messy, plain_sql()[name]
        )
        expected += sorted_rows(
            query_folder(
                messy,
                f"SELECT '{name}', count(*), sum({column}) FROM ({plain_sql()[name]})",
            )
        )
    assert_same_rows(summary, expected)


def test_report_suite_applies_custom_parameters(spark, messy, output):
    window = ("2019-06-30 05:00:00", "2019-07-02 05:00:00")
    run_report_suite(
        spark,
        messy,
        output,
        day="2019-06-30",
        profit_window=window,
        correlation_window=window,
        stats_code="ltc",
        book_code="eth",
        correlated_codes=("ltc", "bch"),
    )
    substitutions = {
        "trade_profit": {
            "2019-07-01 12:30:00": window[0],
            "2019-07-01 13:00:00": window[1],
        },
        "pair_day_stats": {"2019-07-01": "2019-06-30", "eth/": "ltc/"},
        "order_book": {"'bch'": "'eth'"},
        "price_correlation": {
            "2019-07-01 12:00:00": window[0],
            "2019-07-01 13:00:00": window[1],
            "'eth'": "'bch'",
        },
    }
    for name, replacements in substitutions.items():
        sql = plain_sql()[name]
        for default, override in replacements.items():
            sql = sql.replace(default, override)
        assert_matches_sql(spark.read.parquet(f"{output}/{name}"), messy, sql)


@pytest.mark.parametrize("name", ["daily_pair_candles", "trade_details"])
def test_backfill_of_late_trades_overwrites_only_target_partition(
    spark, messy, tmp_path, output, name
):
    tables = read_books(messy)
    late_trades = [
        trade for trade in tables["trades"] if trade["transaction_dttm"].day == 1
    ][::2]
    initial_source = write_books(
        tmp_path / "early",
        **{**tables, "trades": [t for t in tables["trades"] if t not in late_trades]},
    )
    all_jobs()[name](spark, initial_source, output)
    initial_files = list(Path(output, name).glob("*/*.parquet"))

    result = all_jobs()[name](spark, messy, output, days=["2019-07-01"])
    assert_matches_sql(result, messy, plain_sql()[name])
    assert_same_rows(
        spark.read.parquet(f"{output}/{name}").select(result.columns), result
    )
    assert {file.parent.name for file in initial_files if not file.exists()} == {
        "trade_date=2019-07-01"
    }
    assert any(file.exists() for file in initial_files)


def test_fee_rate_view_returns_null_for_unformattable_rates(spark, tmp_path):
    expected_by_rate = {
        0.145: "0.15%",
        -0.125: "-0.13%",
        -0.001: "0.00%",
        9.994: "9.99%",
        1e-9: "0.00%",
    }
    expected_by_rate |= dict.fromkeys([9.995, 1e30, float("nan"), float("inf")])
    source = write_books(
        tmp_path,
        fee_rates=[(n, repr(rate), rate) for n, rate in enumerate(expected_by_rate)],
    )
    assert_same_rows(
        fee_rate_view(spark, source),
        [(repr(rate), text) for rate, text in expected_by_rate.items()],
    )
