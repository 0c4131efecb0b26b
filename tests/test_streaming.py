"""Tests that streaming results are unaffected by batching, duplicate delivery, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs import all_jobs
from tallyhouse.model import TABLES
from tallyhouse.plain_sql import plain_sql
from tallyhouse.plans.loading.bulk import bulk_load_books
from tallyhouse.sources.books import open_books
from tallyhouse.sources.store import Store
from tallyhouse.streaming.accounts import (
    LIVE_BALANCES,
    stream_balances,
    stream_masked_transfers,
)
from tallyhouse.streaming.orders import stream_admission, stream_matching
from tallyhouse.streaming.runner import TriggerConfig
from tests.compare import assert_matches_sql, assert_same_rows, sorted_rows
from tests.row_by_row import ReferenceVenue
from tests.tables import OPEN_END_DATE, append_table_file, read_books, write_books


def split_into_three_batches(books_dir, tmp_path, table, *, in_order):
    """Return a source directory without the given table, and that table's rows as three overlapping batches."""
    tables = read_books(books_dir)
    rows = tables.pop(table)
    for name in tables:
        append_table_file(tmp_path / "source", name, tables[name])
    if in_order:
        rows.sort(key=lambda row: row[TABLES[table].key])
    batch_size = len(rows) // 3
    return str(tmp_path / "source"), [
        rows[:batch_size],
        rows[batch_size : 2 * batch_size][::-1] + rows[:5],
        rows[2 * batch_size - 5 :],
    ]


def run_with_restarts(spark, job, source, output, table, batches, monkeypatch):
    """Run the job once per batch, failing just after the second batch's store commit so that Spark replays it."""
    append_table_file(source, table, batches[0])
    job(spark, source, output)

    original_commit = Store.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("lost before Spark could record the batch")

    append_table_file(source, table, batches[1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(Store, "commit", commit_then_fail)
        job(spark, source, output)

    append_table_file(source, table, batches[2])
    return job(spark, source, output)


def expected_decisions(books_dir):
    venue = ReferenceVenue(books_dir)
    return [
        (order["feed_id"], *venue.decide(order)[:4]) for order in venue.valid("orders")
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_balances", "transfer_feed"),
        ("stream_masked_transfers", "transfer_feed"),
        ("stream_settlement", "trades"),
        ("stream_pair_stats", "trades"),
        ("stream_client_statuses", "status_feed"),
        ("stream_order_book", "order_statuses"),
        ("stream_price_ticker", "order_feed"),
    ],
)
def test_stream_handles_late_data_restarts_and_replays(
    spark, messy, tmp_path, output, monkeypatch, name, table
):
    source, batches = split_into_three_batches(messy, tmp_path, table, in_order=False)
    result = run_with_restarts(
        spark, all_jobs()[name], source, output, table, batches, monkeypatch
    )
    assert_matches_sql(result, messy, plain_sql()[name])
    if name == "stream_masked_transfers":
        assert_same_rows(
            spark.read.parquet(f"{output}/masked_transfers").drop("batch"), result
        )


def test_admission_in_one_batch(spark, any_books):
    assert_same_rows(stream_admission(spark, any_books), expected_decisions(any_books))


@pytest.mark.parametrize("in_order", [True, False])
def test_admission_preserves_balances_across_restarts_and_replays(
    spark, messy, tmp_path, output, monkeypatch, in_order
):
    source, batches = split_into_three_batches(
        messy, tmp_path, "order_feed", in_order=in_order
    )
    result = run_with_restarts(
        spark, stream_admission, source, output, "order_feed", batches, monkeypatch
    )
    assert_same_rows(result, expected_decisions(messy))


def test_matching_in_one_batch(spark, any_books):
    assert_same_rows(
        stream_matching(spark, any_books), ReferenceVenue(any_books).match_on_arrival()
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_matching_preserves_resting_orders_across_restarts_and_replays(
    spark, messy, tmp_path, output, monkeypatch, in_order
):
    source, batches = split_into_three_batches(
        messy, tmp_path, "spot_orders", in_order=in_order
    )
    result = run_with_restarts(
        spark, stream_matching, source, output, "spot_orders", batches, monkeypatch
    )
    assert_same_rows(result, ReferenceVenue(messy).match_on_arrival())


def test_small_batches_are_compacted_periodically(spark, messy, tmp_path, output):
    source, _ = split_into_three_batches(
        messy, tmp_path, "transfer_feed", in_order=False
    )
    rows = read_books(messy)["transfer_feed"]
    for start in range(11):
        append_table_file(source, "transfer_feed", rows[start::11])
    result = stream_balances(
        spark, source, output, pace=TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(result, messy, plain_sql()["stream_balances"])
    assert len(Store(spark, output).version.tables[LIVE_BALANCES].patches) == 1


def test_running_stream_picks_up_new_files(spark, messy, tmp_path, output):
    source, batches = split_into_three_batches(
        messy, tmp_path, "transfer_feed", in_order=False
    )
    append_table_file(source, "transfer_feed", batches[0])

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while Store(spark, output).version.number < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_balances,
            spark,
            source,
            output,
            pace=TriggerConfig(every="200 milliseconds"),
        )
        try:
            wait_for_version(1)
            append_table_file(source, "transfer_feed", batches[1] + batches[2])
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert_matches_sql(future.result(), messy, plain_sql()["stream_balances"])


def test_stream_without_input_files_returns_empty_table(spark, messy, tmp_path):
    source, _ = split_into_three_batches(
        messy, tmp_path, "transfer_feed", in_order=False
    )
    Path(source, "transfer_feed.parquet").mkdir()
    assert stream_balances(spark, source).isEmpty()


def test_output_files_contain_no_unmasked_wallets(spark, tmp_path, output, configure):
    configure({"spark.sql.parquet.compression.codec": "none"})
    # The trader and wallets are synthetic test data.
    source = write_books(
        tmp_path / "source",
        traders=[(1, "A", "B", None, "a@b.test", "XA", "1", "2")],
        currencies=[(1, "coin", "btc")],
        accounts=[(1, 1, "own-secret-wallet", 1, "1", "0")],
        transfer_feed=[
            (1, 1, "WITHDRAWAL", "1", "valid-secret-wallet", "3-7-2019"),
            (2, 1, "WITHDRAWAL", "much", "invalid-secret-wallet", "3-7-2019"),
        ],
    )
    masked_df = stream_masked_transfers(spark, source, output)
    assert_same_rows(
        masked_df.select("wallet_no", "external_wallet_no"),
        [("ow*************et", "va***************et")],
    )
    assert not [
        file
        for file in Path(output).rglob("*")
        if file.is_file() and b"secret" in file.read_bytes()
    ]


def test_admission_processes_available_files_in_one_batch_regardless_of_order(
    spark, messy, tmp_path, output
):
    source, batches = split_into_three_batches(
        messy, tmp_path, "order_feed", in_order=False
    )
    for rows in reversed(batches):
        append_table_file(source, "order_feed", rows)
    assert_same_rows(
        stream_admission(spark, source, output, pace=TriggerConfig(files_per_batch=1)),
        expected_decisions(messy),
    )
    assert Store(spark, output).version.number == 1


def test_streams_read_upstream_job_output(spark, sample, output, start_job):
    bulk_load_books(spark, sample("sf0.001"), output)
    job_names = (
        "stream_pair_stats",
        "stream_settlement",
        "stream_order_book",
        "stream_matching",
    )
    *futures, matching_future = (start_job(name, output) for name in job_names)
    for name, future in zip(job_names, futures):
        assert future.result().num_rows
        assert_matches_sql(future.result(), sample("sf0.001"), plain_sql()[name])
    assert_same_rows(
        matching_future.result(), ReferenceVenue(sample("sf0.001")).match_on_arrival()
    )
    with pytest.raises(LookupError, match="transfer_feed"):
        stream_balances(spark, output)


def assert_same_trading(spark, output, venue):
    """Assert that the output tables match the reference venue, ignoring IDs that have gaps from rejected orders."""
    books = open_books(spark, output)
    for name in ("accounts", "client_statuses", "transfers"):
        assert_same_rows(books.table(name), venue.rows(name))
    assert [row[1:] for row in sorted_rows(books.spot_orders)] == [
        row[1:] for row in sorted(venue.rows("spot_orders"))
    ]
    order_id_map = dict(
        zip([row[0] for row in sorted_rows(books.spot_orders)], sorted(venue.orders))
    )
    trades = [
        (
            trade_id,
            order_id_map.get(buy_id, buy_id),
            order_id_map.get(sell_id, sell_id),
            ts,
        )
        for trade_id, buy_id, sell_id, ts in sorted_rows(books.trades)
    ]
    assert_same_rows(trades, venue.rows("trades"))
    statuses = [
        (order_id_map.get(order_id, order_id), *rest)
        for _, order_id, *rest in sorted_rows(books.order_statuses)
    ]
    assert_same_rows(statuses, [row[1:] for row in venue.rows("order_statuses")])


def write_two_client_books(tmp_path, order_feed):
    return write_books(
        tmp_path / "source",
        currencies=[(1, "coin", "btc"), (2, "token", "ltc")],
        fee_rates=[(1, "FREE", 0.0)],
        client_statuses=[
            (client_id, client_id, True, False, 1, "2019-01-01", OPEN_END_DATE)
            for client_id in (1, 2)
        ],
        accounts=[
            (1, 1, "", 1, "9", "0"),
            (2, 1, "", 2, "9", "0"),
            (3, 2, "", 1, "0", "0"),
            (4, 2, "", 2, "1", "0"),
        ],
        order_feed=order_feed,
    )
