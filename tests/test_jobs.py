"""Tests for behavior common to all jobs, and for the CLI."""

from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs import all_jobs
from tallyhouse.plain_sql import plain_sql
from tallyhouse.plans.reports.holdings import trader_pnl_by_code
from tallyhouse.sources.store import Store
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import write_books

# Jobs that report on a fixed set of items, so they return rows even when the input tables are empty.
FIXED_ROW_COUNTS = {
    "bulk_load_books": 9,
    "fee_tier_maintenance": 2,
    "foreign_key_audit": 15,
    "pair_day_stats": 1,
    "price_correlation": 1,
    "publish_views": 11,
    "run_report_suite": 5,
}
JOBS_NEEDING_OTHER_INPUT = {
    "edit_stored_tables",
    "load_csv",
    "load_insert_scripts",
    "score_order_fills",
}


def test_every_job_handles_empty_input(start_job, tmp_path):
    empty_source = write_books(tmp_path)
    futures = {
        name: start_job(name, empty_source)
        for name in all_jobs()
        if name not in JOBS_NEEDING_OTHER_INPUT
    }
    row_counts = {name: future.result().num_rows for name, future in futures.items()}
    assert row_counts == {name: FIXED_ROW_COUNTS.get(name, 0) for name in futures}


def test_every_job_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in all_jobs().items()
        if not job.__doc__ or f"`{name}`" not in readme
    ] == []


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())


def test_cli_options_map_to_job_parameters(spark, messy, output):
    main(["trader_pnl_by_code", messy, "--codes", "eth", "BTC", "--save", output])
    assert_same_rows(
        spark.read.parquet(output),
        trader_pnl_by_code(spark, messy, codes=["eth", "BTC"]),
    )


def test_cli_runs_streaming_job(spark, messy, output, capsys):
    main(
        [
            "stream_balances",
            messy,
            "--output",
            output,
            "--files-per-batch",
            "1",
            "--show",
            "3",
        ]
    )
    assert "only showing top 3 rows" in capsys.readouterr().out
    assert_matches_sql(
        Store(spark, output).read("live_balances"),
        messy,
        plain_sql()["stream_balances"],
    )
