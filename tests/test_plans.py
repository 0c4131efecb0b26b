"""Tests for physical plan properties that determine whether jobs scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tallyhouse.jobs import all_jobs
from tallyhouse.operators import ordered
from tallyhouse.operators.joins import lookup_join, repeat_rows
from tallyhouse.sources.books import open_books
from tallyhouse.streaming import market
from tests.compare import assert_same_rows
from tests.tables import make_df

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": 64,
}


@pytest.fixture
def final_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def execute_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out

    return execute_and_explain


@pytest.fixture
def facts(spark, configure):
    """Return a skewed fact table in which a third of the rows have join key 0."""
    configure(LARGE_TABLE_SETTINGS)
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).otherwise(row_id)
    return spark.range(90_000, numPartitions=8).select(
        key.alias("key"), xxhash64(row_id).alias("payload")
    )


@pytest.fixture
def grouped(spark):
    return spark.range(5000).groupBy((col("id") % 1000).alias("key")).count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_handles_skew_where_plain_join_does_not(
    facts, grouped, final_plan, how
):
    assert "skew=true" not in final_plan(facts.join(grouped, "key", how))
    assert "skew=true" in final_plan(lookup_join(facts, grouped, "key", how))


def test_chained_lookup_joins_both_handle_skew(facts, grouped, final_plan):
    joined_df = lookup_join(
        lookup_join(facts, grouped, "key", "left"),
        grouped.toDF("key", "again"),
        "key",
        "left",
    )
    assert final_plan(joined_df).count("skew=true") == 2


def test_streaming_pair_stats_handle_skewed_order_id(spark, messy, facts, final_plan):
    books = open_books(spark, messy)
    (hot_key,) = (
        books.spot_orders.filter("order_currency_id > 0").select("order_id").first()
    )
    timestamp_expr = "TIMESTAMP_NTZ '2019-07-01' + payload % 1000000000 * INTERVAL 1 MICROSECOND AS transaction_dttm"
    trades_df = facts.selectExpr(
        f"key + {hot_key} AS order_a_id",
        f"key + {hot_key} AS order_b_id",
        timestamp_expr,
    )
    assert "skew=true" in final_plan(
        market._add_trades(trades_df, books)[market.HOURLY_PAIR_STATS].rows
    )


def test_repeat_rows_distributes_copies_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = repeat_rows(
        make_df(spark, "key long, count long", [(1, 1), (2, 10), (3, 1001)]),
        "count",
        chunk_rows=10,
    )
    assert_same_rows(df.groupBy("key").count(), [(1, 1), (2, 10), (3, 1001)])
    assert df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] < 300


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("trade_profit", "GreaterThanOrEqual(transaction_dttm,"),
        ("pair_day_stats", "LessThan(transaction_dttm,"),
        ("order_book", "EqualTo(order_status_code,ACTIVE)"),
        ("latest_prices", "EqualTo(order_type_code,BUY)"),
        ("order_status_view", "EqualTo(valid_to,"),
        ("expired_order_funds", "LessThanOrEqual(expiration_dttm,"),
    ],
)
def test_filters_are_pushed_down_to_scan(
    spark, messy, final_plan, monkeypatch, name, pushed
):
    # Disable materialization so that the upstream scans also appear in the plan.
    monkeypatch.setattr(ordered, "materialize", lambda df: df)
    assert pushed in final_plan(all_jobs()[name](spark, messy))


@pytest.mark.parametrize(
    "name",
    [
        "trader_pnl",
        "net_transfers",
        "running_transfer_balance",
        "balance_reconciliation",
    ],
)
def test_unused_wallet_columns_are_pruned(spark, messy, final_plan, name):
    read_schemas = re.findall(
        r"ReadSchema: .*", final_plan(all_jobs()[name](spark, messy))
    )
    assert read_schemas and not [
        schema for schema in read_schemas if "wallet_no" in schema
    ]


@pytest.mark.parametrize(
    "name",
    ["trade_profit", "trade_profit_asof", "transfer_view", "hourly_active_orders"],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, messy, configure, final_plan, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert not re.search(
        "Broadcast|Cartesian|Python", final_plan(all_jobs()[name](spark, messy))
    )
