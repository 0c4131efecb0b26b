"""Tests that large-table optimizations return the same rows without shuffling completed order history."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.operators.keys import split_by_key_uniqueness
from tallyhouse.session import SMALL_TABLE_BYTES
from tests.compare import assert_same_rows
from tests.tables import OPEN_END_DATE, append_table_file, make_df
from tests.test_streaming import write_two_client_books

FINISHED_ORDERS = 100_000
POSITIONS = [(1, 7, 0, 0), (2, 10, 0, 0), (3, 2, 0, 0), (4, 0, 0, 0)]


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Track the sizes of shuffle files created after fixture setup, sampled after each Parquet write."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing = list_files()
    sizes = {}
    original_write = DataFrameWriter.parquet

    def write_and_record_sizes(*args, **kwargs):
        original_write(*args, **kwargs)
        sizes.update(
            {
                f: spark._jvm.java.io.File(str(f)).length()
                for f in list_files() - existing - set(sizes)
            }
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_sizes)
    return sizes


@pytest.fixture
def long_history(tmp_path, configure):
    """Write two new matching orders and a history of completed orders that is too large to broadcast."""
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": 50_000, SMALL_TABLE_BYTES.key: 1}
    )
    orders = [(1, 1, "BUY", "1", 2, "2"), (2, 4, "SELL", "1", 1, "2")]
    source = write_two_client_books(
        tmp_path, [(*order, "3-7-2019", None) for order in orders]
    )
    day = "2019-06-01"
    order_ids = range(FINISHED_ORDERS)
    append_table_file(
        source,
        "spot_orders",
        [(key, 1, "BUY", "1", 2, "2", day, None) for key in order_ids],
    )
    append_table_file(
        source,
        "order_statuses",
        [(key, key, "COMPLETED", day, OPEN_END_DATE) for key in order_ids],
    )
    append_table_file(
        source, "trades", [(key, key, key + 1, day) for key in order_ids[::2]]
    )
    return source


@pytest.mark.parametrize(
    "settings",
    [{}, {SMALL_TABLE_BYTES.key: 1, "spark.sql.autoBroadcastJoinThreshold": -1}],
)
def test_key_sets_are_exact_for_boundary_null_and_duplicate_keys(
    spark, configure, settings
):
    configure(settings)
    members = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    non_members = [None, -64, -2, 1, 62, 127, 2**32, 2**63 - 2]
    key_set = KeySet.of(
        make_df(spark, "id long", zip([*members, *members, None])), "id"
    )
    df = make_df(spark, "key long", zip([*members, *non_members, 63, 62]))
    assert_same_rows(key_set.keep(df, "key"), zip([*members, 63]))
    assert_same_rows(key_set.drop(df, "key"), zip([*non_members, 62]))
    assert_same_rows(
        key_set.mark(df, "key", "found"),
        [(k, k in members) for k in [*members, *non_members, 63, 62]],
    )
    unique_df, duplicate_or_null_df = split_by_key_uniqueness(df, "key")
    assert_same_rows(unique_df, zip({*members, *non_members} - {None, 62, 63}))
    assert_same_rows(duplicate_or_null_df, zip([None, 62, 62, 63, 63]))
