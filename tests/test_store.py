"""Tests for versioned outputs and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from tallyhouse.sources import store as store_module
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.scratch import materialize, scratch_scope, shared_folder
from tallyhouse.sources.store import Append, Replace, Store, Upsert
from tests.compare import assert_same_rows
from tests.tables import make_df


def make_key_value_df(spark, *rows):
    return make_df(spark, "key long, value string", rows)


def test_failed_commit_leaves_all_tables_unchanged(spark, output):
    Store(spark, output).commit({"a": Replace(make_key_value_df(spark, (1, "old")))})
    failing_df = make_key_value_df(spark, (1, "")).withColumn(
        "value", raise_error("disk full").cast("string")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        Store(spark, output).commit(
            {
                "a": Replace(make_key_value_df(spark, (1, "new"))),
                "b": Replace(failing_df),
            }
        )
    assert_same_rows(Store(spark, output).read("a"), [(1, "old")])
    assert "b" not in Store(spark, output)


def test_reads_are_snapshot_isolated(spark, output):
    store = Store(spark, output)
    snapshot_df = store.write("a", Replace(make_key_value_df(spark, (1, "old"))))
    store.write("a", Upsert(make_key_value_df(spark, (1, "new")), ["key"]))
    assert_same_rows(snapshot_df, [(1, "old")])


def test_commit_from_stale_writer_is_rejected(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.commit({"a": Replace(make_key_value_df(spark, (1, "first")))})
    with pytest.raises(FileExistsError):
        second_writer.commit({"a": Replace(make_key_value_df(spark, (1, "second")))})
    assert_same_rows(Store(spark, output).read("a"), [(1, "first")])


def test_resolves_latest_version_and_optionally_skips_drafts(spark, output):
    for version in range(1, 20):
        Store(spark, output).commit({}, draft=version % 3 != 0)
        assert Store(spark, output).version.number == version
        assert (
            Store(spark, output, drafts=False).version.number == version - version % 3
        )


def test_patches_are_applied_in_order_until_compacted(spark, output):
    store = Store(spark, output)
    for rows in (
        [(1, "a"), (2, "a"), (3, "a")],
        [(2, "b"), (3, "b")],
        [(3, "c"), (4, "c")],
    ):
        store.commit({"t": Upsert(make_key_value_df(spark, *rows), ["key"])}, patches=5)
    expected = [(1, "a"), (2, "b"), (3, "c"), (4, "c")]
    assert_same_rows(store.read("t"), expected)
    with pytest.raises(ValueError, match="not merged"):
        store.folders("t")
    store.commit({})
    assert_same_rows(spark.read.parquet(*store.folders("t")), expected)


def test_appends_are_compacted_without_rewriting_older_rows(spark, output, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 2)
    store = Store(spark, output)
    store.write("t", Append(make_key_value_df(spark, (0, ""))))
    (oldest_dir,) = store.folders("t")
    for key in range(1, 5):
        store.write("t", Append(make_key_value_df(spark, (key, ""))))
    assert store.folders("t")[0] == oldest_dir and len(store.folders("t")) == 3
    assert_same_rows(store.read("t"), [(key, "") for key in range(5)])


def test_overwrites_only_specified_partitions(spark, output):
    exports = Exports(spark, output)
    exports.write_partitions(
        "t", make_key_value_df(spark, (1, "a"), (2, "a"), (2, "b"), (3, "a")), "key"
    )
    result = exports.write_partitions(
        "t", make_key_value_df(spark, (2, "c")), "key", ["2", "3"]
    )
    assert_same_rows(result, [(1, "a"), (2, "c")])
    assert exports.write_partitions("t", make_key_value_df(spark), "key").isEmpty()


def test_export_survives_failed_rerun_and_is_archived_on_overwrite(spark, output):
    exports = Exports(spark, output)
    exports.write("a", make_key_value_df(spark, (1, "old")))
    failing_df = make_key_value_df(spark, (1, "")).withColumn(
        "value", raise_error("disk full").cast("string")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        exports.replace({"a": make_key_value_df(spark, (1, "new")), "b": failing_df})
    assert_same_rows(spark.read.parquet(f"{output}/a"), [(1, "old")])
    assert_same_rows(
        exports.write("a", make_key_value_df(spark, (1, "new"))), [(1, "new")]
    )
    assert_same_rows(spark.read.parquet(f"{output}/_replaced/*/a"), [(1, "old")])


def test_export_cannot_overwrite_store_table(spark, output):
    Store(spark, output).commit({"a": Replace(make_key_value_df(spark, (1, "stored")))})
    with pytest.raises(ValueError, match="another folder"):
        Exports(spark, output).write("a", make_key_value_df(spark))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert (
            scoped_file.is_relative_to(urlparse(shared_folder(spark)).path)
            and scoped_file.exists()
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
