"""Tests comparing operators with brute-force reference implementations, with groups split into many slices."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, last, lit, when, xxhash64

from tallyhouse.functions.money import WIDE_DECIMAL
from tallyhouse.operators import keys, slices
from tallyhouse.operators.edits import delete_where, update_where
from tallyhouse.operators.graph import connected_components, nearest_sources
from tallyhouse.operators.history import History
from tallyhouse.operators.keys import find_duplicate_keys, with_surrogate_keys
from tallyhouse.operators.ordered import (
    top_n_per_group,
    group_sum,
    last_non_null_before,
    row_number,
    lag,
    running_sum,
    with_ordered,
)
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.series import pearson, smoothed_prices
from tallyhouse.operators.slices import IN_LARGE_GROUP, SLICE_ID, split_into_slices
from tallyhouse.session import SHORT_HISTORY_ROWS, WINDOW_SLICE_ROWS
from tests.compare import assert_same_rows
from tests.row_by_row import components, shortest_distances
from tests.tables import OPEN_END_DATE, make_df

REQUEST_SCHEMA = (
    "owner long, turn long, account_id long, cover_account_id long,"
    "debit_amt decimal(32,12), opening_amt decimal(32,12), cover_opening_amt decimal(32,12)"
)


def skewed_rows(spark, num_rows):
    """Build a DataFrame with a third of its rows in group 0, a sixth in the null group and the rest in small groups."""
    row_id = col("id")
    group = when(row_id % 3 == 0, 0).when(
        row_id % 6 != 1, 1 + row_id % (num_rows // 10)
    )
    amount = (xxhash64(row_id) % 10**15 * lit(Decimal("1e-12"))).cast("decimal(15,12)")
    sparse_value = when(row_id % 97 == 0, row_id)
    sort_key = row_id * row_id - 10**6
    return (
        spark.range(num_rows)
        .select(sort_key, group, amount, sparse_value)
        .toDF("turn", "group", "amount", "rare")
    )


@pytest.mark.parametrize("by", [["group"], []])
@pytest.mark.parametrize("slice_rows", [16, 150, 10**6])
def test_sliced_windows_match_native_windows(spark, configure, by, slice_rows):
    configure({WINDOW_SLICE_ROWS.key: slice_rows})
    df = skewed_rows(spark, 3000)
    order_by = [-(col("turn") % 7), "turn"]
    sliced_df = with_ordered(
        df,
        by,
        order_by,
        place=row_number(),
        running=running_sum("amount", WIDE_DECIMAL),
        whole=group_sum("amount", WIDE_DECIMAL),
        last_rare=last_non_null_before("rare"),
        rare_before=lag("rare"),
        amount_before=lag("amount", 3),
    )
    window = Window.partitionBy(*by).orderBy(*order_by)
    ref_df = df.select(
        "*",
        F.row_number().over(window),
        F.sum("amount").over(window),
        F.sum("amount").over(Window.partitionBy(*by)),
        F.lag("rare").over(window).alias("rare_before"),
        F.lag("amount", 3).over(window),
    )
    last_non_null = last("rare_before", ignorenulls=True).over(window)
    assert_same_rows(
        sliced_df,
        ref_df.select(
            *(ref_df[n] for n in range(7)), last_non_null, ref_df[7], ref_df[8]
        ),
    )


def test_only_large_groups_are_split_and_slices_are_balanced(spark):
    sliced = split_into_slices(skewed_rows(spark, 300_000), ["group"], ["turn"], 2000)
    sizes_df = sliced.rows.groupBy("group", SLICE_ID, IN_LARGE_GROUP).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 3 * 2000
    assert_same_rows(
        sizes_df.filter(IN_LARGE_GROUP).select("group").distinct(), [(0,), (None,)]
    )
    assert (
        sizes_df.filter(~col(IN_LARGE_GROUP))
        .groupBy("group")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 1
    )


def test_slice_size_grows_to_respect_max_cuts(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(slices, "MAX_CUTS", 7)
    df = skewed_rows(spark, 3000)
    assert 0 < split_into_slices(df, ["group"], ["turn"], 16).cut_count <= 7
    expected_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("group").orderBy("turn"))
    )
    assert_same_rows(
        with_ordered(df, ["group"], ["turn"], place=row_number()), expected_df
    )


def test_top_n_per_group_warns_above_window_group_limit_threshold(spark):
    with pytest.warns(UserWarning, match="windowGroupLimitThreshold"):
        assert_same_rows(
            top_n_per_group(spark.range(2), [], ["id"], 10**6, "place"),
            [(0, 1), (1, 2)],
        )


def test_find_duplicate_keys_matches_reference(spark):
    rng = Random(2)
    ids = [
        *range(-300, 300),
        *rng.choices(range(-300, 300), k=8),
        63,
        64,
        -1,
        *[2**63 - 1, -(2**63)] * 3,
        2**40,
    ]
    rows = [(group, key) for key in ids for group in rng.choice(["a", "b", "ab"])]
    expected = [(*row, count) for row, count in Counter(rows).items() if count > 1]
    assert_same_rows(
        find_duplicate_keys(
            make_df(spark, "group string, key long", rows), "key", ["group"]
        ),
        expected,
    )


@pytest.mark.parametrize("max_blocks", [1000, 3])
def test_surrogate_keys_continue_from_max_key_without_gaps(
    spark, tiny_slices, monkeypatch, max_blocks
):
    monkeypatch.setattr(keys, "MAX_BLOCKS", max_blocks)
    sort_values = [-(2**63), *range(-20, 80), 2**63 - 1]
    new_df = make_df(spark, "turn long", zip(sort_values))
    existing_df = make_df(spark, "key long", [(2**40,)])
    expected_keys = dict(
        zip((value for value in sort_values if value % 2), range(2**40 + 1, 2**41))
    )
    keyed_df = with_surrogate_keys(
        new_df, existing_df, "key", ["turn"], only=col("turn") % 2 != 0
    )
    assert_same_rows(
        keyed_df, [(value, expected_keys.get(value)) for value in sort_values]
    )
    assert_same_rows(
        with_surrogate_keys(new_df, existing_df.limit(0), "key", ["turn"]),
        zip(sort_values, range(1, 200)),
    )


def test_null_condition_neither_updates_nor_deletes(spark):
    df = make_df(spark, "value int, chosen boolean", [(1, True), (2, False), (3, None)])
    assert_same_rows(
        update_where(df, col("chosen"), {"value": lit(9)}).select("value"),
        zip([9, 2, 3]),
    )
    assert_same_rows(delete_where(df, col("chosen")).select("value"), zip([2, 3]))


@pytest.mark.parametrize("short_history", [1, 20, 1000])
def test_point_in_time_lookups_match_range_join(spark, configure, short_history):
    configure({SHORT_HISTORY_ROWS.key: short_history})
    rng = Random(3)
    times = [datetime(1, 1, 1), datetime(1969, 12, 31), OPEN_END_DATE]
    times += [
        datetime(2019, 7, 1) + timedelta(microseconds=rng.randrange(10**n))
        for n in range(13)
        for _ in "ab"
    ]
    owners = [None, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7]
    tiers = [None, 1, 2]
    statuses = [
        (n, rng.choice(owners), rng.choice(tiers), *rng.choices(times, k=2))
        for n in range(200)
    ]
    facts = [(n, rng.choice([*owners, 8]), rng.choice(times)) for n in range(200)]

    def get_statuses_as_of(owner, ts):
        return [
            row
            for row in statuses
            if owner is not None and row[1] == owner and row[3] <= ts < row[4]
        ]

    schema = "id long, owner long, tier long, valid_from timestamp_ntz, valid_to timestamp_ntz"
    history = History(make_df(spark, schema, statuses), "owner", "id")
    df = make_df(spark, "fact long, owner long, at timestamp_ntz", facts)
    counts_df = history.with_covering(df, "at", "tier", "found").select(
        "fact", explode("found.rows").alias("rows")
    )
    effective_tiers_df = history.with_value_in_force(df, "at", "tier").select(
        "fact", "tier"
    )
    matches = {key: get_statuses_as_of(owner, ts) for key, owner, ts in facts}
    assert_same_rows(
        counts_df.groupBy("fact").sum("rows"),
        [(key, len(rows)) for key, rows in matches.items() if rows],
    )
    assert_same_rows(
        effective_tiers_df,
        [(key, rows[-1][2] if rows else None) for key, rows in matches.items()],
    )


def test_exact_quantiles_match_numpy(spark, tiny_slices):
    rng = Random(5)
    groups = {
        size: [rng.randrange(-size, size) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 400)
    }
    probabilities = {
        "lowest": 0.0,
        "quarter": 0.25,
        "odd": 0.37,
        "half": 0.5,
        "highest": 1.0,
    }
    df = make_df(
        spark,
        "size long, value long",
        [(size, value) for size in groups for value in groups[size]],
    )
    expected = [
        (size, *np.quantile(values, list(probabilities.values())).tolist())
        for size, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(
            df.groupBy("size", "value").count(), ["size"], "value", probabilities
        ),
        expected,
    )


def test_correlation_of_constant_series_is_null(spark):
    schema = "order_id long, order_dttm timestamp_ntz, price_rate decimal(15,12)"
    constant_df = smoothed_prices(
        make_df(spark, schema, [(n, OPEN_END_DATE, Decimal("0.1")) for n in range(9)]),
        [],
    )
    correlations = [pearson("moving_avg", "order_id"), pearson("seq_no", "order_id")]
    assert_same_rows(constant_df.agg(*correlations), [(None, 1)])
    assert_same_rows(constant_df.limit(1).agg(*correlations), [(None, None)])


def make_mixed_graph_edges():
    """Build edges for shuffled and ordered paths, a star, self-loops, duplicates and a sparse random subgraph."""
    rng = Random(9)
    edges = [*pairwise(rng.sample(range(200), 200)), *pairwise(range(200, 300))]
    edges += [(399, node) for node in range(300, 399)] + [
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    return edges + [
        (rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(250)
    ]


def test_connected_components_match_reference(spark):
    edges = make_mixed_graph_edges()
    expected = [
        (node, component_id)
        for node, component_id in components(edges).items()
        if node != component_id
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a long, b long", edges)), expected
    )


@pytest.mark.parametrize(
    "sources", [[], [200, 240, 280, 300, 301, 400, 1000, 600, 700]]
)
def test_nearest_sources_match_reference(spark, sources):
    edges = make_mixed_graph_edges()
    actual_df = nearest_sources(
        make_df(spark, "a long, b long", edges),
        make_df(spark, "node long", zip(sources)),
    )
    assert_same_rows(
        actual_df,
        [
            (node, *nearest)
            for node, nearest in shortest_distances(edges, sources).items()
        ],
    )
