"""Tests for approximate, ML and graph jobs, which have no plain SQL equivalent."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tallyhouse.plain_sql import with_shared_definitions
from tallyhouse.plans.audits.networks import (
    double_sign_ups,
    frozen_client_exposure,
    shared_wallet_clusters,
)
from tallyhouse.plans.models.fills import order_fill_model, score_order_fills
from tallyhouse.plans.models.segments import trader_segments
from tallyhouse.plans.reports.prices import approx_price_quartiles
from tests.compare import assert_same_rows, query_folder, sorted_rows
from tests.row_by_row import components, shortest_distances
from tests.tables import read_books, write_books


def query_rows(folder, sql):
    return sorted_rows(query_folder(folder, with_shared_definitions(sql)))


@pytest.fixture(params=["sample", "messy"])
def folder(request, sample, messy):
    return sample("sf0.01") if request.param == "sample" else messy


def test_wallet_clusters_match_reference(spark, folder):
    edges = query_rows(
        folder,
        """WITH uses AS (
            SELECT DISTINCT client_id, external_wallet_no FROM transfers JOIN accounts USING (account_id)
            WHERE external_wallet_no != '' AND client_id IS NOT NULL
        )
        SELECT DISTINCT a.client_id, b.client_id FROM uses a JOIN uses b USING (external_wallet_no)""",
    )
    clusters = components(edges)
    cluster_sizes = Counter(clusters.values())
    expected = [
        (client_id, cluster_id, cluster_sizes[cluster_id])
        for client_id, cluster_id in clusters.items()
    ]
    assert_same_rows(shared_wallet_clusters(spark, folder), expected)


def test_duplicate_sign_ups_match_transitively_on_passport_and_phone(spark, tmp_path):
    # The phone and passport numbers are synthetic.
    identities = [
        ("+1", "AB", "1"),
        (None, " ab", "1 "),
        ("+ 1", "C", "2"),
        ("+2", "C", "2"),
        ("+3", "A", "B1"),
    ]
    identities += [("", "", "7"), ("", "", "7"), (None, "D", "3"), (None, "D", "3")]
    traders = [
        (n, "", "", phone, "", "", series, number)
        for n, (phone, series, number) in enumerate(identities)
    ]
    expected = [(0, 0, 4), (1, 0, 4), (2, 0, 4), (3, 0, 4), (7, 7, 2), (8, 7, 2)]
    assert_same_rows(
        double_sign_ups(spark, write_books(tmp_path, traders=traders)), expected
    )


def test_frozen_client_exposure_matches_reference(spark, folder):
    frozen = [
        client
        for (client,) in query_rows(
            folder, "SELECT client_id FROM current_client_statuses WHERE frozen_flg"
        )
    ]
    nearest = shortest_distances(
        query_rows(folder, "SELECT buyer_id, seller_id FROM counterparties"), frozen
    )
    assert_same_rows(
        frozen_client_exposure(spark, folder),
        [(client, *entry) for client, entry in nearest.items()],
    )


def test_approximate_quartiles_are_within_rank_error(spark, sample):
    prices = query_rows(
        sample("sf0.1"),
        """SELECT account_nm || '/' || order_nm AS pair, list(price_rate::DOUBLE ORDER BY price_rate)
        FROM standing_bids WHERE pair IS NOT NULL GROUP BY pair""",
    )
    for row, (pair, values) in zip(
        sorted_rows(approx_price_quartiles(spark, sample("sf0.1"))), prices, strict=True
    ):
        assert row[:2] == (pair, len(values))
        for quartile, probability in zip(row[2:], (0.25, 0.5, 0.75), strict=True):
            assert (
                bisect_left(values, quartile) <= (probability + 0.001) * len(values) + 1
            )
            assert (
                bisect_right(values, quartile)
                >= (probability - 0.001) * len(values) - 1
            )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fill_model_exceeds_auc_threshold_on_holdout(spark, sample, output, scale):
    scores_df = order_fill_model(spark, sample(scale), output)
    holdout_sql = """SELECT order_id, EXISTS (FROM sides WHERE order_id = o.order_id)
        FROM ever_active o WHERE order_dttm::DATE = '2019-07-01'"""
    assert_same_rows(
        scores_df.select("order_id", "filled"), query_rows(sample(scale), holdout_sql)
    )
    assert_same_rows(score_order_fills(spark, sample(scale), output), scores_df)

    scores_pdf = scores_df.toArrow().to_pandas()
    filled_ranks = scores_pdf.fill_probability.rank()[scores_pdf.filled]
    n_filled = scores_pdf.filled.sum()
    roc_auc = (filled_ranks.sum() - n_filled * (n_filled + 1) / 2) / (
        n_filled * (len(scores_pdf) - n_filled)
    )
    assert scores_pdf.fill_probability.between(0, 1).all()
    assert roc_auc > 0.75


def test_fill_model_has_no_label_leakage_from_holdout_trades(spark, messy, tmp_path):
    tables = read_books(messy)
    holdout_ids = {
        row["order_id"]
        for row in tables["spot_orders"]
        if row["order_dttm"] >= datetime(2019, 7, 1)
    }
    tables["trades"] = [
        row
        for row in tables["trades"]
        if not holdout_ids & {row["order_a_id"], row["order_b_id"]}
    ]
    scores_with_trades, scores_without_trades = (
        dict(sorted_rows(order_fill_model(spark, folder).drop("filled")))
        for folder in (messy, write_books(tmp_path, **tables))
    )
    assert scores_with_trades == pytest.approx(scores_without_trades, abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_converge_with_low_within_cluster_variance(spark, sample, scale):
    segments_df = trader_segments(spark, sample(scale))
    counts_sql = """SELECT client_id,
        (SELECT count(*) FROM placed WHERE client_id = t.client_id),
        (SELECT count(*) FROM placed SEMI JOIN sides USING (order_id) WHERE client_id = t.client_id),
        count(*) FILTER (operation_code = 'REPLENISHMENT'), count(*) FILTER (operation_code = 'WITHDRAWAL')
        FROM traders t LEFT JOIN accounts USING (client_id) LEFT JOIN transfers USING (account_id) GROUP BY client_id"""
    assert_same_rows(segments_df.drop("segment"), query_rows(sample(scale), counts_sql))

    rows = np.array(sorted_rows(segments_df))
    features = np.log1p(rows[:, 1:5])
    labels = rows[:, 5]
    assert set(labels) == set(range(5))
    sq_distances = np.array(
        [
            ((features - features[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assigned_sq_distances = sq_distances[labels, np.arange(len(features))]
    assert (assigned_sq_distances <= sq_distances.min(axis=0)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= ((features - features.mean(axis=0)) ** 2).sum() / 3
    )


def test_identical_traders_share_one_segment(spark, tmp_path):
    source = write_books(
        tmp_path, traders=[(n, "", "", None, "", "", "", "") for n in range(9)]
    )
    assert_same_rows(
        trader_segments(spark, source), [(n, 0, 0, 0, 0, 0) for n in range(9)]
    )


@pytest.mark.parametrize("kinds", [3, 5])
def test_up_to_k_distinct_feature_vectors_get_separate_segments(spark, tmp_path, kinds):
    deposit_counts = [0] * 30 + [100, 101, 102, 103][: kinds - 1]
    account_ids = [
        account_id
        for account_id, count in enumerate(deposit_counts)
        for _ in range(count)
    ]
    source = write_books(
        tmp_path,
        traders=[(n, "", "", None, "", "", "", "") for n in range(len(deposit_counts))],
        accounts=[(n, n, "", None, "0", "0") for n in range(len(deposit_counts))],
        transfers=[
            (n, account_id, "REPLENISHMENT", "1", "", "2019-07-01")
            for n, account_id in enumerate(account_ids)
        ],
    )
    assert_same_rows(
        trader_segments(spark, source).select("segment").distinct(), zip(range(kinds))
    )
