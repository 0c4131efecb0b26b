"""Graph analysis of clients connected by wallets, identity details and trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    replace,
    upper,
)

from tallyhouse.operators.graph import connected_components, nearest_sources
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.terms import client_history, counterparties, with_owner
from tallyhouse.sources.books import Source, open_books
from tallyhouse.sources.scratch import materialize


def shared_wallet_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster clients connected, directly or transitively, by shared external wallets.

    Each cluster is identified by its lowest client id and may have a single member. Empty wallet numbers are ignored.
    """
    books = open_books(spark, source)
    wallet_column = "external_wallet_no"
    account_wallets = (
        books.transfers.filter(col(wallet_column) != "")
        .select("account_id", wallet_column)
        .distinct()
    )
    return _cluster_clients(
        with_owner(account_wallets, books).select("client_id", wallet_column)
    )


def double_sign_ups(spark: SparkSession, source: Source) -> DataFrame:
    """Return traders connected, directly or transitively, by a shared passport or phone number.

    Matching ignores case, spaces and empty values. Each cluster is identified by its lowest client id.
    """

    def build_match_key(id_type: str, *columns: str) -> Column:
        normalized = [
            nullif(upper(replace(column, lit(" "))), lit("")) for column in columns
        ]
        return concat(lit(id_type), *(concat(lit(" "), part) for part in normalized))

    match_keys = array(
        build_match_key("passport", "passport_series", "passport_no"),
        build_match_key("phone", "phone_no"),
    )
    clusters = _cluster_clients(
        open_books(spark, source).traders.select("client_id", explode(match_keys))
    )
    return clusters.filter(col("cluster_size") > 1)


def frozen_client_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's nearest currently frozen client and its distance in trades, breaking ties by lowest id."""
    books = open_books(spark, source)
    edges = counterparties(books).select("buyer_id", "seller_id").toDF("a", "b")
    frozen_clients = (
        client_history(books).currently(col("frozen_flg")).select("client_id")
    )
    return nearest_sources(edges, frozen_clients).toDF(
        "client_id", "hops", "nearest_frozen_id"
    )


def _cluster_clients(client_keys: DataFrame) -> DataFrame:
    """Cluster (client, match key) pairs by shared key and return ``(client_id, cluster_id, cluster_size)``.

    Clients are linked to the key's lowest client id rather than pairwise, so a hot key adds only one edge per client.
    """
    client_keys = materialize(
        client_keys.toDF("client_id", "thing").dropna().distinct()
    )
    key_stats = client_keys.groupBy("thing").agg(
        F.min("client_id").alias("b"), count("*").alias("users")
    )
    edges = lookup_join(
        client_keys, key_stats.filter(col("users") > 1), "thing"
    ).select(col("client_id").alias("a"), "b")

    members = connected_components(edges).toDF("client_id", "cluster_id")
    clients = (
        client_keys.select("client_id").distinct().join(members, "client_id", "left")
    )
    clients = clients.withColumn("cluster_id", coalesce("cluster_id", "client_id"))
    with_counts = lookup_join(
        clients, members.groupBy("cluster_id").count(), "cluster_id", "left"
    )
    return with_counts.select(
        "client_id", "cluster_id", (coalesce("count", lit(0)) + 1).alias("cluster_size")
    )
