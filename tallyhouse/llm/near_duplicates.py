"""Group near-duplicate documents into classes using ProbMinHash, LSH banding and exact verification.

Exact duplicates are first collapsed into one **node**. Nodes whose signatures match in a band share a **bucket**. The
candidate pairs in a bucket are never enumerated. Instead, texts are grouped into **tiles** of bounded size, and each
tile emits only the classes it merged:

1. Nodes that are close in the bucket graph form a **neighbourhood**, which becomes one tile if it fits. A larger one is
   hash-partitioned into tiles twice, with independent seeds, which connects a huge duplicate group in linear work.
2. Each node is then assigned to a **side**, a group that needs no further internal comparison. Where two sides share a
   bucket, their nodes in it are compared in a grid of tiles. Every candidate pair thus ends up verified or in the same
   class.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import list_array, lengths_to_offsets, salt_hashes
from tallyhouse.llm.batches import apply_batched_udf
from tallyhouse.llm.frames import (
    left_join_by_key,
    digest,
    text_key,
    unique_column_name,
    sanitized_text,
    workspace,
)
from tallyhouse.llm.shingles import Shingles
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

_SKETCH_BATCH_BYTES = 1 << 19
_HAS_WORD = r"[^ \t-\r]"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands. By default that is 5 in
    a million at the threshold, and 6 in a billion at 0.85. ``tile_bytes`` and ``tile_texts`` bound a task's memory.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6
    tile_bytes: int = 4 << 20
    tile_texts: int = 2048


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for each row, where ``class_id`` is the lowest ``doc_id`` in its class.

    Two texts are linked if the probability Jaccard index of their lowercased, count-weighted word shingles meets the
    threshold. Classes are the resulting connected components. A text shorter than a shingle is linked only to texts
    with the same words. A row whose text is null, empty or has no words forms its own class. A row with a null id gets
    the class id of its text, which is null only if no member has an id. Duplicate rows are preserved.
    """
    with workspace(docs.sparkSession) as save_result:
        classes = save_result(
            _find_duplicate_classes(docs, likeness).select(
                "key", col("first.doc_id").alias("class_id")
            )
        )
    with_classes = left_join_by_key(
        docs.select("doc_id", text_key()), col("key"), classes
    )
    return with_classes.select(
        "doc_id", coalesce("class_id", "doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_classes``, preserving all columns.

    The row with the lowest ``doc_id`` is kept, with nulls last. Ties are broken by text hash, then arbitrarily. Rows
    with no words are deduplicated only on identical id and text.
    """
    row_key_col = unique_column_name(docs, "_row")
    drop_key_col = unique_column_name(docs, "_goes")
    with workspace(docs.sparkSession) as save_result:
        keys = docs.select(
            "doc_id", text_key(), digest(col("doc_id"), col("text")).alias(row_key_col)
        )
        with_classes = lookup_join(keys, _find_duplicate_classes(docs, likeness), "key")
        is_canonical = col("doc_id").eqNullSafe(col("first.doc_id")) & (
            col("key") == col("first.key")
        )
        keys_to_drop = save_result(
            with_classes.filter(~is_canonical)
            .select(col(row_key_col).alias(drop_key_col))
            .distinct()
        )
    distinct_docs = docs.withColumn(
        row_key_col, digest(col("doc_id"), col("text"))
    ).dropDuplicates([row_key_col])
    return distinct_docs.join(
        keys_to_drop, col(row_key_col) == col(drop_key_col), "left_anti"
    ).drop(row_key_col)


def _find_duplicate_classes(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return ``(key, first)`` for each text with duplicates, where ``first`` identifies its class's canonical row."""
    texts = docs.select("doc_id", text_key(), sanitized_text()).filter(
        col("text").rlike(_HAS_WORD)
    )
    nodes = _build_nodes(texts, likeness)
    bucket_members = _find_shared_buckets(nodes)
    assignments = _assign_neighbourhoods(bucket_members, nodes, likeness)
    candidate_texts = (
        texts.select("key", "text")
        .dropDuplicates(["key"])
        .join(assignments.select("key", "node"), "key")
    )
    node_texts = materialize(candidate_texts.select("node", "text"))

    initial_tiles = assignments.select(
        "node", "class", explode(_assign_initial_tiles()).alias("tile")
    )
    assignments = materialize(
        _verify_and_merge(assignments, initial_tiles, node_texts, likeness)
    )
    assignments = _verify_and_merge(
        assignments,
        _assign_cross_tiles(bucket_members, assignments, likeness),
        node_texts,
        likeness,
    )

    merged = nodes.join(assignments.select("node", "class"), "node", "left").withColumn(
        "class", coalesce("class", "node")
    )
    class_members = materialize(merged.select("key", "doc_id", "copies", "class"))
    canonical_row = F.min(
        struct(isnull("doc_id").alias("last"), "doc_id", "key")
    ).alias("first")
    duplicate_classes = (
        class_members.groupBy("class")
        .agg(canonical_row, F.sum("copies").alias("size"))
        .filter("size > 1")
    )
    return lookup_join(class_members, duplicate_classes, "class").select("key", "first")


def _build_nodes(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one node per distinct text. ``load`` is the number of bytes it counts towards a tile's size."""
    buckets = apply_batched_udf(
        partial(_compute_lsh_buckets, likeness),
        "array<long>",
        col("text"),
        batch_bytes=_SKETCH_BATCH_BYTES,
    )
    load = greatest(
        octet_length("text"), lit(likeness.tile_bytes // likeness.tile_texts)
    )
    sketches = texts.select(
        "doc_id", "key", load.alias("load"), buckets.alias("buckets")
    )
    grouped = sketches.groupBy("key", "load", "buckets")
    distinct_texts = grouped.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    # Sort so that node ids are deterministic across task retries.
    return materialize(
        distinct_texts.sortWithinPartitions("key").withColumn(
            "node", monotonically_increasing_id()
        )
    )


def _compute_lsh_buckets(likeness: SimilarityConfig, texts: pa.Array) -> pa.Array:
    num_hashes = likeness.bands * likeness.band_size
    signatures = salt_hashes(
        Shingles.of(texts, likeness.shingle_words).signatures(num_hashes),
        np.arange(num_hashes),
    )
    buckets = signatures.reshape(-1, likeness.band_size).sum(axis=1).view(np.int64)
    return list_array(lengths_to_offsets(np.full(len(texts), likeness.bands)), buckets)


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, leader)`` for buckets with multiple nodes, where ``leader`` is the lowest node id."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return materialize(
        lookup_join(
            node_buckets, bucket_stats.filter("size > 1").drop("size"), "bucket"
        )
    )


def _assign_neighbourhoods(
    bucket_members: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign each node in a shared bucket a singleton class, a neighbourhood and that neighbourhood's tile count.

    A node's neighbourhood id is its leader's leader. Stopping after two hops prevents chaining.
    """
    leaders = materialize(
        bucket_members.groupBy("node").agg(F.min("leader").alias("leader"))
    )
    neighbourhoods = lookup_join(
        leaders, leaders.toDF("leader", "hood"), "leader"
    ).drop("leader")
    assignments = materialize(
        neighbourhoods.join(nodes.select("node", "key", "load"), "node")
    )
    tile_counts = assignments.groupBy("hood").agg(
        _num_partitions(likeness.tile_bytes).alias("tiles")
    )
    return materialize(
        lookup_join(assignments, tile_counts, "hood").withColumn("class", col("node"))
    )


def _num_partitions(partition_bytes: int) -> Column:
    """Return an aggregate expression for the number of partitions a group of nodes needs."""
    return least(ceil(F.sum("load") / partition_bytes), count("*"))


def _assign_initial_tiles() -> Column:
    def hash_to_tile(seed: int) -> Column:
        return xxhash64(
            "hood", lit(seed), pmod(xxhash64("node", lit(seed)), col("tiles"))
        )

    return when(col("tiles") == 1, array(hash_to_tile(0))).otherwise(
        array(hash_to_tile(0), hash_to_tile(1))
    )


def _assign_cross_tiles(
    bucket_members: DataFrame, assignments: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``(node, class, tile)`` such that every unresolved pair of nodes in a bucket shares a tile.

    Each single-tile neighbourhood is a side, as is each large class in a partitioned neighbourhood. The remaining nodes
    of a partitioned neighbourhood form a ``loose`` side, which must also be compared with itself.
    """
    is_partitioned = col("tiles") > 1
    in_large_class = col("class_load").isNotNull()
    class_loads = (
        assignments.filter(is_partitioned)
        .groupBy("class")
        .agg(F.sum("load").alias("class_load"))
    )
    node_sides = lookup_join(
        assignments,
        class_loads.filter(col("class_load") > likeness.tile_bytes // 4),
        "class",
        "left",
    ).select(
        "node",
        "class",
        "load",
        when(in_large_class, -1 - col("class")).otherwise(col("hood")).alias("side"),
        (is_partitioned & ~in_large_class).alias("loose"),
    )
    members_with_sides = materialize(
        bucket_members.join(node_sides, "node").drop("leader")
    )
    bucket_sides = members_with_sides.groupBy("bucket", col("side").alias("other")).agg(
        (bool_or("loose") & (F.min("class") < F.max("class"))).alias("unsettled")
    )
    unresolved = lookup_join(members_with_sides, bucket_sides, "bucket").filter(
        "side != other OR unsettled"
    )
    comparisons = materialize(
        unresolved.select("node", "class", "load", "side", "other").distinct()
    )

    partition_counts = comparisons.groupBy("side", "other").agg(
        _num_partitions(likeness.tile_bytes // 2).alias("parts")
    )
    grids = partition_counts.join(
        partition_counts.toDF("other", "side", "other_parts"), ["side", "other"]
    )
    other_partitions = sequence(lit(0), col("other_parts") - 1)
    cells = lookup_join(comparisons, grids, ["side", "other"]).withColumn(
        "other_part", explode(other_partitions)
    )
    partition_key = xxhash64("side", pmod(xxhash64("node"), col("parts")))
    other_key = xxhash64("other", "other_part")
    return cells.select(
        "node",
        "class",
        xxhash64(
            least(partition_key, other_key), greatest(partition_key, other_key)
        ).alias("tile"),
    )


def _verify_and_merge(
    assignments: DataFrame,
    tiles: DataFrame,
    node_texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Verify similarity within each tile and return ``assignments`` with matching classes merged."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        old_classes = tile["class"].to_numpy()
        shingles = Shingles.of(tile["text"].combine_chunks(), likeness.shingle_words)
        new_classes = shingles.merge_classes(old_classes, likeness.threshold)
        return pa.table(
            {
                "a": old_classes[old_classes != new_classes],
                "b": new_classes[old_classes != new_classes],
            }
        )

    edges = materialize(
        lookup_join(tiles, node_texts, "node")
        .groupBy("tile")
        .applyInArrow(verify_tile, "a long, b long")
    )
    if edges.isEmpty():
        return assignments
    with_components = lookup_join(
        assignments,
        connected_components(edges).toDF("class", "merged"),
        "class",
        "left",
    )
    return with_components.withColumn("class", coalesce("merged", "class")).drop(
        "merged"
    )
