"""Build connected components of near-duplicate texts from locality-sensitive hashing (LSH) buckets.

Buckets with the same centre text form a *candidate cluster*. A text's ``home`` is its highest-ranked centre.

1. Compare each text with its home centre. This connects any number of near duplicates with one comparison per member.
2. Compare only the texts outside a cluster's largest component with the members of its other components.
   Two texts with the same home are compared only in that cluster, however many other clusters they share.

Pairs are never materialized as rows. Each cluster is split into tiles of bounded size, each of which receives its
texts once and returns only the edges that merge components. A tile first compares short sketches and fetches only
the texts in a candidate pair, because false-positive bucket collisions increase as the corpus grows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    max_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starhouse.llm.edit_distance import CHARS_PER_EDIT, are_near_duplicates
from starhouse.llm.union_find import find_roots, update_roots
from starhouse.operators.lookup import FIELD_BYTES, broadcast_if_small, lookup_join
from starhouse.sources.scratch import Store

# Performance settings that never affect the result. A text's weight in a tile grows by one per TEXT_CHARS characters.
NODES_PER_TASK = 10_000
TILE_ROWS = 128
TILE_COLUMNS = 512
TEXT_CHARS = 8192
PAIRS_PER_BATCH = 8192

# Near duplicates share at least 3/7 of their shingles. By the Chernoff bound, the probability that they match in
# less than this fraction of 512 samples is below 1e-15.
MIN_SKETCH_AGREEMENT = 1 / 4

_TILE_KEYS = ("centre", "row", "column")


def find_candidate_clusters(node_buckets: DataFrame, store: Store) -> DataFrame:
    """Build cluster membership rows (``centre``, ``node``, ``home``) from each ``node`` and its ``buckets`` array.

    A bucket's centre is the member with the most bucket collisions, usually the original the others were copied from.
    """
    member_cols = explode("buckets").alias("bucket"), "node"
    num_partitions = max(
        node_buckets.count() // NODES_PER_TASK,
        node_buckets.sparkSession.sparkContext.defaultParallelism,
    )
    buckets = (
        node_buckets.repartition(num_partitions, "node")
        .select(*member_cols)
        .groupBy("bucket")
    )
    min_max_nodes = array(F.min("node"), F.max("node")).alias("ends")
    shared_buckets = store(
        buckets.agg(count("*").alias("count"), min_max_nodes).filter("count > 1")
    )
    # Most shared buckets have only two members, which the min and max recover without a join.
    pair_members = shared_buckets.filter("count = 2").select(
        "bucket", explode("ends").alias("node"), "count"
    )
    large_buckets = broadcast_if_small(shared_buckets.filter("count > 2").drop("ends"))
    members = (
        node_buckets.select(*member_cols)
        .join(large_buckets, "bucket")
        .unionByName(pair_members)
    )

    node_window = Window.partitionBy("node")
    rank = shiftleft(F.sum("count").over(node_window), 24) + shiftrightunsigned(
        xxhash64("node"), 40
    )
    members = store(members.select("bucket", "node", rank.alias("rank")))
    centres = members.groupBy("bucket").agg(
        max_by("node", "rank").alias("centre"), F.max("rank").alias("rank")
    )
    clusters = lookup_join(
        members.drop("rank"),
        centres,
        ["bucket"],
        "node",
        3 * FIELD_BYTES * shared_buckets.count(),
    )
    home_centre = max_by("centre", "rank").over(node_window).alias("home")
    return store(
        clusters.drop("bucket").distinct().select("centre", "node", home_centre)
    )


def find_verified_components(
    clusters: DataFrame, sketches: DataFrame, texts: DataFrame, store: Store
) -> DataFrame:
    """Return each text's ``node`` and ``root``; texts connected by near-duplicate edges within clusters share a root.

    Args:
        clusters: The result of ``find_candidate_clusters``.
        sketches: A materialized table with the ``length`` and MinHash ``sketch`` of each ``node`` in the clusters.
        texts: A materialized table with the ``text`` of each of those nodes.
    """
    # Upper bound in bytes for the tables below, which hold a few numeric fields per node.
    size = 3 * FIELD_BYTES * sketches.count()

    def merge_components(members: DataFrame, home_pairs: bool) -> DataFrame:
        return find_roots(
            _find_verified_edges(
                _build_tiles(members, sketches, size), texts, home_pairs
            ),
            store,
        )

    home_members = clusters.filter("centre IN (home, node)").selectExpr(
        "*", "node AS root", "node = centre AS asks"
    )
    roots = store(
        update_roots(
            sketches.selectExpr("node", "node AS root"),
            merge_components(home_members, True),
            size,
        )
    )

    members = store(clusters.join(roots, "node"))
    component_sizes = members.groupBy("centre", "root").count()
    largest = component_sizes.groupBy("centre").agg(
        F.max(struct("count", "root"))["root"].alias("main_root")
    )
    members = lookup_join(members, largest, ["centre"], "node", size).withColumn(
        "asks", expr("root <> main_root")
    )
    return update_roots(
        roots, merge_components(store(members.drop("main_root")), False), size
    )


def _build_tiles(members: DataFrame, sketches: DataFrame, size: int) -> DataFrame:
    """Replicate members into tiles so each left-side probe (``asks``) pairs with each member in exactly one tile."""
    weight = 1 + col("length") / TEXT_CHARS
    members = members.join(sketches, "node")
    grids = members.groupBy("centre").agg(
        ceil(F.sum(when(col("asks"), weight)) / TILE_ROWS).alias("rows"),
        ceil(F.sum(weight) / TILE_COLUMNS).alias("columns"),
        expr(
            "count(*) > 1 AND (min(home) < max(home) OR min(home) = centre) AS has_pairs"
        ),
    )
    members = lookup_join(
        members,
        grids.filter("has_pairs AND rows > 0").drop("has_pairs"),
        ["centre"],
        "node",
        size,
    )
    return members.withColumn(
        "copy", expr("explode(sequence(IF(asks, -columns, 0), rows - 1))")
    ).selectExpr(
        "centre",
        "IF(copy < 0, pmod(xxhash64(node), rows), copy) AS row",
        "IF(copy < 0, -1 - copy, pmod(xxhash64(node), columns)) AS column",
        "copy < 0 AS is_left",
        *("node", "home", "root", "asks", "length", "sketch"),
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, home_pairs: bool
) -> DataFrame:
    """Find edges between near duplicates' roots, checking (text, home) pairs if ``home_pairs``, else all others."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(np.union1d(*_find_candidate_pairs(tile, home_pairs)))

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        roots, labels = np.unique(tile["root"].to_numpy(), return_inverse=True)
        (left_idx, right_idx), tile_texts, edges = (
            _find_candidate_pairs(tile, home_pairs),
            tile["text"].to_pylist(),
            [],
        )
        while len(left_idx):
            left_batch = left_idx[:PAIRS_PER_BATCH]
            right_batch = right_idx[:PAIRS_PER_BATCH]
            is_match = are_near_duplicates(tile_texts, left_batch, right_batch)
            for left, right in zip(left_batch[is_match], right_batch[is_match]):
                if labels[left] != labels[right]:
                    edges.append(roots[labels[[left, right]]])
                    labels[labels == labels[right]] = labels[left]
            is_pending = labels[left_idx] != labels[right_idx]
            is_pending[:PAIRS_PER_BATCH] = False
            left_idx = left_idx[is_pending]
            right_idx = right_idx[is_pending]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    candidates = (
        tiles.groupBy(*_TILE_KEYS)
        .applyInArrow(filter_candidates, tiles.schema)
        .join(texts, "node")
    )
    # Tiles are small but compute-heavy, so set an explicit partition count to stop AQE from coalescing by size.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        candidates.repartition(num_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(find_spanning_edges, "a long, b long")
    )


def _find_candidate_pairs(
    tile: pa.Table, home_pairs: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs assigned to this tile and phase that pass the length and sketch filters."""
    columns = "centre", "is_left", "node", "home", "root", "asks", "length"
    centre, is_left, node, home, root, is_probe, length = (
        tile[column].to_numpy() for column in columns
    )
    a = np.flatnonzero(is_left)[None, :]
    b = np.flatnonzero(~is_left)[:, None]
    is_centre = node == centre
    in_home_cluster = home == centre
    is_candidate = (
        is_centre[a] & in_home_cluster[b] | is_centre[b] & in_home_cluster[a]
    ) == home_pairs
    is_candidate &= (~is_probe[b] | (root[a] < root[b])) & (
        in_home_cluster[a] | (home[a] != home[b])
    )
    is_candidate &= (
        np.abs(length[a] - length[b])
        <= np.minimum(length[a], length[b]) // CHARS_PER_EDIT
    )
    if is_candidate.any():
        sketch = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
            len(tile), -1
        )
        for pos, left in enumerate(a[0]):
            idx = np.flatnonzero(is_candidate[:, pos])
            is_candidate[idx, pos] = (sketch[b[idx, 0]] == sketch[left]).mean(
                axis=1
            ) >= MIN_SKETCH_AGREEMENT
    right_idx, left_idx = np.nonzero(is_candidate)
    return a[0, left_idx], b[right_idx, 0]
