"""Distributed union-find by local contraction (Łącki, Mirrokni and Włodarczyk, 2018), using DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from starhouse.operators.lookup import FIELD_BYTES, lookup_join
from starhouse.sources.scratch import Store


def find_roots(edges: DataFrame, checkpoint: Store) -> DataFrame:
    """Return ``node`` and ``root`` for every non-isolated node. Nodes in a connected component share a root.

    Each iteration merges every node into the node with the lowest hash within two hops. Stars and cliques,
    the typical shapes of duplicate clusters, take one iteration; a chain of n nodes takes about log n.
    Each iteration is checkpointed, so losing an executor only recomputes part of one iteration. A root
    is always a member of its component.

    Args:
        edges: Undirected edges as two integer columns. Duplicates and self-loops are ignored.
    """
    contractions = []
    edges = checkpoint(_normalize_edges(edges))
    while edge_count := edges.count():
        size_bytes = 2 * edge_count * 2 * FIELD_BYTES
        roots = checkpoint(_contract_graph(edges, size_bytes, seed=len(contractions)))
        contractions.append((roots, size_bytes))
        relabeled = lookup_join(
            edges, roots.toDF("a", "root_a"), ["a"], "b", size_bytes
        )
        relabeled = lookup_join(
            relabeled, roots.toDF("b", "root_b"), ["b"], "a", size_bytes
        )
        edges = checkpoint(_normalize_edges(relabeled.select("root_a", "root_b")))
    if not contractions:
        return edges.toDF("node", "root")

    roots, size_bytes = contractions.pop()
    for previous_roots, previous_size_bytes in reversed(contractions):
        roots = checkpoint(update_roots(previous_roots, roots, size_bytes))
        size_bytes = previous_size_bytes
    return roots


def update_roots(
    nodes: DataFrame, root_mapping: DataFrame, size_bytes: int
) -> DataFrame:
    """Remap each node's ``root`` through ``root_mapping`` (at most ``size_bytes`` bytes), keeping unmatched roots."""
    joined = lookup_join(
        nodes,
        root_mapping.selectExpr("node AS root", "root AS new_root"),
        ["root"],
        "node",
        size_bytes,
        "left",
    )
    return joined.select("node", coalesce("new_root", "root").alias("root"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("x", "y")
        .filter("x <> y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )


def _contract_graph(edges: DataFrame, size_bytes: int, seed: int) -> DataFrame:
    def select_roots(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("node").agg(
            min_by("root", xxhash64(lit(seed), "root")).alias("root")
        )

    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    one_hop_roots = select_roots(
        directed_edges.selectExpr("node", "explode(array(node, neighbour)) AS root")
    )
    return select_roots(
        lookup_join(
            directed_edges,
            one_hop_roots.toDF("neighbour", "root"),
            ["neighbour"],
            "node",
            size_bytes,
        )
    )
