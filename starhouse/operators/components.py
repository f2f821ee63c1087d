"""Connected components by randomised contraction, based on Bögeholz, Brand and Todor (2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starhouse.operators.frames import with_group_aggregates
from starhouse.sources.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with ``component``, the smallest node id in its component, and ``component_size``.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
    The graph never grows, and shrinks by a constant factor on average regardless of topology, so a chain
    of n nodes takes about log n iterations. Each iteration is materialised to scratch storage, which
    truncates the lineage and limits recomputation after an executor failure to one iteration.

    Args:
        nodes: A single column of distinct node ids.
        edges: Two columns of node ids, treated as undirected. Duplicates and self-loops are ignored.
    """
    (id_col,) = nodes.columns
    merge_history = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        merges = materialize(_choose_merges(edges, seed=len(merge_history)))
        merge_history.append(merges)
        contracted = edges.join(merges.toDF("a", "new_a"), "a").join(
            merges.toDF("b", "new_b"), "b"
        )
        edges = materialize(_normalize_edges(contracted.select("new_a", "new_b")))

    # Propagate labels in reverse order so that each join is bounded by the size of its iteration.
    merge_history.insert(
        0, nodes.selectExpr(f"`{id_col}` AS node", f"`{id_col}` AS target")
    )
    labels = merge_history.pop()
    for merges in reversed(merge_history):
        propagated = merges.join(labels.toDF("target", "label"), "target", "left")
        labels = propagated.selectExpr("node", "coalesce(label, target) AS target")
    aggregates = [F.min("node").alias("component"), count("*").alias("component_size")]
    components = with_group_aggregates(materialize(labels), ["target"], *aggregates)
    return components.drop("target").withColumnRenamed("node", id_col)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("x", "y")
        .filter("x <> y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS target)"
        for endpoint in ("a", "b")
    ]
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"least({', '.join(hashed_endpoints)}) AS choice",
    )
    return candidates.groupBy("node").agg(F.min("choice")["target"].alias("target"))
