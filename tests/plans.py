"""Helpers for reading operator metrics from an executed plan. Collect the DataFrame first to populate them."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def max_shuffled_rows(df: DataFrame, partition_key: str) -> int:
    """Return the maximum number of rows written by any shuffle hash-partitioned on the given key."""
    exchanges = (
        node
        for node in _iter_plan_nodes(df)
        if f"Exchange hashpartitioning({partition_key}#" in node.simpleString(9)
    )
    return max(
        (node.longMetric("shuffleRecordsWritten").value() for node in exchanges),
        default=0,
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the total number of rows output by all Parquet scans."""
    scans = (
        node
        for node in _iter_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(node.longMetric("numOutputRows").value() for node in scans)


def _iter_plan_nodes(df: DataFrame) -> Iterator:
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() != "ReusedExchange":
            yield node
            stack += [node.children().apply(i) for i in range(node.children().size())]
