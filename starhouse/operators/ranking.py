"""Ranks and percentiles within groups of any size.

These operators rank a group's distinct values rather than its rows, so large groups and heavily
tied values do not concentrate rows in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    lit,
)

from starhouse.operators.frames import join_null_safe, union_all, with_group_aggregates
from starhouse.operators.running import running_total
from starhouse.sources.scratch import materialize


def top_and_bottom(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    k: int,
    label: str,
    top: str,
    bottom: str,
) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` rows of each group by ``measure``, including ties.

    Adds ``rank``, which leaves gaps after ties, and the column ``label``, which holds ``top`` or
    ``bottom``. A row can appear under both labels. Nulls sort as the largest value. ``df`` is
    read twice, so materialise it first if it is expensive to compute.
    """
    value_counts = df.groupBy(*by, measure).agg(count("*").alias("_rows"))

    def rank_first_k(label_value: str, order: Column) -> DataFrame:
        # Spark applies this limit before the shuffle, so each task emits at most k values per group.
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(order))
        first_k = value_counts.withColumn("_place", row_number).filter(f"_place <= {k}")
        return first_k.select(
            *by, measure, lit(label_value).alias(label), _rank(by, order).alias("rank")
        )

    ranks = union_all(
        [
            rank_first_k(top, desc_nulls_first(measure)),
            rank_first_k(bottom, asc_nulls_last(measure)),
        ]
    )
    return join_null_safe(df, ranks.filter(f"rank <= {k}"), [*by, measure])


def rank_by_count(
    df: DataFrame, output_col: str, by: Sequence[str], count_col: str
) -> DataFrame:
    """Add ``output_col``, the rank within each group by descending ``count_col``, with gaps after ties.

    Counts that sum to n have fewer than sqrt(2n) distinct values, which bounds the window partition size.
    """
    value_counts = df.groupBy(*by, count_col).agg(count("*").alias("_rows"))
    ranks = value_counts.select(
        *by, count_col, _rank(by, desc(count_col)).alias(output_col)
    )
    return join_null_safe(df, ranks, [*by, count_col])


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    value_bits: int = 64,
) -> DataFrame:
    """Compute ``row_count`` and a column ``pP`` for each percentile P, per group.

    Uses the nearest-rank method: ``pP`` is the smallest value with at least P percent of the group's rows
    at or below it. Values must be integers spanning at most ``value_bits`` bits. Neither ``value_col``
    nor the ``by`` columns may contain nulls.
    """
    histogram = materialize(df.groupBy(*by, value_col).agg(count("*").alias("_rows")))
    with_row_count = with_group_aggregates(
        histogram, by, F.sum("_rows").alias("row_count")
    )
    cumulative = running_total(
        with_row_count, "_rows_so_far", "_rows", value_col, by, value_bits
    )
    percentile_exprs = [
        expr(
            f"min(`{value_col}`) FILTER (WHERE _rows_so_far * 100 >= row_count * {percentile}) AS p{percentile}"
        )
        for percentile in percentiles
    ]
    return cumulative.groupBy(*by, "row_count").agg(*percentile_exprs)


def _rank(by: Sequence[str], order: Column) -> Column:
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy(order))
    return (cumulative_count - col("_rows") + 1).cast("int")
