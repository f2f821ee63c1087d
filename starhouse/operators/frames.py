"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals without starting a Python worker."""
    columns = [lit(value).alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(columns)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe equality, keeping the join key columns from ``left``.

    Spark does not reuse partitioning between this join and adjacent operators, so adaptive query execution
    (AQE) can always split a skewed key. This makes it safe to use next to an aggregation on the same key.
    """
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, without sending a whole group to one task as a window would.

    ``df`` is read twice, so materialise it first if it is expensive to compute.
    """
    aggregated = df.groupBy(*by).agg(*aggregates)
    if by:
        return join_null_safe(df, aggregated, by, "left")
    return df.withColumns(
        {name: aggregated.select(name).scalar() for name in aggregated.columns}
    )
