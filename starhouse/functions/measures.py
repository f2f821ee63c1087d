"""Shared aggregates and ratios that keep types and null handling consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, try_divide, when

from starhouse.model.tables import MONEY_TOTAL

# Enough bits for any single signed amount in cents.
CENTS_BITS = 35


def money_sum(amount: str | Column) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_or_zero(amount: str | Column) -> Column:
    """Replace null with 0 and cast to ``MONEY_TOTAL``."""
    return or_zero(amount).cast(MONEY_TOTAL)


def or_zero(column: str | Column) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def cents(amount: str) -> Column:
    """Convert an amount to integer cents."""
    return expr(f"CAST({amount} * 100 AS bigint)")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def average_order_value() -> Column:
    """Return revenue per order. Unlike ``avg``, the denominator includes orders with a null total."""
    return ratio("gross_revenue", "total_orders").alias("average_order_value")


def most_frequent(value_col: str, count_col: str | Column) -> Column:
    """Return an aggregate for the value with the highest count, breaking ties by the smallest value.

    Rows with a null count are ignored.
    """
    count_col = col(count_col) if isinstance(count_col, str) else count_col
    return F.min(when(count_col.isNotNull(), struct(-count_col, value_col)))[value_col]


def _as_double(column: str | Column) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("double")
