"""Distributed running totals and row numbers for sequences that are too large for one task.

A plain window processes a whole sequence in one task. These operators use a hierarchical prefix sum
instead: the sequence is split into blocks of consecutive positions, a window runs within each block,
and the block totals are accumulated recursively. Positions are unique, so window partition sizes are
bounded regardless of how the positions are distributed. Nothing is sampled or collected, and results
are deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number, shiftright

# A window partition holds at most 2**18 input rows, or 2**23 of the narrower block total rows.
ROW_BLOCK_BITS = 18
TOTAL_BLOCK_BITS = 23

# Enough bits for the number of seconds between any two timestamps with four-digit years.
SECONDS_BITS = 40


def running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    position_col: str,
    by: Sequence[str] = (),
    position_bits: int = 64,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value_col`` within each group, including the current row.

    Args:
        position_col: A non-null integer ordering column that is unique within each group.
        by: Grouping columns, which must not contain nulls.
        position_bits: Maximum number of bits the positions span. Fewer bits need fewer levels of blocks.
    """
    return _accumulate(
        df,
        output_col,
        F.sum(value_col),
        F.sum(value_col),
        position_col,
        by,
        position_bits,
        ROW_BLOCK_BITS,
    )


def number_rows(
    df: DataFrame, output_col: str, position_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group by ascending ``position_col``."""
    return _accumulate(
        df, output_col, row_number(), count("*"), position_col, by, 64, ROW_BLOCK_BITS
    )


def _accumulate(
    df: DataFrame,
    output_col: str,
    running_expr: Column,
    block_total_expr: Column,
    position_col: str,
    by: Sequence[str],
    position_bits: int,
    block_bits: int,
) -> DataFrame:
    window = Window.orderBy(position_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if position_bits <= block_bits:
        return df.withColumn(output_col, running_expr.over(window.partitionBy(*by)))

    block_col = f"_block_{position_bits}"
    total_expr = F.sum("_total")
    df = df.withColumn(block_col, shiftright(position_col, block_bits))
    block_totals = df.groupBy(*by, block_col).agg(block_total_expr.alias("_total"))
    block_totals = _accumulate(
        block_totals,
        "_through",
        total_expr,
        total_expr,
        block_col,
        by,
        position_bits - block_bits,
        TOTAL_BLOCK_BITS,
    )
    offsets = block_totals.selectExpr(*by, block_col, "_through - _total AS _offset")
    if by:
        # Repartition explicitly, or the window could reuse an upstream join's partitioning on the group key alone.
        df = df.repartition(*by, block_col)
    # Every block has an offset, but a left join lets Spark eliminate the join when the output column is unused.
    return (
        df.withColumn(output_col, running_expr.over(window.partitionBy(*by, block_col)))
        .join(offsets, [*by, block_col], "left")
        .withColumn(output_col, expr(f"`{output_col}` + _offset"))
        .drop(block_col, "_offset")
    )
