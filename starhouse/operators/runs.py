"""Operators on consecutive rows in ordered sequences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, lag, last, row_number, struct


def assign_run_ids(
    df: DataFrame, output_col: str, by: Sequence[str], order: str, value: str
) -> DataFrame:
    """Add ``output_col``, a 1-based id for each run of consecutive rows with the same ``value`` in a group.

    The comparison is null-safe. Each group is a single window partition, so it should be small, such as
    a daily or monthly series.
    """
    window = Window.partitionBy(*by).orderBy(order)
    is_run_start = (row_number().over(window) == 1) | ~lag(value).over(
        window
    ).eqNullSafe(col(value))
    with_run_ids = df.withColumn("_starts", is_run_start).withColumn(
        output_col, count_if("_starts").over(window)
    )
    return with_run_ids.withColumn(output_col, col(output_col).cast("int")).drop(
        "_starts"
    )


def pair_consecutive_events(
    events: DataFrame, by: Sequence[str], order: Sequence[str], block_expr: Column
) -> DataFrame:
    """Return each pair of consecutive events in a group as the structs ``earlier`` and ``later``.

    ``block_expr`` splits long sequences into small blocks that are distributed across tasks, and must be
    non-decreasing in ``order``. Events are first paired within each block. Only one row per block enters
    the group-wide window, which pairs the last event of one block with the first event of the next.
    """
    event = struct([name for name in events.columns if name not in by])
    block_window = Window.partitionBy(*by, "_block").orderBy(*order)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Repartition explicitly, or the window could reuse an upstream join's partitioning on the group key alone.
    partitioned = events.withColumn("_block", block_expr).repartition(*by, "_block")
    block_pairs = partitioned.select(
        *by,
        "_block",
        lag(event).over(block_window).alias("earlier"),
        event.alias("later"),
        last(event).over(full_block_window).alias("_end"),
    )
    previous_block_end = lag("_end").over(Window.partitionBy(*by).orderBy("_block"))
    boundary_pairs = block_pairs.filter("earlier IS NULL").withColumn(
        "earlier", previous_block_end
    )
    return (
        block_pairs.unionByName(boundary_pairs)
        .filter("earlier IS NOT NULL")
        .select(*by, "earlier", "later")
    )
