"""As-of and date range joins, implemented with equi-joins and windows to avoid cross joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, last, lit, sequence, struct

from starhouse.functions.measures import or_zero
from starhouse.operators.frames import union_all

# Dates are encoded as days since 0001-01-01, so any date with a four-digit year fits in 22 bits.
_DAY_BITS = 22


def with_cumulative_totals(
    df: DataFrame,
    daily_measures: DataFrame,
    by: Sequence[str],
    date_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Add each group's cumulative sums of ``measures`` up to and including each row's date.

    The total for a period of any length is then the difference between two rows. Both DataFrames
    must have the ``by`` and ``date_col`` columns. They are aggregated to one row per group and date
    first, so the window partition size depends only on the number of dates.
    """
    requested_dates = df.select(*by, date_col, lit(True).alias("_asked"))
    timeline = (
        union_all([daily_measures.select(*by, date_col, *measures), requested_dates])
        .groupBy(*by, date_col)
        .agg(
            F.max("_asked").alias("_asked"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    window = Window.partitionBy(*by).orderBy(date_col)
    totals = timeline.withColumns(
        {name: or_zero(F.sum(name).over(window)) for name in measures}
    )
    return df.join(totals.filter("_asked").drop("_asked"), [*by, date_col])


def join_as_of(
    df: DataFrame, versions: DataFrame, by: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to its group's latest version on or before the row's date.

    Rows that predate their group's first version are dropped. Both DataFrames should have one row per
    group and date, so that the window partition size depends only on the number of dates.
    """
    attributes = [name for name in versions.columns if name not in (*by, date_col)]
    timeline = union_all(
        [df, versions.select(*by, date_col, struct(*attributes).alias("_version"))]
    )
    is_left_row = col("_version").isNull()
    window = Window.partitionBy(*by).orderBy(date_col, is_left_row)
    return (
        timeline.withColumn("_current", last("_version", ignorenulls=True).over(window))
        .filter(is_left_row & col("_current").isNotNull())
        .select(*df.columns, "_current.*")
    )


def range_join_periods(
    points: DataFrame,
    periods: DataFrame,
    by: Sequence[str],
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to every period in its group that contains its date, with inclusive bounds.

    Each period is split into dyadic intervals: aligned bins of 1, 2, 4, ... days, at most two of each size.
    A date falls in exactly one bin of each size, so an equi-join on the bin finds every match once with no
    false positives. The cost scales with the output size, even for periods that span centuries.
    """
    levels = explode(sequence(lit(0), lit(_DAY_BITS)))
    point_bins = points.withColumn("_level", levels).withColumn(
        "_run", expr(f"shiftright({_day_number(date_col)}, _level)")
    )
    # Of the bins fully inside the period, only the first and last can be left uncovered by the next level.
    boundary_bins = expr(
        "explode(array(IF(_first % 2 = 1, _first, NULL), IF(_last % 2 = 0, _last, NULL)))"
    )
    period_bins = (
        periods.withColumn("_level", levels)
        .withColumn(
            "_first", expr(f"shiftright({_day_number(start_col)} - 1, _level) + 1")
        )
        .withColumn(
            "_last", expr(f"shiftright({_day_number(end_col)} + 1, _level) - 1")
        )
        .filter("_first <= _last")
        .withColumn("_run", boundary_bins)
        .drop("_first", "_last")
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it would broadcast gigabytes.
    return point_bins.join(period_bins.hint("merge"), [*by, "_level", "_run"]).drop(
        "_level", "_run"
    )


def _day_number(date_col: str) -> str:
    return f"datediff(`{date_col}`, DATE '0001-01-01')"
