"""Date and timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    expr,
    lit,
    month,
    rpad,
    sequence,
    transform,
    trunc,
    year,
)

MONTH_NAME_WIDTH = len("September")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def month_start(date_col: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def months_apart(start_col: str, end_col: str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return expr(
        f"(year({end_col}) - year({start_col})) * 12 + month({end_col}) - month({start_col})"
    )


def month_range(start_col: str, end_col: str) -> Column:
    """Return an array of the months between two month-start dates, inclusive."""
    offsets = sequence(lit(0), months_apart(start_col, end_col))
    return transform(offsets, lambda offset: add_months(start_col, offset))


def month_columns(date_col: str) -> list[Column]:
    """Return ``year``, ``month`` and the English ``month_name``, right-padded with spaces to align reports."""
    month_name = rpad(date_format(date_col, "MMMM"), MONTH_NAME_WIDTH, " ")
    return [
        year(date_col).alias("year"),
        month(date_col).alias("month"),
        month_name.alias("month_name"),
    ]


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the signed number of whole seconds between two ``timestamp_ntz`` columns."""
    return expr(f"CAST({end_col} - {start_col} AS bigint)")


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to seconds since the Unix epoch."""
    return seconds_between(_EPOCH, timestamp_col)


def from_epoch_seconds(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``; the inverse of ``to_epoch_seconds``."""
    return expr(_EPOCH) + epoch_seconds.cast("interval second")
