"""The warehouse's reporting date range."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``start`` to ``end``; empty if ``end`` is before ``start``."""

    start: date
    end: date

    @property
    def days(self) -> int:
        return max((self.end - self.start).days + 1, 0)

    def covers(self, column: str) -> Column:
        """Return a range predicate for dates in the calendar. Unlike a join, it can be pushed down to the scan."""
        return expr(
            f"{column} >= DATE '{self.start}' AND {column} <= DATE '{self.end}'"
        )


DEFAULT_CALENDAR = Calendar(date(2020, 1, 1), date(2025, 12, 31))
