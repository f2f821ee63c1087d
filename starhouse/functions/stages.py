"""Order lifecycle stages and the durations of the phases between them."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starhouse.functions.dates import seconds_between

# Maps each status in the normal flow (matched exactly) to its timestamp column.
STAGES = {
    "Submitted": "submitted_time",
    "In Progress": "in_progress_time",
    "Delivered": "delivered_time",
}

PHASES = {
    "processing": ("submitted_time", "in_progress_time"),
    "delivery": ("in_progress_time", "delivered_time"),
    "total": ("submitted_time", "delivered_time"),
}


def earliest_status_time(status: str) -> Column:
    """Return an aggregate for the earliest timestamp of a status, so duplicate events have no effect."""
    return expr(f"min(IF(status = '{status}', status_timestamp, NULL))")


def stage_times() -> list[Column]:
    """Return aggregates that pivot a status history into one timestamp column per stage."""
    return [
        earliest_status_time(status).alias(column) for status, column in STAGES.items()
    ]


def passed_all_stages() -> Column:
    """Check whether an order has a timestamp for every stage, regardless of sequence."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in STAGES.values()))


def phase_seconds() -> dict[str, Column]:
    """Return the signed duration of each phase, keyed by the column name ``<phase>_seconds``."""
    return {
        f"{phase}_seconds": seconds_between(*bounds) for phase, bounds in PHASES.items()
    }


def mean_phase_minutes() -> list[Column]:
    """Compute each phase's mean duration in minutes from its summed seconds and ``total_orders``.

    Integer seconds sum exactly, so the means do not depend on row order.
    """
    return [
        expr(f"{phase}_seconds / 60 / total_orders AS avg_{phase}_time_minutes")
        for phase in PHASES
    ]
