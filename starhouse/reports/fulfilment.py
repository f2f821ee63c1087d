"""Order fulfilment time reports, derived from the status history.

The history is aggregated to one row per order before it is joined to the orders, so an order with
many status rows does not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    to_date,
    weekday,
)

from starhouse.functions.dates import (
    from_epoch_seconds,
    seconds_between,
    to_epoch_seconds,
)
from starhouse.functions.measures import ratio
from starhouse.functions.stages import (
    PHASES,
    STAGES,
    mean_phase_minutes,
    passed_all_stages,
    phase_seconds,
    stage_times,
)
from starhouse.model.star import StarSchema
from starhouse.model.tables import Attribute, Table
from starhouse.operators.frames import with_group_aggregates
from starhouse.operators.ranking import exact_percentiles
from starhouse.operators.running import SECONDS_BITS, running_total
from starhouse.operators.runs import pair_consecutive_events
from starhouse.sources.scratch import materialize
from starhouse.sources.warehouse import Warehouse

ORDER_TIMINGS = Table(
    "order_timings",
    (
        Attribute("order_id", "string"),
        Attribute("store_id", "string"),
        *(Attribute(name, "timestamp") for name in STAGES.values()),
        *(Attribute(f"{phase}_minutes", "double") for phase in PHASES),
    ),
)


def orders_with_timings(star: StarSchema) -> DataFrame:
    """Return all orders with each stage's earliest timestamp and each phase's duration in seconds, if known."""
    stage_events = star.status_events.filter(col("status").isin(*STAGES))
    stage_timestamps = stage_events.groupBy("order_id").agg(*stage_times())
    return star.orders.join(stage_timestamps, "order_id", "left").withColumns(
        phase_seconds()
    )


def order_timings(star: StarSchema) -> DataFrame:
    """Return one row per order with stage timestamps and phase durations in minutes, which may be negative."""
    minute_cols = {
        f"{phase}_minutes": expr(f"{phase}_seconds / 60") for phase in PHASES
    }
    return (
        orders_with_timings(star).withColumns(minute_cols).select(ORDER_TIMINGS.columns)
    )


def store_order_timings(warehouse: Warehouse, star: StarSchema | None = None) -> None:
    """Overwrite the ``order_timings`` table from ``star``, which defaults to the warehouse itself."""
    warehouse.load(ORDER_TIMINGS, order_timings(star or warehouse))


def mean_times_by_store(star: StarSchema) -> DataFrame:
    """Return each store's mean minutes per phase for orders that completed all stages, fastest store first."""
    totals = _phase_totals(star, "store_id").join(star.stores, "store_id")
    report = totals.select(
        "store_id", "store_name", *mean_phase_minutes(), "total_orders"
    )
    return report.orderBy("avg_total_time_minutes", "store_id")


def mean_times_by_hour(star: StarSchema) -> DataFrame:
    """Return the mean minutes per phase by submission weekday (Monday is 0) and hour."""
    day = weekday("submitted_time").alias("day_of_week")
    hour = F.hour("submitted_time").alias("hour_of_day")
    totals = _phase_totals(star, day, hour)
    return totals.select(
        "day_of_week", "hour_of_day", "total_orders", *mean_phase_minutes()
    )


def percentiles_by_store(star: StarSchema) -> DataFrame:
    """Return the exact p50, p90, p99 and maximum duration per store and phase."""
    percents = {
        "p50_minutes": 50,
        "p90_minutes": 90,
        "p99_minutes": 99,
        "max_minutes": 100,
    }
    phase_cols = [col(f"{phase}_seconds").alias(phase) for phase in PHASES]
    durations = (
        orders_with_timings(star)
        .filter(passed_all_stages())
        .unpivot("store_id", phase_cols, "phase", "seconds")
    )
    percentiles = exact_percentiles(
        durations, ["store_id", "phase"], "seconds", [*percents.values()], SECONDS_BITS
    )
    minute_exprs = [f"p{percent} / 60 AS {name}" for name, percent in percents.items()]
    return percentiles.selectExpr(
        "store_id", "phase", "row_count AS total_orders", *minute_exprs
    )


def peak_open_orders(star: StarSchema) -> DataFrame:
    """Return each store's peak concurrent open orders, when the peak first occurred, and total busy time.

    Each order contributes +1 at submission and -1 at delivery; the running total of these deltas is
    the open order count. Busy time is the sum of the timestamps at which the count returns to zero
    minus the sum of those at which it rises from zero.
    """
    order_deltas = array(
        struct(
            to_epoch_seconds("submitted_time").alias("second"), lit(1).alias("step")
        ),
        struct(
            to_epoch_seconds("delivered_time").alias("second"), lit(-1).alias("step")
        ),
    )
    net_deltas = materialize(
        orders_with_timings(star)
        .filter("delivered_time > submitted_time")
        .select("store_id", inline(order_deltas))
        .groupBy("store_id", "second")
        .agg(F.sum("step").alias("change"), expr("count_if(step = 1) AS opened"))
    )
    timeline = running_total(
        net_deltas, "open", "change", "second", ["store_id"], SECONDS_BITS
    )
    return timeline.groupBy("store_id").agg(
        F.sum("opened").alias("total_orders"),
        F.max("open").alias("peak_open"),
        from_epoch_seconds(expr("max_by(second, struct(open, -second))")).alias(
            "peak_time"
        ),
        expr(
            "sum(IF(open = 0, second, 0) - IF(open = change, second, 0)) / 60 AS busy_minutes"
        ),
    )


def status_transitions(star: StarSchema) -> DataFrame:
    """Return the frequency of each status transition and its mean and maximum duration in minutes."""
    events = (
        star.status_events.groupBy("order_id", "status", "status_timestamp")
        .agg(F.min("arrival").alias("arrival"))
        .join(star.orders, "order_id", "left_semi")
    )
    pairs = pair_consecutive_events(
        events,
        ["order_id"],
        ["status_timestamp", "arrival"],
        to_date("status_timestamp"),
    )
    elapsed_seconds = seconds_between(
        "earlier.status_timestamp", "later.status_timestamp"
    )
    transition_stats = materialize(
        pairs.groupBy(
            expr("earlier.status AS from_status"), expr("later.status AS to_status")
        ).agg(
            count("*").alias("transitions"),
            (F.sum(elapsed_seconds) / 60 / count("*")).alias("avg_minutes"),
            (F.max(elapsed_seconds) / 60).alias("max_minutes"),
        )
    )
    share = ratio("transitions", "departures").alias("share")
    return with_group_aggregates(
        transition_stats, ["from_status"], F.sum("transitions").alias("departures")
    ).select(
        "from_status", "to_status", "transitions", share, "avg_minutes", "max_minutes"
    )


def _phase_totals(star: StarSchema, *keys: str | Column) -> DataFrame:
    phase_sums = [
        F.sum(f"{phase}_seconds").alias(f"{phase}_seconds") for phase in PHASES
    ]
    completed_orders = orders_with_timings(star).filter(passed_all_stages())
    return completed_orders.groupBy(*keys).agg(
        count("*").alias("total_orders"), *phase_sums
    )
