"""Streaming jobs for order status events, which can be late, duplicated and out of order.

The per-order state consists of min, max and count aggregates. These are independent of arrival order,
and Spark partially aggregates them before the shuffle, so hot keys need no skew handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct, when, window

from starhouse.concurrency import run_concurrently
from starhouse.functions.stages import (
    PHASES,
    earliest_status_time,
    mean_phase_minutes,
    passed_all_stages,
    phase_seconds,
    stage_times,
)
from starhouse.model.feeds import ORDER_FEED, ORDER_STATUS_FEED, POSITION
from starhouse.model.tables import DEFAULT_KEY
from starhouse.operators.cleaning import parse_valid_rows
from starhouse.operators.frames import union_all
from starhouse.plans import builds
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming.base import StreamJob, deduplicate_stream

WINDOW_LENGTH = "60 minutes"
WINDOW_STEP = "30 minutes"
DELIVERY_SLA = "60 minutes"


class CurrentOrderStatus(StreamJob):
    """Maintains each order's latest status by event time, so a late event never overwrites a newer one."""

    name = "current_order_status"
    feeds = (ORDER_STATUS_FEED,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._orders = self._table(
            "orders",
            key="order_id string",
            values="status string, status_timestamp timestamp_ntz, first_timestamp timestamp_ntz, status_rows bigint",
        )

    def changes(self, statuses: DataFrame) -> DataFrame:
        return (
            parse_valid_rows(statuses, ORDER_STATUS_FEED)
            .groupBy("order_id")
            .agg(
                max_by("status", struct("status_timestamp", POSITION)).alias("status"),
                F.max("status_timestamp").alias("status_timestamp"),
                F.min("status_timestamp").alias("first_timestamp"),
                count("*").alias("status_rows"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._orders.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._orders.read()


class StatusWindowCounts(StreamJob):
    """Counts deduplicated status events per sliding event-time window."""

    name = "status_window_counts"
    feeds = (ORDER_STATUS_FEED,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._counts = self._table(
            "counts",
            key="window_start timestamp_ntz, window_end timestamp_ntz, status string",
            values="event_count bigint",
        )

    def changes(self, statuses: DataFrame) -> DataFrame:
        return deduplicate_stream(
            parse_valid_rows(statuses, ORDER_STATUS_FEED), ORDER_STATUS_FEED.columns
        ).drop("order_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        windowed = batch_df.select(
            window("status_timestamp", WINDOW_LENGTH, WINDOW_STEP), "status"
        )
        events = windowed.selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "status",
            "1 AS event_count",
        )
        self._counts.add(batch_id, events)

    def result(self) -> DataFrame:
        return self._counts.read()


class OverdueOrders(StreamJob):
    """Raises an alert for each order that is neither delivered nor cancelled within the delivery SLA.

    A watch list tracks the orders that are not known to have met their deadline. An entry becomes an
    alert when the maximum event time across all orders passes that deadline, and is updated or deleted
    when late events change the outcome.
    """

    name = "overdue_orders"
    feeds = (ORDER_STATUS_FEED,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._watch_list = self._table(
            "watch_list",
            key="order_id string",
            values="submitted_time timestamp_ntz, deadline timestamp_ntz, delivered_time timestamp_ntz, alert string",
        )

    def changes(self, statuses: DataFrame) -> DataFrame:
        # The rollup's grand total row keeps the global maximum event time in state across batches.
        return (
            parse_valid_rows(statuses, ORDER_STATUS_FEED)
            .rollup("order_id")
            .agg(
                earliest_status_time("Submitted").alias("submitted_time"),
                earliest_status_time("Delivered").alias("delivered_time"),
                earliest_status_time("Cancelled").alias("cancelled_time"),
                F.max("status_timestamp").alias("latest_time"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        max_event_time = batch_df.agg(F.max("latest_time")).scalar()
        updated_orders = batch_df.filter(
            "order_id IS NOT NULL AND submitted_time IS NOT NULL"
        ).withColumn("deadline", expr(f"submitted_time + INTERVAL {DELIVERY_SLA}"))
        within_sla = expr(
            "coalesce(least(delivered_time, cancelled_time) <= deadline, false)"
        )
        existing_entries = self._watch_list.read(before=batch_id)
        pending_entries = existing_entries.filter("alert IS NULL").join(
            updated_orders, "order_id", "left_anti"
        )
        alert_type = expr(
            "IF(delivered_time IS NULL, 'not_delivered', 'delivered_late')"
        )
        entries = union_all([updated_orders.filter(~within_sla), pending_entries])
        self._watch_list.upsert(
            batch_id,
            entries.withColumn(
                "alert", when(col("deadline") < max_event_time, alert_type)
            ),
            removed=existing_entries.join(
                updated_orders.filter(within_sla), "order_id", "left_semi"
            ),
        )

    def result(self) -> DataFrame:
        return self._watch_list.read().filter("alert IS NOT NULL")


class StoreFulfilmentTimes(StreamJob):
    """Maintains each store's mean minutes per phase by combining the order and status streams.

    The streams are unioned and aggregated by order rather than joined, so either may arrive first and
    the state is one row per order. When a late row changes an order that was already counted, its
    previous durations are retracted from the store's totals and the new ones are added.
    """

    name = "store_fulfilment_times"
    feeds = (ORDER_FEED, ORDER_STATUS_FEED)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        duration_ddl = ", ".join(f"{phase}_seconds bigint" for phase in PHASES)
        self._counted = self._table(
            "counted_orders",
            key="order_id string",
            values=f"store_id string, {duration_ddl}",
        )
        self._stores = self._table(
            "stores",
            key="store_id string",
            values=f"total_orders bigint, {duration_ddl}, mentions bigint",
        )

    def changes(self, orders: DataFrame, statuses: DataFrame) -> DataFrame:
        valid_orders = builds.valid_orders(orders).select(
            "order_id", "store_id", POSITION
        )
        # Any explicit reference to the default store changes its name. These rows are grouped under a null order id.
        default_store_refs = orders.filter(col("store_id") == DEFAULT_KEY).select(
            "store_id", POSITION
        )
        events = parse_valid_rows(statuses, ORDER_STATUS_FEED).drop(POSITION)
        by_order = union_all([valid_orders, default_store_refs, events]).groupBy(
            "order_id"
        )
        order_state = by_order.agg(
            min_by("store_id", POSITION).alias("store_id"), *stage_times()
        )
        return order_state.filter(
            col("store_id").isNotNull()
            & (passed_all_stages() | col("order_id").isNull())
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        completed = batch_df.filter("order_id IS NOT NULL").withColumns(phase_seconds())
        superseded = self._counted.read(
            before=batch_id, matching=completed.select("order_id")
        )
        default_store_refs = batch_df.filter("order_id IS NULL").selectExpr(
            "store_id", "1 AS mentions"
        )
        deltas = union_all(
            [
                _signed_durations(completed, 1),
                _signed_durations(superseded, -1),
                default_store_refs,
            ]
        )
        run_concurrently(
            self.spark,
            lambda: self._counted.upsert(batch_id, completed),
            lambda: self._stores.add(batch_id, deltas),
        )

    def result(self) -> DataFrame:
        store_name = builds.store_name(
            expr(f"store_id <> '{DEFAULT_KEY}' OR mentions > 0")
        ).alias("store_name")
        stores = self._stores.read().filter("total_orders > 0")
        return stores.select(
            "store_id", store_name, *mean_phase_minutes(), "total_orders"
        )


def _signed_durations(orders: DataFrame, sign: int) -> DataFrame:
    duration_exprs = [
        f"{sign} * {phase}_seconds AS {phase}_seconds" for phase in PHASES
    ]
    return orders.selectExpr("store_id", f"{sign} AS total_orders", *duration_exprs)
