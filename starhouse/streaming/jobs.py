"""Backfills that replay a folder of Parquet feeds through each streaming job into a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.model.tables import DIM_DATES, DIM_MEMBERS, FACT_ORDERS
from starhouse.plans.loads import load_tables, create_temp_warehouse
from starhouse.sources.feeds import empty_feeds, parquet_feeds
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming import orders, statuses
from starhouse.streaming.base import replay


def stream_order_ingest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream orders into the order fact table, loading each order exactly once."""
    warehouse = Warehouse.temporary(spark)
    load_tables(warehouse, empty_feeds(spark), [FACT_ORDERS])
    return replay(orders.OrderIngest(warehouse), parquet_feeds(spark, feed_dir))


def stream_daily_store_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Aggregate daily revenue by store and membership tier as orders arrive."""
    warehouse = create_temp_warehouse(spark, feed_dir, DIM_MEMBERS)
    return replay(orders.DailyStoreRevenue(warehouse), parquet_feeds(spark, feed_dir))


def stream_monthly_item_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Update monthly item counts, revenue and popularity ranks as order lines arrive."""
    warehouse = create_temp_warehouse(spark, feed_dir, FACT_ORDERS, DIM_DATES)
    return replay(orders.MonthlyItemSales(warehouse), parquet_feeds(spark, feed_dir))


def stream_current_order_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Track each order's current status from out-of-order status events."""
    return replay(
        statuses.CurrentOrderStatus(Warehouse.temporary(spark)),
        parquet_feeds(spark, feed_dir),
    )


def stream_store_fulfilment_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Update each store's mean fulfilment times from the order and status streams."""
    return replay(
        statuses.StoreFulfilmentTimes(Warehouse.temporary(spark)),
        parquet_feeds(spark, feed_dir),
    )


def stream_status_window_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Measure order throughput by counting status events in one-hour sliding event-time windows."""
    return replay(
        statuses.StatusWindowCounts(Warehouse.temporary(spark)),
        parquet_feeds(spark, feed_dir),
    )


def stream_overdue_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return an alert for each order that is not delivered within an hour of submission."""
    return replay(
        statuses.OverdueOrders(Warehouse.temporary(spark)),
        parquet_feeds(spark, feed_dir),
    )
