"""Dry runs of incremental loads against a directory of Parquet feeds.

Each job loads the relevant tables into a temporary warehouse, applies the directory's next delivery,
and returns the resulting rows annotated with how the delivery affected them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starhouse.concurrency import run_concurrently
from starhouse.incremental import (
    admission,
    deliveries,
    erasure,
    revenue_summary,
    tier_history,
    timings,
)
from starhouse.incremental.deliveries import Delivery, with_change_type
from starhouse.model.feeds import (
    DELTA_FEEDS,
    MEMBER_DELTA_FEED,
    ORDER_DELTA_FEED,
    ORDER_ITEM_DELTA_FEED,
    ORDER_STATUS_DELTA_FEED,
    Feed,
)
from starhouse.model.tables import (
    AMOUNT_COLUMNS,
    DIM_MEMBER_PREFERENCES,
    DIM_MEMBERS,
    FACT_ORDER_ITEMS,
    FACT_ORDER_STATUS,
    FACT_ORDERS,
    Table,
)
from starhouse.operators.frames import union_all
from starhouse.plans.loads import load_tables, create_temp_warehouse
from starhouse.plans.refresh import full_refresh
from starhouse.reports.fulfilment import ORDER_TIMINGS, store_order_timings
from starhouse.sources import files
from starhouse.sources.feeds import empty_feeds, parquet_feeds
from starhouse.sources.warehouse import Warehouse


def merge_new_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Insert new orders and return the order fact table, with ``origin`` marking the inserted rows."""
    warehouse, delivery = _prepare_warehouse_and_delivery(
        spark, feed_dir, FACT_ORDERS, ORDER_DELTA_FEED
    )
    inserted = deliveries.insert_new_orders(warehouse, delivery).selectExpr(
        "order_id", "'inserted' AS origin"
    )
    return warehouse.orders.join(inserted, "order_id", "left").fillna(
        "stored", ["origin"]
    )


def upsert_order_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Upsert new, late-arriving and corrected orders and return the month-partitioned order fact table."""
    warehouse, delivery = _prepare_warehouse_and_delivery(
        spark, feed_dir, FACT_ORDERS, ORDER_DELTA_FEED
    )
    changes = deliveries.upsert_orders(warehouse, delivery)
    return with_change_type(
        warehouse.read(FACT_ORDERS).drop(*FACT_ORDERS.audit), changes, "order_id"
    )


def upsert_members(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Upsert new and changed members (SCD Type 1) and return the member dimension."""
    warehouse, delivery = _prepare_warehouse_and_delivery(
        spark, feed_dir, DIM_MEMBERS, MEMBER_DELTA_FEED
    )
    changes = deliveries.upsert_members(warehouse, delivery)
    return with_change_type(warehouse.members, changes, "member_id")


def append_order_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Append the incoming order lines and return all lines with item names. Existing ids are preserved."""
    warehouse, delivery = _prepare_warehouse_and_delivery(
        spark, feed_dir, FACT_ORDER_ITEMS, ORDER_ITEM_DELTA_FEED
    )
    first_new_id = (
        deliveries.append_order_lines(warehouse, delivery)
        .agg(F.min("order_item_id"))
        .scalar()
    )
    is_appended = coalesce(col("order_item_id") >= first_new_id, lit(False)).alias(
        "appended"
    )
    lines = warehouse.order_items.join(warehouse.items, "item_id")
    return lines.select(
        "order_item_id", "order_id", "item_id", "item_name", "price", is_appended
    )


def update_revenue_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Incrementally apply order corrections to the monthly revenue summary and return it."""
    warehouse, delivery = _prepare_warehouse_and_delivery(
        spark, feed_dir, FACT_ORDERS, ORDER_DELTA_FEED
    )
    revenue_summary.build(warehouse)
    revenue_summary.update(
        warehouse, delivery, deliveries.upsert_orders(warehouse, delivery)
    )
    return revenue_summary.read(warehouse)


def member_tier_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merge the incoming membership terms and return each member's tier validity periods."""
    warehouse, delivery = _prepare_warehouse_and_delivery(
        spark, feed_dir, DIM_MEMBERS, MEMBER_DELTA_FEED
    )
    tier_history.build(warehouse)
    tier_history.merge(warehouse, delivery)
    return tier_history.read(warehouse)


def infer_missing_members(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Insert placeholders for unknown members, upsert the incoming members, and return the member dimension."""
    warehouse = create_temp_warehouse(spark, feed_dir, DIM_MEMBERS, FACT_ORDERS)
    placeholders = deliveries.infer_members(warehouse, "inference").selectExpr(
        "member_id", "true AS was_unknown"
    )
    deliveries.upsert_members(
        warehouse, _read_delivery(spark, feed_dir, MEMBER_DELTA_FEED)
    )
    order_counts = warehouse.orders.groupBy("member_id").count()
    return (
        warehouse.members.join(placeholders, "member_id", "left")
        .join(order_counts, "member_id", "left")
        .selectExpr(
            *DIM_MEMBERS.columns,
            "CASE WHEN join_date IS NULL THEN 'inferred' WHEN was_unknown THEN 'resolved' ELSE 'delivered' END AS origin",
            "coalesce(count, 0) AS total_orders",
        )
    )


def update_order_timings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Incrementally update the order timings from incoming orders and statuses and return the result."""
    warehouse = create_temp_warehouse(spark, feed_dir, FACT_ORDERS, FACT_ORDER_STATUS)
    store_order_timings(warehouse)
    inserted_dfs = run_concurrently(
        spark,
        lambda: deliveries.insert_new_orders(
            warehouse, _read_delivery(spark, feed_dir, ORDER_DELTA_FEED)
        ),
        lambda: deliveries.append_statuses(
            warehouse, _read_delivery(spark, feed_dir, ORDER_STATUS_DELTA_FEED)
        ),
    )
    changes = timings.update(warehouse, "next", *inserted_dfs)
    last_status_ids = (
        warehouse.table(FACT_ORDER_STATUS)
        .groupBy("order_id")
        .agg(F.max("status_id").alias("last_status_id"))
    )
    return with_change_type(warehouse.table(ORDER_TIMINGS), changes, "order_id").join(
        last_status_ids, "order_id", "left"
    )


def warehouse_incremental_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Apply all delta feeds after a full refresh and report the rows added and orphans released per table."""
    warehouse = _build_refreshed_warehouse(spark, feed_dir)
    read_feed = parquet_feeds(spark, feed_dir)
    read_empty_feed = empty_feeds(spark)

    def read_delta_feed(feed: Feed) -> DataFrame:
        return (
            read_feed(DELTA_FEEDS[feed])
            if feed in DELTA_FEEDS
            else read_empty_feed(feed)
        )

    return admission.delivery_report(
        warehouse, admission.apply_delivery(warehouse, "next", read_delta_feed)
    )


def reload_repaired_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Apply the repair feed and return the outcome for each row quarantined by a full refresh."""
    repairs = spark.read.parquet(files.join(feed_dir, "repair_feed.parquet"))
    return admission.apply_repairs(
        _build_refreshed_warehouse(spark, feed_dir), "repairs", repairs
    )


def erase_lapsed_members(
    spark: SparkSession, feed_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return members, preferences and orders after a full refresh and erasure of members lapsed by ``cutoff``."""
    warehouse = _build_refreshed_warehouse(spark, feed_dir)
    erasure.erase_lapsed_member_data(warehouse, cutoff, "erasure")
    return union_all(
        warehouse.table(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.key}) AS row_key",
            "member_id",
            f"{AMOUNT_COLUMNS.get(table, 'NULL')} AS total",
        )
        for table in (FACT_ORDERS, DIM_MEMBER_PREFERENCES, DIM_MEMBERS)
    )


def _build_refreshed_warehouse(spark: SparkSession, feed_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    full_refresh(warehouse, parquet_feeds(spark, feed_dir))
    return warehouse


def _read_delivery(spark: SparkSession, feed_dir: str, feed: Feed) -> Delivery:
    return Delivery(feed.name, parquet_feeds(spark, feed_dir)(feed))


def _prepare_warehouse_and_delivery(
    spark: SparkSession, feed_dir: str, table: Table, feed: Feed
) -> tuple[Warehouse, Delivery]:
    warehouse = Warehouse.temporary(spark)
    read_feed = parquet_feeds(spark, feed_dir)
    load_tables(warehouse, read_feed, [table])
    return warehouse, _read_delivery(spark, feed_dir, feed)
