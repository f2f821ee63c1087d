"""Streaming jobs for orders and order line items."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import month, year

from starhouse.concurrency import run_concurrently
from starhouse.incremental.deliveries import add_new_stores
from starhouse.incremental.journal import require_no_pending_changes
from starhouse.model.feeds import ORDER_FEED, ORDER_ITEM_FEED, POSITION
from starhouse.model.tables import FACT_ORDERS, MONEY_TOTAL
from starhouse.operators.cleaning import parse_valid_rows
from starhouse.operators.keys import find_new_rows, filter_by_key_ranges
from starhouse.operators.ranking import rank_by_count
from starhouse.plans import builds
from starhouse.quality.findings import find_all_violations
from starhouse.reports.items import item_sales
from starhouse.sources.scratch import cached
from starhouse.sources.warehouse import Warehouse, load_time, stamp
from starhouse.streaming.base import StreamJob, deduplicate_stream


class OrderIngest(StreamJob):
    """Appends each incoming order exactly once to the warehouse's ``fact_orders``, which must already exist.

    Orders are deduplicated against the fact table itself. This accounts for batch-loaded orders, catches
    duplicates however late they arrive, and lets a retry of a partially written batch insert only the missing rows.
    The fact table's files are sorted by id, so a batch reads only the Parquet pages that could contain its ids.
    Invalid rows are written to ``quarantine/order_ingest``.
    """

    name = "order_ingest"
    feeds = (ORDER_FEED,)
    stateful = False

    def changes(self, orders: DataFrame) -> DataFrame:
        return orders

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def insert_new_orders() -> None:
            add_new_stores(self.warehouse, batch_df)
            with cached(builds.fact_orders(batch_df)) as orders:
                existing_orders = filter_by_key_ranges(
                    self.warehouse.orders, orders.select("order_id")
                )
                new_orders = find_new_rows(orders, existing_orders, "order_id")
                self.warehouse.append(
                    FACT_ORDERS, stamp(new_orders, FACT_ORDERS, load_time())
                )

        def quarantine_invalid_rows() -> None:
            self.warehouse.quarantine(
                f"{self.name}/batch_id={batch_id}",
                find_all_violations(batch_df, ORDER_FEED),
            )

        require_no_pending_changes(self.warehouse, FACT_ORDERS)
        run_concurrently(self.spark, insert_new_orders, quarantine_invalid_rows)

    def result(self) -> DataFrame:
        return self.warehouse.orders


class DailyStoreRevenue(StreamJob):
    """Maintains order counts and revenue per day, store and tier. Tiers are looked up in ``dim_members``."""

    name = "daily_store_revenue"
    feeds = (ORDER_FEED,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._summary = self._table(
            "summary",
            key="order_date date, store_id string, membership_type string",
            values=f"total_orders bigint, gross_revenue {MONEY_TOTAL}",
        )

    def changes(self, orders: DataFrame) -> DataFrame:
        return deduplicate_stream(
            builds.valid_orders(orders).drop("campaign_id", "subtotal"), ["order_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = batch_df.join(self.warehouse.members, "member_id", "left")
        self._summary.add(
            batch_id,
            orders.selectExpr("*", "1 AS total_orders", "total AS gross_revenue"),
        )

    def result(self) -> DataFrame:
        return self._summary.read()


class MonthlyItemSales(StreamJob):
    """Maintains monthly item counts, revenue and ranks, using the warehouse's orders and calendar.

    Identical line items all count, so the stream needs no deduplication state. A batch reads only the Parquet
    pages of the order fact table that could contain its ids, and re-ranks only the affected months.
    """

    name = "monthly_item_sales"
    feeds = (ORDER_ITEM_FEED,)
    stateful = False

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._summary = self._table(
            "summary",
            key="year int, month int, item_name string",
            values=f"order_count bigint, total_revenue {MONEY_TOTAL}, popularity_rank int",
        )

    def changes(self, lines: DataFrame) -> DataFrame:
        return parse_valid_rows(lines, ORDER_ITEM_FEED).drop(POSITION)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.join(
            filter_by_key_ranges(
                self.warehouse.calendar_orders, batch_df.select("order_id")
            ),
            "order_id",
        )
        month_cols = [
            year("order_date").alias("year"),
            month("order_date").alias("month"),
        ]
        with cached(item_sales(lines, *month_cols, "item_name")) as sales:
            existing_sales = self._summary.read(
                before=batch_id, matching=sales.select("year", "month").distinct()
            )
            totals = self._summary.add_up(
                existing_sales.unionByName(sales, allowMissingColumns=True)
            )
            ranked = rank_by_count(
                totals.drop("popularity_rank"),
                "popularity_rank",
                ["year", "month"],
                "order_count",
            )
            self._summary.upsert(batch_id, ranked)

    def result(self) -> DataFrame:
        return self._summary.read()
