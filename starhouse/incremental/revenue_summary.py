"""An incrementally maintained aggregate table of revenue by month, store and campaign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starhouse.functions.measures import average_order_value
from starhouse.incremental.deliveries import Delivery
from starhouse.incremental.journal import (
    Journal,
    inherit_changes,
    require_no_pending_changes,
)
from starhouse.model.tables import FACT_ORDERS, MONEY_TOTAL, Attribute, Table
from starhouse.sources.warehouse import Warehouse

# priced_orders counts orders with a non-null total. It distinguishes zero revenue from unknown revenue
# after a group's last priced order has been retracted.
REVENUE_SUMMARY = Table(
    "revenue_summary",
    (
        Attribute("order_month", "date"),
        Attribute("store_id", "string"),
        Attribute("campaign_id", "string"),
        Attribute("total_orders", "bigint"),
        Attribute("priced_orders", "bigint"),
        Attribute("revenue", MONEY_TOTAL),
    ),
    partition_by=("order_month",),
)

_GROUP_KEYS = ["order_month", "store_id", "campaign_id"]
_MEASURES = ["total_orders", "priced_orders", "revenue"]


def build(warehouse: Warehouse) -> None:
    """Rebuild the summary from all stored orders."""
    require_no_pending_changes(warehouse, FACT_ORDERS)
    warehouse.load(
        REVENUE_SUMMARY, _sum_measures(_signed_measures(warehouse.orders, sign=1))
    )
    inherit_changes(warehouse, REVENUE_SUMMARY, source=FACT_ORDERS)


def update(warehouse: Warehouse, delivery: Delivery, changes: DataFrame) -> None:
    """Retract the changed orders' old values and add their new ones, without reading the fact table.

    Args:
        changes: The result of ``upsert_orders`` or ``insert_new_orders`` for the delivery.
    """
    adjustments = _signed_measures(changes, sign=1)
    if "before" in changes.columns:
        adjustments = adjustments.unionByName(
            _signed_measures(
                changes.filter("before IS NOT NULL").select("before.*"), sign=-1
            )
        )
    journal = Journal(warehouse, REVENUE_SUMMARY, delivery.name)
    deltas = journal.plan("update", lambda: _sum_measures(adjustments))
    journal.rewrite(
        lambda existing: _sum_measures(existing.unionByName(deltas)).filter(
            "total_orders > 0"
        ),
        partitions=deltas.select("order_month"),
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return the order count, gross revenue and average order value for each non-empty group."""
    summary = warehouse.table(REVENUE_SUMMARY)
    summary = summary.withColumn(
        "gross_revenue", expr("IF(priced_orders > 0, revenue, NULL)")
    )
    return summary.select(
        *_GROUP_KEYS, "total_orders", "gross_revenue", average_order_value()
    )


def _signed_measures(orders: DataFrame, sign: int) -> DataFrame:
    return orders.selectExpr(
        "trunc(order_date, 'month') AS order_month",
        "store_id",
        "campaign_id",
        f"{sign} AS total_orders",
        f"IF(total IS NULL, 0, {sign}) AS priced_orders",
        f"{sign} * coalesce(total, 0) AS revenue",
    )


def _sum_measures(df: DataFrame) -> DataFrame:
    return df.groupBy(_GROUP_KEYS).agg(*(F.sum(name).alias(name) for name in _MEASURES))
