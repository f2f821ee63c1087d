"""Cluster stores into trade areas by customer overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starhouse.functions.measures import money_or_zero, or_zero
from starhouse.model.star import StarSchema
from starhouse.model.tables import DEFAULT_KEY
from starhouse.operators.components import connected_components
from starhouse.operators.frames import with_group_aggregates
from starhouse.operators.overlaps import find_jaccard_edges
from starhouse.reports.revenue import order_totals
from starhouse.sources.scratch import materialize


def store_customers(star: StarSchema) -> DataFrame:
    """Materialize the distinct (store, member) pairs in orders, excluding the default store and unknown members."""
    store_members = (
        star.orders.filter(col("store_id") != DEFAULT_KEY)
        .select("store_id", "member_id")
        .distinct()
    )
    return materialize(
        store_members.join(star.members, "member_id", "left_semi").select(
            "store_id", "member_id"
        )
    )


def trade_areas(star: StarSchema, one_in: int = 5) -> DataFrame:
    """Return each non-default store with its customer count and its trade area's id, size and revenue.

    Two stores share an edge if the Jaccard similarity of their customer sets is at least
    ``1 / one_in``. Each connected component is a trade area.
    """
    customers = store_customers(star)
    stores = star.stores.filter(col("store_id") != DEFAULT_KEY).select("store_id")
    areas = connected_components(stores, find_jaccard_edges(customers, one_in))
    areas = areas.toDF("store_id", "area_id", "area_stores")
    store_metrics = materialize(
        areas.join(order_totals(star.orders, "store_id"), "store_id", "left")
        .join(customers.groupBy("store_id").count(), "store_id", "left")
        .select(*areas.columns, or_zero("count").alias("customers"), "gross_revenue")
    )
    area_revenue = money_or_zero(F.sum("gross_revenue")).alias("area_revenue")
    return with_group_aggregates(store_metrics, ["area_id"], area_revenue).drop(
        "gross_revenue"
    )
