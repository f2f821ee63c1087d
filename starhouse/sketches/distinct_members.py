"""Estimate distinct ordering members from stored HyperLogLog sketches, which are mergeable unlike distinct counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from starhouse.functions.dates import month_start
from starhouse.model.star import StarSchema
from starhouse.model.tables import Attribute, Table
from starhouse.sources.warehouse import Warehouse

# 2**14 registers: at most 16 kB per sketch, for a standard error below 1%.
REGISTER_BITS = 14

MEMBER_SKETCHES = Table(
    "member_sketches",
    (
        Attribute("store_id", "string"),
        Attribute("order_month", "date"),
        Attribute("total_orders", "bigint"),
        Attribute("members", "binary"),
    ),
)


def member_sketches(star: StarSchema) -> DataFrame:
    """Return the order count and an HLL sketch of member IDs per store and month, excluding null member IDs."""
    return (
        star.calendar_orders.filter("member_id IS NOT NULL")
        .groupBy("store_id", month_start("order_date").alias("order_month"))
        .agg(
            count("*").alias("total_orders"),
            hll_sketch_agg("member_id", REGISTER_BITS).alias("members"),
        )
    )


def store_member_sketches(warehouse: Warehouse, star: StarSchema | None = None) -> None:
    """Overwrite the ``member_sketches`` table from ``star``, which defaults to the warehouse itself."""
    warehouse.overwrite(MEMBER_SKETCHES, member_sketches(star or warehouse))


def member_estimates(warehouse: Warehouse) -> DataFrame:
    """Merge the stored sketches into estimates by store, month, both and overall. Null keys mark rolled-up totals."""
    sketches = warehouse.table(MEMBER_SKETCHES)
    return sketches.cube("store_id", "order_month").agg(
        F.sum("total_orders").alias("total_orders"),
        hll_sketch_estimate(hll_union_agg("members")).alias("members_estimate"),
    )
