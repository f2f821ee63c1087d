"""Erase lapsed members while preserving the revenue from their orders."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from starhouse.incremental.journal import Journal
from starhouse.model.tables import (
    DIM_MEMBER_PREFERENCES,
    DIM_MEMBERS,
    FACT_ORDERS,
    Table,
)
from starhouse.operators.lookup import join_dimension
from starhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def erase_lapsed_member_data(
    warehouse: Warehouse, cutoff: date, run_name: str
) -> dict[str, int]:
    """Delete members whose expiration date and orders all precede ``cutoff``, along with their preferences.

    Their orders are kept as guest orders, and only partitions containing those orders are rewritten. Child
    tables are updated before parents to preserve referential integrity. The journal retains the affected keys;
    rerun under the same name to resume an interrupted run. Quarantined rows, journals of earlier deliveries
    and derived tables are not purged.

    Returns:
        The number of rows deleted or updated, by table.
    """
    recent_orders = warehouse.read(FACT_ORDERS).filter(
        col("order_month") >= cutoff.replace(day=1)
    )
    active_ids = (
        recent_orders.filter(col("order_date") >= cutoff).select("member_id").distinct()
    )
    expired_ids = warehouse.members.filter(col("expiration_date") < cutoff).select(
        "member_id"
    )
    tables = (FACT_ORDERS, DIM_MEMBER_PREFERENCES, DIM_MEMBERS)
    journals = {table: Journal(warehouse, table, run_name) for table in tables}
    lapsed_ids = journals[DIM_MEMBERS].plan(
        "erasure", lambda: expired_ids.join(active_ids, "member_id", "left_anti")
    )

    def flag_lapsed(df: DataFrame) -> DataFrame:
        return join_dimension(
            df, lapsed_ids.withColumn("lapsed", lit(True)), "member_id"
        )

    def plan_erasure(table: Table) -> DataFrame:
        key_columns = [table.key, *table.partition_by]
        return journals[table].plan(
            "erasure",
            lambda: flag_lapsed(warehouse.read(table))
            .filter("lapsed")
            .select(key_columns),
        )

    affected_keys = {table: plan_erasure(table) for table in journals}
    masked_member_id = expr("IF(lapsed, NULL, member_id)")
    journals[FACT_ORDERS].rewrite(
        lambda orders: flag_lapsed(orders).withColumn("member_id", masked_member_id),
        affected_keys[FACT_ORDERS],
    )
    for table in DIM_MEMBER_PREFERENCES, DIM_MEMBERS:
        journals[table].rewrite(
            lambda df: df.join(affected_keys[table], table.key, "left_anti")
        )

    counts = {table.name: keys.count() for table, keys in affected_keys.items()}
    for name, count in counts.items():
        log.info(
            "%s: %d rows %s",
            name,
            count,
            "changed" if name == FACT_ORDERS.name else "deleted",
        )
    return counts
