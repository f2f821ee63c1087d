"""Apply an incremental delivery of any feed to the stored star schema.

Every job quarantines the delivery's invalid rows under ``quarantine/deliveries/<name>`` and returns
the rows it inserted or updated. As in a regular load, foreign keys are not validated.
"""

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from starhouse.functions.dates import month_start
from starhouse.incremental.journal import Journal
from starhouse.model.feeds import MEMBER_FEED, POSITION
from starhouse.model.tables import (
    DIM_CAMPAIGNS,
    DIM_ITEMS,
    DIM_MEMBER_PREFERENCES,
    DIM_MEMBERS,
    DIM_STORES,
    FACT_ORDER_ITEMS,
    FACT_ORDER_STATUS,
    FACT_ORDERS,
    Table,
)
from starhouse.operators.cleaning import parse_valid_rows
from starhouse.operators.frames import union_all
from starhouse.operators.keys import find_new_rows, find_changed_rows, last_per_key
from starhouse.operators.running import number_rows
from starhouse.plans import builds
from starhouse.quality.findings import find_all_violations
from starhouse.sources.scratch import cached, materialize
from starhouse.sources.warehouse import Warehouse, load_time, partition_values, stamp


@dataclass(frozen=True)
class Delivery:
    """An incremental batch of raw feed rows. Its name is the idempotency key used to detect replays."""

    name: str
    rows: DataFrame
    loaded_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def stamp(self, df: DataFrame, table: Table) -> DataFrame:
        """Return ``df`` with the table's audit columns set to the delivery's load time."""
        return stamp(df, table, load_time(self.loaded_at))


def insert_new_orders(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Insert incoming orders with new ids. Existing orders are never overwritten."""
    journal = _open_journal(warehouse, FACT_ORDERS, delivery)
    add_new_stores(warehouse, delivery.rows, delivery.loaded_at)
    return journal.insert(
        lambda: _compute_inserts(
            warehouse, FACT_ORDERS, builds.fact_orders(delivery.rows), delivery
        )
    )


def insert_new_campaigns(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Insert incoming campaigns with new ids."""
    journal = _open_journal(warehouse, DIM_CAMPAIGNS, delivery)
    return journal.insert(
        lambda: _compute_inserts(
            warehouse, DIM_CAMPAIGNS, builds.dim_campaigns(delivery.rows), delivery
        )
    )


def add_new_stores(
    warehouse: Warehouse, raw_orders: DataFrame, loaded_at: datetime | None = None
) -> None:
    """Append new stores to ``dim_stores``, if the table exists, so that reports do not drop their orders.

    This is idempotent, so it needs no journal.
    """
    if warehouse.holds(DIM_STORES):
        with cached(
            builds.dim_stores(raw_orders).join(
                warehouse.stores, "store_id", "left_anti"
            )
        ) as new_stores:
            if not new_stores.isEmpty():
                warehouse.append(
                    DIM_STORES, stamp(new_stores, DIM_STORES, load_time(loaded_at))
                )


def upsert_orders(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Upsert the last valid row for each order, rewriting only the affected monthly partitions.

    If an order's date moves to another month, both partitions are rewritten.
    """
    incoming = last_per_key(builds.valid_orders(delivery.rows), ["order_id"])
    incoming = incoming.withColumn("order_month", month_start("order_date"))
    journal = _open_journal(warehouse, FACT_ORDERS, delivery)
    changes = journal.plan(
        "upsert", lambda: _compute_upserts(warehouse, FACT_ORDERS, incoming, delivery)
    )
    affected_months = changes.selectExpr(
        "explode(array(order_month, before.order_month)) AS order_month"
    )
    add_new_stores(warehouse, delivery.rows, delivery.loaded_at)
    journal.replace_keys(changes, partitions=affected_months)
    return changes


def upsert_members(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Upsert the last valid row for each member. Unchanged members keep their ``updated_at``."""
    incoming = last_per_key(parse_valid_rows(delivery.rows, MEMBER_FEED), ["member_id"])
    journal = _open_journal(warehouse, DIM_MEMBERS, delivery)
    changes = journal.plan(
        "upsert", lambda: _compute_upserts(warehouse, DIM_MEMBERS, incoming, delivery)
    )
    journal.replace_keys(changes)
    return changes


def infer_members(
    warehouse: Warehouse, run_name: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Insert placeholders for unknown members in the stored orders. A later ``upsert_members`` replaces them.

    A placeholder has only an id. It is identified by its null ``join_date``, which no loaded member can have.
    """

    def build_placeholders() -> DataFrame:
        order_member_ids = warehouse.orders.select("member_id").dropna().distinct()
        missing_ids = order_member_ids.join(warehouse.members, "member_id", "left_anti")
        return stamp(
            union_all([warehouse.members.limit(0), missing_ids]),
            DIM_MEMBERS,
            load_time(loaded_at),
        )

    return Journal(warehouse, DIM_MEMBERS, run_name).insert(build_placeholders)


def append_order_lines(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Insert any new items, then append the incoming order lines. Surrogate keys continue in feed order."""

    def build_new_items() -> DataFrame:
        new_names = materialize(
            builds.item_names(delivery.rows).join(
                warehouse.items, "item_name", "left_anti"
            )
        )
        return _offset_surrogate_keys(
            warehouse, DIM_ITEMS, number_rows(new_names, "item_id", POSITION), delivery
        )

    journal = _open_journal(warehouse, FACT_ORDER_ITEMS, delivery)
    Journal(warehouse, DIM_ITEMS, delivery.name).insert(build_new_items)
    lines = builds.fact_order_items(delivery.rows, warehouse.items)
    return journal.insert(
        lambda: _offset_surrogate_keys(warehouse, FACT_ORDER_ITEMS, lines, delivery)
    )


def append_statuses(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Append the incoming status changes, continuing the surrogate key sequence."""
    journal = _open_journal(warehouse, FACT_ORDER_STATUS, delivery)
    statuses = builds.fact_order_status(delivery.rows)
    return journal.insert(
        lambda: _offset_surrogate_keys(warehouse, FACT_ORDER_STATUS, statuses, delivery)
    )


def append_preferences(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Append the incoming preferences, continuing the surrogate key sequence."""
    journal = _open_journal(warehouse, DIM_MEMBER_PREFERENCES, delivery)
    preferences = builds.dim_member_preferences(delivery.rows)
    return journal.insert(
        lambda: _offset_surrogate_keys(
            warehouse, DIM_MEMBER_PREFERENCES, preferences, delivery
        )
    )


def with_change_type(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add a ``change_type`` column marking each row as inserted, updated or unchanged by an upsert."""
    change_types = changes.selectExpr(
        key, "IF(before IS NULL, 'inserted', 'updated') AS change_type"
    )
    return df.join(change_types, key, "left").fillna("unchanged", ["change_type"])


def _open_journal(warehouse: Warehouse, table: Table, delivery: Delivery) -> Journal:
    journal = Journal(warehouse, table, delivery.name)
    warehouse.quarantine(
        f"deliveries/{delivery.name}/{table.feed.name}",
        find_all_violations(delivery.rows, table.feed),
    )
    return journal


def _compute_upserts(
    warehouse: Warehouse, table: Table, incoming: DataFrame, delivery: Delivery
) -> DataFrame:
    """Return new and changed rows, with the previous row in ``before``. Updates preserve ``created_at``."""
    incoming = materialize(incoming.drop(POSITION))
    existing = warehouse.read(table)
    if table.partition_by:
        # Scan only the key column across the table, then read full rows from the partitions with matching keys.
        matches = existing.join(incoming.select(table.key), table.key, "left_semi")
        existing = warehouse.read_partitions(
            table, partition_values(matches, *table.partition_by)
        )
    changed = find_changed_rows(incoming, existing, table.key)
    return delivery.stamp(changed, table).withColumn(
        "created_at", coalesce("before.created_at", "created_at")
    )


def _compute_inserts(
    warehouse: Warehouse, table: Table, incoming: DataFrame, delivery: Delivery
) -> DataFrame:
    return delivery.stamp(
        find_new_rows(materialize(incoming), warehouse.table(table), table.key), table
    )


def _offset_surrogate_keys(
    warehouse: Warehouse, table: Table, numbered_rows: DataFrame, delivery: Delivery
) -> DataFrame:
    """Offset 1-based surrogate keys by the table's maximum key and set the audit columns."""
    existing = warehouse.table(table)
    # The maximum key is at least the row count. This filter lets Parquet statistics skip nearly all data.
    max_key = (
        existing.filter(col(table.key) >= existing.count())
        .agg(F.max(table.key))
        .first()[0]
        or 0
    )
    return delivery.stamp(
        numbered_rows.withColumn(table.key, col(table.key) + max_key), table
    )
