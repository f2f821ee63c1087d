"""Incrementally update the stored order timings from order and status deliveries."""

from pyspark.sql import DataFrame

from starhouse.incremental.journal import Journal
from starhouse.model.star import StarSchema
from starhouse.model.tables import Table
from starhouse.operators.frames import union_all
from starhouse.operators.keys import find_changed_rows, filter_by_key_ranges
from starhouse.reports.fulfilment import ORDER_TIMINGS, order_timings
from starhouse.sources.scratch import materialize
from starhouse.sources.warehouse import Warehouse


def update(
    warehouse: Warehouse, change_name: str, *change_sets: DataFrame
) -> DataFrame:
    """Recompute and upsert timings for the orders in ``change_sets``, and return the rows that changed.

    Args:
        change_sets: The results of order or status deliveries, which must already have been applied.
    """

    def compute_changes() -> DataFrame:
        affected_ids = materialize(
            union_all(df.select("order_id") for df in change_sets).distinct()
        )
        recomputed_timings = materialize(
            order_timings(_OrderFilteredStar(warehouse, affected_ids))
        )
        return find_changed_rows(
            recomputed_timings, warehouse.read(ORDER_TIMINGS), "order_id"
        )

    journal = Journal(warehouse, ORDER_TIMINGS, change_name)
    changes = journal.plan("upsert", compute_changes)
    journal.replace_keys(changes)
    return changes


class _OrderFilteredStar(StarSchema):
    """A star schema view with its fact tables filtered to the given order ids."""

    def __init__(self, star: StarSchema, order_ids: DataFrame):
        self._star = star
        self._order_ids = order_ids

    def table(self, table: Table) -> DataFrame:
        return filter_by_key_ranges(self._star.table(table), self._order_ids).join(
            self._order_ids, "order_id", "left_semi"
        )
