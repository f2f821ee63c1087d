"""The warehouse read interface used by reports and models."""

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from starhouse.model import tables
from starhouse.model.calendar import Calendar
from starhouse.operators.lookup import join_dimension


class StarSchema(ABC):
    """Interface to the nine warehouse tables, read from files or a database or built from the feeds on demand."""

    @abstractmethod
    def table(self, table: tables.Table) -> DataFrame:
        """Return the given table without its audit columns."""

    def guarantees(self, table: tables.Table, foreign_key: tables.Attribute) -> bool:
        """Return whether the foreign key holds by construction, so its validation can be skipped."""
        return False

    @cached_property
    def calendar(self) -> Calendar:
        """The date range of ``dim_dates``."""
        start, end = self.dates.selectExpr("min(date_id)", "max(date_id)").first()
        return Calendar(start or date.max, end or date.min)

    @property
    def dates(self) -> DataFrame:
        return self.table(tables.DIM_DATES)

    @property
    def stores(self) -> DataFrame:
        return self.table(tables.DIM_STORES)

    @property
    def members(self) -> DataFrame:
        return self.table(tables.DIM_MEMBERS)

    @property
    def campaigns(self) -> DataFrame:
        return self.table(tables.DIM_CAMPAIGNS)

    @property
    def items(self) -> DataFrame:
        return self.table(tables.DIM_ITEMS)

    @property
    def preferences(self) -> DataFrame:
        return self.table(tables.DIM_MEMBER_PREFERENCES)

    @property
    def orders(self) -> DataFrame:
        return self.table(tables.FACT_ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.table(tables.FACT_ORDER_ITEMS)

    @property
    def calendar_orders(self) -> DataFrame:
        """Orders whose ``order_date`` falls within the calendar."""
        return self.orders.filter(self.calendar.covers("order_date"))

    @property
    def order_lines(self) -> DataFrame:
        """One row per unit sold, with ``order_id``, ``item_name`` and ``price``."""
        return join_dimension(self.order_items, self.items, "item_id").select(
            "order_id", "item_name", "price"
        )

    @property
    def sold_units(self) -> DataFrame:
        """``order_lines`` with ``item_name`` replaced by ``item``, an item identifier available without a join."""
        return self.order_items.selectExpr("order_id", "item_id AS item", "price")

    def name_items(self, df: DataFrame) -> DataFrame:
        """Replace ``item`` with ``item_name`` in a DataFrame aggregated from ``sold_units``."""
        return df.join(self.items.withColumnRenamed("item_id", "item"), "item").drop(
            "item"
        )

    @property
    def status_events(self) -> DataFrame:
        """Order status history, with an ``arrival`` sequence number that increases in ingestion order."""
        return self.table(tables.FACT_ORDER_STATUS).withColumnRenamed(
            "status_id", "arrival"
        )
