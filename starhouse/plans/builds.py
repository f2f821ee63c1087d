"""Build the nine star schema tables from the raw feeds.

The builders clean, cast and deduplicate. Lengths and foreign keys are validated by a refresh, not here.
Rows derived from a single feed row keep its ``feed_pos``, so they can be traced and repaired if quarantined.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    month,
    quarter,
    weekday,
    when,
    year,
)

from starhouse.functions.parsing import is_present
from starhouse.model import feeds, tables
from starhouse.model.calendar import DEFAULT_CALENDAR, Calendar
from starhouse.model.feeds import POSITION
from starhouse.model.star import StarSchema
from starhouse.model.tables import DEFAULT_KEY
from starhouse.operators.cleaning import parse_valid_rows
from starhouse.operators.frames import single_row_df
from starhouse.operators.keys import first_per_key
from starhouse.operators.lookup import join_dimension
from starhouse.operators.running import number_rows
from starhouse.sources.feeds import FeedReader, parquet_feeds
from starhouse.sources.scratch import materialize

# Default dimension rows for orders without a store or campaign, so that inner joins keep those orders.
DEFAULT_STORE_NAME = "No Store"
DEFAULT_CAMPAIGN = {
    "campaign_id": DEFAULT_KEY,
    "target_audience": "No Campaign",
    "store_id": DEFAULT_KEY,
    "campaign_start_date": date(2020, 1, 1),
    "campaign_end_date": date(2099, 12, 31),
}

# Sort the default campaign last, so that a feed row with the same id takes precedence.
DEFAULT_ROW_POSITION = 2**63 - 1


def dim_dates(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension with one row per calendar day. Monday is day 0 of the week."""
    dates_df = spark.range(calendar.days, numPartitions=1).selectExpr(
        f"date_add(DATE '{calendar.start}', CAST(id AS int)) AS date_id"
    )
    return dates_df.withColumns(day_attributes("date_id"))


def day_attributes(date_col: str) -> dict[str, Column]:
    """Derive calendar attributes from a date column, which is cheaper than joining ``dim_dates``."""
    return {
        "day_of_week": weekday(date_col),
        "day_name": date_format(date_col, "EEEE"),
        "month": month(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "quarter": quarter(date_col),
        "year": year(date_col),
        "is_weekend": weekday(date_col) >= 5,
    }


def store_name(is_in_feed: Column) -> Column:
    """Derive the store name from ``store_id``. Only the default store can be absent from the feed."""
    return when(is_in_feed, concat(lit("Store "), "store_id")).otherwise(
        DEFAULT_STORE_NAME
    )


def dim_stores(order_feed: DataFrame) -> DataFrame:
    """Build the store dimension from all order feed rows, including rejected ones, plus the default store."""
    stores_df = order_feed.filter(is_present("store_id")).selectExpr(
        "store_id", "true AS named"
    )
    default_df = single_row_df(
        order_feed.sparkSession, store_id=DEFAULT_KEY, named=False
    )
    return (
        stores_df.unionByName(default_df)
        .groupBy("store_id")
        .agg(store_name(F.max("named")).alias("store_name"))
    )


def dim_members(member_feed: DataFrame) -> DataFrame:
    """Deduplicate members, keeping each member's first row in which both dates are valid."""
    return first_per_key(
        parse_valid_rows(member_feed, feeds.MEMBER_FEED), ["member_id"]
    )


def dim_campaigns(marketing_feed: DataFrame) -> DataFrame:
    """Keep each campaign's first row with two valid dates, and add the default campaign unless its id exists."""
    default_df = single_row_df(
        marketing_feed.sparkSession,
        **DEFAULT_CAMPAIGN,
        **{POSITION: DEFAULT_ROW_POSITION},
    )
    campaigns_df = parse_valid_rows(marketing_feed, feeds.MARKETING_FEED).unionByName(
        default_df
    )
    return first_per_key(campaigns_df, ["campaign_id"])


def item_names(order_item_feed: DataFrame) -> DataFrame:
    """Return each distinct item name with its first feed position, including names on rejected rows."""
    named_items_df = order_item_feed.filter(is_present("item_name"))
    return named_items_df.groupBy("item_name").agg(F.min(POSITION).alias(POSITION))


def dim_items(order_item_feed: DataFrame) -> DataFrame:
    """Assign surrogate keys to item names by first appearance, so that ids stay stable as the feed grows."""
    return number_rows(item_names(order_item_feed), "item_id", POSITION).select(
        tables.DIM_ITEMS.columns
    )


def dim_member_preferences(preference_feed: DataFrame) -> DataFrame:
    """Return all rows with a member and a preference, including duplicates, numbered in feed order."""
    preferences_df = parse_valid_rows(preference_feed, feeds.PREFERENCE_FEED)
    return number_rows(preferences_df, "preference_id", POSITION).selectExpr(
        "preference_id", "member_id", "preference AS preference_description", POSITION
    )


def valid_orders(order_feed: DataFrame) -> DataFrame:
    """Return orders with an id and a valid date, including duplicates, with null store and campaign ids defaulted."""
    return parse_valid_rows(order_feed, feeds.ORDER_FEED).fillna(
        DEFAULT_KEY, ["store_id", "campaign_id"]
    )


def fact_orders(order_feed: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping each order's first row with a valid date."""
    return first_per_key(valid_orders(order_feed), ["order_id"])


def fact_order_items(order_item_feed: DataFrame, items_df: DataFrame) -> DataFrame:
    """Build one row per unit sold, numbered in feed order.

    ``items_df`` must be a materialized table containing every item name in the feed.
    """
    valid_df = parse_valid_rows(order_item_feed, feeds.ORDER_ITEM_FEED)
    lines_df = with_item_ids(
        numbered_lines(order_item_feed), items_df, names_from=valid_df
    )
    return lines_df.select(*tables.FACT_ORDER_ITEMS.columns, POSITION)


def numbered_lines(order_item_feed: DataFrame) -> DataFrame:
    """Number the valid order lines in feed order, without resolving ``item_name`` to an id."""
    return number_rows(
        parse_valid_rows(order_item_feed, feeds.ORDER_ITEM_FEED),
        "order_item_id",
        POSITION,
    )


def with_item_ids(
    lines_df: DataFrame, items_df: DataFrame, names_from: DataFrame
) -> DataFrame:
    """Replace item names with ids. Only lines whose name is rare in ``names_from`` may need a shuffle."""
    return join_dimension(lines_df, items_df, "item_name", keys_from=names_from).drop(
        "item_name"
    )


def fact_order_status(order_status_feed: DataFrame) -> DataFrame:
    """Return all complete status events, including duplicates and unknown statuses, numbered in feed order."""
    events_df = parse_valid_rows(order_status_feed, feeds.ORDER_STATUS_FEED)
    return number_rows(events_df, "status_id", POSITION).select(
        *tables.FACT_ORDER_STATUS.columns, POSITION
    )


_SINGLE_FEED_BUILDERS = {
    tables.DIM_STORES: dim_stores,
    tables.DIM_MEMBERS: dim_members,
    tables.DIM_CAMPAIGNS: dim_campaigns,
    tables.DIM_ITEMS: dim_items,
    tables.DIM_MEMBER_PREFERENCES: dim_member_preferences,
    tables.FACT_ORDERS: fact_orders,
    tables.FACT_ORDER_STATUS: fact_order_status,
}


class FeedStar(StarSchema):
    """A star schema backed by lazy plans over the raw feeds, so that tables are computed only when read.

    Args:
        stored: Materialized tables to read instead of rebuilding them.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: FeedReader,
        calendar: Calendar = DEFAULT_CALENDAR,
        stored: Mapping[tables.Table, DataFrame] | None = None,
    ):
        self.spark = spark
        self.raw = raw
        self.calendar = calendar
        self._stored = dict(stored or {})
        self._plans = dict(self._stored)

    @classmethod
    def from_folder(cls, spark: SparkSession, feed_dir: str) -> "FeedStar":
        """Create a star schema from a directory of Parquet feeds, using the default calendar."""
        return cls(spark, parquet_feeds(spark, feed_dir))

    def with_stored(self, stored: Mapping[tables.Table, DataFrame]) -> "FeedStar":
        """Return a copy of this star schema that reads the given materialized tables."""
        return FeedStar(self.spark, self.raw, self.calendar, {**self._stored, **stored})

    def reusing(self, table: tables.Table) -> "FeedStar":
        """Return a copy with ``table`` materialized in scratch storage, for jobs that read it repeatedly."""
        return self.with_stored({table: materialize(self.table(table))})

    def table(self, table: tables.Table) -> DataFrame:
        return self.built(table).select(table.columns)

    def built(self, table: tables.Table) -> DataFrame:
        """Return the table's rows, including ``feed_pos`` where available."""
        if table not in self._plans:
            self._plans[table] = self._build(table)
        return self._plans[table]

    def guarantees(self, table: tables.Table, foreign_key: tables.Attribute) -> bool:
        """Return whether the foreign key holds by construction.

        This is true for stores and items, which are derived from the rows that reference them.
        """
        return foreign_key.parent.feed == table.feed

    @property
    def order_lines(self) -> DataFrame:
        return parse_valid_rows(
            self.raw(feeds.ORDER_ITEM_FEED), feeds.ORDER_ITEM_FEED
        ).drop(POSITION)

    @property
    def sold_units(self) -> DataFrame:
        return self.order_lines.withColumnRenamed("item_name", "item")

    def name_items(self, df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("item", "item_name")

    @property
    def status_events(self) -> DataFrame:
        events_df = parse_valid_rows(
            self.raw(feeds.ORDER_STATUS_FEED), feeds.ORDER_STATUS_FEED
        )
        return events_df.withColumnRenamed(POSITION, "arrival")

    def _build(self, table: tables.Table) -> DataFrame:
        if table == tables.DIM_DATES:
            return dim_dates(self.spark, self.calendar)
        if table == tables.FACT_ORDER_ITEMS:
            items_df = (
                self.items
                if tables.DIM_ITEMS in self._stored
                else materialize(self.items)
            )
            return fact_order_items(self.raw(table.feed), items_df)
        return _SINGLE_FEED_BUILDERS[table](self.raw(table.feed))
