"""Load individual star schema tables into a warehouse, without validating cross-table constraints."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starhouse.concurrency import map_concurrently
from starhouse.functions.parsing import parse_text
from starhouse.model.calendar import DEFAULT_CALENDAR, Calendar
from starhouse.model.feeds import POSITION, RECORD_FAULT, Feed
from starhouse.model.tables import DIM_ITEMS, FACT_ORDER_ITEMS, Table
from starhouse.plans.builds import FeedStar
from starhouse.quality.findings import find_all_violations
from starhouse.sources.csv_feeds import read_csv_feed
from starhouse.sources.feeds import FeedReader, parquet_feeds, read_feed
from starhouse.sources.scratch import temporary_tables
from starhouse.sources.warehouse import Warehouse, load_time, stamp


def load_tables(
    warehouse: Warehouse,
    feed_reader: FeedReader,
    tables: Sequence[Table],
    calendar: Calendar = DEFAULT_CALENDAR,
    loaded_at: datetime | None = None,
) -> None:
    """Build the tables concurrently, add a shared load timestamp and overwrite their stored rows.

    Order lines look up item ids in the stored ``dim_items``, so loading them loads that table first.
    """
    star = FeedStar(warehouse.spark, feed_reader, calendar)
    load_timestamp = load_time(loaded_at)

    def load_table(table: Table) -> None:
        source = star
        if table == FACT_ORDER_ITEMS:
            load_table(DIM_ITEMS)
            source = star.with_stored({DIM_ITEMS: warehouse.items})
        warehouse.load(table, stamp(source.table(table), table, load_timestamp))

    independent_tables = [
        table
        for table in tables
        if table != DIM_ITEMS or FACT_ORDER_ITEMS not in tables
    ]
    map_concurrently(warehouse.spark, independent_tables, load_table)


def quarantine_violations(
    warehouse: Warehouse, feed_reader: FeedReader, feeds: Sequence[Feed]
) -> dict[Feed, DataFrame]:
    """Write each feed's rejected rows and invalid values to ``quarantine/<feed>``, as full rows with reasons."""
    return map_concurrently(
        warehouse.spark,
        feeds,
        lambda feed: warehouse.quarantine(
            feed.name, find_all_violations(feed_reader(feed), feed)
        ),
    )


def land_csv_feed(
    warehouse: Warehouse, csv_dir: str, feed: Feed, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write a CSV feed's well-formed records to ``feeds/<feed>.parquet`` for any load to read, and return them.

    Malformed records are written with their raw text to ``quarantine/malformed/<feed>`` and are also returned.

    Raises:
        ValueError: If ``strict`` is set and any record is malformed. The feed is not written in that case.
    """
    with temporary_tables(warehouse.spark) as store:
        records_df = read_csv_feed(warehouse.spark, csv_dir, feed, store)
        parse_errors_df = records_df.dropna(subset=RECORD_FAULT).drop(*feed.columns)
        malformed_df = warehouse.quarantine(f"malformed/{feed.name}", parse_errors_df)
        if strict and (count := malformed_df.count()):
            raise ValueError(
                f"{feed.name} has {count} malformed records; see quarantine/malformed"
            )
        parsed_cols = (parse_text(name).alias(name) for name in feed.columns)
        well_formed_df = records_df.filter(f"{RECORD_FAULT} IS NULL").select(
            POSITION, *parsed_cols
        )
        well_formed_df.write.parquet(
            warehouse.path("feeds", f"{feed.name}.parquet"), mode="overwrite"
        )
    return read_feed(warehouse.spark, warehouse.path("feeds"), feed), malformed_df


def create_temp_warehouse(
    spark: SparkSession, feed_dir: str, *tables: Table
) -> Warehouse:
    """Create a temporary warehouse for querying, with the given tables loaded from a directory of Parquet feeds."""
    warehouse = Warehouse.temporary(spark, partitioned=False)
    load_tables(warehouse, parquet_feeds(spark, feed_dir), tables)
    return warehouse
