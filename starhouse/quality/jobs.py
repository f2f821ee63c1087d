"""Data quality jobs, each run on a directory of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.concurrency import map_concurrently
from starhouse.model.feeds import FEEDS, POSITION, Feed
from starhouse.model.tables import FACT_ORDERS
from starhouse.operators.frames import union_all
from starhouse.plans.builds import FeedStar
from starhouse.quality import audits, constraints, profiling, repairs
from starhouse.quality.findings import find_rejected_rows
from starhouse.sources.feeds import parquet_feeds, read_feed
from starhouse.sources.warehouse import Warehouse


def normalize_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return every feed date as a date and an ISO string, distinguishing missing from malformed values."""
    return profiling.classify_date_formats(parquet_feeds(spark, feed_dir))


def normalize_timestamps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return every status time as a timestamp and an ISO string, distinguishing missing from malformed values."""
    return profiling.classify_timestamp_formats(parquet_feeds(spark, feed_dir))


def feed_column_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile every raw column to detect data drift before loading."""
    return profiling.profile_columns(parquet_feeds(spark, feed_dir))


def reconcile_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reconcile each feed's row count with its loaded, rejected and duplicate rows."""
    return profiling.row_count_reconciliation(parquet_feeds(spark, feed_dir))


def quarantine_rejected_rows(
    spark: SparkSession, feed_dir: str, destination: str | None = None
) -> DataFrame:
    """Quarantine each feed's full rejected rows for repair, and return the failing column and reason for each."""
    warehouse = Warehouse.at(spark, destination)

    def quarantine_feed(feed: Feed) -> DataFrame:
        quarantined_df = warehouse.quarantine(
            feed.name, find_rejected_rows(read_feed(spark, feed_dir, feed), feed)
        )
        return quarantined_df.selectExpr(
            f"'{feed.name}' AS feed", POSITION, "column_name", "reason", "raw_value"
        )

    return union_all(map_concurrently(spark, FEEDS, quarantine_feed).values())


def check_unique_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report duplicate and missing primary keys in the raw feeds, and whether the duplicates conflict."""
    return constraints.repeated_feed_keys(parquet_feeds(spark, feed_dir))


def check_value_domains(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report feed values that do not fit their warehouse column: too long, too large or non-numeric."""
    return constraints.domain_violations(parquet_feeds(spark, feed_dir))


def check_foreign_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report values that would violate any of the nine foreign keys."""
    return constraints.orphan_values(
        FeedStar.from_folder(spark, feed_dir).reusing(FACT_ORDERS)
    )


def orphan_key_repairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Suggest the likely parent key for orphaned ids that differ from it only in formatting."""
    return repairs.orphan_key_repairs(
        FeedStar.from_folder(spark, feed_dir).reusing(FACT_ORDERS)
    )


def spelling_variants(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find spelling variants of stores, items, tiers, statuses and preferences, which split report groups."""
    return repairs.find_spelling_variants(parquet_feeds(spark, feed_dir))


def order_subtotal_mismatches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report orders whose subtotal does not match the sum of their lines."""
    return audits.subtotal_mismatches(FeedStar.from_folder(spark, feed_dir))


def status_flow_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report orders that deviate from the status sequence Submitted, In Progress, Delivered."""
    return audits.broken_status_flows(FeedStar.from_folder(spark, feed_dir))
