"""Approximate report jobs, each of which runs on a directory of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.plans.builds import FeedStar
from starhouse.sketches import distinct_members, sales, store_overlap
from starhouse.sources.warehouse import Warehouse


def approx_ordering_members(
    spark: SparkSession, feed_dir: str, destination: str | None = None
) -> DataFrame:
    """Write a sketch of ordering members per store and month, then estimate distinct counts at every subtotal level."""
    warehouse = Warehouse.at(spark, destination)
    distinct_members.store_member_sketches(
        warehouse, FeedStar.from_folder(spark, feed_dir)
    )
    return distinct_members.member_estimates(warehouse)


def approx_order_value_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate order value quantiles per store and across all stores."""
    return sales.order_value_quantiles(FeedStar.from_folder(spark, feed_dir))


def approx_popular_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate each month's best-selling items using bounded memory."""
    return sales.best_sellers(FeedStar.from_folder(spark, feed_dir))


def approx_store_member_overlap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return store pairs with high estimated member overlap."""
    return store_overlap.similar_stores(FeedStar.from_folder(spark, feed_dir))
