"""Entry points for the data mining jobs. Each reads a directory of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.mining import baskets, duplicates, trade_areas
from starhouse.model.tables import FACT_ORDERS
from starhouse.plans.builds import FeedStar


def item_pair_affinity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return item pairs that are ordered together, with confidence and lift, as candidates for combo meals."""
    return baskets.item_pairs(FeedStar.from_folder(spark, feed_dir))


def frequent_item_sets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return itemsets of any size that are frequently ordered together."""
    return baskets.frequent_item_sets(FeedStar.from_folder(spark, feed_dir))


def member_duplicate_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster member records that are likely duplicates of the same person."""
    return duplicates.member_clusters(FeedStar.from_folder(spark, feed_dir))


def store_trade_areas(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster stores into trade areas by shared members and compute each area's revenue."""
    return trade_areas.trade_areas(
        FeedStar.from_folder(spark, feed_dir).reusing(FACT_ORDERS)
    )
