"""Read feeds landed as Parquet, one ``<feed name>.parquet`` file or folder per feed."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starhouse.model.feeds import Feed
from starhouse.operators.frames import empty_df
from starhouse.sources import files

# Returns the raw rows of the given feed.
FeedReader = Callable[[Feed], DataFrame]


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's raw rows using its declared schema of string fields."""
    return spark.read.schema(feed.schema).parquet(
        files.join(folder, f"{feed.name}.parquet")
    )


def parquet_feeds(spark: SparkSession, folder: str) -> FeedReader:
    """Return a lazy reader for the feeds in a folder. Only requested feeds need to exist."""
    return cache(partial(read_feed, spark, folder))


def empty_feeds(spark: SparkSession) -> FeedReader:
    """Return a reader that produces an empty DataFrame for every feed."""
    return lambda feed: empty_df(spark, StructType.fromDDL(feed.schema))
