"""Profile the raw feeds before a load, and reconcile their row counts after it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    posexplode,
    shiftright,
    when,
)

from starhouse.concurrency import map_concurrently
from starhouse.functions.measures import most_frequent, or_zero
from starhouse.functions.parsing import (
    is_present,
    parse_date,
    parse_text,
    parse_timestamp,
)
from starhouse.model import tables
from starhouse.model.feeds import FEEDS, ORDER_STATUS_FEED, POSITION, Feed, FieldKind
from starhouse.operators.frames import single_row_df, union_all
from starhouse.quality.findings import is_rejected
from starhouse.sources.feeds import FeedReader

# Approximate number of values counted per task, regardless of feed size.
CELLS_PER_TASK = 2_000_000

# Adjacent rows tend to share values, so keep each block of 2**16 positions in one partition.
_BLOCK_BITS = 16

# The target table of each feed. Stores and items are excluded because each is derived from a single column.
_FEED_TARGETS = (
    tables.DIM_MEMBERS,
    tables.DIM_MEMBER_PREFERENCES,
    tables.DIM_CAMPAIGNS,
    tables.FACT_ORDERS,
    tables.FACT_ORDER_ITEMS,
    tables.FACT_ORDER_STATUS,
)


def profile_columns(feed_reader: FeedReader) -> DataFrame:
    """Compute each raw column's missing count, exact distinct count, maximum length and most frequent value."""
    spark = feed_reader(FEEDS[0]).sparkSession
    counts_df = union_all(
        map_concurrently(
            spark, FEEDS, lambda feed: _value_counts(feed_reader(feed), feed)
        ).values()
    )
    # Zero-count placeholder rows keep the columns of an empty feed in the result.
    placeholders_df = union_all(
        single_row_df(spark, feed=feed.name, count=0).withColumn(
            "column_name", explode(lit(feed.columns))
        )
        for feed in FEEDS
    )
    non_null_count = expr("IF(value IS NULL, NULL, count)")
    return (
        union_all([counts_df, placeholders_df])
        .groupBy("feed", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS missing_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
            most_frequent("value", non_null_count).alias("top_value"),
            or_zero(F.max(non_null_count)).alias("top_count"),
        )
    )


def row_count_reconciliation(feed_reader: FeedReader) -> DataFrame:
    """Break down each feed's row count into rejected, duplicate and loaded rows."""

    def reconcile_table(table: tables.Table) -> DataFrame:
        feed = table.feed
        flagged_df = feed_reader(feed).withColumn("rejected", is_rejected(feed))
        loaded_count_expr = (
            f"count(DISTINCT IF(rejected, NULL, {feed.key}))"
            if feed.key
            else "count_if(NOT rejected)"
        )
        return flagged_df.selectExpr(
            f"'{feed.name}' AS feed",
            f"'{table.name}' AS table_name",
            "count(*) AS rows_read",
            "count_if(rejected) AS rows_rejected",
            f"count_if(NOT rejected) - {loaded_count_expr} AS rows_repeated",
            f"{loaded_count_expr} AS rows_loaded",
        )

    return union_all(reconcile_table(table) for table in _FEED_TARGETS)


def classify_date_formats(feed_reader: FeedReader) -> DataFrame:
    """Parse every date value in the feeds and classify its source format."""
    unpivoted_df = union_all(
        _unpivot_feed(
            feed_reader(feed),
            feed,
            [field.name for field in feed.fields_of(FieldKind.DATE)],
        )
        for feed in FEEDS
        if feed.fields_of(FieldKind.DATE)
    )
    source_format = when(col("value").contains("/"), "day_first").otherwise("iso")
    return unpivoted_df.withColumn("parsed_date", parse_date("value")).select(
        "feed",
        POSITION,
        "column_name",
        *_normalized_columns("value", "parsed_date", source_format),
    )


def classify_timestamp_formats(feed_reader: FeedReader) -> DataFrame:
    """Parse every timestamp in the status feed and classify its source format."""
    parsed_df = feed_reader(ORDER_STATUS_FEED).withColumn(
        "parsed_timestamp", parse_timestamp("status_timestamp")
    )
    source_format = when(col("status_timestamp").contains(":"), "date_time").otherwise(
        "date_only"
    )
    return parsed_df.select(
        POSITION,
        *_normalized_columns("status_timestamp", "parsed_timestamp", source_format),
    )


def _value_counts(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``count`` of each ``value`` in each column, grouping all missing values under null.

    A task holds all of its distinct values in memory, so the partition count scales with the number of cells.
    Each partition is pre-aggregated, which reduces a skewed value to one row per partition.
    """
    num_partitions = df.count() * len(feed.columns) // CELLS_PER_TASK + 1
    partition_id = pmod(
        F.hash(shiftright(POSITION, _BLOCK_BITS)), lit(num_partitions)
    ).alias("share")
    partitioned_df = df.select(partition_id, *feed.columns).repartitionById(
        num_partitions, "share"
    )
    unpivoted_df = partitioned_df.select(
        "share", posexplode(array(feed.columns)).alias("place", "value")
    )
    counts_df = unpivoted_df.groupBy("share", "place", "value").count()
    counts_df = counts_df.select(
        "place", parse_text("value").alias("value"), "count"
    ).repartition(num_partitions, "place", "value")
    totals_df = counts_df.groupBy("place", "value").agg(F.sum("count").alias("count"))
    column_name = lit(feed.columns)[col("place")].alias("column_name")
    return totals_df.select(lit(feed.name).alias("feed"), column_name, "value", "count")


def _unpivot_feed(df: DataFrame, feed: Feed, columns: list[str]) -> DataFrame:
    return df.unpivot(POSITION, columns, "column_name", "value").withColumn(
        "feed", lit(feed.name)
    )


def _normalized_columns(
    text: str, parsed_col: str, source_format: Column
) -> list[Column]:
    value = col(parsed_col)
    format_label = (
        when(value.isNotNull(), source_format)
        .when(is_present(text), "malformed")
        .otherwise("missing")
    )
    return [format_label.alias("form"), value, value.cast("string").alias("iso_text")]
