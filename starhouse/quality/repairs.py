"""Suggest corrections to the feeds. Loads never apply them and always preserve the source text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, count, lit, ltrim, trim

from starhouse.functions.measures import most_frequent
from starhouse.functions.parsing import normalize_text, is_present
from starhouse.model import feeds
from starhouse.model.star import StarSchema
from starhouse.model.tables import TABLES, Attribute, Table
from starhouse.operators.frames import union_all, with_group_aggregates
from starhouse.quality.constraints import keys_at_risk, orphans_of
from starhouse.sources.feeds import FeedReader
from starhouse.sources.scratch import materialize

# Columns used as grouping keys in reports, where a spelling variant would split a group.
GROUPING_COLUMNS = (
    (feeds.MEMBER_FEED, "membership_type"),
    (feeds.PREFERENCE_FEED, "preference"),
    (feeds.ORDER_FEED, "store_id"),
    (feeds.ORDER_ITEM_FEED, "item_name"),
    (feeds.ORDER_STATUS_FEED, "status"),
)


def find_spelling_variants(feed_reader: FeedReader) -> DataFrame:
    """Map variants that differ only in case, Unicode form or surrounding spaces to their most frequent spelling."""
    values_df = union_all(
        feed_reader(feed)
        .filter(is_present(name))
        .selectExpr(
            f"'{feed.name}' AS feed", f"'{name}' AS column_name", f"{name} AS variant"
        )
        for feed, name in GROUPING_COLUMNS
    )
    counts_df = materialize(
        values_df.groupBy(values_df.columns).agg(count("*").alias("variant_rows"))
    )
    spellings_df = with_group_aggregates(
        counts_df.withColumn("folded", collate(trim("variant"), "UNICODE_CI")),
        ["feed", "column_name", "folded"],
        most_frequent("variant", "variant_rows").alias("usual_spelling"),
        F.max("variant_rows").alias("usual_rows"),
    )
    return spellings_df.filter("variant <> usual_spelling").drop("folded")


def orphan_key_repairs(star: StarSchema) -> DataFrame:
    """Return orphaned ids that match a parent key when case, surrounding spaces and leading zeros are ignored.

    ``suggested_key`` is the smallest matching parent key; it is safe to apply where ``candidates`` is 1.
    """

    def suggest_repairs(table: Table, foreign_key: Attribute) -> DataFrame:
        parent_key = foreign_key.parent.key
        grouped_parents = star.table(foreign_key.parent).groupBy(
            _normalize_key(parent_key)
        )
        matches_df = grouped_parents.agg(
            F.min(parent_key).alias("suggested_key"), count("*").alias("candidates")
        )
        return (
            orphans_of(star, table, foreign_key)
            .select("*", _normalize_key("orphan_value"))
            .join(matches_df, "loose")
        )

    string_keys = [
        (table, key)
        for table in TABLES
        for key in keys_at_risk(star, table)
        if key.spark_type == "string"
    ]
    return union_all(suggest_repairs(*pair) for pair in string_keys).drop("loose")


def _normalize_key(key: str) -> Column:
    return ltrim(normalize_text(key), lit("0")).alias("loose")
