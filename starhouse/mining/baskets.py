"""Market basket analysis. A basket is the set of item names on one order in the orders fact table."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from starhouse.functions.measures import ratio
from starhouse.model.star import StarSchema
from starhouse.operators.frames import union_all
from starhouse.operators.overlaps import find_overlapping_sets
from starhouse.sources.scratch import materialize


def item_pairs(star: StarSchema, min_baskets: int = 5) -> DataFrame:
    """Return item pairs found in at least ``min_baskets`` baskets, with lift and confidence in both directions."""
    basket_items, basket_count = _basket_contents(star)
    pairs = find_overlapping_sets(basket_items, needed=lit(min_baskets))
    return pairs.toDF(
        "item_a", "item_b", "pair_orders", "orders_a", "orders_b"
    ).withColumns(
        {
            "confidence_a_to_b": ratio("pair_orders", "orders_a"),
            "confidence_b_to_a": ratio("pair_orders", "orders_b"),
            "lift": ratio("pair_orders", "orders_a")
            * ratio(lit(basket_count), "orders_b"),
        }
    )


def frequent_item_sets(
    star: StarSchema, min_baskets: int = 5, min_support: Fraction = Fraction(5, 1000)
) -> DataFrame:
    """Return all itemsets that occur in at least ``min_baskets`` baskets and meet ``min_support``.

    Frequent itemsets are extended one item at a time, in name order. Each level scans the baskets once
    and shuffles only counts, so unlike FP-growth, no task holds all baskets for an item. Infrequent
    items are pruned first, which limits every basket, even one with many unique item names, to the
    mean basket size divided by ``min_support``.
    """
    basket_items, basket_count = _basket_contents(star)
    min_count = max(min_baskets, ceil(basket_count * min_support))
    frequent_items = _count_frequent(basket_items, ["item_name"], min_count)
    levels = [
        _with_ids(
            frequent_items.selectExpr(
                "*", "0L AS parent_id", "array(item_name) AS item_names"
            )
        )
    ]
    baskets = materialize(
        basket_items.join(levels[0], "item_name", "left_semi")
        .groupBy("order_id")
        .agg(sort_array(collect_list("item_name")).alias("rest"))
        .filter("array_size(rest) > 1")
        .selectExpr("0L AS set_id", "rest")
    )
    occurrences = baskets
    while not levels[-1].isEmpty():
        matches = _extend_itemsets(occurrences).join(
            levels[-1], ["parent_id", "item_name"]
        )
        occurrences = matches.selectExpr(
            "set_id", "slice(rest, place + 2, array_size(rest)) AS rest"
        )
        parents = levels[-1].selectExpr("set_id AS parent_id", "item_names")
        extensions = _count_frequent(
            _extend_itemsets(occurrences), ["parent_id", "item_name"], min_count
        ).join(parents, "parent_id")
        levels.append(
            _with_ids(
                extensions.withColumn(
                    "item_names", expr("array_append(item_names, item_name)")
                )
            )
        )
    support = ratio("order_count", lit(basket_count)).alias("support")
    return union_all(levels).select(
        "item_names", array_size("item_names").alias("set_size"), "order_count", support
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Explode each occurrence of an itemset in a basket into one candidate per subsequent item in ``rest``."""
    return occurrences.selectExpr(
        "set_id AS parent_id", "posexplode(rest) AS (place, item_name)", "rest"
    )


def _count_frequent(df: DataFrame, group_cols: list[str], min_count: int) -> DataFrame:
    return (
        df.groupBy(group_cols)
        .agg(count("*").alias("order_count"))
        .filter(f"order_count >= {min_count}")
    )


def _with_ids(itemsets: DataFrame) -> DataFrame:
    """Add an arbitrary unique ``set_id`` and materialize the result to keep the ids stable."""
    return materialize(itemsets.withColumn("set_id", monotonically_increasing_id()))


def _basket_contents(star: StarSchema) -> tuple[DataFrame, int]:
    """Return the distinct (item, order) pairs and the basket count."""
    order_items = star.order_lines.select("order_id", "item_name").distinct()
    basket_items = materialize(
        order_items.join(star.orders, "order_id", "left_semi").select(
            "item_name", "order_id"
        )
    )
    return basket_items, basket_items.select("order_id").distinct().count()
