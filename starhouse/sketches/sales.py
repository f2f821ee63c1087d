"""Approximate sales distributions, computed from fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from starhouse.functions.measures import cents
from starhouse.model.star import StarSchema
from starhouse.model.tables import MONEY
from starhouse.reports.items import dated_order_lines

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Enough counters to keep an item's count error below 0.2% of the month's order lines.
ITEM_COUNTERS = 1500


def order_value_quantiles(
    star: StarSchema, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of order totals per store and across all stores (null ``store_id``)."""
    quantiles = percentile_approx(
        cents("total"), [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    store_quantiles = (
        star.orders.filter("total IS NOT NULL")
        .rollup("store_id")
        .agg(
            count("*").alias("total_orders"),
            map_from_arrays(lit(list(percents)), quantiles).alias("found"),
        )
    )
    return store_quantiles.selectExpr(
        "*", "explode(found) AS (percentile, cents)"
    ).selectExpr(
        "store_id",
        "percentile",
        "total_orders",
        f"CAST(cents * 0.01 AS {MONEY}) AS order_value",
    )


def best_sellers(star: StarSchema, min_share: float = 0.015) -> DataFrame:
    """Return items estimated to make up at least ``min_share`` of a month's order lines, with approximate counts.

    The frequent-items sketch evicts rare items, so memory use does not grow with item cardinality.
    """
    max_candidates = int(1 / min_share) + 1
    monthly_top_k = (
        dated_order_lines(star)
        .groupBy("order_month")
        .agg(
            count("*").alias("month_lines"),
            expr(
                f"approx_top_k(item_name, {max_candidates}, {ITEM_COUNTERS}) AS leaders"
            ),
        )
    )
    candidates = monthly_top_k.selectExpr(
        "*", "inline(leaders) AS (item_name, lines_estimate)"
    )
    frequent_items = candidates.filter(
        col("lines_estimate") >= col("month_lines") * min_share
    )
    return frequent_items.select(
        "order_month", "item_name", "month_lines", "lines_estimate"
    )
