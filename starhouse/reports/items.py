"""Item popularity, unsold item and price history reports.

Popularity counts order lines (units sold), not distinct orders. Lines are joined to orders with a plain
equi-join between two shuffles, so adaptive query execution can split partitions skewed by large orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, expr, lag, lead

from starhouse.functions.dates import month_columns, month_start, months_apart
from starhouse.functions.measures import most_frequent, ratio
from starhouse.model.star import StarSchema
from starhouse.operators.frames import join_null_safe
from starhouse.operators.ranking import top_and_bottom
from starhouse.operators.runs import assign_run_ids
from starhouse.sources.scratch import materialize

_POPULARITY_COLUMNS = [
    "popularity_category",
    "rank",
    "item_name",
    "order_count",
    "total_revenue",
]


def dated_order_lines(star: StarSchema) -> DataFrame:
    """Join order lines to the orders within the calendar range and add ``order_month``."""
    lines = star.order_lines.join(star.calendar_orders, "order_id")
    return lines.withColumn("order_month", month_start("order_date"))


def item_sales(lines: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate ``order_count`` and ``total_revenue`` by the given keys."""
    return lines.groupBy(*keys).agg(
        count("*").alias("order_count"), F.sum("price").alias("total_revenue")
    )


def monthly_popularity(star: StarSchema, k: int = 2) -> DataFrame:
    """Return each month's top and bottom ``k`` items by units sold, including ties and excluding unsold items."""
    lines = star.sold_units.join(star.calendar_orders, "order_id")
    sales = materialize(
        item_sales(lines, month_start("order_date").alias("order_month"), "item")
    )
    ranked = star.name_items(_most_and_least_sold(sales, "order_month", k))
    report = ranked.select(*month_columns("order_month"), *_POPULARITY_COLUMNS)
    return report.orderBy("year", "month", "popularity_category", "rank", "item_name")


def store_popularity(star: StarSchema, k: int = 2) -> DataFrame:
    """Return each store's top and bottom ``k`` items by units sold, with their share of its order lines."""
    sales = materialize(
        item_sales(star.sold_units.join(star.orders, "order_id"), "store_id", "item")
    )
    store_totals = sales.groupBy("store_id").agg(
        F.sum("order_count").alias("store_lines")
    )
    ranked = join_null_safe(
        star.name_items(_most_and_least_sold(sales, "store_id", k)),
        store_totals,
        ["store_id"],
    )
    return ranked.select(
        "store_id",
        *_POPULARITY_COLUMNS,
        ratio("order_count", "store_lines").alias("line_share")
    )


def monthly_unsold(star: StarSchema) -> DataFrame:
    """For each month with sales, return the previously sold items that had no sales in that month."""
    last_sold_date = F.max("order_date").alias("last_sold_date")
    item_months = materialize(
        dated_order_lines(star).groupBy("item_name", "order_month").agg(last_sold_date)
    )
    # The calendar range bounds the size of both this array and the window partitions below.
    months_with_sales = item_months.agg(collect_set("order_month")).scalar()
    next_sale_month = lead("order_month").over(
        Window.partitionBy("item_name").orderBy("order_month")
    )
    unsold_months = expr(
        "filter(months, m -> m > order_month AND (next_sale IS NULL OR m < next_sale))"
    )
    return (
        item_months.withColumn("next_sale", next_sale_month)
        .withColumn("months", months_with_sales)
        .select(
            explode(unsold_months).alias("month_start"), "item_name", "last_sold_date"
        )
        .withColumn("months_unsold", months_apart("last_sold_date", "month_start"))
    )


def price_history(star: StarSchema) -> DataFrame:
    """Infer each item's list price history as runs of months with the same most frequent positive price."""
    price_counts = (
        dated_order_lines(star)
        .filter("price > 0")
        .groupBy("item_name", "order_month", "price")
        .count()
    )
    monthly_prices = price_counts.groupBy("item_name", "order_month").agg(
        most_frequent("price", "count").alias("usual_price"),
        F.sum("count").alias("lines"),
    )
    price_runs = (
        assign_run_ids(
            monthly_prices,
            "run",
            by=["item_name"],
            order="order_month",
            value="usual_price",
        )
        .groupBy("item_name", "run", "usual_price")
        .agg(
            F.min("order_month").alias("first_month"),
            F.max("order_month").alias("last_month"),
            F.sum("lines").alias("line_count"),
        )
    )
    previous_price = lag("usual_price").over(
        Window.partitionBy("item_name").orderBy("run")
    )
    return price_runs.select(
        "item_name",
        "first_month",
        "last_month",
        "usual_price",
        previous_price.alias("previous_price"),
        "line_count",
    )


def _most_and_least_sold(sales: DataFrame, group_col: str, k: int) -> DataFrame:
    return top_and_bottom(
        sales,
        [group_col],
        "order_count",
        k,
        label="popularity_category",
        top="Most Popular",
        bottom="Least Popular",
    )
