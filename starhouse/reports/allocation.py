"""Allocate each order's paid total across its lines to the cent, using the largest remainder method."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit

from starhouse.functions.measures import cents
from starhouse.model.star import StarSchema
from starhouse.model.tables import MONEY
from starhouse.operators.frames import join_null_safe
from starhouse.operators.lookup import join_dimension
from starhouse.operators.running import number_rows, running_total
from starhouse.sources.scratch import materialize


def net_line_amounts(star: StarSchema) -> DataFrame:
    """Compute ``net_amount`` for each line of a known order, so that discounted item revenue sums to order revenue.

    The total is allocated in proportion to positive line prices, or equally if there are none. Allocations are
    rounded down, and leftover cents go to the lines with the largest remainders, with ties going to the earlier line.
    """
    lines_df = star.order_items.withColumn("weight", greatest(cents("price"), lit(0)))
    order_weights_df = lines_df.groupBy("order_id").agg(
        count("*").alias("lines"), F.sum("weight").alias("weights")
    )
    orders_df = order_weights_df.join(
        star.orders.select("order_id", cents("total").alias("paid")), "order_id"
    )
    numerator = "CAST(abs(paid) AS decimal(12)) * IF(weights = 0, 1, weight)"
    denominator = "IF(weights = 0, lines, weights)"
    allocations_df = materialize(
        join_null_safe(lines_df, orders_df, ["order_id"]).withColumns(
            {
                "share": expr(f"{numerator} DIV {denominator}"),
                "lost": expr(f"bigint({numerator} % {denominator})"),
            }
        )
    )
    leftover_df = allocations_df.groupBy("order_id").agg(
        expr("abs(max(paid)) - sum(share) AS wanted")
    )
    # A line's rank is the number of lines with a larger remainder plus its row number among ties. Both are
    # running totals, so even a skewed order with a third of all lines is never sorted in a single task.
    remainders_df = allocations_df.filter("lost > 0").selectExpr(
        "order_id", "-lost AS kept", "order_item_id"
    )
    ties_df = materialize(remainders_df.groupBy("order_id", "kept").count())
    ties_df = running_total(ties_df, "through", "count", "kept", ["order_id"])
    ties_df = ties_df.join(leftover_df, "order_id").selectExpr(
        "order_id", "kept", "wanted - through + count AS wanted"
    )
    ranked_df = number_rows(
        remainders_df, "place", "order_item_id", ["order_id", "kept"]
    ).join(ties_df, ["order_id", "kept"])

    extra_cents_df = ranked_df.filter("place <= wanted").selectExpr(
        "order_item_id", "1 AS extra"
    )
    enriched_df = join_dimension(allocations_df, star.items, "item_id").join(
        extra_cents_df, "order_item_id", "left"
    )
    net_amount_expr = f"CAST(IF(paid < 0, -0.01, 0.01) * (share + coalesce(extra, 0)) AS {MONEY}) AS net_amount"
    return enriched_df.selectExpr(
        "order_item_id", "order_id", "item_name", "price", net_amount_expr
    )
