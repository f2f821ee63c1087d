"""Consistency checks across orders, their lines and their status history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from starhouse.functions.measures import money_sum, or_zero
from starhouse.functions.stages import STAGES, stage_times
from starhouse.model.star import StarSchema
from starhouse.model.tables import MONEY_TOTAL


def subtotal_mismatches(star: StarSchema) -> DataFrame:
    """Return orders whose subtotal cannot be reconciled with the sum of their line prices."""
    line_totals_df = star.sold_units.groupBy("order_id").agg(
        count("*").alias("line_count"),
        count("price").alias("priced_lines"),
        money_sum("price").alias("line_sum"),
    )
    problem_expr = """
        CASE
            WHEN line_count IS NULL THEN 'no_lines'
            WHEN subtotal IS NULL OR priced_lines < line_count THEN 'unknown_amount'
            WHEN subtotal <> line_sum THEN 'differs'
        END AS problem"""
    audit_df = star.orders.join(line_totals_df, "order_id", "left").selectExpr(
        "order_id",
        "store_id",
        problem_expr,
        "subtotal",
        "coalesce(line_count, 0) AS line_count",
        "line_sum",
        f"CAST(subtotal - line_sum AS {MONEY_TOTAL}) AS difference",
    )
    return audit_df.filter("problem IS NOT NULL")


def broken_status_flows(star: StarSchema) -> DataFrame:
    """Return orders with missing, out-of-order or duplicate stages, or with an unknown status."""
    status_history_df = star.status_events.groupBy("order_id").agg(
        *stage_times(),
        count("*").alias("status_rows"),
        count_if(col("status").isin(*STAGES)).alias("stage_rows"),
    )
    problem_expr = f"""
        CASE
            WHEN status_rows IS NULL THEN 'no_status'
            WHEN submitted_time IS NULL OR in_progress_time IS NULL OR delivered_time IS NULL
                THEN 'missing_stage'
            WHEN in_progress_time < submitted_time OR delivered_time < in_progress_time THEN 'out_of_order'
            WHEN stage_rows > {len(STAGES)} THEN 'repeated_stage'
            WHEN status_rows > stage_rows THEN 'other_status'
        END AS problem"""
    audit_df = star.orders.join(status_history_df, "order_id", "left").select(
        "order_id",
        "store_id",
        expr(problem_expr),
        or_zero("status_rows").alias("status_rows"),
    )
    return audit_df.filter("problem IS NOT NULL")
