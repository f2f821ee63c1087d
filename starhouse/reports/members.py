"""Reports on member spending, retention and orders placed outside the membership term."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    when,
)

from starhouse.functions.dates import (
    month_columns,
    month_range,
    month_start,
    months_apart,
)
from starhouse.functions.measures import (
    cents,
    money_or_zero,
    most_frequent,
    or_zero,
    ratio,
)
from starhouse.model.star import StarSchema
from starhouse.model.tables import DEFAULT_KEY
from starhouse.operators.ranking import exact_percentiles, top_and_bottom
from starhouse.reports.revenue import order_totals
from starhouse.sources.scratch import materialize

QUINTILES = (20, 40, 60, 80)


def monthly_spender_extremes(star: StarSchema) -> DataFrame:
    """Return the highest- and lowest-spending known members per month, including ties.

    Null spending, which occurs when all of a member's order totals are null, ranks above any amount.
    """
    monthly_totals = order_totals(
        star.calendar_orders,
        month_start("order_date").alias("order_month"),
        "member_id",
    )
    members = star.members.select("member_id", "member_name", "membership_type")
    spending = monthly_totals.join(members, "member_id").selectExpr(
        "order_month", *members.columns, "gross_revenue AS total_spent"
    )
    ranked = top_and_bottom(
        materialize(spending),
        by=["order_month"],
        measure="total_spent",
        k=1,
        label="spending_category",
        top="Highest Spender",
        bottom="Lowest Spender",
    )
    report = ranked.select(
        *month_columns("order_month"),
        "spending_category",
        *members.columns,
        "total_spent",
    )
    return report.orderBy("year", "month", "spending_category", "member_id")


def profiles(star: StarSchema) -> DataFrame:
    """Return each member's preferences, spending, first and last order dates, and favourite store and item.

    Orders, order lines and preferences are each aggregated to one row per member before joining,
    to avoid join fan-out.
    """
    orders = materialize(
        star.orders.filter("member_id IS NOT NULL").drop("campaign_id", "subtotal")
    )
    member_store_stats = orders.groupBy("member_id", "store_id").agg(
        count("*").alias("orders"),
        F.sum("total").alias("spent"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    )
    non_default_store_orders = when(col("store_id") != DEFAULT_KEY, col("orders"))
    spending = member_store_stats.groupBy("member_id").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("spent").alias("total_spent"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        most_frequent("store_id", non_default_store_orders).alias("favourite_store"),
    )
    item_counts = (
        star.order_lines.join(orders, "order_id")
        .groupBy("member_id", "item_name")
        .count()
    )
    favourite_items = item_counts.groupBy("member_id").agg(
        most_frequent("item_name", "count").alias("favourite_item")
    )
    preferences = star.preferences.groupBy("member_id").agg(
        collect_set("preference_description").alias("wishes")
    )
    return (
        star.members.join(spending, "member_id", "left")
        .join(favourite_items, "member_id", "left")
        .join(preferences, "member_id", "left")
        .select(
            "member_id",
            "membership_type",
            sort_array(coalesce("wishes", array())).alias("preferences"),
            or_zero("total_orders").alias("total_orders"),
            money_or_zero("total_spent").alias("total_spent"),
            "first_order_date",
            "last_order_date",
            "favourite_store",
            "favourite_item",
        )
    )


def active_by_month(star: StarSchema) -> DataFrame:
    """Count active, new and expiring memberships per tier and month within the calendar range.

    Members are pre-aggregated by the start and end months of their terms, so only that small
    result is exploded into one row per month.
    """
    term_counts = (
        star.members.filter("join_date <= expiration_date")
        .groupBy(
            "membership_type",
            month_start("join_date").alias("first"),
            month_start("expiration_date").alias("last"),
        )
        .count()
        .withColumn(
            "first_shown", greatest("first", month_start(lit(star.calendar.start)))
        )
        .withColumn("last_shown", least("last", month_start(lit(star.calendar.end))))
        .filter("first_shown <= last_shown")
    )
    term_months = term_counts.withColumn(
        "month_start", explode(month_range("first_shown", "last_shown"))
    )
    return term_months.groupBy("month_start", "membership_type").agg(
        F.sum("count").alias("active_members"),
        expr("sum(IF(month_start = first, count, 0)) AS joined"),
        expr("sum(IF(month_start = last, count, 0)) AS expiring"),
    )


def cohort_retention(star: StarSchema) -> DataFrame:
    """Return ordering member count, retention and revenue by join-month cohort and months since joining."""
    cohorts = star.members.select(
        "member_id", month_start("join_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    monthly_totals = order_totals(
        star.calendar_orders,
        "member_id",
        month_start("order_date").alias("order_month"),
    )
    activity = (
        monthly_totals.join(cohorts, "member_id")
        .filter("order_month >= cohort_month")
        .groupBy(
            "cohort_month",
            months_apart("cohort_month", "order_month").alias("months_since"),
        )
        .agg(
            count("*").alias("ordering_members"),
            money_or_zero(F.sum("gross_revenue")).alias("revenue"),
        )
    )
    retention = ratio("ordering_members", "cohort_size").alias("retention")
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "ordering_members",
        retention,
        "revenue",
    )


def rfm_measures(star: StarSchema) -> DataFrame:
    """Return recency, frequency and monetary value for each known member with orders in the calendar range.

    Recency is relative to the latest of all these orders. The result is backed by a materialized
    scratch table, so it is cheap to reuse.
    """
    order_stats = star.calendar_orders.groupBy("member_id").agg(
        F.max("order_date").alias("last_order_date"),
        count("*").alias("frequency"),
        money_or_zero(F.sum("total")).alias("monetary"),
    )
    member_stats = materialize(order_stats.join(star.members, "member_id", "left_semi"))
    latest_order_date = member_stats.agg(F.max("last_order_date")).first()[0]
    recency = datediff(lit(latest_order_date), "last_order_date").alias("recency_days")
    return member_stats.select("member_id", recency, "frequency", "monetary")


def rfm_scores(star: StarSchema) -> DataFrame:
    """Score each of the ``rfm_measures`` from 1 to 5 by the share of members who rank strictly lower.

    A member outranks at least 20% of all members exactly when the measure exceeds its 20th percentile,
    and likewise for the other quintiles. Twelve exact thresholds therefore replace three global sorts.
    """
    rfm = rfm_measures(star)
    measures = {
        "recency": -col("recency_days"),
        "frequency": col("frequency"),
        "monetary": cents("monetary"),
    }
    values = rfm.select(
        [measure.cast("bigint").alias(name) for name, measure in measures.items()]
    )
    percentiles = exact_percentiles(
        values.unpivot([], None, "measure", "merit"), ["measure"], "merit", QUINTILES
    )
    thresholds = {
        row.measure: [row[f"p{percent}"] for percent in QUINTILES]
        for row in percentiles.collect()
    }

    def score_measure(name: str) -> Column:
        threshold_flags = [
            (measures[name] > threshold).cast("int")
            for threshold in thresholds.get(name, [])
        ]
        return sum(threshold_flags, lit(1)).alias(f"{name}_score")

    return rfm.select("*", *map(score_measure, measures))


def orders_outside_term(star: StarSchema) -> DataFrame:
    """Return orders placed before the member's join date or after the expiration date, with the gap in days."""
    orders = star.orders.join(star.members, "member_id")
    return orders.filter(
        "order_date < join_date OR order_date > expiration_date"
    ).selectExpr(
        "order_id",
        "member_id",
        "order_date",
        "total",
        "IF(order_date < join_date, 'before_join', 'after_expiry') AS problem",
        "abs(datediff(order_date, IF(order_date < join_date, join_date, expiration_date))) AS days_outside",
    )
