"""Revenue reports by store, campaign, member, tier and time.

Revenue is the sum of the orders' ``total``. Orders are pre-aggregated before dimension joins, so
a skewed store or member key contributes only a few rows to any shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    explode,
    expr,
    lead,
    rank,
    sequence,
    year,
)

from starhouse.functions.dates import month_start
from starhouse.functions.measures import (
    average_order_value,
    money_or_zero,
    money_sum,
    or_zero,
    ratio,
)
from starhouse.model.star import StarSchema
from starhouse.operators.periods import join_as_of


def order_totals(orders: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate ``gross_revenue`` and ``total_orders`` by key. Orders with a null total count but add no revenue."""
    return orders.groupBy(*keys).agg(
        F.sum("total").alias("gross_revenue"), count("*").alias("total_orders")
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll ``order_totals`` up to a coarser grain."""
    return [
        money_sum("gross_revenue").alias("gross_revenue"),
        F.sum("total_orders").alias("total_orders"),
    ]


def by_store_and_campaign(star: StarSchema) -> DataFrame:
    """Return revenue, order count and average order value for each campaign in each store where it was used."""
    campaigns = star.campaigns.selectExpr(
        "campaign_id",
        "target_audience",
        "CAST(campaign_start_date AS string) AS campaign_start",
        "CAST(campaign_end_date AS string) AS campaign_end",
    )
    totals = order_totals(star.orders, "store_id", "campaign_id")
    report = totals.join(campaigns, "campaign_id").join(star.stores, "store_id")
    return report.select(
        "store_id",
        "store_name",
        *campaigns.columns,
        "gross_revenue",
        "total_orders",
        average_order_value(),
    ).orderBy("store_id", desc_nulls_first("gross_revenue"), "campaign_id")


def by_member(star: StarSchema) -> DataFrame:
    """Return revenue, order count and average order value for each known member with orders."""
    totals = order_totals(star.orders, "member_id").join(star.members, "member_id")
    return totals.select(
        "member_id",
        "member_name",
        "membership_type",
        "gross_revenue",
        "total_orders",
        average_order_value(),
    )


def by_tier(star: StarSchema) -> DataFrame:
    """Roll up ``by_member`` to membership tier."""
    return (
        by_member(star)
        .groupBy("membership_type")
        .agg(*rollup_aggregates())
        .select("*", average_order_value())
    )


def by_tier_at_order_date(star: StarSchema, tier_history: DataFrame) -> DataFrame:
    """Return monthly revenue by membership tier as of the order date."""
    daily_totals = order_totals(
        star.calendar_orders.filter("member_id IS NOT NULL"), "member_id", "order_date"
    )
    tiers = tier_history.selectExpr(
        "member_id", "valid_from AS order_date", "membership_type"
    )
    return (
        join_as_of(daily_totals, tiers, ["member_id"], "order_date")
        .groupBy(month_start("order_date").alias("order_month"), "membership_type")
        .agg(*rollup_aggregates(), count_distinct("member_id").alias("members"))
    )


def by_preference(star: StarSchema) -> DataFrame:
    """Aggregate members, orders and revenue by preference. Orders count under each of their member's preferences."""
    member_totals = star.members.join(
        order_totals(star.orders, "member_id"), "member_id", "left"
    )
    preferences = star.preferences.select(
        "member_id", "preference_description"
    ).distinct()
    return (
        preferences.join(member_totals, "member_id")
        .groupBy("preference_description")
        .agg(
            count("*").alias("members"),
            count("total_orders").alias("ordering_members"),
            or_zero(F.sum("total_orders")).alias("total_orders"),
            money_or_zero(F.sum("gross_revenue")).alias("gross_revenue"),
        )
    )


def cube(star: StarSchema) -> DataFrame:
    """Aggregate revenue, orders and distinct known members for every grouping set of store, campaign and tier.

    Each member has one tier, so distinct member counts are additive across tiers. Only store and campaign
    are therefore expanded at member grain, and tier is rolled up from the small aggregated result.
    """
    tiers = star.members.selectExpr(
        "member_id", "member_id AS known_member", "membership_type"
    )
    spending = order_totals(star.orders, "store_id", "campaign_id", "member_id").join(
        tiers, "member_id", "left"
    )
    grouping_sets = [["store_id", "campaign_id"], ["store_id"], ["campaign_id"], []]
    tier_totals = spending.groupingSets(
        [[*cols, "membership_type"] for cols in grouping_sets],
        "store_id",
        "campaign_id",
        "membership_type",
    ).agg(
        expr("grouping(store_id) = 0 AS by_store"),
        expr("grouping(campaign_id) = 0 AS by_campaign"),
        *rollup_aggregates(),
        count_distinct("known_member").alias("members"),
    )
    base_keys = ["by_store", "by_campaign", "store_id", "campaign_id"]
    totals = tier_totals.groupingSets(
        [[*base_keys, "membership_type"], base_keys], *base_keys, "membership_type"
    ).agg(
        expr("grouping(membership_type) = 0 AS by_tier"),
        *rollup_aggregates(),
        F.sum("members").alias("members"),
    )
    output_keys = [
        "by_store",
        "by_campaign",
        "by_tier",
        "store_id",
        "campaign_id",
        "membership_type",
    ]
    return totals.select(
        *output_keys, "gross_revenue", "total_orders", "members", average_order_value()
    )


def daily_by_store(star: StarSchema) -> DataFrame:
    """Return daily revenue per store, with rolling 7-day and year-to-date totals.

    Missing days between a store's first and last order are filled with zeros. The window
    partitions hold at most one row per calendar day, and all windows share one shuffle.
    """
    store_window = Window.partitionBy("store_id").orderBy("order_date")
    daily_totals = order_totals(star.calendar_orders, "store_id", "order_date")
    fill_end_date = coalesce(lead("order_date").over(store_window) - 1, "order_date")
    gap_filled = (
        daily_totals.withColumn("last_idle_day", fill_end_date)
        .withColumn("date_id", explode(sequence("order_date", "last_idle_day")))
        .selectExpr(
            "store_id",
            "date_id",
            "IF(date_id = order_date, total_orders, 0) AS total_orders",
            "IF(date_id = order_date, coalesce(gross_revenue, 0), 0) AS revenue",
        )
    )
    rolling_7d_window = (
        Window.partitionBy("store_id").orderBy("date_id").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("store_id", year("date_id")).orderBy("date_id")
    return gap_filled.select(
        "*",
        money_or_zero(F.sum("revenue").over(rolling_7d_window)).alias("revenue_7_days"),
        money_or_zero(F.sum("revenue").over(ytd_window)).alias("revenue_year_to_date"),
    )


def by_weekday(star: StarSchema) -> DataFrame:
    """Return total revenue and average revenue per calendar day, by store, quarter and day of week."""
    weekday_cols = ["year", "quarter", "day_of_week", "day_name", "is_weekend"]
    day_count = count("*").over(Window.partitionBy(*weekday_cols)).cast("int")
    dates = star.dates.select(
        col("date_id").alias("order_date"),
        *weekday_cols,
        day_count.alias("calendar_days"),
    )
    totals = order_totals(
        star.orders.join(dates, "order_date"),
        "store_id",
        *weekday_cols,
        "calendar_days",
    )
    revenue_per_day = ratio("gross_revenue", "calendar_days").alias("revenue_per_day")
    return totals.select(
        "store_id",
        *weekday_cols,
        "total_orders",
        "gross_revenue",
        "calendar_days",
        revenue_per_day,
    )


def monthly_store_ranking(star: StarSchema) -> DataFrame:
    """Rank stores by monthly revenue, with revenue share and revenue one month and one year earlier.

    The window functions run on pre-aggregated data with one row per store and month.
    """
    monthly_totals = order_totals(
        star.calendar_orders, month_start("order_date").alias("order_month"), "store_id"
    )
    store_window = Window.partitionBy("store_id").orderBy(
        expr("year(order_month) * 12 + month(order_month)")
    )
    month_window = Window.partitionBy("order_month")
    return monthly_totals.withColumn("revenue", money_or_zero("gross_revenue")).select(
        "order_month",
        "store_id",
        "revenue",
        rank().over(month_window.orderBy(desc("revenue"))).alias("revenue_rank"),
        ratio("revenue", F.sum("revenue").over(month_window)).alias("revenue_share"),
        F.max("revenue")
        .over(store_window.rangeBetween(-1, -1))
        .alias("revenue_month_before"),
        F.max("revenue")
        .over(store_window.rangeBetween(-12, -12))
        .alias("revenue_year_before"),
    )
