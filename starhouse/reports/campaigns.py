"""Campaign reports: performance, eligibility violations, audience reach, overlaps and lift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, min_by, when

from starhouse.functions.measures import money_or_zero, or_zero, ratio
from starhouse.model.star import StarSchema
from starhouse.model.tables import DEFAULT_KEY
from starhouse.operators.periods import range_join_periods, with_cumulative_totals
from starhouse.reports.revenue import order_totals
from starhouse.sources.scratch import materialize


def non_default_campaigns(star: StarSchema) -> DataFrame:
    """Return non-default campaigns with ``store_id``, ``first_day``, ``last_day`` and a ``tiers`` array."""
    return star.campaigns.filter(col("campaign_id") != DEFAULT_KEY).selectExpr(
        "campaign_id",
        "store_id",
        "campaign_start_date AS first_day",
        "campaign_end_date AS last_day",
        """array_except(
            transform(split(coalesce(target_audience, ''), ','), piece -> trim(piece)), array('')
        ) AS tiers""",
    )


def performance(star: StarSchema) -> DataFrame:
    """Aggregate orders, members, revenue, discount and first orders per campaign, including unused campaigns."""
    usage_df = star.orders.groupBy("campaign_id", "member_id").agg(
        count("*").alias("orders"),
        F.sum("total").alias("revenue"),
        expr("sum(subtotal - total) AS discount"),
        expr("min(struct(order_date, order_id)) AS earliest"),
    )
    usage_df = materialize(
        usage_df.join(
            star.members.selectExpr("member_id", "true AS known"), "member_id", "left"
        )
    )
    totals_df = usage_df.groupBy("campaign_id").agg(
        F.sum("orders").alias("orders"),
        count("known").alias("members"),
        F.sum("revenue").alias("revenue"),
        F.sum("discount").alias("discount"),
    )
    first_campaign = min_by("campaign_id", "earliest").alias("campaign_id")
    acquisitions_df = (
        usage_df.filter("known")
        .groupBy("member_id")
        .agg(first_campaign)
        .groupBy("campaign_id")
        .count()
    )
    return (
        star.campaigns.join(totals_df, "campaign_id", "left")
        .join(acquisitions_df, "campaign_id", "left")
        .select(
            "campaign_id",
            or_zero("orders").alias("total_orders"),
            or_zero("members").alias("members"),
            money_or_zero("revenue").alias("gross_revenue"),
            money_or_zero("discount").alias("discount"),
            or_zero("count").alias("first_order_members"),
        )
    )


def eligibility_audit(star: StarSchema) -> DataFrame:
    """Return orders that used a campaign outside its store, date range or target tiers."""
    campaigns_df = non_default_campaigns(star).withColumnRenamed(
        "store_id", "campaign_store"
    )
    orders_df = (
        _campaign_orders(star)
        .join(campaigns_df, "campaign_id")
        .join(star.members, "member_id", "left")
    )
    flagged_df = orders_df.selectExpr(
        "order_id",
        "campaign_id",
        "total",
        "coalesce(campaign_store <> store_id, false) AS wrong_store",
        "order_date NOT BETWEEN first_day AND last_day AS outside_period",
        "NOT coalesce(array_contains(tiers, membership_type), false) AS outside_audience",
    )
    return flagged_df.filter("wrong_store OR outside_period OR outside_audience")


def audience_reach(star: StarSchema) -> DataFrame:
    """Count the members eligible for each campaign, based on tier and membership period, and those who used it.

    Avoids joining campaigns to all their eligible members. A membership overlaps a campaign unless it starts
    after the campaign or ends before it, so a tier's eligible count is the members who joined by the
    campaign's last day minus those who expired before its first.
    """
    campaigns_df = materialize(non_default_campaigns(star))
    valid_campaigns_df = campaigns_df.filter("first_day <= last_day")
    memberships_df = materialize(
        star.members.filter(
            "join_date <= expiration_date AND membership_type IS NOT NULL"
        ).selectExpr(
            "member_id", "membership_type AS tier", "join_date", "expiration_date"
        )
    )
    events_df = memberships_df.selectExpr(
        "tier",
        "stack(2, 1, join_date, -1, expiration_date) AS (sign, day)",
        "1 AS members",
    )
    boundaries_df = valid_campaigns_df.withColumn("tier", explode("tiers")).selectExpr(
        "campaign_id", "tier", "stack(2, 1, last_day, -1, first_day - 1) AS (sign, day)"
    )
    eligible_df = (
        with_cumulative_totals(
            boundaries_df, events_df, ["tier", "sign"], "day", ["members"]
        )
        .groupBy("campaign_id")
        .agg(expr("sum(sign * members) AS eligible_members"))
    )
    responders_df = (
        _campaign_orders(star)
        .select("campaign_id", "member_id")
        .distinct()
        .join(valid_campaigns_df, "campaign_id")
        .join(memberships_df, "member_id")
        .filter(
            "array_contains(tiers, tier) AND join_date <= last_day AND expiration_date >= first_day"
        )
        .groupBy("campaign_id")
        .agg(count("*").alias("responders"))
    )
    return (
        campaigns_df.select("campaign_id")
        .join(eligible_df, "campaign_id", "left")
        .join(responders_df, "campaign_id", "left")
        .fillna(0)
        .withColumn("response_rate", ratio("responders", "eligible_members"))
    )


def overlaps(star: StarSchema) -> DataFrame:
    """Return pairs of campaigns with the same store, a common tier and overlapping date ranges.

    Two periods overlap exactly when the later start falls within the other period, so the range join
    produces only overlapping pairs, regardless of how many campaigns a store has.
    """
    periods_df = materialize(
        non_default_campaigns(star)
        .filter("store_id IS NOT NULL AND first_day <= last_day")
        .selectExpr(
            "store_id", "explode(tiers) AS tier", "campaign_id", "first_day", "last_day"
        )
    )
    other_df = periods_df.toDF(
        "store_id", "tier", "rival_id", "rival_first_day", "rival_last_day"
    )
    pairs_df = range_join_periods(
        other_df,
        periods_df,
        ["store_id", "tier"],
        "rival_first_day",
        "first_day",
        "last_day",
    )
    overlaps_df = pairs_df.filter(
        "first_day < rival_first_day OR campaign_id < rival_id"
    ).selectExpr(
        "least(campaign_id, rival_id) AS campaign_a",
        "greatest(campaign_id, rival_id) AS campaign_b",
        "store_id",
        "rival_first_day AS overlap_start",
        "least(last_day, rival_last_day) AS overlap_end",
        "datediff(least(last_day, rival_last_day), rival_first_day) + 1 AS overlap_days",
    )
    return overlaps_df.groupBy(overlaps_df.columns).agg(
        count("*").cast("int").alias("common_tiers")
    )


def period_lift(star: StarSchema) -> DataFrame:
    """Compare a store's orders and revenue during each campaign with the preceding period of equal length.

    Looks up the store's running totals at three boundary dates per campaign instead of joining every
    order in the period.
    """
    campaigns_df = non_default_campaigns(star).filter(
        "store_id IS NOT NULL AND first_day <= last_day"
    )
    boundaries_df = campaigns_df.withColumn(
        "period_days", expr("datediff(last_day, first_day) + 1")
    ).selectExpr(
        "campaign_id",
        "store_id",
        "period_days",
        """stack(3,
            last_day,                     1,  0,
            first_day - 1,               -1,  1,
            first_day - 1 - period_days,  0, -1
        ) AS (order_date, during, before)""",
    )
    daily_df = order_totals(star.calendar_orders, "store_id", "order_date")
    cumulative_df = with_cumulative_totals(
        boundaries_df,
        daily_df,
        ["store_id"],
        "order_date",
        ["total_orders", "gross_revenue"],
    )
    lift_df = cumulative_df.groupBy("campaign_id", "store_id", "period_days").agg(
        expr("sum(during * total_orders) AS orders_during"),
        money_or_zero(expr("sum(during * gross_revenue)")).alias("revenue_during"),
        expr("sum(before * total_orders) AS orders_before"),
        money_or_zero(expr("sum(before * gross_revenue)")).alias("revenue_before"),
    )
    revenue_ratio = when(
        col("revenue_before") > 0, ratio("revenue_during", "revenue_before")
    )
    return lift_df.withColumn("revenue_ratio", revenue_ratio)


def _campaign_orders(star: StarSchema) -> DataFrame:
    """Filter out default-campaign orders. Most orders have this hot key, which would skew later joins."""
    return star.orders.filter(col("campaign_id") != DEFAULT_KEY)
