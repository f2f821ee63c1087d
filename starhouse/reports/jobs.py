"""Report jobs, each of which runs on a directory of Parquet feeds.

The standard reports load their required tables into a temporary warehouse and query it. The other
jobs build their tables on the fly. To report on an existing warehouse, pass it directly to the
underlying report function.
"""

from pyspark.sql import DataFrame, SparkSession

from starhouse.incremental import tier_history
from starhouse.model.feeds import MEMBER_DELTA_FEED
from starhouse.model.tables import (
    DIM_CAMPAIGNS,
    DIM_DATES,
    DIM_MEMBERS,
    DIM_STORES,
    FACT_ORDER_ITEMS,
    FACT_ORDER_STATUS,
    FACT_ORDERS,
    TABLES,
)
from starhouse.plans.builds import FeedStar
from starhouse.plans.loads import create_temp_warehouse
from starhouse.reports import (
    allocation,
    campaigns,
    fulfilment,
    items,
    members,
    revenue,
    scripts,
)
from starhouse.sources import files
from starhouse.sources.warehouse import Warehouse


def revenue_by_store_campaign(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return gross revenue, order count and average order value per store and campaign."""
    warehouse = create_temp_warehouse(
        spark, feed_dir, FACT_ORDERS, DIM_STORES, DIM_CAMPAIGNS
    )
    return revenue.by_store_and_campaign(warehouse)


def revenue_by_member(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return gross revenue, order count and average order value per member."""
    return revenue.by_member(
        create_temp_warehouse(spark, feed_dir, FACT_ORDERS, DIM_MEMBERS)
    )


def revenue_by_membership_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return gross revenue, order count and average order value per membership tier."""
    return revenue.by_tier(
        create_temp_warehouse(spark, feed_dir, FACT_ORDERS, DIM_MEMBERS)
    )


def monthly_spender_extremes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the highest- and lowest-spending members per month."""
    warehouse = create_temp_warehouse(
        spark, feed_dir, FACT_ORDERS, DIM_MEMBERS, DIM_DATES
    )
    return members.monthly_spender_extremes(warehouse)


def monthly_item_popularity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the two most and two least ordered items per month."""
    warehouse = create_temp_warehouse(
        spark, feed_dir, FACT_ORDER_ITEMS, FACT_ORDERS, DIM_DATES
    )
    return items.monthly_popularity(warehouse)


def store_fulfilment_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each store's mean processing, delivery and total time in minutes."""
    warehouse = create_temp_warehouse(
        spark, feed_dir, FACT_ORDER_STATUS, FACT_ORDERS, DIM_STORES
    )
    return fulfilment.mean_times_by_store(warehouse)


def run_warehouse_sql(
    spark: SparkSession,
    feed_dir: str,
    script_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all nine tables, run a SQL script (the standard reports by default) and return each result row as JSON."""
    script = (
        files.read_text(spark, script_path)
        if script_path
        else scripts.standard_script()
    )
    warehouse = create_temp_warehouse(spark, feed_dir, *TABLES)
    return scripts.as_json_rows(
        spark,
        scripts.run_script(warehouse, script, output_dir or warehouse.path("results")),
    )


def revenue_cube(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return revenue by store, campaign and tier at every subtotal level."""
    return revenue.cube(FeedStar.from_folder(spark, feed_dir))


def daily_store_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per store, with rolling 7-day and year-to-date totals."""
    return revenue.daily_by_store(FeedStar.from_folder(spark, feed_dir))


def revenue_by_weekday(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return revenue per store, quarter and day of week, with a weekend flag."""
    return revenue.by_weekday(FeedStar.from_folder(spark, feed_dir))


def monthly_store_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank stores by monthly revenue, with revenue share and prior-month and prior-year figures."""
    return revenue.monthly_store_ranking(FeedStar.from_folder(spark, feed_dir))


def revenue_by_tier_at_order_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return monthly revenue by tier as of the order date, after merging the member delta feed."""
    star = FeedStar.from_folder(spark, feed_dir)
    terms = tier_history.merge_terms(
        star.members, tier_history.extract_terms(star.raw(MEMBER_DELTA_FEED))
    )
    return revenue.by_tier_at_order_date(
        star, tier_history.build_validity_periods(terms)
    )


def revenue_by_preference(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return member count, order count and revenue per stated preference."""
    return revenue.by_preference(FeedStar.from_folder(spark, feed_dir))


def member_profiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return one row per member with preferences, spending, favourite store and favourite item."""
    return members.profiles(FeedStar.from_folder(spark, feed_dir))


def active_members_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count active, new and expiring memberships per month and tier."""
    return members.active_by_month(FeedStar.from_folder(spark, feed_dir))


def member_cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return monthly retention, based on orders placed, for each join-month cohort."""
    return members.cohort_retention(FeedStar.from_folder(spark, feed_dir))


def member_rfm_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Score each member who has ordered from 1 to 5 on recency, frequency and monetary value."""
    return members.rfm_scores(FeedStar.from_folder(spark, feed_dir))


def orders_outside_membership(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return orders placed before the membership started or after it expired."""
    return members.orders_outside_term(FeedStar.from_folder(spark, feed_dir))


def store_item_popularity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the two most and two least ordered items per store."""
    return items.store_popularity(FeedStar.from_folder(spark, feed_dir))


def monthly_unsold_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the items with no sales in each month, which the least-ordered ranking omits."""
    return items.monthly_unsold(FeedStar.from_folder(spark, feed_dir))


def item_price_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Infer each item's list price history from the prices charged."""
    return items.price_history(FeedStar.from_folder(spark, feed_dir))


def allocate_order_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Allocate each order's paid total across its lines to the cent, so item and order revenue reconcile."""
    return allocation.net_line_amounts(
        create_temp_warehouse(spark, feed_dir, FACT_ORDER_ITEMS, FACT_ORDERS)
    )


def campaign_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return revenue, discount amount and members acquired per campaign."""
    return campaigns.performance(FeedStar.from_folder(spark, feed_dir))


def campaign_eligibility_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return orders that used a campaign outside its store, date range or target audience."""
    return campaigns.eligibility_audit(FeedStar.from_folder(spark, feed_dir))


def campaign_audience_reach(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the members eligible for each campaign and those who used it."""
    return campaigns.audience_reach(FeedStar.from_folder(spark, feed_dir))


def campaign_overlaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return campaigns with overlapping dates for the same store and tier."""
    return campaigns.overlaps(FeedStar.from_folder(spark, feed_dir))


def campaign_period_lift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare store sales during each campaign with the immediately preceding period."""
    return campaigns.period_lift(FeedStar.from_folder(spark, feed_dir))


def order_timings(
    spark: SparkSession, feed_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite ``order_timings`` with each order's stage timestamps and durations, and return the table."""
    warehouse = Warehouse.at(spark, destination)
    fulfilment.store_order_timings(warehouse, FeedStar.from_folder(spark, feed_dir))
    return warehouse.table(fulfilment.ORDER_TIMINGS)


def fulfilment_by_hour(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return mean processing and delivery times by submission weekday and hour."""
    return fulfilment.mean_times_by_hour(FeedStar.from_folder(spark, feed_dir))


def store_fulfilment_percentiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return exact median and tail fulfilment times per store, to show outliers that averages hide."""
    return fulfilment.percentiles_by_store(FeedStar.from_folder(spark, feed_dir))


def store_peak_open_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each store's peak concurrent open orders and total busy time."""
    return fulfilment.peak_open_orders(FeedStar.from_folder(spark, feed_dir))


def status_transitions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the frequency and duration of each order status transition."""
    return fulfilment.status_transitions(FeedStar.from_folder(spark, feed_dir))
