"""Registry of jobs that run against a warehouse or a delivery, keyed by CLI name."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from starhouse.incremental import deliveries, revenue_summary, tier_history
from starhouse.learning import (
    anomalies,
    campaign_effects,
    churn,
    demand,
    fulfilment_time,
    recommendations,
    segments,
)
from starhouse.mining import baskets, duplicates, trade_areas
from starhouse.model import feeds
from starhouse.plans import exports, refresh
from starhouse.plans.builds import FeedStar
from starhouse.quality import audits, constraints, profiling, repairs
from starhouse.reports import allocation, campaigns, fulfilment, items, members, revenue
from starhouse.sketches import distinct_members, sales, store_overlap
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming import orders, statuses
from starhouse.streaming.base import StreamJob

CHECKS: dict[str, Callable[[FeedStar], DataFrame]] = {
    "feed_column_profile": lambda star: profiling.profile_columns(star.raw),
    "reconcile_row_counts": lambda star: profiling.row_count_reconciliation(star.raw),
    "normalize_dates": lambda star: profiling.classify_date_formats(star.raw),
    "normalize_timestamps": lambda star: profiling.classify_timestamp_formats(star.raw),
    "check_unique_keys": lambda star: constraints.repeated_feed_keys(star.raw),
    "check_value_domains": lambda star: constraints.domain_violations(star.raw),
    "check_foreign_keys": constraints.orphan_values,
    "orphan_key_repairs": repairs.orphan_key_repairs,
    "spelling_variants": lambda star: repairs.find_spelling_variants(star.raw),
    "reconcile_revenue": refresh.revenue_reconciliation,
}

REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "revenue_by_store_campaign": revenue.by_store_and_campaign,
    "revenue_by_member": revenue.by_member,
    "revenue_by_membership_type": revenue.by_tier,
    "revenue_by_preference": revenue.by_preference,
    "revenue_by_weekday": revenue.by_weekday,
    "revenue_cube": revenue.cube,
    "daily_store_revenue": revenue.daily_by_store,
    "monthly_store_ranking": revenue.monthly_store_ranking,
    "monthly_spender_extremes": members.monthly_spender_extremes,
    "member_profiles": members.profiles,
    "active_members_by_month": members.active_by_month,
    "member_cohort_retention": members.cohort_retention,
    "member_rfm_scores": members.rfm_scores,
    "orders_outside_membership": members.orders_outside_term,
    "monthly_item_popularity": items.monthly_popularity,
    "store_item_popularity": items.store_popularity,
    "monthly_unsold_items": items.monthly_unsold,
    "item_price_history": items.price_history,
    "allocate_order_totals": allocation.net_line_amounts,
    "campaign_performance": campaigns.performance,
    "campaign_eligibility_audit": campaigns.eligibility_audit,
    "campaign_audience_reach": campaigns.audience_reach,
    "campaign_overlaps": campaigns.overlaps,
    "campaign_period_lift": campaigns.period_lift,
    "store_fulfilment_times": fulfilment.mean_times_by_store,
    "fulfilment_by_hour": fulfilment.mean_times_by_hour,
    "store_fulfilment_percentiles": fulfilment.percentiles_by_store,
    "store_peak_open_orders": fulfilment.peak_open_orders,
    "status_transitions": fulfilment.status_transitions,
    "check_foreign_keys": constraints.orphan_values,
    "status_flow_audit": audits.broken_status_flows,
    "order_subtotal_mismatches": audits.subtotal_mismatches,
    "item_pair_affinity": baskets.item_pairs,
    "frequent_item_sets": baskets.frequent_item_sets,
    "member_duplicate_clusters": duplicates.member_clusters,
    "store_trade_areas": trade_areas.trade_areas,
    "approx_order_value_quantiles": sales.order_value_quantiles,
    "approx_popular_items": sales.best_sellers,
    "approx_store_member_overlap": store_overlap.similar_stores,
    "member_segments": segments.member_segments,
    "order_anomaly_scores": anomalies.order_anomaly_scores,
    "campaign_causal_effect": campaign_effects.campaign_effects,
    # These read one of the DERIVED_TABLES, which must be built first.
    "revenue_summary": revenue_summary.read,
    "member_tier_history": tier_history.read,
    "revenue_by_tier_at_order_date": lambda star: revenue.by_tier_at_order_date(
        star, tier_history.read(star)
    ),
    "approx_ordering_members": distinct_members.member_estimates,
}

PREDICTIONS: dict[str, Callable[[Warehouse, date], DataFrame]] = {
    "fulfilment_time_model": fulfilment_time.predicted_minutes,
    "member_churn_model": churn.churn_probabilities,
    "item_recommendations": recommendations.recommendations,
    "store_demand_forecast": demand.demand_forecast,
}

DERIVED_TABLES: dict[str, Callable[[Warehouse], None]] = {
    "order_lines_wide": exports.store_wide_order_lines,
    "order_timings": fulfilment.store_order_timings,
    "member_sketches": distinct_members.store_member_sketches,
    "member_tier_history": tier_history.build,
    "revenue_summary": revenue_summary.build,
}

DELIVERIES: dict[
    str, tuple[feeds.Feed, Callable[[Warehouse, deliveries.Delivery], DataFrame]]
] = {
    "new_orders": (feeds.ORDER_FEED, deliveries.insert_new_orders),
    "order_corrections": (feeds.ORDER_FEED, deliveries.upsert_orders),
    "order_lines": (feeds.ORDER_ITEM_FEED, deliveries.append_order_lines),
    "statuses": (feeds.ORDER_STATUS_FEED, deliveries.append_statuses),
    "members": (feeds.MEMBER_FEED, deliveries.upsert_members),
    "preferences": (feeds.PREFERENCE_FEED, deliveries.append_preferences),
    "campaigns": (feeds.MARKETING_FEED, deliveries.insert_new_campaigns),
}

STREAMS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        orders.OrderIngest,
        orders.DailyStoreRevenue,
        orders.MonthlyItemSales,
        statuses.CurrentOrderStatus,
        statuses.StatusWindowCounts,
        statuses.OverdueOrders,
        statuses.StoreFulfilmentTimes,
    )
}
