"""Jobs that train and apply each model on a directory of Parquet feeds.

Predictive models train on data before a cut-off and return the actual outcome alongside each
prediction, so their output can be used directly for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.learning import (
    anomalies,
    campaign_effects,
    churn,
    demand,
    fulfilment_time,
    recommendations,
    segments,
)
from starhouse.plans.builds import FeedStar


def fulfilment_time_model(
    spark: SparkSession, feed_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict the minutes from submission to delivery for orders on or after ``cutoff``."""
    return fulfilment_time.predicted_minutes(
        FeedStar.from_folder(spark, feed_dir), cutoff
    )


def member_churn_model(
    spark: SparkSession, feed_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict each member's probability of placing no order in the 90 days starting at ``cutoff``."""
    return churn.churn_probabilities(FeedStar.from_folder(spark, feed_dir), cutoff)


def item_recommendations(
    spark: SparkSession, feed_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Recommend up to five items per member, excluding those the member purchased before ``cutoff``."""
    return recommendations.recommendations(
        FeedStar.from_folder(spark, feed_dir), cutoff
    )


def store_demand_forecast(
    spark: SparkSession, feed_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Forecast each store's daily order count for the four weeks starting at ``cutoff``."""
    return demand.demand_forecast(FeedStar.from_folder(spark, feed_dir), cutoff)


def member_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster members into five segments by recency, frequency and monetary value (RFM)."""
    return segments.member_segments(FeedStar.from_folder(spark, feed_dir))


def order_anomaly_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Score each order by how far its total, discount, basket or timing deviates from its store's norm."""
    return anomalies.order_anomaly_scores(FeedStar.from_folder(spark, feed_dir))


def campaign_causal_effect(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate each campaign's incremental revenue, accounting for seasonality, store and selection bias."""
    return campaign_effects.campaign_effects(FeedStar.from_folder(spark, feed_dir))
