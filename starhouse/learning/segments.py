"""Segment members by buying behaviour for campaign targeting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starhouse.learning.fitting import fit_kmeans, with_features
from starhouse.model.star import StarSchema
from starhouse.reports.members import rfm_measures

_RFM_FEATURES = (
    "ln(1 + recency_days)",
    "ln(1 + frequency)",
    "ln(1 + greatest(monetary, 0))",
)


def member_segments(star: StarSchema, segments: int = 5) -> DataFrame:
    """Return recency, frequency, monetary value (RFM) and a zero-based ``segment`` for each member with orders.

    Segments are k-means clusters of the log-transformed, standardised RFM measures.
    """
    members = rfm_measures(star)
    feature_stats = members.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in _RFM_FEATURES)
    ).first()
    scaled_features = [
        f"({feature} - {mean:.9e}) / {stddev:.9e}" if stddev and stddev > 1e-9 else "0"
        for feature, (mean, stddev) in zip(_RFM_FEATURES, feature_stats, strict=True)
    ]
    points = with_features(members, scaled_features)
    model = fit_kmeans(
        points.select("member_id", "features"),
        "member_id",
        starts=3,
        k=segments,
        maxIter=60,
        tol=1e-3,
    )
    if model is None:
        return members.withColumn("segment", lit(0))
    return model.transform(points).select(
        *members.columns, col("prediction").alias("segment")
    )
