"""Predict member churn, defined as placing no order within the prediction horizon.

The model trains on snapshots at earlier cut-offs whose outcomes are known by the scoring cut-off.
Each snapshot has a member's point-in-time features, labelled by whether the member ordered again.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, datediff, expr, lit

from starhouse.learning.fitting import DECIMALS, with_features
from starhouse.model.star import StarSchema
from starhouse.sources.scratch import materialize

_LOOK_BACK_DAYS = (30, 90, 180, 365)

_FEATURES = [
    "ln(recency)",
    "least(recency, 365)",
    "ln(orders_before)",
    "ln(tenure)",
    # Expected number of orders since the last one, at the member's historical order rate.
    "ln(1 + recency * orders_before / (tenure - recency + 30))",
    *(f"ln(1 + orders_{days})" for days in _LOOK_BACK_DAYS),
    "expiration_date < cutoff",
    "least(greatest(datediff(expiration_date, cutoff), 0), 90)",
]


def churn_probabilities(
    star: StarSchema, cutoff: date, horizon_days: int = 90, earlier_cutoffs: int = 3
) -> DataFrame:
    """Predict the churn probability of each known member with an order before ``cutoff``.

    ``churned`` is the actual outcome, for evaluation; orders on or after ``cutoff`` never leak into the model.

    Args:
        earlier_cutoffs: Maximum number of training snapshots per member, spaced ``horizon_days`` apart.
    """
    snapshots = materialize(
        _build_snapshots(star, cutoff, horizon_days, earlier_cutoffs)
    )
    examples = with_features(snapshots, _FEATURES).withColumn(
        "label", col("churned").cast("double")
    )
    train_df = examples.filter(col("cutoff") < cutoff)
    test_df = examples.filter(col("cutoff") == cutoff)

    train_count, churned_count = train_df.agg(count("*"), count_if("churned")).first()
    if 0 < churned_count < train_count:
        test_df = (
            LogisticRegression(regParam=1e-3, maxIter=30)
            .fit(train_df)
            .transform(test_df)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((churned_count + 1) / (train_count + 2))
    rounded_probability = F.round(probability, DECIMALS).alias("churn_probability")
    return test_df.select("member_id", "orders_before", "churned", rounded_probability)


def _build_snapshots(
    star: StarSchema, cutoff: date, horizon_days: int, earlier_cutoffs: int
) -> DataFrame:
    """Build point-in-time member snapshots at ``cutoff`` and each earlier cut-off, ``horizon_days`` apart."""
    expanded_orders = star.calendar_orders.filter("member_id IS NOT NULL").selectExpr(
        "member_id",
        "order_date",
        f"explode(sequence(0, {earlier_cutoffs})) AS steps_back",
    )
    orders_with_cutoff = expanded_orders.withColumn(
        "cutoff", date_sub(lit(cutoff), col("steps_back") * horizon_days)
    )
    snapshots = (
        orders_with_cutoff.withColumn("age", datediff("cutoff", "order_date"))
        .groupBy("member_id", "cutoff")
        .agg(
            expr("count_if(age > 0) AS orders_before"),
            expr("min(age) FILTER (WHERE age > 0) AS recency"),
            expr("max(age) AS tenure"),
            *(
                expr(f"count_if(age BETWEEN 1 AND {days}) AS orders_{days}")
                for days in _LOOK_BACK_DAYS
            ),
            expr(f"count_if(age <= 0 AND age > -{horizon_days}) = 0 AS churned"),
        )
    )
    return snapshots.filter("orders_before > 0").join(
        star.members.select("member_id", "expiration_date"), "member_id"
    )
