"""Predict an order's delivery time in minutes at the time of submission.

Delays are multiplicative: a slow store loses even more time at peak hours. The model is therefore
log-linear, which also limits the influence of outliers such as rare day-long orders. Stores are
target-encoded as a single feature, so the model's size does not grow with the number of stores.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, least, lit, ln

from starhouse.learning.fitting import DECIMALS, one_hot, with_features
from starhouse.model.star import StarSchema
from starhouse.reports.fulfilment import orders_with_timings
from starhouse.sources.scratch import materialize

# Prior weight, in orders, for shrinking a store's target encoding towards the chain-wide mean.
PRIOR_ORDERS = 3

_FEATURES = [
    "coalesce(store_pace, 0)",
    "least(lines, 12)",
    "ln(1 + lines)",
    *one_hot("hour(submitted_time)", range(1, 24)),
    *one_hot("weekday(submitted_time)", range(1, 7)),
]


def predicted_minutes(star: StarSchema, cutoff: date) -> DataFrame:
    """Train on orders before ``cutoff`` and return actual and predicted minutes for orders on or after it.

    Only orders delivered after their submission are included. Predictions are clipped to the
    training range, and are null if the training set is empty.
    """
    basket_sizes = star.sold_units.groupBy("order_id").count()
    delivered_orders = (
        orders_with_timings(star)
        .filter("total_seconds > 0")
        .join(basket_sizes, "order_id", "left")
    )
    orders = materialize(
        delivered_orders.selectExpr(
            "order_id",
            "store_id",
            "submitted_time",
            "coalesce(count, 0) AS lines",
            "total_seconds / 60 AS actual_minutes",
            f"order_date < DATE '{cutoff}' AS trains",
        )
    ).withColumn("label", ln("actual_minutes"))
    train_df = orders.filter("trains")
    test_df = orders.filter("NOT trains")
    output_columns = ["order_id", "store_id", "actual_minutes"]

    min_label, mean_label, max_label = train_df.agg(
        F.min("label"), avg("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return test_df.select(
            *output_columns,
            F.round(exp(lit(min_label)), DECIMALS).alias("predicted_minutes"),
        )

    target_encoding = (
        F.sum(col("label") - mean_label) / (count("*") + PRIOR_ORDERS)
    ).alias("store_pace")
    store_encodings = materialize(train_df.groupBy("store_id").agg(target_encoding))

    def add_features(df: DataFrame) -> DataFrame:
        return with_features(df.join(store_encodings, "store_id", "left"), _FEATURES)

    model = LinearRegression(solver="normal", regParam=1e-3).fit(add_features(train_df))
    minutes = exp(greatest(lit(min_label), least(lit(max_label), "prediction")))
    return model.transform(add_features(test_df)).select(
        *output_columns, F.round(minutes, DECIMALS).alias("predicted_minutes")
    )
