"""Forecast each store's daily order count.

Store-level daily counts are noisy, so the forecast is top-down. Chain-wide volume is the average of
the last four weeks, adjusted by the seasonal change over the same weeks a year earlier. Each store
gets its exponentially smoothed share of that volume, distributed by its weekly seasonality, which is
shrunk towards the chain's. The smoothing half-life is selected by backtesting on the latest weeks.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from math import exp, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lit,
)

from starhouse.functions.measures import or_zero, ratio
from starhouse.learning.fitting import DECIMALS
from starhouse.model.star import StarSchema
from starhouse.operators.periods import with_cumulative_totals
from starhouse.sources.scratch import materialize

HALF_LIVES = (14, 56, 224)
LEVEL_DAYS = 28

# Exactly 52 weeks, so that weekdays line up.
YEAR_DAYS = 364

# Prior weight, in orders, for shrinking weekly patterns towards the chain's and seasonal ratios towards 1.
PRIOR_ORDERS = 500

# A month-over-month change by this factor is as likely to be a store opening or feed gap as seasonality.
DOUBTFUL_MOVE = 1.7


def demand_forecast(
    star: StarSchema, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return ``forecast_orders`` per store and day starting at ``cutoff``, fitted on earlier orders.

    For evaluation, the result includes ``actual_orders`` and a seasonal naive ``baseline_orders``:
    the count on the same weekday in the last week of history.
    """
    # Days are offsets from the last known day: 0 and below are history.
    last_known_day = cutoff - timedelta(days=1)
    day_offset = datediff("order_date", lit(last_known_day)).alias("day")
    orders = star.orders.filter(col("order_date") >= star.calendar.start)
    daily_orders = materialize(
        orders.groupBy("store_id", day_offset).agg(count("*").alias("orders"))
    )
    forecast = _forecast(daily_orders, horizon_days, [_select_half_life(daily_orders)])
    last_week = daily_orders.filter("day BETWEEN -6 AND 0").selectExpr(
        "store_id", "pmod(day, 7) AS weekday", "orders AS baseline"
    )
    return forecast.join(last_week, ["store_id", "weekday"], "left").select(
        "store_id",
        date_add(lit(last_known_day), "day").alias("date_id"),
        "actual_orders",
        or_zero("baseline").alias("baseline_orders"),
        F.round("forecast", DECIMALS).alias("forecast_orders"),
    )


def _select_half_life(daily_orders: DataFrame) -> int:
    backtest_orders = daily_orders.filter("day <= 0").withColumn(
        "day", col("day") + LEVEL_DAYS
    )
    by_half_life = _forecast(backtest_orders, LEVEL_DAYS, HALF_LIVES).groupBy(
        "half_life"
    )
    mse = expr(f"round(avg(power(forecast - actual_orders, 2)), {DECIMALS}) AS error")
    best = by_half_life.agg(mse).orderBy("error", "half_life").first()
    return best.half_life if best else HALF_LIVES[0]


def _forecast(
    daily_orders: DataFrame, horizon_days: int, half_lives: Sequence[int]
) -> DataFrame:
    history = daily_orders.filter("day <= 0")
    # Safe to collect: the chain-wide series has at most one value per calendar day.
    chain_orders = dict(history.groupBy("day").agg(F.sum("orders")).collect())
    forecast_days = _store_shares(history, half_lives).selectExpr(
        "*", f"explode(sequence(1, {horizon_days})) AS day"
    )
    return (
        forecast_days.withColumn("weekday", expr("pmod(day, 7)"))
        .join(_weekly_seasonality(history, chain_orders), "store_id")
        .join(daily_orders, ["store_id", "day"], "left")
        .withColumn(
            "forecast",
            expr("share * 7 * pattern[weekday]") * _forecast_chain_level(chain_orders),
        )
        .withColumn("actual_orders", or_zero("orders"))
    )


def _forecast_chain_level(chain_orders: dict[int, int]) -> float:
    """Forecast the chain's average daily order count for the coming weeks."""

    def sum_trailing_orders(end_day: int) -> int:
        return sum(chain_orders.get(end_day - lag, 0) for lag in range(LEVEL_DAYS))

    history_days = 1 - min(chain_orders, default=0)
    level = sum_trailing_orders(0) / min(LEVEL_DAYS, history_days)
    last_year_before = sum_trailing_orders(-YEAR_DAYS)
    last_year_after = sum_trailing_orders(LEVEL_DAYS - YEAR_DAYS)
    # If history covers only part of the earlier window, scale the later window by the same fraction.
    coverage = min(max(history_days - YEAR_DAYS, 0), LEVEL_DAYS) / LEVEL_DAYS
    log_change = log(
        (last_year_after * coverage + PRIOR_ORDERS) / (last_year_before + PRIOR_ORDERS)
    )
    return level * exp(log_change / (1 + (log_change / log(DOUBTFUL_MOVE)) ** 4))


def _store_shares(history: DataFrame, half_lives: Sequence[int]) -> DataFrame:
    """Compute each store's weighted share of chain orders since it opened, over at least ``LEVEL_DAYS`` days."""
    weighted_orders = history.withColumn(
        "half_life", explode(lit(list(half_lives)))
    ).withColumn("weight", expr("orders * power(2, day / half_life)"))
    store_weights = weighted_orders.groupBy("half_life", "store_id").agg(
        F.sum("weight").alias("own"),
        expr(f"greatest(max(-day), {LEVEL_DAYS - 1}) AS age"),
    )
    chain_weights = weighted_orders.withColumn("age", -col("day"))
    totals_since_opening = with_cumulative_totals(
        store_weights, chain_weights, ["half_life"], "age", ["weight"]
    )
    return totals_since_opening.select(
        "store_id", "half_life", or_zero(ratio("own", "weight")).alias("share")
    )


def _weekly_seasonality(history: DataFrame, chain_orders: dict[int, int]) -> DataFrame:
    """Compute each store's share of orders by weekday, shrunk towards the chain-wide pattern."""
    chain_weekday_totals = [
        1 + sum(orders for day, orders in chain_orders.items() if day % 7 == weekday)
        for weekday in range(7)
    ]
    shares = [
        (
            expr(f"sum(IF(pmod(day, 7) = {weekday}, orders, 0))")
            + PRIOR_ORDERS * orders / sum(chain_weekday_totals)
        )
        / (F.sum("orders") + PRIOR_ORDERS)
        for weekday, orders in enumerate(chain_weekday_totals)
    ]
    return history.groupBy("store_id").agg(array(*shares).alias("pattern"))
