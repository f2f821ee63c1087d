"""Score orders for anomalies in their total, discount, basket and timing.

Each store's baseline is the median and the 5th and 95th percentiles of each signal, which are robust
to outliers. A deviation is a robust z-score: the distance from the median divided by the spread on that
side, scaled to match standard deviations for a normal distribution. An order's score is its largest
absolute deviation, so every flag can be attributed to a single signal.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    struct,
    when,
)

from starhouse.learning.fitting import DECIMALS
from starhouse.model.star import StarSchema
from starhouse.model.tables import DEFAULT_KEY
from starhouse.operators.ranking import exact_percentiles
from starhouse.reports.fulfilment import orders_with_timings
from starhouse.sources.scratch import materialize

ANOMALY_THRESHOLD = 5.0

# Prior weight, in pseudo-observations, for shrinking a store's baseline towards the chain-wide baseline.
PRIOR_VALUES = 10

# Signals are stored as fixed-point integers in thousandths, within a range that fits in _SIGNAL_BITS bits.
_SCALE = 1000
_SIGNAL_BITS = 17

# The z-score of the 95th percentile of a normal distribution.
_Z_95 = 1.645

# Sentinel store id for chain-wide baselines. Empty strings are treated as null, so no real store has this id.
_CHAIN_STORE_ID = ""


@dataclass(frozen=True)
class Signal:
    """A SQL expression over an order, with a minimum spread to use when its values are nearly constant."""

    name: str
    expression: str
    min_spread: float


def _signed_log(expression: str) -> str:
    """Return SQL for a signed log1p transform, which is also defined for zero and negative values."""
    return f"signum({expression}) * log1p(abs({expression}))"


_DISCOUNT = _signed_log("try_divide(subtotal - total, abs(subtotal))")

SIGNALS = (
    Signal("total", _signed_log("total"), 0.1),
    Signal(
        "campaign_discount",
        f"IF(campaign_id <> '{DEFAULT_KEY}', {_DISCOUNT}, NULL)",
        0.02,
    ),
    Signal(
        "other_discount", f"IF(campaign_id = '{DEFAULT_KEY}', {_DISCOUNT}, NULL)", 0.02
    ),
    Signal("basket_size", "log1p(coalesce(lines, 0))", 0.2),
    Signal(
        "subtotal_gap", f"{_signed_log('subtotal')} - {_signed_log('line_sum')}", 0.1
    ),
    Signal("processing_time", _signed_log("processing_seconds / 60"), 0.1),
    Signal("delivery_time", _signed_log("delivery_seconds / 60"), 0.1),
)


def order_anomaly_scores(
    star: StarSchema, flag_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return one row per order with ``anomaly_score``, ``main_signal``, ``flagged`` and each signal's deviation.

    A deviation is null when the order is missing the signal's inputs.
    """
    signals = materialize(_compute_signals(star))
    baselines = materialize(_compute_baselines(signals))
    chain_baselines = (
        baselines.filter(col("store_id") == _CHAIN_STORE_ID).select("norms").scalar()
    )
    deviations = (
        signals.join(baselines, "store_id", "left")
        .withColumn("chain_norms", chain_baselines)
        .select("order_id", "store_id", "order_date", *map(_deviation, SIGNALS))
    )
    magnitudes = [
        f"struct(abs({signal.name}_deviation) AS size, '{signal.name}' AS signal)"
        for signal in SIGNALS
    ]
    return deviations.withColumn(
        "largest", expr(f"greatest({', '.join(magnitudes)})")
    ).selectExpr(
        *deviations.columns[:3],
        "largest.size AS anomaly_score",
        "largest.signal AS main_signal",
        f"largest.size >= {flag_score} AS flagged",
        *deviations.columns[3:],
    )


def _compute_signals(star: StarSchema) -> DataFrame:
    baskets = star.sold_units.groupBy("order_id").agg(
        count("*").alias("lines"),
        expr("IF(count(price) = count(*), sum(price), NULL) AS line_sum"),
    )
    signal_exprs = [
        f"CAST(rint(({signal.expression}) * {_SCALE}) AS int) AS {signal.name}"
        for signal in SIGNALS
    ]
    orders = orders_with_timings(star).join(baskets, "order_id", "left")
    return orders.selectExpr("order_id", "store_id", "order_date", *signal_exprs)


def _compute_baselines(signals: DataFrame) -> DataFrame:
    """Return a map from signal to its non-null count, p5, p50 and p95, per store and chain-wide."""
    values = signals.unpivot(
        "store_id", [signal.name for signal in SIGNALS], "signal", "value"
    ).dropna()
    store_and_chain_values = values.withColumn(
        "store_id", explode(array("store_id", lit(_CHAIN_STORE_ID)))
    )
    percentiles = exact_percentiles(
        store_and_chain_values,
        ["store_id", "signal"],
        "value",
        (5, 50, 95),
        _SIGNAL_BITS,
    )
    entries = collect_list(struct("signal", struct("row_count", "p5", "p50", "p95")))
    return percentiles.groupBy("store_id").agg(map_from_entries(entries).alias("norms"))


def _deviation(signal: Signal) -> Column:
    store_stats, chain_stats = (
        col(column)[signal.name] for column in ("norms", "chain_norms")
    )
    weight = store_stats.row_count / (store_stats.row_count + PRIOR_VALUES)
    p5, median, p95 = (
        weight * store_stats[name] + (1 - weight) * chain_stats[name]
        for name in ("p5", "p50", "p95")
    )
    distance = col(signal.name) - median
    spread = when(distance > 0, p95 - median).otherwise(median - p5) / _Z_95
    deviation = distance / greatest(spread, lit(signal.min_spread * _SCALE))
    return F.round(deviation, DECIMALS).alias(f"{signal.name}_deviation")
