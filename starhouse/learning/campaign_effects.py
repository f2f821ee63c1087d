"""Estimate the incremental revenue caused by each campaign.

Comparing orders that used a campaign with those that did not would mostly measure selection bias.
Instead, all revenue of the *audience* counts: the targeted tiers in the campaign's store, whether
or not they used the offer. Counterfactual revenue is the audience's baseline level times a
chain-wide day factor, both fitted only on untreated days, when an audience had no campaign.
This is the difference-in-differences imputation estimator (Borusyak, Jaravel and Spiess, 2024).

It assumes that audiences follow proportional trends without campaigns, and that a campaign does not
shift revenue from other days or stores. Guests follow a different trend, so they are not a valid
control group. Campaigns that overlap on an audience and day split that day's effect equally.

Order totals are not winsorised, so an outlier shifts an estimate and widens its standard error accordingly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, explode, expr, lit, sqrt

from starhouse.functions.measures import or_zero, ratio
from starhouse.learning.fitting import DECIMALS
from starhouse.model.star import StarSchema
from starhouse.operators.frames import union_all, with_group_aggregates
from starhouse.operators.periods import with_cumulative_totals
from starhouse.reports.campaigns import non_default_campaigns
from starhouse.sources.scratch import materialize

FITTING_PASSES = 2

# Weight, in untreated days, of the store and tier prior that an audience's baseline is shrunk towards.
PRIOR_DAYS = 3

_AUDIENCE_KEYS = ["store_id", "tier"]
_SUM_COLUMNS = ["days", "observed", "expected", "extra", "noise", "level_error"]


def campaign_effects(star: StarSchema) -> DataFrame:
    """Return one row per non-default campaign with its estimated ``extra_revenue`` and ``standard_error``.

    ``observed_revenue`` is the audience's revenue during the campaign, ``expected_revenue`` is the counterfactual
    without any campaign, and ``lift`` is extra divided by expected revenue. ``audience_days`` counts the
    targeted tiers' trading days; a campaign with none reached nobody, so its amounts are 0 and its lift is null.
    """
    campaigns = materialize(non_default_campaigns(star))
    campaign_tiers = campaigns.filter(
        "store_id IS NOT NULL AND first_day <= last_day"
    ).withColumn("tier", explode("tiers"))
    daily_effects = _estimate_daily_effects(
        materialize(_build_daily_audience_panel(star, campaign_tiers))
    )
    boundaries = campaign_tiers.selectExpr(
        "campaign_id",
        *_AUDIENCE_KEYS,
        "stack(2, 1, last_day, -1, first_day - 1) AS (sign, day)",
    )
    audience_totals = (
        with_cumulative_totals(
            boundaries, daily_effects, _AUDIENCE_KEYS, "day", _SUM_COLUMNS
        )
        .groupBy("campaign_id", "tier")
        .agg(*(expr(f"sum(sign * {name}) AS {name}") for name in _SUM_COLUMNS))
    )
    # Daily noise is independent, so its variances add; baseline error is fully correlated across days.
    totals = audience_totals.groupBy("campaign_id").agg(
        F.sum("observed").alias("observed_revenue"),
        F.sum("expected").alias("expected_revenue"),
        F.sum("extra").alias("extra_revenue"),
        expr("sqrt(abs(sum(noise + level_error * level_error))) AS standard_error"),
        ratio(F.sum("extra"), F.round(F.sum("expected"), DECIMALS)).alias("lift"),
        F.sum("days").alias("audience_days"),
    )
    totals = totals.withColumns(
        {name: F.round(name, DECIMALS) for name in totals.columns[1:]}
    )
    amount_columns = [name for name in totals.columns[1:] if name != "lift"]
    return (
        campaigns.select("campaign_id", "store_id")
        .join(totals, "campaign_id", "left")
        .fillna(0, amount_columns)
    )


def _build_daily_audience_panel(
    star: StarSchema, campaign_tiers: DataFrame
) -> DataFrame:
    """Return each audience's revenue and active campaign count for every day of the months its store traded."""
    member_tiers = star.members.selectExpr(
        "member_id", "membership_type AS tier"
    ).dropna()
    orders = star.calendar_orders.filter("total IS NOT NULL").join(
        member_tiers, "member_id"
    )
    daily_sales = materialize(
        orders.selectExpr(
            *_AUDIENCE_KEYS, "order_date AS day", "double(total) AS total"
        )
        .groupBy(*_AUDIENCE_KEYS, "day")
        .agg(F.sum("total").alias("revenue"), expr("sum(total * total) AS squares"))
    )
    trading_months = daily_sales.selectExpr(
        "store_id", "trunc(day, 'month') AS month"
    ).distinct()
    date_spine = (
        daily_sales.select(_AUDIENCE_KEYS)
        .distinct()
        .join(trading_months, "store_id")
        .selectExpr(
            *_AUDIENCE_KEYS,
            "explode(sequence(month, last_day(month))) AS day",
            "true AS trading",
        )
    )
    campaign_deltas = campaign_tiers.selectExpr(
        *_AUDIENCE_KEYS, "stack(2, 1, first_day, -1, last_day + 1) AS (switch, day)"
    )
    by_audience_day = union_all([date_spine, daily_sales, campaign_deltas]).groupBy(
        *_AUDIENCE_KEYS, "day"
    )
    sums = [
        or_zero(F.sum(name)).alias(name) for name in ("revenue", "squares", "switch")
    ]
    return (
        by_audience_day.agg(F.max("trading").alias("trading"), *sums)
        .withColumn(
            "running",
            F.sum("switch").over(Window.partitionBy(_AUDIENCE_KEYS).orderBy("day")),
        )
        .filter("trading")
        .drop("trading", "switch")
    )


def _estimate_daily_effects(panel: DataFrame) -> DataFrame:
    """Alternately fit baselines and day factors on untreated days, then compare treated days with their product.

    The day factor defaults to 1 when no audience in the chain was untreated on that day.
    """
    baselines = _estimate_baselines(panel.withColumn("factor", lit(1.0)))
    for _ in range(FITTING_PASSES):
        factor = ratio(F.sum("revenue"), F.sum("level")).alias("factor")
        day_factors = materialize(
            panel.filter("running = 0")
            .join(baselines, _AUDIENCE_KEYS)
            .groupBy("day")
            .agg(factor)
        )
        panel_with_factors = panel.join(day_factors, "day", "left").fillna(
            1.0, ["factor"]
        )
        baselines = _estimate_baselines(panel_with_factors)
    treated = panel_with_factors.filter("running > 0").join(baselines, _AUDIENCE_KEYS)
    return treated.withColumn("expected", expr("level * factor")).selectExpr(
        *_AUDIENCE_KEYS,
        "day",
        "1 AS days",
        "revenue AS observed",
        "expected",
        "(revenue - expected) / running AS extra",
        "(squares + dispersion * factor) / 2 / running / running AS noise",
        "level_deviation * factor / running AS level_error",
    )


def _estimate_baselines(panel: DataFrame) -> DataFrame:
    """Estimate each audience's baseline revenue, its daily variance and the baseline's standard error.

    The baseline is the revenue on an untreated day with factor 1. Orders arrive independently, so the
    variance of a sum of totals is their sum of squares. The prior is the store's level scaled to the
    tier; if either has no untreated days, it falls back to the audience's mean over all days. The
    prior's error is assumed to equal its value, so fewer untreated days give a larger standard error.
    """
    untreated_sums = [
        expr(f"sum(IF(running = 0, {name}, 0)) AS {name}")
        for name in ("revenue", "squares", "factor")
    ]
    audiences = materialize(
        panel.groupBy(_AUDIENCE_KEYS).agg(
            *untreated_sums, avg("revenue").alias("overall")
        )
    )
    # Fit store, tier, then store again, each adjusted for the previous fit, because untreated days are unbalanced.
    store_window = Window.partitionBy("store_id")

    def estimate_store_level(tier_scale_sql: str) -> Column:
        return ratio(
            F.sum("revenue").over(store_window),
            expr(f"sum({tier_scale_sql} * factor)").over(store_window),
        )

    tier_scale = ratio(F.sum("revenue"), expr("sum(store_level * factor)")).alias(
        "tier_scale"
    )
    audiences = with_group_aggregates(
        audiences.withColumn("store_level", estimate_store_level("1")),
        ["tier"],
        tier_scale,
    )
    prior = PRIOR_DAYS * coalesce(
        col("tier_scale") * estimate_store_level("tier_scale"), "overall"
    )
    weight = col("factor") + PRIOR_DAYS
    return audiences.select(
        *_AUDIENCE_KEYS,
        ratio(col("revenue") + prior, weight).alias("level"),
        ratio("squares", weight).alias("dispersion"),
        ratio(sqrt(col("squares") + prior * prior), weight).alias("level_deviation"),
    )
