"""Test the models on time-based holdouts, injected effects, and empty or sparse inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from starhouse.concurrency import map_concurrently
from starhouse.learning import demand, jobs
from starhouse.sources.scratch import materialize
from tests.compare import assert_same_rows, query
from tests.feeds import COLUMNS, member, order, read_rows, write_feeds

SCORED_MODELS = [
    jobs.fulfilment_time_model,
    jobs.member_churn_model,
    jobs.item_recommendations,
    jobs.store_demand_forecast,
    jobs.member_segments,
]
MODELS = [*SCORED_MODELS, jobs.order_anomaly_scores, jobs.campaign_causal_effect]


@pytest.fixture(scope="module")
def trained(spark, medium_feeds):
    return map_concurrently(
        spark, SCORED_MODELS, lambda model: materialize(model(spark, medium_feeds))
    ).get


def split_purchases_at_cutoff(feed_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return the items each known member purchased before and after the recommendation cutoff."""
    sql = """SELECT member_id, item_name, order_date < '2024-07-01'
             FROM order_lines JOIN calendar_orders USING (order_id) JOIN dim_members USING (member_id)"""
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for member_id, item, is_before_cutoff in query(feed_dir, sql):
        (train_items if is_before_cutoff else holdout_items)[member_id].add(item)
    return train_items, holdout_items


def test_fulfilment_model_outperforms_median_baseline(trained, medium_feeds):
    sql = """SELECT median(total_minutes) FILTER (order_date < '2024-10-01'),
                    count(*) FILTER (order_date >= '2024-10-01')
             FROM timed_orders JOIN fact_orders USING (order_id) WHERE total_minutes > 0"""
    ((median, holdout_count),) = query(medium_feeds, sql)
    predictions = trained(jobs.fulfilment_time_model).toPandas()
    assert len(predictions) == holdout_count
    mae = (predictions.actual_minutes - predictions.predicted_minutes).abs().mean()
    assert mae < 0.7 * (predictions.actual_minutes - median).abs().mean()


def test_churn_model_ranks_churned_above_retained_members(trained, medium_feeds):
    sql = """SELECT member_id, count(*) FILTER (order_date < '2024-10-01') AS before,
                    NOT bool_or(order_date BETWEEN '2024-10-01' AND '2024-12-29')
             FROM calendar_orders JOIN dim_members USING (member_id) GROUP BY member_id HAVING before > 0"""
    rows = trained(jobs.member_churn_model).collect()
    assert_same_rows([row[:3] for row in rows], query(medium_feeds, sql))
    churned, retained = (
        np.array([row.churn_probability for row in rows if row.churned is label])
        for label in (True, False)
    )
    assert (churned[:, None] > retained).mean() > 0.8


def test_segments_have_low_within_cluster_variance(trained):
    members = trained(jobs.member_segments).toPandas()
    features = np.log1p(
        members[["recency_days", "frequency", "monetary"]].to_numpy(float).clip(0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[members.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == members.segment).mean() > 0.98
    assert ((features - centroids[members.segment]) ** 2).sum() < 0.3 * (
        features**2
    ).sum()


def test_recommendations_outperform_popularity_baseline(trained, medium_feeds):
    train_items, holdout_items = split_purchases_at_cutoff(medium_feeds)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_hits = sum(
        len(
            holdout_items[member_id].intersection(
                [item for item in popular_items if item not in purchased][:5]
            )
        )
        for member_id, purchased in train_items.items()
    )
    assert (
        trained(jobs.item_recommendations).where("bought_later").count()
        > 1.3 * baseline_hits
    )


@pytest.mark.parametrize("feeds", ["small_feeds", "awkward_feeds"])
def test_recommends_up_to_five_unpurchased_items_per_member(spark, request, feeds):
    feed_dir = request.getfixturevalue(feeds)
    train_items, holdout_items = split_purchases_at_cutoff(feed_dir)
    catalogue = set().union(*train_items.values())
    recommendations = {member_id: [] for member_id in train_items}
    for row in jobs.item_recommendations(spark, feed_dir).orderBy("rank").collect():
        recommendations[row.member_id].append(row)
    for member_id, rows in recommendations.items():
        candidates = catalogue - train_items[member_id]
        assert [row.rank for row in rows] == list(range(1, min(5, len(candidates)) + 1))
        assert len(candidates & {row.item_name for row in rows}) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert all(
            row.bought_later == (row.item_name in holdout_items[member_id])
            for row in rows
        )


def test_forecast_outperforms_seasonal_naive_baseline(trained, medium_feeds):
    sql = """SELECT store_id, date_id, count(*) FILTER (order_date = date_id),
                    count(*) FILTER (
                        order_date BETWEEN '2024-11-24' AND '2024-11-30' AND (date_id - order_date) % 7 = 0
                    )
             FROM fact_orders, dim_dates WHERE date_id BETWEEN '2024-12-01' AND '2024-12-28'
             GROUP BY store_id, date_id HAVING bool_or(order_date BETWEEN '2020-01-01' AND '2024-11-30')"""
    forecast_df = trained(jobs.store_demand_forecast)
    assert_same_rows(
        forecast_df.drop("forecast_orders").collect(), query(medium_feeds, sql)
    )
    predictions = forecast_df.toPandas()
    squared_error = (
        (predictions.forecast_orders - predictions.actual_orders) ** 2
    ).sum()
    assert (
        squared_error
        < 0.7 * ((predictions.baseline_orders - predictions.actual_orders) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (jobs.member_churn_model, "2024-10-01", "churned"),
        (jobs.item_recommendations, "2024-07-01", "bought_later"),
        (jobs.store_demand_forecast, "2024-12-01", "actual_orders"),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, trained, medium_feeds, tmp_path, model, cutoff, outcome
):
    sql = f"SELECT order_id FROM fact_orders WHERE order_date >= '{cutoff}'"
    holdout_ids = {order_id for (order_id,) in query(medium_feeds, sql)}
    feed_rows = {name: read_rows(medium_feeds, name) for name in COLUMNS}
    feed_rows["order_feed"] = [
        row for row in feed_rows["order_feed"] if row[0] not in holdout_ids
    ]
    without_holdout_df = model(spark, write_feeds(tmp_path, **feed_rows))
    assert_same_rows(
        without_holdout_df.drop(outcome).collect(),
        trained(model).drop(outcome).collect(),
    )


@pytest.mark.parametrize("model", [jobs.fulfilment_time_model, jobs.member_segments])
def test_predictions_are_independent_of_partitioning(
    spark, settings, trained, medium_feeds, model
):
    expected = trained(model).collect()
    settings(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert sorted(model(spark, medium_feeds).collect()) == sorted(expected)


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_empty_and_sparse_inputs(
    spark, awkward_feeds, blank_feeds, tmp_path, model
):
    status_events = [
        ("Submitted", "01/05/2024 10:00:00"),
        ("Delivered", "01/05/2024 10:30:00"),
    ]
    sparse_feeds = write_feeds(
        tmp_path,
        member_feed=[member("M1")],
        marketing_feed=[("C1", "Ember", "S1", "01/05/2024", "02/05/2024")],
        order_feed=[
            order("O1", "01/05/2024", member="M1"),
            order("O2", "01/12/2024", None, store="S2"),
        ],
        order_item_feed=[("O1", "Pie", "1")],
        order_status_feed=[
            (order_id, *event) for order_id in ("O1", "O2") for event in status_events
        ],
    )
    feed_dirs = [blank_feeds, sparse_feeds, awkward_feeds]
    blank_result, *other_results = map_concurrently(
        spark, feed_dirs, lambda feed_dir: model(spark, feed_dir).collect()
    ).values()
    assert blank_result == []
    assert all(
        math.isfinite(value)
        for rows in other_results
        for row in rows
        for value in row
        if isinstance(value, float)
    )


def test_injected_anomalies_are_flagged_with_correct_signal(spark, tmp_path):
    rng = random.Random(5)
    feed_rows = defaultdict(list)

    def add_order(
        order_id,
        store="quick",
        line_count=None,
        price=None,
        paid_ratio=1.0,
        subtotal_factor=1.0,
        minutes=None,
    ):
        prices = [
            price or rng.randint(5, 15) for _ in range(line_count or rng.randint(2, 6))
        ]
        subtotal = sum(prices) * subtotal_factor
        feed_rows["order_feed"].append(
            order(
                order_id,
                total=f"{subtotal * paid_ratio}",
                subtotal=f"{subtotal}",
                store=store,
            )
        )
        feed_rows["order_item_feed"] += [
            (order_id, "Pie", str(amount)) for amount in prices
        ]
        delivered_minute = 5 + (minutes or rng.randint(15, 25))
        for status, minute in (
            ("Submitted", 0),
            ("In Progress", 5),
            ("Delivered", delivered_minute),
        ):
            feed_rows["order_status_feed"].append(
                (order_id, status, f"05/05/2023 {minute // 60}:{minute % 60}:00")
            )

    for n in range(200):
        add_order(f"Q{n}")
        add_order(f"S{n}", store="slow", minutes=rng.randint(80, 120))
    add_order("total", price=5000)
    add_order("other_discount", paid_ratio=0.5)
    add_order("basket_size", line_count=160, price=0.25)
    add_order("subtotal_gap", subtotal_factor=2.0)
    add_order("delivery_time", minutes=100)
    flagged = (
        jobs.order_anomaly_scores(spark, write_feeds(tmp_path, **feed_rows))
        .where("flagged")
        .collect()
    )
    assert len(flagged) == 5 and all(row.order_id == row.main_signal for row in flagged)


def test_causal_effect_controls_for_seasonality_and_selection_bias(spark, tmp_path):
    rng, orders, true_effect = random.Random(9), [], 0
    for day in (date(2024, 1, 1) + timedelta(n) for n in range(182)):
        in_may = day.month == 5
        for store, tier in (
            (store, tier) for store in range(1, 5) for tier in ("Ember", "Flame")
        ):
            # Confounders: order volume doubles in every store in May, and only large orders use a campaign.
            totals = [
                rng.randint(10, 50)
                for _ in range(rng.randint(4, 6) * store * (1 + in_may))
            ]
            campaign = (
                {1: "works", 2: "idle"}.get(store)
                if in_may and tier == "Ember"
                else None
            )
            if campaign == "works":
                totals += [30] * 5
                true_effect += 150
            for total in totals:
                applied_campaign = campaign if total > 25 else None
                orders.append(
                    order(
                        f"O{len(orders)}",
                        str(day),
                        str(total),
                        tier,
                        f"S{store}",
                        applied_campaign,
                    )
                )
    campaigns = [
        ("works", "Ember", "S1", "01/05/2024", "31/05/2024"),
        ("idle", "Ember", "S2", "01/05/2024", "31/05/2024"),
        ("always on", "Flame", "S3", "01/01/2020", "31/12/2099"),
        ("ten quiet days", "Flame", "S4", "11/01/2024", "31/12/2099"),
        ("wild", "Flame", "S1", "01/06/2024", "01/06/2024"),
        ("nobody", "Spark", "S1", "01/05/2024", "31/05/2024"),
    ]
    orders.append(order("huge", "2024-06-01", "90000", "Flame", "S1"))
    members = [member(tier, tier=tier) for tier in ("Ember", "Flame")]
    feed_dir = write_feeds(
        tmp_path, order_feed=orders, marketing_feed=campaigns, member_feed=members
    )
    effects = {
        row.campaign_id: row
        for row in jobs.campaign_causal_effect(spark, feed_dir).collect()
    }
    assert effects["works"].extra_revenue == pytest.approx(true_effect, rel=0.2)
    assert effects["works"].extra_revenue > 4 * effects["works"].standard_error
    assert abs(effects["idle"].extra_revenue) < 2 * effects["idle"].standard_error
    for effect in effects["always on"], effects["ten quiet days"]:
        assert (
            abs(effect.lift) < 0.1
            and abs(effect.extra_revenue) < 2 * effect.standard_error
        )
    assert (
        effects["always on"].standard_error
        > 2 * effects["ten quiet days"].standard_error
    )
    outlier_day_totals = [
        int(row[-1])
        for row in orders
        if row[1:3] == ("Flame", "S1") and row[4] == "2024-06-01"
    ]
    assert effects["wild"].observed_revenue == sum(outlier_day_totals)
    assert effects["wild"].extra_revenue < 2 * effects["wild"].standard_error
    assert (effects["nobody"].extra_revenue, effects["nobody"].audience_days) == (0, 0)


def test_anomaly_scores_are_stable_with_one_extra_order(spark, tmp_path):
    orders = [
        order(f"big{n}", total=str(200 + n % 50), store="big") for n in range(500)
    ]
    for size in (49, 50):
        orders += [
            order(f"{size}/{n}", total=str(10 + n % 7), store=f"S{size}")
            for n in range(size)
        ]
    scores_df = jobs.order_anomaly_scores(
        spark, write_feeds(tmp_path, order_feed=orders)
    )
    deviations = dict(scores_df.select("order_id", "total_deviation").collect())
    assert deviations["49/0"] == pytest.approx(deviations["50/0"], rel=0.05)


def test_seasonal_adjustment_is_continuous():
    def forecast_level(factor: float, days: int = 400) -> float:
        return demand._forecast_chain_level(
            {-lag: 1000 * (factor if 336 <= lag < 364 else 1) for lag in range(days)}
        )

    assert forecast_level(1.2) == pytest.approx(1200, rel=0.01)
    assert (
        np.abs(
            np.diff([forecast_level(factor) for factor in np.arange(0.3, 3, 0.02)])
        ).max()
        < 25
    )
    assert (
        np.abs(np.diff([forecast_level(1.2, days) for days in range(380, 400)])).max()
        < 1
    )
