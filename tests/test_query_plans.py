"""Tests for physical plan properties that only matter at scale and are not visible in small results."""

import re

import pytest
from pyspark.sql.functions import expr

from starhouse.model.feeds import ORDER_ITEM_FEED
from starhouse.model.tables import FACT_ORDERS, TABLES
from starhouse.operators import lookup
from starhouse.operators.running import number_rows
from starhouse.operators.runs import pair_consecutive_events
from starhouse.plans.builds import FeedStar, fact_order_items
from starhouse.plans.loads import load_tables, create_temp_warehouse
from starhouse.reports import items, members, revenue
from starhouse.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.feeds import member, order, write_feeds
from tests.plans import max_shuffled_rows


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def star(spark, settings, small_feeds):
    settings({"spark.sql.maxMetadataStringLength": 10_000})
    return FeedStar.from_folder(spark, small_feeds)


@pytest.fixture(scope="module")
def stored(spark, small_feeds):
    return create_temp_warehouse(spark, small_feeds, *TABLES)


@pytest.fixture
def as_if_huge(settings, monkeypatch):
    """Return a function that disables broadcasting of whole dimensions and limits frequent keys to ten."""

    def simulate_large_tables() -> None:
        settings({"spark.sql.autoBroadcastJoinThreshold": -1})
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(lookup, "FREQUENT_KEYS", 10)

    return simulate_large_tables


def test_item_id_lookup_avoids_shuffle_for_frequent_items(star, stored, as_if_huge):
    counts = sorted(
        row["count"] for row in stored.order_items.groupBy("item_id").count().collect()
    )
    as_if_huge()
    order_items_df = fact_order_items(star.raw(ORDER_ITEM_FEED), stored.items).drop(
        "feed_pos"
    )
    assert_same_rows(order_items_df.collect(), stored.order_items.collect())
    assert max_shuffled_rows(order_items_df, "item_name") == sum(counts[:-10])


def test_monthly_popularity_shuffles_unaggregated_rows_only_by_order_id(
    stored, as_if_huge, monkeypatch
):
    as_if_huge()
    captured_dfs = []
    monkeypatch.setattr(items, "materialize", lambda df: captured_dfs.append(df) or df)
    items.monthly_popularity(stored)
    exchanges = re.findall(
        r"(?m)Exchange hashpartitioning\((\w+).*\n.*?(HashAggregate|$)",
        get_final_plan(captured_dfs[0]),
    )
    assert [key for key, is_aggregated in exchanges if not is_aggregated] == [
        "order_id",
        "order_id",
    ]


def test_report_prunes_columns_and_parses_dates_once(star):
    plan = get_final_plan(revenue.daily_by_store(star))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<feed_pos:bigint,order_id:string,store_id:string,order_date:string,total:string>"
    ]
    assert "PushedFilters: [IsNotNull(order_id)" in plan
    assert plan.count("$3-$2-$1") == 1


def test_partial_deduplication_runs_before_shuffle(star):
    plan = get_final_plan(star.orders)
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*WindowGroupLimit .* 1, Partial", plan
    )


def test_unused_surrogate_keys_add_no_shuffle(star):
    assert "Exchange" not in get_final_plan(star.preferences.drop("preference_id"))


def test_sequence_is_repartitioned_by_block_even_if_partitioned_by_group(spark):
    partitioned_df = (
        spark.range(10).selectExpr("id % 2 AS g", "id AS time").repartition("g")
    )
    pairs_df = pair_consecutive_events(
        partitioned_df, ["g"], ["time"], expr("time DIV 3")
    )
    for result_df in pairs_df, number_rows(partitioned_df, "n", "time", ["g"]):
        assert re.search(
            r"hashpartitioning\(g#\w+, _block[^)]*\), REPARTITION",
            get_final_plan(result_df),
        )


def test_single_month_read_prunes_order_partitions(star, warehouse):
    load_tables(warehouse, star.raw, [FACT_ORDERS])
    plan = get_final_plan(
        warehouse.read(FACT_ORDERS).filter("order_month = DATE '2023-05-01'")
    )
    assert re.search(r"PartitionFilters: \[.*= 2023-05-01", plan)
    plan = get_final_plan(warehouse.read_partitions(FACT_ORDERS, {"2023-05-01"}))
    assert re.search(r"PartitionFilters: \[.*= 2023-05-01", plan)


def test_hot_order_and_member_keys_trigger_skew_joins(spark, settings, tmp_path):
    def make_skewed_key(prefix: str, n: int) -> str:
        return f"{prefix}{0 if n % 3 == 0 else n}"

    feed_dir = write_feeds(
        tmp_path,
        member_feed=[member(f"M{n}") for n in range(9000)],
        order_feed=[
            order(f"O{n}", member=make_skewed_key("M", n)) for n in range(9000)
        ],
        order_item_feed=[
            (make_skewed_key("O", n), f"Item {n}", "1") for n in range(9000)
        ],
    )
    # Lower the thresholds so this small dataset gets the same plan as terabytes of data.
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    star = FeedStar.from_folder(spark, feed_dir)
    assert "skew=true" in get_final_plan(items.price_history(star))
    assert "skew=true" in get_final_plan(members.orders_outside_term(star))
