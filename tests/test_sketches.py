"""Tests that compare sketch estimates with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starhouse.sketches import jobs
from tests.compare import query
from tests.feeds import member, order, write_feeds


@pytest.fixture(scope="module")
def crowded_feeds(tmp_path_factory):
    """Write feeds with enough distinct members, totals and item names to force every sketch to approximate."""
    rng = random.Random(3)
    member_ranges = [
        (0, 9000),
        (0, 9000),
        (3000, 12_000),
        (6000, 15_000),
        (0, 1900),
        (8500, 16_000),
        (100, 200),
    ]
    visits = [
        (f"S{store}", f"M{n}")
        for store, bounds in enumerate(member_ranges)
        for n in range(*bounds)
    ]
    orders = [
        order(
            f"O{n}",
            f"01/0{1 + n % 2}/2023",
            f"{rng.lognormvariate(3, 1):.2f}",
            member_id,
            store,
        )
        for n, (store, member_id) in enumerate(visits)
    ]
    item_names = rng.choices(
        ["Chips", "Wrap", "Pie", "Tea", None],
        weights=[30, 2.3, 1.5, 0.8, 65],
        k=len(orders),
    )
    return write_feeds(
        tmp_path_factory.mktemp("crowded"),
        member_feed=[member(f"M{n}") for n in range(16_000)],
        order_feed=orders,
        order_item_feed=[
            (f"O{n}", name or f"Special {n}", "1") for n, name in enumerate(item_names)
        ],
    )


@pytest.fixture(params=["small_feeds", "crowded_feeds", "awkward_feeds", "blank_feeds"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_member_counts_are_within_five_percent(spark, feed_dir):
    sql = """SELECT store_id, order_month, count(*), count(DISTINCT member_id) FROM calendar_orders
             WHERE member_id IS NOT NULL GROUP BY CUBE (store_id, order_month) HAVING count(*) > 0"""
    exact_counts = {row[:3]: row[3] for row in query(feed_dir, sql)}
    estimates = {
        row[:3]: row[3]
        for row in jobs.approx_ordering_members(spark, feed_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, feed_dir):
    sql = """SELECT store_id, list(total ORDER BY total) FROM fact_orders
             WHERE total IS NOT NULL GROUP BY ROLLUP (store_id) HAVING count(*) > 0"""
    totals = dict(query(feed_dir, sql))
    rows = jobs.approx_order_value_quantiles(spark, feed_dir).collect()
    assert Counter(row[:2] for row in rows) == {
        (store, p): 1 for store in totals for p in (25, 50, 75, 90, 99)
    }
    for store, percentile, count, value in rows:
        assert count == len(totals[store]) and value in totals[store]
        assert bisect_left(totals[store], value) <= count * (percentile + 0.5) / 100
        assert bisect_right(totals[store], value) >= count * (percentile - 0.5) / 100


def test_popular_items_finds_heavy_hitters_in_long_tailed_data(spark, feed_dir):
    sql = """SELECT order_month, item_name, sum(count(*)) OVER (PARTITION BY order_month), count(*)
             FROM order_lines JOIN calendar_orders USING (order_id) GROUP BY order_month, item_name"""
    exact_counts = {row[:3]: row[3] for row in query(feed_dir, sql)}
    estimates = {
        row[:3]: row[3] for row in jobs.approx_popular_items(spark, feed_dir).collect()
    }
    assert {
        key for key, line_count in exact_counts.items() if line_count >= 0.02 * key[2]
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.01 * key[2]
            and abs(estimate - exact_counts[key]) <= 0.005 * key[2]
        )


def test_member_overlap_includes_similar_stores_and_excludes_dissimilar_stores(
    spark, feed_dir
):
    members_by_store = defaultdict(set)
    sql = "SELECT store_id, member_id FROM fact_orders JOIN dim_members USING (member_id) WHERE store_id <> 'NONE'"
    for store, member_id in query(feed_dir, sql):
        members_by_store[store].add(member_id)
    exact_jaccard = {
        (store_a, store_b, len(members_a), len(members_b)): len(members_a & members_b)
        / len(members_a | members_b)
        for (store_a, members_a), (store_b, members_b) in combinations(
            sorted(members_by_store.items()), 2
        )
    }
    estimates = {
        row[:4]: row[4]
        for row in jobs.approx_store_member_overlap(spark, feed_dir).collect()
    }
    assert {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.2
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert (
            exact_jaccard[pair] >= 0.1 and abs(estimate - exact_jaccard[pair]) <= 0.05
        )
