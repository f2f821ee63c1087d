from collections import defaultdict
from datetime import date, timedelta

import pytest

from starhouse.mining import jobs
from tests.compare import assert_same_rows, query
from tests.feeds import member, order, write_feeds


def brute_force_frequent_itemsets(feed_dir: str) -> list[tuple]:
    orders_by_item = defaultdict(set)
    sql = (
        "SELECT item_name, order_id FROM order_lines JOIN fact_orders USING (order_id)"
    )
    for item, order_id in query(feed_dir, sql):
        orders_by_item[item].add(order_id)
    all_orders = set().union(*orders_by_item.values())

    def extend_itemset(itemset: list[str], order_ids: set[str]):
        for item in sorted(
            name for name in orders_by_item if not itemset or name > itemset[-1]
        ):
            matching_orders = order_ids & orders_by_item[item]
            if len(matching_orders) >= 5 and 200 * len(matching_orders) >= len(
                all_orders
            ):
                yield [*itemset, item], len(itemset) + 1, len(matching_orders), len(
                    matching_orders
                ) / len(all_orders)
                yield from extend_itemset([*itemset, item], matching_orders)

    return list(extend_itemset([], all_orders))


@pytest.mark.parametrize("feeds", ["small_feeds", "awkward_feeds"])
def test_frequent_item_sets_match_brute_force(spark, request, feeds):
    feed_dir = request.getfixturevalue(feeds)
    assert_same_rows(
        jobs.frequent_item_sets(spark, feed_dir).collect(),
        brute_force_frequent_itemsets(feed_dir),
    )


def test_large_basket_is_counted_without_pair_explosion(spark, tmp_path):
    lines = [(f"O{n}", item, "1") for n in range(5) for item in ("Pie", "Tea")]
    lines += [("O0", f"Special {n}", "1") for n in range(100_000)]
    feed_dir = write_feeds(
        tmp_path, order_feed=[order(f"O{n}") for n in range(5)], order_item_feed=lines
    )
    assert jobs.item_pair_affinity(spark, feed_dir).collect() == [
        ("Pie", "Tea", 5, 5, 5, 1.0, 1.0, 1.0)
    ]


def test_names_within_edit_distance_one_are_clustered(spark, tmp_path):
    names = ["abcdefg"[:length] for length in range(1, 8)] + ["long " * 13 + "name"]
    name_pairs = [
        (name, name[:position] + "Ω" + name[position + replaced_chars :])
        for name in names
        for replaced_chars in (0, 1)
        for position in range(len(name) + 1 - replaced_chars)
    ]
    days = [str(date(2020, 1, 1) + timedelta(n)) for n in range(len(name_pairs))]
    members = [
        member(f"{day}/{name}", name, joined=day, expires=day)
        for day, pair in zip(days, name_pairs)
        for name in pair
    ]
    members.append(member("endless", "x" * 2_000_000))
    clusters_df = jobs.member_duplicate_clusters(
        spark, write_feeds(tmp_path, member_feed=members)
    )
    assert dict(clusters_df.groupBy("cluster_size").count().collect()) == {
        2: 2 * len(name_pairs),
        1: 1,
    }


def test_duplicates_cluster_transitively_on_fuzzy_name_and_either_date(spark, tmp_path):
    members = [
        member("M5", "Mara Voss", joined="01/01/2021", expires="01/01/2022"),
        member("M4", " MARA VOS ", joined="01/01/2021", expires="02/01/2022"),
        member("M3", "Mara V😀s", joined="03/01/2021", expires="02/01/2022"),
        member("two edits", "Mara Vsos", joined="04/01/2021", expires="01/01/2022"),
        member("crossed dates", "Mara Voss", joined="01/01/2022", expires="01/01/2021"),
        member("blank", " ", joined="01/01/2021"),
        member("one letter", "M", joined="01/01/2021"),
    ]
    members += [member(f"N{n:05}", "Walk-in" + "sxyz"[n % 4]) for n in range(20_000)]
    clusters_df = jobs.member_duplicate_clusters(
        spark, write_feeds(tmp_path, member_feed=members)
    )
    cluster_sizes = dict(
        clusters_df.select("cluster_id", "cluster_size").distinct().collect()
    )
    assert cluster_sizes == {
        "M3": 3,
        "N00000": 20_000,
        "two edits": 1,
        "crossed dates": 1,
        "blank": 1,
        "one letter": 1,
    }
