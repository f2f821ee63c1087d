"""Test the generic operators against brute-force Python implementations."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, pairwise
from math import ceil

import pytest
from pyspark.sql.functions import expr

from starhouse.operators import keys, periods, ranking, running, runs
from starhouse.operators.components import connected_components
from starhouse.operators.overlaps import find_jaccard_edges, find_overlapping_sets
from starhouse.sources.scratch import materialize
from tests.compare import assert_same_rows


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def frame(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


def test_deduplication_keeps_whole_row_including_nulls(frame):
    rows = [(5, "a", "late", 1), (-2, "a", None, 2), (3, "a", "mid", None)]
    df = frame(rows, "feed_pos long, k string, x string, y int")
    assert keys.first_per_key(df, ["k"]).collect() == [(-2, "a", None, 2)]
    assert keys.last_per_key(df, ["k"]).collect() == [(5, "a", "late", 1)]


def test_change_detection_is_null_safe(frame):
    existing_df = frame(
        [("same", None, 1), ("filled", None, 2), ("emptied", "x", 3)],
        "k string, x string, age int",
    )
    incoming_df = frame(
        [("same", None), ("filled", "x"), ("emptied", None), ("new", None)],
        "k string, x string",
    )
    changes_df = keys.find_changed_rows(incoming_df, existing_df, "k").select(
        "k", "before.age"
    )
    assert dict(changes_df.collect()) == {"filled": 2, "emptied": 3, "new": None}
    assert keys.find_new_rows(incoming_df, existing_df, "k").collect() == [
        ("new", None)
    ]


def test_null_and_duplicate_keys_are_violations(frame):
    df = frame([("a",), ("a",), ("a ",), (None,)], "k string")
    assert dict(keys.find_key_violations(df, "k").collect()) == {"a": 2, None: 1}


def test_running_totals_carry_across_blocks_at_every_level(frame, chance):
    positions = {
        chance.choice([-1, 1]) * chance.getrandbits(bits)
        for bits in (5, 19, 30, 42, 63)
        for _ in range(60)
    }
    positions = sorted(positions | {-(2**63), 2**63 - 1})
    groups = {
        group: [(group, position, chance.randint(-9, 9)) for position in positions]
        for group in "ab"
    }
    df = frame(groups["a"] + groups["b"], "g string, p long, w int").repartition(5)
    result = running.number_rows(
        running.running_total(df, "t", "w", "p", ["g"]), "n", "p", ["g"]
    )
    expected = [
        (*row, total, row_number)
        for group_rows in groups.values()
        for row_number, (row, total) in enumerate(
            zip(group_rows, accumulate(row[2] for row in group_rows)), start=1
        )
    ]
    assert_same_rows(result.select("g", "p", "w", "t", "n").collect(), expected)


@pytest.mark.parametrize("k", [1, 3])
def test_top_and_bottom_keeps_ties_and_ranks_null_highest(frame, chance, k):
    rows = [
        (n, chance.randrange(12), chance.choice([None, 1, 2, 3, 4, 5]))
        for n in range(60)
    ]
    expected = []
    for n, group, value in rows:
        group_values = [
            other or 99 for _, other_group, other in rows if other_group == group
        ]
        for label, sign in (("top", 1), ("bottom", -1)):
            rank = 1 + sum(
                sign * group_value > sign * (value or 99)
                for group_value in group_values
            )
            expected += [(n, label, rank)] if rank <= k else []
    result = ranking.top_and_bottom(
        frame(rows, "n int, g int, v int"), ["g"], "v", k, "end", "top", "bottom"
    )
    assert_same_rows(result.select("n", "end", "rank").collect(), expected)


def test_exact_percentiles_use_nearest_rank(frame, chance):
    groups = {
        size: sorted(
            chance.randint(-5, 5) * 10 ** chance.randrange(15) for _ in range(size)
        )
        for size in (1, 2, 10, 101)
    }
    df = frame(
        ((size, value) for size, values in groups.items() for value in values),
        "g int, v long",
    )
    expected = [
        (
            size,
            size,
            *(values[ceil(size * percent / 100) - 1] for percent in (1, 50, 90, 100)),
        )
        for size, values in groups.items()
    ]
    assert_same_rows(
        ranking.exact_percentiles(df, ["g"], "v", (1, 50, 90, 100)).collect(), expected
    )


def test_range_join_matches_dates_to_containing_periods(frame, chance):
    days = [date.min, date.max, *(date(2023, 1, 1) + timedelta(n) for n in range(70))]
    date_ranges = [
        (date.min, date.max),
        *((chance.choice(days), chance.choice(days)) for _ in range(80)),
    ]
    days_df = frame(((1, day) for day in days), "g int, day date")
    periods_df = frame(
        ((1, *date_range) for date_range in date_ranges), "g int, a date, b date"
    )
    result = periods.range_join_periods(days_df, periods_df, ["g"], "day", "a", "b")
    assert_same_rows(
        result.collect(),
        [(1, day, a, b) for day in days for a, b in date_ranges if a <= day <= b],
    )


def test_range_join_does_not_broadcast_small_materialized_inputs(spark):
    days_df = materialize(
        spark.range(50).selectExpr(
            "1 AS g", "date_add(DATE '2023-01-01', int(id)) AS day"
        )
    )
    periods_df = days_df.selectExpr("g", "day AS a", "day + 1 AS b")
    result = periods.range_join_periods(days_df, periods_df, ["g"], "day", "a", "b")
    assert len(result.collect()) == 99
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()


def test_cumulative_totals_resolve_on_and_between_event_days(frame):
    daily_df = frame(
        [("a", 2, 10), ("a", 2, 1), ("a", 5, 100), ("b", 1, 7)],
        "g string, day int, n int",
    )
    lookups_df = frame(
        [("a", 1), ("a", 2), ("a", 2), ("a", 4), ("a", 9), ("c", 9)],
        "g string, day int",
    )
    result = periods.with_cumulative_totals(lookups_df, daily_df, ["g"], "day", ["n"])
    expected = [
        ("a", 1, 0),
        ("a", 2, 11),
        ("a", 2, 11),
        ("a", 4, 11),
        ("a", 9, 111),
        ("c", 9, 0),
    ]
    assert_same_rows(result.collect(), expected)


def test_as_of_join_includes_effective_date_and_keeps_null_values(frame):
    versions_df = frame(
        [("a", 2, "old"), ("a", 4, None)], "g string, day int, tier string"
    )
    df = frame([("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 9)], "g string, day int")
    result = periods.join_as_of(df, versions_df, ["g"], "day")
    assert_same_rows(
        result.collect(), [("a", 2, "old"), ("a", 3, "old"), ("a", 4, None)]
    )


def test_assign_run_ids_is_null_safe(frame):
    df = frame(
        ((0, *row) for row in enumerate([None, None, "a", "a", None, "a"])),
        "g int, n int, v string",
    )
    result = runs.assign_run_ids(df, "run", ["g"], "n", "v").orderBy("n")
    assert [row.run for row in result.collect()] == [1, 1, 2, 2, 3, 4]


def test_consecutive_events_are_paired_across_blocks(frame, chance):
    groups = {size: sorted(chance.sample(range(300), size)) for size in (1, 2, 15, 200)}
    events_df = frame(
        ((size, time) for size, times in groups.items() for time in times),
        "g int, time int",
    )
    pairs_df = runs.pair_consecutive_events(
        events_df, ["g"], ["time"], expr("time DIV 10")
    ).select("g", "earlier.time", "later.time")
    assert_same_rows(
        pairs_df.collect(),
        [(size, *pair) for size, times in groups.items() for pair in pairwise(times)],
    )


def test_connected_components_handles_path_and_star_graphs(frame):
    path_edges = list(pairwise(range(100)))
    star_edges = [(299, leaf) for leaf in range(100, 299)]
    edges_df = frame(
        [*path_edges, *star_edges, (300, 300), (302, 301), (301, 302)], "x int, y int"
    )
    result = connected_components(frame(((n,) for n in range(304)), "n int"), edges_df)
    components = [range(100), range(100, 300), [300], [301, 302], [303]]
    assert_same_rows(
        result.collect(),
        [(n, nodes[0], len(nodes)) for nodes in components for n in nodes],
    )


@pytest.mark.parametrize("crowd", [1, 4, 100])
def test_set_overlaps_are_exact_for_any_hot_key_threshold(frame, chance, crowd):
    sets = defaultdict(set)
    for element, frequency in enumerate(
        [40, 25, 12, 9, 6, 5] + [chance.randint(1, 4) for _ in range(90)]
    ):
        for set_id in chance.sample(range(40), frequency):
            sets[set_id].add(element)
    memberships_df = frame(
        ((key, element) for key, elements in sets.items() for element in elements),
        "s int, e int",
    )
    expected = [
        (a, b, overlap, len(sets[a]), len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if 3 * (overlap := len(sets[a] & sets[b])) >= max(len(sets[a]), len(sets[b]))
    ]
    assert len(expected) > 20
    assert_same_rows(
        find_overlapping_sets(
            memberships_df, expr("(size + 2) DIV 3"), crowd
        ).collect(),
        expected,
    )


def test_jaccard_edges_yield_same_components_as_brute_force(frame, chance):
    sets = {
        key: {
            *chance.sample(range(4), chance.randint(0, 2)),
            *chance.sample(range(4, 300), chance.randint(1, 5)),
        }
        for key in range(80)
    }
    memberships_df = frame(
        ((key, element) for key, elements in sets.items() for element in elements),
        "s int, e int",
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 3 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    ]

    def find_components(edges) -> set[frozenset]:
        components = {key: frozenset([key]) for key in sets}
        for a, b in edges:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
        return set(components.values())

    assert 5 < len(find_components(similar_pairs)) < 70
    assert find_components(
        find_jaccard_edges(memberships_df, 3, crowd=5).collect()
    ) == find_components(similar_pairs)


def test_hot_key_produces_one_jaccard_edge_per_set(spark):
    memberships_df = spark.range(4000).selectExpr(
        "id", "explode(array(-1, id)) AS member"
    )
    assert find_jaccard_edges(memberships_df, 5).count() == 4000
