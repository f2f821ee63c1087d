"""Incremental batches modify only affected data and are idempotent when retried or resumed."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from starhouse import catalog
from starhouse.crosscheck import crosscheck_sql
from starhouse.incremental import deliveries, revenue_summary, tier_history
from starhouse.incremental.compaction import compact_orders, get_partition_file_stats
from starhouse.incremental.deliveries import Delivery
from starhouse.model.feeds import MEMBER_FEED, ORDER_FEED, ORDER_ITEM_FEED
from starhouse.model.tables import (
    DIM_CAMPAIGNS,
    DIM_DATES,
    DIM_MEMBERS,
    DIM_STORES,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    TABLES,
)
from starhouse.plans.loads import load_tables
from starhouse.sources.feeds import parquet_feeds
from starhouse.sources.scratch import materialize
from starhouse.sources.warehouse import UnfinishedChange, Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, query
from tests.failures import SimulatedCrash, file_mtimes, stop_at
from tests.feeds import member, order, write_feeds

LOADED_AT = datetime(2025, 1, 1)
DELIVERED_AT = datetime(2025, 2, 1)

ORDERS = [
    order("jan", "01/01/2024"),
    order("feb", "01/02/2024"),
    order("mar", "01/03/2024"),
    order("mar2", "02/03/2024"),
]
CORRECTIONS = [
    order("jan", "2024-01-01", "10"),
    order("feb", "09/03/2024", "1.00"),
    order("feb", "09/03/2024", "2.00"),
    order("apr", "01/04/2024", None),
    order("may", "01/05/2024"),
    order("bad", "tbc"),
]
CORRECTED_TOTALS = {"jan": 10, "feb": 2, "mar": 10, "mar2": 10, "apr": None, "may": 10}


@pytest.fixture
def feeds_of(spark, tmp_path_factory):
    return lambda feed, rows: parquet_feeds(
        spark, write_feeds(tmp_path_factory.mktemp("feeds"), **{feed.name: rows})
    )


@pytest.fixture
def load(warehouse, feeds_of):
    return lambda table, rows: load_tables(
        warehouse, feeds_of(table.feed, rows), [table], loaded_at=LOADED_AT
    )


@pytest.fixture
def delivery(feeds_of):
    return lambda feed, rows, name="next": Delivery(
        name, feeds_of(feed, rows)(feed), DELIVERED_AT
    )


def get_order_totals(warehouse) -> dict:
    rows = warehouse.orders.select("order_id", "total").collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def simulate_partial_commit(warehouse, *path_parts: str) -> None:
    """Delete the Parquet files in a directory to simulate an interrupted commit."""
    for path in Path(warehouse.path(*path_parts)).glob("*.parquet"):
        path.unlink()


def test_insert_resumes_idempotently_after_partial_commit(
    spark, warehouse, load, delivery
):
    load(FACT_ORDERS, ORDERS)
    late_batch = delivery(ORDER_FEED, CORRECTIONS)
    with stop_at(Warehouse, "append"), pytest.raises(SimulatedCrash):
        deliveries.insert_new_orders(warehouse, late_batch)
    simulate_partial_commit(warehouse, "fact_orders", "order_month=2024-05-01")
    for _ in range(2):
        assert deliveries.insert_new_orders(warehouse, late_batch).count() == 2
        assert get_order_totals(warehouse) == CORRECTED_TOTALS | {"feb": 10}
    rejected_df = spark.read.parquet(
        warehouse.path("quarantine", "deliveries", "next", "order_feed")
    )
    assert rejected_df.select("order_id", "reason").collect() == [("bad", "malformed")]


def test_append_does_not_commit_orphaned_task_files(warehouse, load, delivery):
    load(FACT_ORDER_ITEMS, [("O1", "Wrap", "1")])
    # Simulate the files left by a crash between task commit and job commit.
    orphaned_dir = warehouse.path(
        "fact_order_items", "_temporary", "0", "task_1_0001_m_000000"
    )
    warehouse.read(FACT_ORDER_ITEMS).write.parquet(orphaned_dir)
    deliveries.append_order_lines(
        warehouse, delivery(ORDER_ITEM_FEED, [("O2", "Wrap", "1")])
    )
    assert sorted(row.order_item_id for row in warehouse.order_items.collect()) == [
        1,
        2,
    ]


def test_rejects_delivery_name_reused_for_different_operation(
    warehouse, load, delivery
):
    load(FACT_ORDERS, ORDERS)
    deliveries.upsert_orders(warehouse, delivery(ORDER_FEED, []))
    with pytest.raises(ValueError, match="another kind"):
        deliveries.insert_new_orders(warehouse, delivery(ORDER_FEED, CORRECTIONS))


def test_delivery_requires_initial_load(warehouse, delivery):
    with pytest.raises(FileNotFoundError, match="fact_orders has not been loaded"):
        deliveries.upsert_orders(warehouse, delivery(ORDER_FEED, CORRECTIONS))


def test_upsert_rewrites_only_changed_partitions(warehouse, load, delivery):
    load(FACT_ORDERS, ORDERS)
    january_partition = warehouse.path("fact_orders", "order_month=2024-01-01")
    mtimes_before = file_mtimes(january_partition)
    deliveries.upsert_orders(warehouse, delivery(ORDER_FEED, CORRECTIONS))
    assert get_order_totals(warehouse) == CORRECTED_TOTALS
    assert mtimes_before and file_mtimes(january_partition) == mtimes_before
    assert warehouse.read(FACT_ORDERS).filter("order_month = '2024-02-01'").isEmpty()


def test_interrupted_upsert_blocks_other_deliveries_until_resumed(
    warehouse, load, delivery
):
    load(FACT_ORDERS, ORDERS)
    first_batch = delivery(ORDER_FEED, CORRECTIONS, "first")
    second_batch = delivery(ORDER_FEED, [order("feb", "09/03/2024", "3.00")], "second")
    with stop_at(Warehouse, "_write"), pytest.raises(SimulatedCrash):
        deliveries.upsert_orders(warehouse, first_batch)
    simulate_partial_commit(warehouse, "fact_orders", "order_month=2024-03-01")
    with pytest.raises(UnfinishedChange):
        deliveries.upsert_orders(warehouse, second_batch)
    for batch in (first_batch, second_batch, first_batch):
        deliveries.upsert_orders(warehouse, batch)
    assert get_order_totals(warehouse) == CORRECTED_TOTALS | {"feb": 3}


def test_full_load_resets_applied_deliveries(warehouse, load, delivery):
    for _ in range(2):
        load(FACT_ORDERS, ORDERS)
        deliveries.upsert_orders(warehouse, delivery(ORDER_FEED, CORRECTIONS))
        assert get_order_totals(warehouse) == CORRECTED_TOTALS


def test_delivery_is_not_reapplied_after_failed_load(warehouse, load, delivery):
    load(FACT_ORDER_ITEMS, [("O1", "Wrap", "1")])
    batch = delivery(ORDER_ITEM_FEED, [("O2", "Wrap", "1")])
    deliveries.append_order_lines(warehouse, batch)
    with patch.object(
        Warehouse, "overwrite", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        warehouse.load(FACT_ORDER_ITEMS, warehouse.read(FACT_ORDER_ITEMS))
    with pytest.raises(UnfinishedChange, match="Load fact_order_items again"):
        deliveries.append_order_lines(warehouse, batch)
    assert warehouse.order_items.count() == 2


def test_upsert_sets_updated_at_only_for_new_or_changed_members(
    warehouse, load, delivery
):
    load(DIM_MEMBERS, [member("kept"), member("resent"), member("changed")])
    batch = delivery(
        MEMBER_FEED,
        [
            member("resent", joined="2023-1-1"),
            member("changed", tier=None),
            member("new"),
        ],
    )
    with stop_at(Warehouse, "overwrite"), pytest.raises(SimulatedCrash):
        deliveries.upsert_members(warehouse, batch)
    simulate_partial_commit(warehouse, "dim_members")
    deliveries.upsert_members(warehouse, batch)
    assert_same_rows(
        warehouse.read(DIM_MEMBERS)
        .select("member_id", "membership_type", "created_at", "updated_at")
        .collect(),
        [
            ("kept", "Ember", LOADED_AT, LOADED_AT),
            ("resent", "Ember", LOADED_AT, LOADED_AT),
            ("changed", None, LOADED_AT, DELIVERED_AT),
            ("new", "Ember", DELIVERED_AT, DELIVERED_AT),
        ],
    )


@pytest.mark.parametrize("appends_before_stop", [1, 2])
def test_append_is_idempotent_and_preserves_identical_lines(
    warehouse, load, delivery, appends_before_stop
):
    load(FACT_ORDER_ITEMS, [("O1", "Wrap", "1"), ("O1", "Slaw", "1")])
    mtimes_before = {
        path: mtime
        for path, mtime in file_mtimes(warehouse.root).items()
        if path.suffix == ".parquet"
    }
    batch = delivery(
        ORDER_ITEM_FEED,
        [(None, "Tart", "1"), ("O2", "Pie", "1")] + 2 * [("O1", "Wrap", "1")],
    )
    with stop_at(Warehouse, "append", appends_before_stop), pytest.raises(
        SimulatedCrash
    ):
        deliveries.append_order_lines(warehouse, batch)
    for _ in range(2):
        deliveries.append_order_lines(warehouse, batch)
    assert sorted(warehouse.items.collect()) == [
        (1, "Wrap"),
        (2, "Slaw"),
        (3, "Tart"),
        (4, "Pie"),
    ]
    lines_df = warehouse.order_items.select("order_item_id", "item_id")
    assert sorted(lines_df.collect()) == [(1, 1), (2, 2), (3, 4), (4, 1), (5, 1)]
    assert mtimes_before.items() <= file_mtimes(warehouse.root).items()


def test_revenue_summary_update_is_idempotent(warehouse, load, delivery):
    load(FACT_ORDERS, ORDERS)
    revenue_summary.build(warehouse)
    corrections = delivery(
        ORDER_FEED,
        [order("jan", "01/01/2024", None), order("feb", "09/03/2024", "4.00")],
    )
    changes_df = deliveries.upsert_orders(warehouse, corrections)
    expected = [
        (date(2024, 1, 1), "S1", "NONE", 1, None, None),
        (date(2024, 3, 1), "S1", "NONE", 3, Decimal("24.00"), 8.0),
    ]

    with stop_at(Warehouse, "_write"), pytest.raises(SimulatedCrash):
        revenue_summary.update(warehouse, corrections, changes_df)
    revenue_summary.update(warehouse, corrections, changes_df)
    assert_same_rows(revenue_summary.read(warehouse).collect(), expected)

    revenue_summary.build(warehouse)
    revenue_summary.update(warehouse, corrections, changes_df)
    assert_same_rows(revenue_summary.read(warehouse).collect(), expected)


def test_late_arriving_change_splits_merged_tier_period(warehouse, load, delivery):
    load(DIM_MEMBERS, [member("M1", joined="01/01/2021")])
    tier_history.build(warehouse)
    renewal = delivery(MEMBER_FEED, [member("M1", joined="01/01/2023")], "renewal")
    tier_history.merge(warehouse, renewal)
    assert tier_history.read(warehouse).collect() == [
        ("M1", 1, "Ember", date(2021, 1, 1), None, True)
    ]

    tier_history.merge(
        warehouse,
        delivery(
            MEMBER_FEED, [member("M1", tier="Flame", joined="01/01/2022")], "late"
        ),
    )
    tier_history.merge(warehouse, renewal)
    assert sorted(tier_history.read(warehouse).collect()) == [
        ("M1", 1, "Ember", date(2021, 1, 1), date(2021, 12, 31), False),
        ("M1", 2, "Flame", date(2022, 1, 1), date(2022, 12, 31), False),
        ("M1", 3, "Ember", date(2023, 1, 1), None, True),
    ]


def test_tier_history_is_preserved_after_full_reload(warehouse, load):
    load(DIM_MEMBERS, [member("M1", joined="01/01/2021")])
    tier_history.build(warehouse)
    load(DIM_MEMBERS, [member("M1", tier="Flame", joined="01/01/2022"), member("M2")])
    tier_history.sync_after_reload(warehouse)
    tiers_df = tier_history.read(warehouse).select(
        "member_id", "version", "membership_type"
    )
    assert sorted(tiers_df.collect()) == [
        ("M1", 1, "Ember"),
        ("M1", 2, "Flame"),
        ("M2", 1, "Ember"),
    ]


def test_incremental_load_matches_full_load(spark, warehouse, awkward_feeds):
    read_feed = parquet_feeds(spark, awkward_feeds)
    load_tables(
        warehouse, lambda feed: read_feed(feed).filter("feed_pos < -8e18"), TABLES
    )
    store_count_before = warehouse.stores.count()
    for kind in ("campaigns", "new_orders", "order_lines", "statuses", "preferences"):
        feed, apply_delivery = catalog.DELIVERIES[kind]
        apply_delivery(
            warehouse, Delivery("rest", read_feed(feed).filter("feed_pos >= -8e18"))
        )
    assert warehouse.stores.count() > store_count_before
    for table in set(TABLES) - {DIM_DATES, DIM_MEMBERS, DIM_STORES, DIM_CAMPAIGNS}:
        assert_matches_sql(
            warehouse.table(table),
            crosscheck_sql("plans", f"load_{table.name}"),
            awkward_feeds,
        )
    # Exclude the default row: once stored, it is not updated by a delivery with the same key.
    for table in (DIM_STORES, DIM_CAMPAIGNS):
        non_default_filter = f"{table.key} <> 'NONE'"
        expected = query(
            awkward_feeds, f"SELECT * FROM {table.name} WHERE {non_default_filter}"
        )
        assert_same_rows(
            warehouse.table(table).filter(non_default_filter).collect(), expected
        )


def test_rejects_path_traversal_in_delivery_name(warehouse, delivery):
    with pytest.raises(ValueError, match="folder name"):
        deliveries.upsert_orders(warehouse, delivery(ORDER_FEED, [], "../fact_orders"))


def test_compaction_merges_files_and_preserves_rows(warehouse, load, delivery):
    load(FACT_ORDERS, ORDERS)
    deliveries.insert_new_orders(
        warehouse, delivery(ORDER_FEED, [order("mar3", "03/03/2024")])
    )
    rows_before = warehouse.read(FACT_ORDERS).collect()
    january_mtimes = file_mtimes(
        warehouse.path("fact_orders", "order_month=2024-01-01")
    )
    with stop_at(Warehouse, "_write"), pytest.raises(SimulatedCrash):
        compact_orders(warehouse, "weekly")
    simulate_partial_commit(warehouse, "fact_orders", "order_month=2024-03-01")
    assert compact_orders(warehouse, "weekly").drop("bytes").collect() == [
        (date(2024, 3, 1), 2, 1)
    ]
    assert january_mtimes.items() <= file_mtimes(warehouse.root).items()
    assert len(warehouse.orders.inputFiles()) == 3
    assert_same_rows(warehouse.read(FACT_ORDERS).collect(), rows_before)


def test_compaction_splits_large_partition_into_evenly_sized_files(warehouse, load):
    load(FACT_ORDERS, [order(f"O{n}") for n in range(3000)])
    warehouse.overwrite_partitions(
        FACT_ORDERS,
        materialize(warehouse.read(FACT_ORDERS)),
        {"2023-05-01"},
        lambda df: df.repartition(8),
    )
    compact_orders(
        warehouse,
        "weekly",
        target_bytes=get_partition_file_stats(warehouse).first().bytes // 3 + 1,
    )
    file_sizes = [
        path.stat().st_size
        for path in Path(warehouse.path("fact_orders")).rglob("*.parquet")
    ]
    assert (
        len(file_sizes) == 3
        and max(file_sizes) < 1.2 * min(file_sizes)
        and warehouse.orders.count() == 3000
    )


def test_upsert_preserves_created_at_of_inferred_member(warehouse, load, delivery):
    load(DIM_MEMBERS, [member("known")])
    load(
        FACT_ORDERS,
        [
            order(f"O{n}", member=name)
            for n, name in enumerate(["known", "late", "late", "never", None])
        ],
    )
    deliveries.infer_members(warehouse, "first", LOADED_AT)
    deliveries.upsert_members(warehouse, delivery(MEMBER_FEED, [member("late")]))
    assert deliveries.infer_members(warehouse, "second").isEmpty()
    assert sorted(
        warehouse.read(DIM_MEMBERS)
        .select("member_id", "membership_type", *DIM_MEMBERS.audit)
        .collect()
    ) == [
        ("known", "Ember", LOADED_AT, LOADED_AT),
        ("late", "Ember", LOADED_AT, DELIVERED_AT),
        ("never", None, LOADED_AT, LOADED_AT),
    ]
