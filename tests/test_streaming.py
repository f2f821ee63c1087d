"""Tests that streaming jobs match the batch result regardless of where they are stopped."""

from pathlib import Path

import pytest
from starhouse.model.feeds import ORDER_FEED, ORDER_STATUS_FEED
from starhouse.model.tables import DIM_DATES, DIM_MEMBERS, FACT_ORDERS
from starhouse.operators.frames import union_all
from starhouse.plans.loads import load_tables
from starhouse.reports.items import item_sales
from starhouse.sources.feeds import empty_feeds
from starhouse.streaming import orders, statuses, upserts
from starhouse.streaming.base import write_to_inbox
from tests.feeds import order
from tests.plans import count_scanned_rows

STATIC_TABLES = {
    orders.OrderIngest: [],
    orders.DailyStoreRevenue: [DIM_MEMBERS],
    orders.MonthlyItemSales: [FACT_ORDERS, DIM_DATES],
    statuses.CurrentOrderStatus: [],
    statuses.StatusWindowCounts: [],
    statuses.OverdueOrders: [],
    statuses.StoreFulfilmentTimes: [],
}


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that writes rows keyed by feed name to a job's inbox, runs one batch and returns the result."""
    positions = iter(range(1000))

    def run_batch(job, **rows_by_feed):
        for feed in job.feeds:
            numbered_rows = [
                (next(positions), *row) for row in rows_by_feed.get(feed.name, [])
            ]
            write_to_inbox(
                spark.createDataFrame(numbered_rows, feed.schema),
                str(tmp_path / "inbox"),
                feed,
            )
        job.start(str(tmp_path / "inbox")).awaitTermination()
        return job.result()

    return run_batch


def test_overdue_alerts_are_raised_updated_and_retracted(warehouse, send):
    job = statuses.OverdueOrders(warehouse)

    def ingest(*events: tuple[str, str, str]) -> dict:
        rows = [
            (order_id, status, f"01/05/2024 {time}")
            for order_id, status, time in events
        ]
        return dict(
            send(job, order_status_feed=rows).select("order_id", "alert").collect()
        )

    assert (
        ingest(
            ("A", "Submitted", "10:00:00"),
            ("B", "Submitted", "10:00:00"),
            ("C", "On Hold", "11:00:00"),
        )
        == {}
    )
    assert ingest(("C", "On Hold", "11:00:01")) == {
        "A": "not_delivered",
        "B": "not_delivered",
    }
    assert ingest(("A", "Delivered", "11:20:00"), ("B", "Cancelled", "11:00:00")) == {
        "A": "delivered_late"
    }
    assert ingest(("B", "Submitted", "09:00:00")) == {
        "A": "delivered_late",
        "B": "not_delivered",
    }


def test_fulfilment_times_handle_early_and_late_arriving_statuses(warehouse, send):
    job = statuses.StoreFulfilmentTimes(warehouse)
    minute_by_status = {"Submitted": 10, "In Progress": 20, "Delivered": 50}
    status_rows = [
        ("A", status, f"01/05/2024 10:{minute}:00")
        for status, minute in minute_by_status.items()
    ]
    assert send(job, order_status_feed=status_rows).isEmpty()
    assert send(job, order_feed=[order("A", store=None)]).collect() == [
        ("NONE", "No Store", 10, 30, 40, 1)
    ]
    updated_df = send(
        job,
        order_feed=[order("A", store="S2")],
        order_status_feed=[("A", "Submitted", "01/05/2024 10:00:00")],
    )
    assert updated_df.collect() == [("NONE", "No Store", 20, 30, 50, 1)]


def test_running_job_picks_up_new_files(spark, warehouse, tmp_path):
    job = statuses.CurrentOrderStatus(warehouse)
    inbox = str(tmp_path / "inbox")
    rows = [(1, "A", "Delivered", "02/05/2024"), (2, "A", "Submitted", "01/05/2024")]
    events_df = spark.createDataFrame(rows, ORDER_STATUS_FEED.schema)
    write_to_inbox(events_df.filter("feed_pos = 1"), inbox, ORDER_STATUS_FEED)
    query = job.start(inbox, every="100 milliseconds", max_files=10)
    try:
        query.processAllAvailable()
        write_to_inbox(events_df.filter("feed_pos = 2"), inbox, ORDER_STATUS_FEED)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().select("status", "status_rows").collect() == [("Delivered", 2)]


@pytest.mark.parametrize(
    "job_type", [orders.OrderIngest, orders.DailyStoreRevenue], ids=lambda job: job.name
)
def test_micro_batches_are_written_with_aqe_enabled(
    spark, warehouse, monkeypatch, tmp_path, job_type
):
    sessions = []
    monkeypatch.setattr(
        job_type,
        "store",
        lambda job, batch_df, batch_id: sessions.append(batch_df.sparkSession),
    )
    write_to_inbox(
        spark.createDataFrame([(1, *order("A"))], ORDER_FEED.schema),
        str(tmp_path / "inbox"),
        ORDER_FEED,
    )
    job_type(warehouse).start(str(tmp_path / "inbox")).awaitTermination()
    assert [session.conf.get("spark.sql.adaptive.enabled") for session in sessions] == [
        "true"
    ]


def test_small_batch_avoids_full_scan_of_stored_orders(spark, warehouse, monkeypatch):
    history_df = spark.range(400_000).selectExpr(
        "id AS feed_pos",
        "format_string('O%06d', id) AS order_id",
        "'05/05/2023' AS order_date",
    )
    raw_df = union_all([history_df, empty_feeds(spark)(ORDER_FEED)])
    load_tables(warehouse, lambda feed: raw_df, [FACT_ORDERS, DIM_DATES])

    captured_dfs = []
    monkeypatch.setattr(warehouse, "append", lambda table, df: captured_dfs.append(df))
    monkeypatch.setattr(
        orders,
        "item_sales",
        lambda df, *keys: captured_dfs.append(df) or item_sales(df, *keys),
    )
    incoming_rows = [
        (n, *order(order_id))
        for n, order_id in enumerate(["O000007", "O399999", "O400000"])
    ]
    orders.OrderIngest(warehouse).store(
        spark.createDataFrame(incoming_rows, ORDER_FEED.schema), 0
    )
    order_items_df = spark.sql(
        "SELECT 'O399999' AS order_id, 'Pie' AS item_name, 1.0 AS price"
    )
    orders.MonthlyItemSales(warehouse).store(order_items_df, 0)
    assert [[row.order_id for row in df.collect()] for df in captured_dfs] == [
        ["O400000"],
        ["O399999"],
    ]
    assert all(0 < count_scanned_rows(df) <= 50_000 for df in captured_dfs)


def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    table = upserts.UpsertTable(
        spark, str(tmp_path / "table"), key="k bigint", values="n bigint"
    )
    table.upsert(
        0,
        spark.range(400_000, numPartitions=2).selectExpr(
            "pmod(id * 7919, 400000) AS k", "1 AS n"
        ),
    )
    matched_df = table.read(matching=spark.range(5, 8).toDF("k"))
    assert len(matched_df.collect()) == 3 and count_scanned_rows(matched_df) <= 50_000


def test_snapshot_supersedes_all_earlier_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "SNAPSHOT_EVERY", 2)
    table = upserts.UpsertTable(
        spark, str(tmp_path / "table"), key="k string", values="n bigint"
    )

    def make_df(values: str):
        return spark.sql(f"SELECT * FROM VALUES {values} AS t (k, n)")

    table.add(0, make_df("('a', 1), (NULL, 1), ('gone', 1), ('idle', 1)"))
    table.add(1, make_df("('a', 1), ('a', 1), (NULL, 5)"))
    table.upsert(2, make_df("('b', 7)"), removed=make_df("('gone', 0)"))
    table.add(3, make_df("('a', 10), (NULL, 1)"))
    assert dict(table.read().collect()) == {"a": 13, None: 7, "b": 7, "idle": 1}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2

    next((tmp_path / "table").glob("*3.changes")).joinpath("_SUCCESS").unlink()
    assert dict(table.read().collect()) == {"a": 3, None: 6, "b": 7, "idle": 1}
