"""End-to-end CLI tests, from the initial refresh to streaming ingestion."""

from pathlib import Path

import pytest

from starhouse import catalog
from starhouse.cli import main
from starhouse.concurrency import map_concurrently
from starhouse.crosscheck import crosscheck_sql
from starhouse.model.feeds import ORDER_FEED
from starhouse.model.tables import TABLES
from starhouse.plans.loads import load_tables
from starhouse.sources.feeds import parquet_feeds
from starhouse.streaming.base import write_to_inbox
from tests import small_chain
from tests.compare import PACKAGES, assert_matches_sql
from tests.feeds import order


def run(*args: object) -> None:
    assert main([str(arg) for arg in args]) == 0


def test_land_extend_and_erase(spark, warehouse, tmp_path):
    run(
        "refresh",
        small_chain.write_parquet(tmp_path / "feeds"),
        warehouse.root,
        "--feed-format",
        "parquet",
    )
    run("derive", "order_timings", warehouse.root)
    # The second line is deliberately malformed.
    next_delivery = small_chain.write_csv(
        tmp_path / "later",
        order="O7,M1,S1,,01/10/2023,7,7\nO8,M1,S1,,01/10/2023,7,7,50",
    )
    with pytest.raises(ValueError, match="1 malformed"):
        run("land", "order_feed", next_delivery, warehouse.root, "--strict")
    assert not Path(warehouse.path("feeds")).exists()
    run("land", "order_feed", next_delivery, warehouse.root)
    options = [
        "--feed-format",
        "parquet",
        "--only",
        "order_feed",
        "--delivery",
        "october",
    ]
    run("extend", warehouse.path("feeds"), warehouse.root, *options)
    run("erase", warehouse.root, "--cutoff", "2024-02-01", "--run", "yearly")
    run("infer", warehouse.root, "--run", "nightly")
    assert (
        spark.read.parquet(warehouse.path("order_timings")).count()
        == warehouse.orders.count()
        == 6
    )
    assert warehouse.members.count() == 1


def test_strict_refresh_fails_and_logs_violation_counts(
    spark, warehouse, tmp_path, caplog
):
    feed_dir = small_chain.write_parquet(tmp_path / "feeds", preferences="M9,No Ice")
    assert (
        main(
            [
                "refresh",
                feed_dir,
                warehouse.root,
                "--strict",
                "--feed-format",
                "parquet",
            ]
        )
        == 1
    )
    assert "1 foreign keys have no parent" in caplog.text
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize("name", catalog.CHECKS)
def test_checks_write_their_findings(spark, awkward_feeds, tmp_path, name):
    run(
        "check",
        name,
        awkward_feeds,
        "--feed-format",
        "parquet",
        "--output",
        tmp_path / "found",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "found")),
        crosscheck_sql(PACKAGES[name], name),
        awkward_feeds,
    )


def test_streaming_into_a_new_warehouse(spark, warehouse, tmp_path):
    run("init", warehouse.root)
    write_to_inbox(
        spark.createDataFrame([(1, *order("O1"))], ORDER_FEED.schema),
        str(tmp_path / "inbox"),
        ORDER_FEED,
    )
    run("stream", "order_ingest", warehouse.root, "--inbox", tmp_path / "inbox")
    run("compact", warehouse.root, "--run", "weekly")
    with pytest.raises(SystemExit, match="already holds"):
        main(["init", warehouse.root])
    assert warehouse.orders.join(warehouse.stores, "store_id").count() == 1


def test_reports_on_persisted_warehouse_match_reference_sql(
    spark, warehouse, awkward_feeds
):
    load_tables(warehouse, parquet_feeds(spark, awkward_feeds), TABLES)
    reports_requiring_delivery = {
        "member_tier_history",
        "revenue_by_tier_at_order_date",
    }

    def assert_report_matches_sql(name: str) -> None:
        assert_matches_sql(
            catalog.REPORTS[name](warehouse),
            crosscheck_sql(PACKAGES[name], name),
            awkward_feeds,
        )

    map_concurrently(
        spark,
        (catalog.REPORTS.keys() & PACKAGES.keys()) - reports_requiring_delivery,
        assert_report_matches_sql,
    )
