"""Tests for the CSV-to-standard-reports refresh on a small dataset, including the effect of each violation type."""

from datetime import date, datetime

import pytest
from starhouse.model.calendar import Calendar
from starhouse.model.feeds import ORDER_ITEM_FEED as LINES
from starhouse.plans import builds
from starhouse.quality.findings import validate_feed, with_verdicts
from starhouse.reports import items, members
from starhouse.sources import scratch as scratch_space
from starhouse.sources.csv_feeds import read_csv_feed
from tests.compare import assert_same_rows

LOADED_AT = datetime(2025, 2, 1, 3, 4, 5)


def format_report_rows(report_df) -> list[str]:
    return [
        "|".join(
            f"{value:g}" if isinstance(value, float) else str(value) for value in row
        )
        for row in report_df.collect()
    ]


def test_dim_dates_derives_attributes_for_each_day(spark):
    assert builds.dim_dates(
        spark, Calendar(date(2024, 3, 31), date(2024, 4, 1))
    ).collect() == [
        (date(2024, 3, 31), 6, "Sunday", 3, "March", 1, 2024, True),
        (date(2024, 4, 1), 0, "Monday", 4, "April", 2, 2024, False),
    ]
    assert builds.dim_dates(
        spark, Calendar(date(2024, 4, 9), date(2024, 4, 1))
    ).isEmpty()


def test_validation_on_read_matches_deferred_validation(spark, tmp_path):
    # Synthetic records, several of them deliberately malformed.
    records = [
        "OrderID,ItemName,Price",
        "O1,Tea,1",
        'O2,"Two\nLines",2',
        'O3,"A\nB",x',
        "O4,Pie,12,50",
        ",Tea,3",
        '"',
    ]
    (tmp_path / "order_items.csv").write_text("\n".join(records))
    on_read_result, deferred_result = (
        validate_feed(
            read_csv_feed(spark, str(tmp_path), LINES, annotate=annotate),
            LINES,
            scratch_space.materialize,
        )
        for annotate in (with_verdicts, None)
    )
    for actual_df, expected_df, expected_count in zip(
        on_read_result, deferred_result, (5, 4)
    ):
        assert (
            actual_df.dtypes == expected_df.dtypes
            and actual_df.count() == expected_count
        )
        assert_same_rows(actual_df.collect(), expected_df.collect())
