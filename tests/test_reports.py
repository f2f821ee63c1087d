"""Tests that compare reports with results calculated by hand from their definitions, on a small synthetic dataset."""

import pytest
from starhouse.reports import jobs as reports
from tests.feeds import member, order, write_feeds

FEEDS = {
    "member_feed": [
        member("M1", tier="Ember", joined="20/01/2023", expires="31/12/2023"),
        member("M2", tier="Flame", joined="05/01/2023", expires="09/03/2023"),
        member("M3", tier="Ember", joined="01/04/2023", expires="31/12/2023"),
        member("M4", tier="ember", joined="01/01/2023", expires="31/12/2023"),
    ],
    "preference_feed": [("M1", "No Ice"), ("M1", "Lime"), ("M1", "No Ice")],
    "marketing_feed": [
        ("C1", "Ember, Flame", "S1", "01/03/2023", "10/03/2023"),
        ("C2", "Flame,Flame", "S1", "10/03/2023", "12/03/2023"),
        ("C3", "Ember", "S1", "09/03/2023", "02/03/2023"),
    ],
    "order_feed": [
        order("O1", "19/02/2023", "10.00", "M1"),
        order("O2", "01/03/2023", "18.00", "M1", campaign="C1", subtotal="20.00"),
        order("O3", "10/03/2023", "7.00", "M2", campaign="C1", subtotal="6.00"),
        order("O4", "11/03/2023", None, None, "S2", "C1"),
        order("O5", "31/03/2023", "7.00", "M3", "S2"),
        order("O6", "01/04/2023", "1.00", "m1 ", "S2"),
        order("O1", "20/02/2023", "99.00", "M1"),
        order("O7", "soon", "4.00"),
    ],
    "order_item_feed": [
        ("O1", "Tea", "1"),
        ("O2", "Tea", "1"),
        ("O2", "Cre\u0300me", "1"),
        ("O3", "CR\u00c8ME ", "1"),
    ]
    + 2 * [("O2", "Cr\u00e8me", "1")],
    "order_status_feed": [
        (order_id, status, f"01/03/2023 10:{minute}:00")
        for order_id, status, minute in [
            ("O1", "Submitted", 0),
            ("O1", "Delivered", 10),
            ("O1", "Delivered", 10),
            ("O2", "Submitted", 10),
            ("O2", "Delivered", 40),
            ("O3", "Submitted", 20),
            ("O3", "On Hold", 20),
            ("O3", "Delivered", 50),
            ("O5", "Submitted", 5),
        ]
    ],
}


def format_report_rows(report_df) -> list[str]:
    rows = report_df.collect()
    return sorted(
        "|".join(
            f"{value:g}" if isinstance(value, float) else str(value) for value in row
        )
        for row in rows
    )


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("by_hand"), **FEEDS)


def test_revenue_cube_matches_expected_subtotals(spark, feed_dir):
    cube_rows = format_report_rows(reports.revenue_cube(spark, feed_dir))
    assert len(cube_rows) == 1 + (2 + 2 + 3) + (4 + 4 + 5) + 6
    assert {
        "False|False|False|None|None|None|43.00|6|3|7.16667",
        "False|False|True|None|None|Ember|35.00|3|2|11.6667",
        "False|False|True|None|None|None|1.00|2|0|0.5",
        "False|True|False|None|C1|None|25.00|3|2|8.33333",
        "True|False|True|S1|None|Ember|28.00|2|1|14",
        "True|True|True|S2|C1|None|None|1|0|None",
    } <= set(cube_rows)
