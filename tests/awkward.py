"""Generate small, random synthetic feeds with many ties, duplicates, missing values and extreme values."""

import random
from pathlib import Path

from tests.feeds import write_feeds

MISSING_VALUES = [None, "", "N/A", "None", "nan"]
EDGE_CASE_TEXT = [
    " ",
    "NONE",
    'say "hi", c\\o\\',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "#nul\0",
    "\ufeffmark",
    "é",
    "e\u0301",
    "😀",
    "\uffee",
]
EDGE_CASE_DATES = [
    "29/02/2024",
    " 6/1/2023",
    "2023-1- 6",
    "01/01/2020",
    "31/12/2019",
    "31/12/2025",
    "1/1/2026",
    "01/01/0001",
    "10/10/1582",
    "31/12/9999",
    "29/02/2023",
    "01/01/0000",
    "1/13/2023",
    "01/02/23",
    "01/02/2023\n",
    "١/١/٢٠٢٣",
]
EDGE_CASE_TIMESTAMPS = [
    "26/03/2023 02:30:00",
    "29/10/2023 2:30:0",
    "26/03/2023",
    "31/12/1969 23:45:00",
    "02/01/0001 0:0:1",
    "26/03/2023\t03:00:00",
    "2023-03-26 03:00:00",
    "26/03/2023 24:00:00",
    "26/03/2023 03:00",
    "26/03/2023 ",
]
EDGE_CASE_MONEY = [
    "0",
    "-5.005",
    "5.005",
    " 5 ",
    "+.5",
    "5.",
    "5e0",
    "0.05E2",
    "99999999.99",
    "99999999.995",
    "1e30",
    "5,00",
    "$5",
    "Infinity",
    "5\t",
    " ",
    "0x5",
]
CSV_HEADERS = [
    "Id,Name,MembershipType,JoinDate,ExpirationDate",
    '\ufeff"Name",Id,Id\r',
    "id,Name",
    "",
    "\r",
    "\ufeff\r",
    'Id,"Name',
]
CSV_LINES = [
    ",",
    " ",
    'M1,"Lee, ""Ann""",N/A',
    'M2,c\\o\\,"",1/1/2023,',
    'M4,in"side',
    '"M5"x,y',
    "1,2,3,4,5,6",
    "a\rb,c\r\r",
    "M6," + "x" * 20_000,
    '"' + '""' * 10_000 + '"',
    "\ufeff\ufeffId",
]
FILE_NAMES = [
    "a.csv",
    "_hidden.csv",
    ".csv",
    "",
    "sub/dir é+%41.csv",
    "n" * 400,
    "007",
    "a.csv._COPYING_",
]


def write(folder: Path, seed: int) -> str:
    rng = random.Random(seed)

    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(
            rng.choices(
                [typical_values, edge_cases, MISSING_VALUES], weights=[84, 11, 5]
            )[0]
        )

    def key(prefix: str, cardinality: int):
        edge_cases = [f"{prefix}1 ", prefix.lower() + "1", "007", "NONE", "😀" * 51]
        return sample_value([f"{prefix}{n}" for n in range(cardinality)], edge_cases)

    def text(typical_values: list, max_length: int):
        return sample_value(
            typical_values, [*EDGE_CASE_TEXT, "😀" * max_length, "x" * (max_length + 1)]
        )

    def date(years: tuple = (2023, 2023, 2024)):
        return sample_value(
            [f"{d}/{m}/{y}" for d in (1, 15, 28) for m in (1, 2, 4) for y in years],
            EDGE_CASE_DATES,
        )

    def money():
        return sample_value(["5.00", "10.00", "2.50"], EDGE_CASE_MONEY)

    def make_members(count: int, num_ids: int) -> list[tuple]:
        names = [
            "Ann",
            "ANN ",
            "Anne",
            "Anna",
            "nna",
            "Änn",
            "änn",
            "A😀n",
            "Bo",
            "B",
            "y" * 70,
            "y" * 69 + "z",
        ]
        tiers = ["Ember", "Flame", "ember"]
        return [
            (
                key("M", num_ids),
                text(names, 100),
                text(tiers, 50),
                date(),
                date((2024, 2023)),
            )
            for _ in range(count)
        ]

    def make_orders(count: int, num_ids: int) -> list[tuple]:
        return [
            (
                key("O", num_ids),
                key("M", 32),
                key("S", 6),
                key("C", 16),
                date(),
                money(),
                money(),
            )
            for _ in range(count)
        ]

    def make_order_items(count: int, names: list) -> list[tuple]:
        return [(key("O", 120), text(names, 100), money()) for _ in range(count)]

    audiences = ["Ember", "Flame,Ember", " Ember , Flame,,Ember", "ember", ","]
    statuses = ["Submitted", "In Progress", "Delivered"] * 3 + [
        "Cancelled",
        "delivered",
    ]
    times = [
        f"{d}/03/2023 {h}:{m}:00"
        for d in (25, 26, 26, 26)
        for h in (1, 2, 3)
        for m in (0, 30)
    ]
    return write_feeds(
        folder,
        positions=lambda count: _random_positions(rng, count),
        member_feed=make_members(60, 30),
        member_delta_feed=make_members(70, 36),
        preference_feed=[
            (key("M", 34), text(["No Ice", "no ice", "Lime"], 255)) for _ in range(60)
        ],
        marketing_feed=[
            (
                key("C", 15),
                text(audiences, 100),
                key("S", 3),
                date(),
                date((2024, 2023)),
            )
            for _ in range(40)
        ],
        order_feed=make_orders(220, 120),
        order_delta_feed=make_orders(60, 150),
        order_item_feed=make_order_items(600, ["Wrap", "Slaw", "Soda", "soda", "Pie"]),
        order_item_delta_feed=make_order_items(40, ["Wrap", "Tart", "Bowl"]),
        order_status_feed=[
            (
                key("O", 125),
                text(statuses, 50),
                sample_value(times, EDGE_CASE_TIMESTAMPS),
            )
            for _ in range(700)
        ],
        member_csv_lines=[(name, rng.choice(CSV_HEADERS)) for name in FILE_NAMES]
        + [
            (rng.choice(FILE_NAMES), rng.choice(CSV_HEADERS + CSV_LINES))
            for _ in range(200)
        ],
        order_status_delta_feed=[
            (
                key("O", 150),
                text(statuses, 50),
                sample_value(times, EDGE_CASE_TIMESTAMPS),
            )
            for _ in range(90)
        ],
    )


def _random_positions(rng: random.Random, count: int) -> list[int]:
    """Return sorted, unique feed positions, both positive and negative, across a wide range of magnitudes."""
    positions = set()
    while len(positions) < count:
        positions.add(
            rng.choice([-1, 1]) * rng.getrandbits(rng.choice([8, 20, 42, 63]))
        )
    return sorted(positions)
