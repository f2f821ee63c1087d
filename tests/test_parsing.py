import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.functions import parsing


@pytest.fixture(scope="module")
def parse(spark):
    def apply_parser(parser, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.select("text", parser("text")).collect())

    return apply_parser


def parse_with_strptime(text: str, *formats: str) -> datetime | None:
    for pattern in formats:
        try:
            return datetime.strptime(text, pattern)
        except ValueError:
            continue
    return None


def build_strings_strategy(*parts: list[str]):
    """Return a strategy for lists of strings, each built by concatenating one sample from every part."""
    return st.lists(
        st.tuples(*map(st.sampled_from, parts)).map("".join), min_size=150, max_size=150
    )


DAYS = ["1", "01", " 1", " 01", "29", "30", "31", "32", "0", "001", ""]
MONTHS = ["2", "02", "3", "12", "13", "0", " 2"]
YEARS = ["2023", "2024", "1900", "0001", "0000", "9999", "23", "02023"]
TIME_FIELDS = ["0", "00", "2", "23", "24", "59", "60", "007"]
SUFFIXES = ["", "", "", "", " ", "\n"]


def test_only_exact_missing_tokens_parse_as_null(parse):
    values = ["NONE", " ", "na", " NULL", "0"]
    parsed = parse(parsing.parse_text, [None, *parsing.MISSING_TOKENS, *values])
    assert {text for text, value in parsed.items() if value is not None} == set(values)
    assert all(parsed[text] == text for text in values)


def test_parse_date_accepts_only_day_first_and_iso_formats(parse):
    expected = {
        "6/1/2023": date(2023, 1, 6),
        " 6/01/2023": date(2023, 1, 6),
        "2023-1-6": date(2023, 1, 6),
        "1/13/2023": None,
        "2023/01/06": None,
        "2023-01-06 00:00:00": None,
        "2023": None,
        "٦/١/٢٠٢٣": None,
        None: None,
    }
    assert parse(parsing.parse_date, expected) == expected


@settings(max_examples=4, deadline=None, database=None)
@given(
    build_strings_strategy(DAYS, ["/"], MONTHS, ["/"], YEARS, SUFFIXES),
    build_strings_strategy(YEARS, ["-"], MONTHS, ["-"], DAYS, SUFFIXES),
)
def test_parse_date_matches_strptime(parse, day_first, year_first):
    for text, parsed in parse(parsing.parse_date, day_first + year_first).items():
        expected = parse_with_strptime(text, "%d/%m/%Y", "%Y-%m-%d")
        assert parsed == (expected and expected.date()), text


@settings(max_examples=4, deadline=None, database=None)
@given(
    build_strings_strategy(
        ["26/03/2023", " 1/9/2023", "30/02/2023", "2023-03-26"],
        [" ", " ", "  ", "\t", "\u00a0", "T", ""],
        TIME_FIELDS,
        [":"],
        TIME_FIELDS,
        [":0", ":59", ":60", ":00.5", ""],
        SUFFIXES,
    )
)
def test_parse_timestamp_matches_strptime(parse, texts):
    for text, parsed in parse(parsing.parse_timestamp, texts).items():
        assert parsed == parse_with_strptime(text, "%d/%m/%Y %H:%M:%S"), text


def test_parse_timestamp_defaults_to_midnight_and_preserves_dst_gap_times(parse):
    expected = {
        "1/9/2023": datetime(2023, 9, 1),
        "26/03/2023 02:30:00": datetime(2023, 3, 26, 2, 30),
    }
    assert parse(parsing.parse_timestamp, expected) == expected


@settings(max_examples=4, deadline=None, database=None)
@given(
    build_strings_strategy(
        ["", "", " ", "\t", "$"],
        ["", "", "+", "-"],
        ["", "0", "5", "0042", "99999999", "100000000"],
        [
            "",
            ".",
            ".5",
            ".005",
            ".004999999999999999999999999999999999999999",
            ".995",
            ",5",
        ],
        ["", "", "", "e0", "E-3", "e+7", "e", "d"],
        SUFFIXES,
    )
)
def test_parse_money_matches_python_decimal(parse, texts):
    for text, parsed in parse(parsing.parse_money, texts).items():
        expected = None
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text.strip(" ").lower()):
            amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            expected = amount if abs(amount) < 10**8 else None
        assert parsed == expected, text


def test_parse_money_handles_extreme_exponents(parse):
    expected = {
        "1e-999999999": 0,
        "0e999": 0,
        "1e-99999999999999": 0,
        "1e999999999": None,
        "9" * 5000: None,
    }
    assert parse(parsing.parse_money, expected) == expected
