"""Parse raw feed strings into typed values. Unparseable input returns null instead of failing the job."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_replace, translate, trim, when

from starhouse.model.tables import MONEY

# Null markers written by spreadsheets and export tools. Matching is case-sensitive: NONE is a real key.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A single-digit day may be space-padded, and year 0000 is invalid.
_DAY = r"(?: (?!\d\d))?(\d\d?)"
_MONTH = r"(\d\d?)"
_YEAR = r"(?!0000)(\d{4})"
_DAY_FIRST = f"{_DAY}/{_MONTH}/{_YEAR}"
_YEAR_FIRST = f"{_YEAR}-{_MONTH}-{_DAY}"
_TIME_OF_DAY = r"(?:\p{IsWhite_Space}++(\d\d?:\d\d?:\d\d?))?"

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = rf"\A *+{_MANTISSA} *+\z"
_ANY_NUMBER = rf"\A *+{_MANTISSA}(?:[eE][+-]?\d++)? *+\z"


def is_present(column: str) -> Column:
    """Check that the string is neither null nor in ``MISSING_TOKENS``. The result is never null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return expr(f"`{column}` IS NOT NULL AND `{column}` NOT IN ({tokens})")


def parse_text(column: str) -> Column:
    """Return the string unchanged, or null if it is missing."""
    return when(is_present(column), col(column))


def normalize_text(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters for locale-independent, case-insensitive comparison."""
    return translate(trim(column), ascii_uppercase, ascii_lowercase)


def parse_date(column: str) -> Column:
    """Parse a date in day/month/year or year-month-day format."""
    day_first = _regex_reformat(column, _DAY_FIRST, "$3-$2-$1")
    year_first = _regex_reformat(column, _YEAR_FIRST, "$1-$2-$3")
    return (
        when(col(column).contains("/"), day_first)
        .otherwise(year_first)
        .try_cast("date")
    )


def parse_timestamp(column: str) -> Column:
    """Parse a day/month/year timestamp with an optional hour:minute:second, defaulting to midnight.

    The result is a ``timestamp_ntz`` and is never converted through the session time zone, so times in a
    daylight saving gap are preserved.
    """
    return _regex_reformat(column, _DAY_FIRST + _TIME_OF_DAY, "$3-$2-$1 $4").try_cast(
        "timestamp_ntz"
    )


def is_number(column: str) -> Column:
    """Check whether the string is a decimal number of any size, with optional sign, exponent and surrounding spaces."""
    return col(column).rlike(_ANY_NUMBER)


def parse_money(column: str) -> Column:
    """Parse an amount, rounding half away from zero to the cent. Return null on non-numeric input or overflow."""
    text = col(column)
    amount = text.try_cast(MONEY)
    # Detect near-zero values as doubles, since a decimal cast would expand an extreme exponent digit by digit.
    scientific = when(
        F.abs(text.try_cast("double")) < 0.001, lit(0).cast(MONEY)
    ).otherwise(amount)
    return when(text.rlike(_PLAIN_NUMBER), amount).when(is_number(column), scientific)


def _regex_reformat(column: str, pattern: str, replacement: str) -> Column:
    """Rewrite a full match using ``replacement``; other strings produce empty groups, so a later cast fails.

    This validates and reorders in a single pass, and is stricter than Spark's own format patterns.
    """
    return regexp_replace(column, rf"\A(?:{pattern}\z|(?s:.*))", replacement)
