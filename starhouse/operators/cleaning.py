"""Parse a raw feed into typed columns and drop rows with missing required values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from starhouse.functions import parsing
from starhouse.model.feeds import POSITION, Feed, Field, FieldKind
from starhouse.operators.frames import all_of

_PARSERS = {
    FieldKind.TEXT: parsing.parse_text,
    FieldKind.DATE: parsing.parse_date,
    FieldKind.TIMESTAMP: parsing.parse_timestamp,
    FieldKind.MONEY: parsing.parse_money,
}


def typed_value(field: Field) -> Column:
    """Parse a field to its warehouse type, returning null for missing or malformed values."""
    return _PARSERS[field.kind](field.name)


def parse_valid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed rows that have all required values, with their position. Supports streaming input.

    Date, timestamp and decimal columns are treated as already parsed.
    """
    parsed_cols = {
        name
        for name, dtype in raw_df.dtypes
        if dtype.startswith(("date", "timestamp", "decimal"))
    }
    required_text = [
        field for field in feed.fields_of(FieldKind.TEXT) if field.required
    ]
    df = raw_df.filter(
        all_of(parsing.is_present(field.name) for field in required_text)
    )
    for field in feed.fields:
        if field.required and field not in required_text:
            df = (
                df.filter(f"{field.name} IS NOT NULL")
                if field.name in parsed_cols
                else _parse_and_drop_nulls(df, field)
            )
    optional_fields = [
        field
        for field in feed.fields
        if not field.required and field.name not in parsed_cols
    ]
    return df.withColumns(
        {field.name: typed_value(field) for field in optional_fields}
    ).select(POSITION, *feed.columns)


def _parse_and_drop_nulls(df: DataFrame, field: Field) -> DataFrame:
    # Predicate pushdown would inline the expression into the filter and parse every value twice.
    # Wrapping it in explode prevents this, as Spark does not push the filter through a generator.
    parsed_once = explode(array(typed_value(field)))
    return df.withColumn(field.name, parsed_once).filter(f"{field.name} IS NOT NULL")
