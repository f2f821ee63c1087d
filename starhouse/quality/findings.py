"""Row-level validation of the raw feeds.

A *rejected* row lacks a required value (``missing``) or has one that does not parse (``malformed``).
Every load drops these rows, along with CSV records that have ``surplus_fields`` or ``broken_quotes``.
An *invalid* value does not fit its warehouse column (``too_long``, ``not_numeric`` or ``overflow``).
A plain load does not check for these, while a refresh quarantines the row.

A violation record is the full raw row plus ``column_name``, ``reason`` and ``raw_value``. Each check is a
single scan without a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from starhouse.functions.parsing import is_number, is_present
from starhouse.model.feeds import (
    POSITION,
    RECORD_FAULT,
    RECORD_TEXT,
    Feed,
    Field,
    FieldKind,
)
from starhouse.operators.cleaning import typed_value
from starhouse.operators.frames import any_of
from starhouse.sources.scratch import Store

# Returns the typed value of a non-text field.
FieldParser = Callable[[Field], Column]

_VALIDATION_COLUMN = "_verdict"


def is_rejected(feed: Feed, parser: FieldParser = typed_value) -> Column:
    """Return a non-null boolean column that is true for rows that loads drop."""
    return any_of(
        _fails_required_check(field, parser) for field in feed.fields if field.required
    )


def has_invalid_value(feed: Feed, parser: FieldParser = typed_value) -> Column:
    """Return a non-null boolean column that is true for rows that would load an invalid value."""
    bounded_fields = _bounded_fields(feed)
    has_invalid_field = any_of(
        _is_invalid(field, parser)
        for field in bounded_fields
        if not field.fills_dimension
    )
    dimension_checks = [
        _is_invalid(field, parser) for field in bounded_fields if field.fills_dimension
    ]
    return any_of([has_invalid_field & ~is_rejected(feed, parser), *dimension_checks])


def with_verdicts(raw: DataFrame, feed: Feed) -> DataFrame:
    """Add the columns that ``validate_feed`` needs: each row's typed values and its validation status."""
    typed_df = raw.withColumns(
        {_typed_name(field): typed_value(field) for field in _parsed_fields(feed)}
    )

    def get_typed_col(field: Field) -> Column:
        return col(_typed_name(field))

    status = when(has_invalid_value(feed, get_typed_col), "unfit").when(
        is_rejected(feed, get_typed_col), "rejected"
    )
    return typed_df.withColumn(_VALIDATION_COLUMN, status)


def validate_feed(
    raw: DataFrame, feed: Feed, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Parse and validate a feed once, so that multi-pass jobs do not repeat the work.

    Input that was landed with the ``with_verdicts`` columns is not materialized again.

    Returns:
        The rows without invalid values, with dates, timestamps and money cast to their types; and the
        raw rows that have any violation.
    """
    validated_df = (
        raw if _VALIDATION_COLUMN in raw.columns else store(with_verdicts(raw, feed))
    )
    typed_cols = {field.name: col(_typed_name(field)) for field in _parsed_fields(feed)}
    typed_df = (
        validated_df.filter(f"{_VALIDATION_COLUMN} IS DISTINCT FROM 'unfit'")
        .withColumns(typed_cols)
        .select(POSITION, *feed.columns)
    )
    # Materialize, or Spark would run a caller's filter and its parsers on all rows before the validation filter.
    return typed_df, store(
        validated_df.filter(f"{_VALIDATION_COLUMN} IS NOT NULL").drop(
            _VALIDATION_COLUMN, *map(_typed_name, _parsed_fields(feed))
        )
    )


def find_rejected_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return one violation per rejected row, for the first required column that fails."""
    return _explode_violations(
        raw.filter(is_rejected(feed)), [_first_rejection(raw, feed)]
    )


def find_invalid_values(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return one violation per invalid value. In rejected rows, only values that populate a dimension count."""
    return _explode_violations(
        raw.filter(has_invalid_value(feed)), _value_violations(feed)
    )


def find_all_violations(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the combined results of ``find_rejected_rows`` and ``find_invalid_values``."""
    failed_df = raw.filter(
        is_rejected(feed)
        | any_of(_is_invalid(field) for field in _bounded_fields(feed))
    )
    return _explode_violations(
        failed_df, [_first_rejection(raw, feed), *_value_violations(feed)]
    )


def _explode_violations(
    failed_df: DataFrame, violation_cols: list[Column]
) -> DataFrame:
    return failed_df.select("*", inline(array_compact(array(*violation_cols))))


def _violation_struct(field: Field, condition: Column, reason: Column) -> Column:
    column_name = expr(f"'{field.name}' AS column_name")
    raw_value = expr(f"{field.name} AS raw_value")
    return when(condition, struct(column_name, reason.alias("reason"), raw_value))


def _fails_required_check(field: Field, parser: FieldParser = typed_value) -> Column:
    return (
        ~is_present(field.name)
        if field.kind is FieldKind.TEXT
        else parser(field).isNull()
    )


def _first_rejection(raw: DataFrame, feed: Feed) -> Column:
    violations = [
        _violation_struct(
            field,
            _fails_required_check(field),
            when(is_present(field.name), "malformed").otherwise("missing"),
        )
        for field in feed.fields
        if field.required
    ]
    if RECORD_FAULT in raw.columns:
        violation_expr = f"struct('record' AS column_name, {RECORD_FAULT} AS reason, {RECORD_TEXT} AS raw_value)"
        violations.insert(
            0, expr(f"IF({RECORD_FAULT} IS NULL, NULL, {violation_expr})")
        )
    return coalesce(*violations)


def _parsed_fields(feed: Feed) -> list[Field]:
    return feed.fields_of(FieldKind.DATE, FieldKind.TIMESTAMP, FieldKind.MONEY)


def _typed_name(field: Field) -> str:
    return f"_typed_{field.name}"


def _bounded_fields(feed: Feed) -> list[Field]:
    return feed.fields_of(FieldKind.TEXT, FieldKind.MONEY)


def _is_invalid(field: Field, parser: FieldParser = typed_value) -> Column:
    if field.kind is FieldKind.MONEY:
        return is_present(field.name) & parser(field).isNull()
    return expr(
        f"{field.name} IS NOT NULL AND length({field.name}) > {field.max_length}"
    )


def _value_violations(feed: Feed) -> list[Column]:
    is_accepted = ~is_rejected(feed)
    violations = []
    for field in _bounded_fields(feed):
        condition = (
            _is_invalid(field)
            if field.fills_dimension
            else _is_invalid(field) & is_accepted
        )
        if field.kind is FieldKind.MONEY:
            reason = when(is_number(field.name), "overflow").otherwise("not_numeric")
        else:
            reason = lit("too_long")
        violations.append(_violation_struct(field, condition, reason))
    return violations
