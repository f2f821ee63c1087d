"""Column expressions for CSV parsing and quoting. Quotes are escaped by doubling, and backslashes are literal."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# A field either contains no quotes or is fully quoted. Possessive quantifiers avoid backtracking
# and stack overflows on long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'


def split_record(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    return transform(split_raw_fields(record), unquote)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields with quotes preserved, or return null if its quoting is malformed."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    is_well_formed = record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return when(~record.contains('"'), split(record, ",")).when(is_well_formed, fields)


def opens_multiline_field(line: Column) -> Column:
    """Check whether a line starts a record with a quoted field that continues on the next line."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def closes_multiline_field(line: Column) -> Column:
    """Check whether a line could close a multiline quoted field and end the record."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')


def quote(value: Column) -> Column:
    """Wrap a value in quotes, escaping any embedded quotes."""
    return concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape embedded ones. Unquoted fields are unchanged."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
