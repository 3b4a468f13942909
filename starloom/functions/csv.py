"""Column expressions for parsing and quoting CSV.

Fields are comma-delimited, double quotes are escaped by doubling, and there are no other special characters.
A quote starts a quoted field only as its first character. Elsewhere in an unquoted field it is a literal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from starloom.functions import ColumnOrName, column

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|(?!")[^,]*+)'
_PRECEDING_FIELDS = rf"\A(?:{_FIELD},)*+"


def strip_trailing_cr(text: ColumnOrName) -> Column:
    """Remove a single trailing carriage return, if present."""
    text = column(text)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def is_well_formed(record: ColumnOrName) -> Column:
    """Return whether every quoted field is closed and followed by a comma or the end of the record."""
    record = column(record)
    return ~record.contains('"') | record.rlike(rf"{_PRECEDING_FIELDS}{_FIELD}\z")


def ends_inside_quotes(line: ColumnOrName) -> Column:
    """Return whether an otherwise well-formed line ends in an unterminated quoted field."""
    line = column(line)
    return line.contains('"') & line.rlike(rf"{_PRECEDING_FIELDS}{_OPEN_FIELD}\z")


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields, preserving quotes; return null if it fails ``is_well_formed``."""
    record = column(record)
    extracted_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(~record.contains('"'), split(record, ",")).when(
        is_well_formed(record), extracted_fields
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field; return null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )


def quote_field(value: ColumnOrName) -> Column:
    """Quote a string as a CSV field, escaping embedded quotes."""
    return concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
