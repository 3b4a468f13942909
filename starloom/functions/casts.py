"""Strict casts from strings.

Spark's casts are too permissive for ingestion: ``2018`` is a valid timestamp, and ``NaN`` and ``1d`` are valid
doubles. These functions validate the string against the expected format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from starloom.functions import ColumnOrName, column
from starloom.schemas import INT, TEXT, TIMESTAMP

_INTEGER = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

_FIELD_PATTERNS = {
    IntegerType: _INTEGER,
    LongType: _INTEGER,
    DoubleType: _NUMBER,
    DecimalType: _NUMBER,
    DateType: _DATE,
    TimestampNTZType: f"{_DATE} {_TIME_OF_DAY}",
}


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: DataType) -> Column:
    text = column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a signed 32-bit integer, ignoring surrounding whitespace; return null if invalid."""
    return _cast_if_matches(text, rf"\s*{_INTEGER}\s*", INT)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date with an optional time, ignoring surrounding whitespace; return null if invalid."""
    return _cast_if_matches(
        text, rf"\s*{_DATE}(?:[ T]{_TIME_OF_DAY}(?:\.[0-9]+)?)?\s*", TIMESTAMP
    )


def parse_field(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a CSV field as ``data_type`` without trimming whitespace; return null if invalid."""
    if data_type == TEXT:
        return column(text)
    if type(data_type) not in _FIELD_PATTERNS:
        raise ValueError(f"CSV fields cannot be loaded as {data_type.simpleString()}")
    return _cast_if_matches(text, _FIELD_PATTERNS[type(data_type)], data_type)


def is_cast_failure(text: ColumnOrName, converted: ColumnOrName) -> Column:
    """Return whether a non-null input was cast to null. Null inputs are not failures."""
    return column(text).isNotNull() & column(converted).isNull()


def fail_on_cast_error(col_name: str, converted: Column) -> Column:
    """Return the converted value of ``col_name``, failing the job if a non-null value could not be cast."""
    error_message = concat(lit(f"cannot convert {col_name}: "), col(col_name))
    return when(
        is_cast_failure(col_name, converted), raise_error(error_message)
    ).otherwise(converted)
