"""Calendar attributes and durations. All results are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    floor,
    lit,
    month,
    quarter,
    weekday,
    when,
    year,
)

from starloom.functions import ColumnOrName, column

CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2018, 12, 31)

# Brazil's fixed-date national holidays.
HOLIDAYS = ("01-01", "04-21", "05-01", "09-07", "10-12", "11-02", "11-15", "12-25")

UNKNOWN_MONTH_KEY = 0
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def from_date_key(key: int) -> date:
    """Convert a ``yyyyMMdd`` integer to a date."""
    return date(key // 10_000, key // 100 % 100, key % 100)


def month_key(ts: ColumnOrName) -> Column:
    """Return the month as a ``yyyyMM`` integer, preserving nulls."""
    return year(ts) * 100 + month(ts)


def month_key_or_zero(ts: ColumnOrName) -> Column:
    """Return the month as a ``yyyyMM`` integer, or 0 for a null timestamp."""
    return coalesce(month_key(ts), lit(UNKNOWN_MONTH_KEY))


def date_key(ts: ColumnOrName) -> Column:
    """Return the date as a ``yyyyMMdd`` integer, preserving nulls."""
    return month_key(ts) * 100 + dayofmonth(ts)


def month_number(ts: ColumnOrName) -> Column:
    """Return the number of months since year 0, for month arithmetic."""
    return year(ts) * 12 + month(ts) - 1


def month_number_to_key(months: ColumnOrName) -> Column:
    """Convert a ``month_number`` to a ``yyyyMM`` integer."""
    months = column(months)
    return (floor(months / 12) * 100 + months % 12 + 1).cast("int")


def to_calendar_date(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(ts).cast("date")


def in_calendar(ts: ColumnOrName) -> Column:
    """Return whether a timestamp is within the date dimension's range."""
    return to_calendar_date(ts).between(CALENDAR_START, CALENDAR_END)


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(day) >= 5


def is_holiday(day: ColumnOrName, holidays: Iterable[str] = HOLIDAYS) -> Column:
    """Return whether the date is one of the ``MM-dd`` holidays."""
    month_days = [int(holiday.replace("-", "")) for holiday in holidays]
    return (month(day) * 100 + dayofmonth(day)).isin(month_days)


def calendar_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return the date attributes that reports group by. Weekdays run from 1 (Monday) to 7 (Sunday)."""
    return {
        "day_of_month": dayofmonth(day),
        "day_of_week": weekday(day) + 1,
        "month": month(day),
        "quarter": quarter(day),
        "year": year(day),
        "is_weekend": is_weekend(day),
    }


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional wall-clock seconds from ``start`` to ``end``."""
    return (column(end) - column(start)).cast("decimal(18,6)").cast("double")


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional hours from ``start`` to ``end``; negative if ``end`` is earlier."""
    return elapsed_seconds(start, end) / SECONDS_PER_HOUR


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return 24-hour periods from ``start`` to ``end``, floored: two hours is 0, minus two hours is -1."""
    return floor(elapsed_seconds(start, end) / SECONDS_PER_DAY).cast("int")


def delay_days(expected: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the delay in whole days: 0 if early or on time, null if either timestamp is null."""
    return when(column(actual) < column(expected), 0).otherwise(
        elapsed_days(expected, actual)
    )
