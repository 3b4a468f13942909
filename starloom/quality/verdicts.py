"""Derive check statuses from metrics. Ratios are compared by cross-multiplication to keep thresholds exact."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from starloom.functions import ColumnOrName, column

PASS = "PASS"
FAIL = "FAIL"
INFO = "INFO"
SKIP = "SKIP"

NULL_LIMIT_PCT = Decimal("5")
MONEY_TOLERANCE_PCT = Decimal("0.01")


def fail_if(condition: Column) -> Column:
    """Return ``FAIL`` where the condition is true, otherwise ``PASS``."""
    return when(condition, FAIL).otherwise(PASS)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` for display, or 0 if the total is zero or null."""
    return coalesce(try_divide(column(part).cast("double") * 100, total), lit(0.0))


def rate_verdict(
    violations: ColumnOrName, total: ColumnOrName, limit_pct: Decimal = NULL_LIMIT_PCT
) -> Column:
    """``FAIL`` for a share strictly over the limit; ``SKIP`` when there is nothing to take a share of."""
    return when(column(total) == 0, SKIP).otherwise(
        fail_if(column(violations) * 100 > column(total) * limit_pct)
    )


def exceeds_tolerance(
    expected: ColumnOrName,
    actual: ColumnOrName,
    tolerance_pct: Decimal = MONEY_TOLERANCE_PCT,
) -> Column:
    """Return whether the amounts differ by more than ``tolerance_pct`` percent of the expected amount."""
    return (
        F.abs(column(actual) - column(expected)) * 100 > F.abs(expected) * tolerance_pct
    )


def totals_verdict(
    source: ColumnOrName,
    target: ColumnOrName,
    tolerance_pct: Decimal = MONEY_TOLERANCE_PCT,
) -> Column:
    """Compare monetary totals. If the source total is not positive, fail on a positive target and skip otherwise."""
    return (
        when(
            column(source) > 0,
            fail_if(exceeds_tolerance(source, target, tolerance_pct)),
        )
        .when(column(target) > 0, FAIL)
        .otherwise(SKIP)
    )
