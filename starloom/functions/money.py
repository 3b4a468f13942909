"""Monetary expressions. Amounts stay decimal end to end, so totals reconcile exactly in any summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starloom.functions import ColumnOrName
from starloom.schemas import TOTAL


def item_revenue() -> Column:
    """Return an item's price plus freight; null, and so excluded from sums, if either is null."""
    return col("price") + col("freight_value")


def sum_or_null(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts; return null if there are none."""
    return F.sum(amount).cast(TOTAL)


def total(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts; return 0 if there are none."""
    return coalesce_zero(sum_or_null(amount))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace a null amount or count with zero, preserving its type."""
    return coalesce(value, lit(0))
