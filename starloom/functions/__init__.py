"""Column expressions for row-level business rules."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return coalesce(condition, lit(False))


def any_null(cols: Iterable[ColumnOrName]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, map(isnull, cols), lit(False))


def deterministic_uniform(identifier: ColumnOrName, seed: int = 0) -> Column:
    """Hash the identifier and seed to a uniformly distributed value between 0 and 1."""
    return shiftrightunsigned(xxhash64(lit(seed), identifier), 1) / float(2**63)
