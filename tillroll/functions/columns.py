"""Helpers for columns of any type."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def not_null(*cols: ColumnOrName) -> Column:
    """Return true if all columns are non-null. Unlike `DataFrame.dropna`, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, (as_column(col).isNotNull() for col in cols))


def varies(col: ColumnOrName) -> Column:
    """Aggregate function: return whether a group has multiple distinct non-null values, or null if it has none.

    Cheaper than a distinct count, and exact, whereas a floating-point variance may be slightly above zero.
    """
    return F.min(col) != F.max(col)
