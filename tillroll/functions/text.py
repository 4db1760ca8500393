"""String predicates and aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column


def is_blank(col: ColumnOrName) -> Column:
    """Return true for null or '' and false otherwise, including for whitespace. Never returns null."""
    col = as_column(col)
    return col.isNull() | (col == "")


def ordered_list(col: ColumnOrName, order: Sequence[ColumnOrName]) -> Column:
    """Aggregate function: collect all values into an array by ascending `order`. Only for groups of bounded size."""
    return F.sort_array(
        F.collect_list(F.struct(*order, as_column(col).alias("_listed")))
    )["_listed"]


def ordered_concat(
    col: ColumnOrName, order: Sequence[ColumnOrName], sep: str = ","
) -> Column:
    """Aggregate function: concatenate non-null values by ascending `order`, keeping duplicates; null if there are none.

    Each group is sorted in a single task. For potentially large groups, use `OrderedGroups.concatenated`.
    """
    return F.when(F.count(col) > 0, F.array_join(ordered_list(col, order), sep))
