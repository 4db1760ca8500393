"""Making an incremental step cost about as much as its increment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sizes import fits_broadcast


def prune_for_join(table: DataFrame, increment: DataFrame, key: str) -> DataFrame:
    """Before `increment` is joined to a large `table`, drop rows that can't match, without shuffling the table.

    Every matching row stays, and others may. The table is cut to the increment's range of keys: where ids rise
    over time, Parquet's statistics then skip most of it unread. If the increment's keys are few enough to
    broadcast, they filter what is left.
    """
    if fits_broadcast(table):
        return table
    keys = increment.select(key)
    lowest, highest = keys.agg(F.min(key), F.max(key)).first()
    in_range = table.where(F.col(key).between(lowest, highest))
    return (
        in_range.join(F.broadcast(keys.distinct()), key, "left_semi")
        if fits_broadcast(keys)
        else in_range
    )
