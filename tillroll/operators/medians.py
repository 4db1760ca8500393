"""Exact medians for groups of any size. Spark's built-in `median` holds all of a group's distinct values in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sequences import OrderedGroups, group_sum, running_sum
from tillroll.sources.folders import materialize


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the `median` and maximum (`highest`) of the non-null values for each key.

    Value counts are pre-aggregated before the shuffle, and a hot key's counts are then summed in slices. For an even
    number of values, the middle two are averaged, exactly if they are decimals. Null keys form their own group, and
    keys with no non-null values are omitted.
    """
    counts_df = materialize(
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_count"))
    )
    count = F.col("_count")
    cumsum = F.col("_through")
    total = F.col("_total")
    groups = OrderedGroups.of(counts_df, keys, [value]).with_columns(
        _through=running_sum(count), _total=group_sum(count)
    )
    lower, upper = (
        F.min(F.when(condition, F.col(value)))
        for condition in (2 * cumsum >= total, 2 * cumsum > total)
    )
    return groups.rows.groupBy(*keys).agg(
        ((lower + upper) / 2).alias("median"), F.max(value).alias("highest")
    )
