"""Aggregate a table to a new grain, and count or intersect distinct values across groups."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key, with the aggregates in `aggs` and the pass-through columns in `carry`.

    Pass-through columns should be constant within a key. If they aren't, the minimum non-null value is
    used, so the result doesn't depend on row order.
    """
    agg_exprs = [*(F.min(name).alias(name) for name in carry), *aggs]
    return (
        df.groupBy(*keys).agg(*agg_exprs) if agg_exprs else df.select(*keys).distinct()
    )


def count_distinct_integers(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    additive_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add an exact count of distinct non-null integers per key as `output_col`, alongside any extra counts or sums.

    `count_distinct` shuffles one row per distinct value. Here 64 consecutive values share a row as a 64-bit bitmap,
    so dense values such as sequential ids and day numbers shuffle far fewer rows, and sparse values no more.
    """
    additive_aggs = additive_aggs or {}
    value = value.cast("bigint")
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    bitmaps_df = df.groupBy(*keys, F.shiftright(value, 6)).agg(
        F.bit_or(bitmask).alias("_bits"),
        *[agg_expr.alias(name) for name, agg_expr in additive_aggs.items()]
    )
    distinct_count = F.coalesce(F.sum(F.bit_count("_bits")), F.lit(0))
    return bitmaps_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in additive_aggs],
        distinct_count.alias(output_col)
    )


def find_common_members(
    df: DataFrame, group_col: str, member_col: str, groups: Collection[object]
) -> DataFrame:
    """Return the distinct non-null values of `member_col` that occur in all of `groups`, in a single pass."""
    if not groups:
        raise ValueError("name at least one group")
    unique_groups = list(dict.fromkeys(groups))
    return (
        df.where(F.col(group_col).isin(unique_groups) & F.col(member_col).isNotNull())
        .groupBy(member_col)
        .agg(
            F.array(
                *[F.bool_or(F.col(group_col) == group) for group in unique_groups]
            ).alias("_present")
        )
        .where(F.array_min("_present"))
        .select(member_col)
    )
