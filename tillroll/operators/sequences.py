"""Skew-tolerant row numbers, lag/lead, running totals and concatenation over ordered groups of any size.

A regular window sorts each group in a single task. Here a hot group is range-partitioned at sampled boundaries
into slices that are sorted in parallel. One summary row per slice then carries state across the boundaries,
such as the number of preceding rows or the last value before the slice. Other groups are not split, and without
hot groups the plan is a regular window. Either way the table is shuffled once, however many steps are chained.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions import ordered_concat, ordered_list
from tillroll.operators.constants import constant_array, collect_encoded_rows
from tillroll.operators.sizes import get_shuffle_parallelism
from tillroll.operators.skew import SAMPLE_SEED, find_hot_keys

# Slices vary in size, so use many per shuffle partition to balance the load.
SLICES_PER_PARTITION = 16
MAX_SLICE_BOUNDARIES = 2**15 - 1

_IS_HOT_COLUMN = "_hot"
# Increases with the sort order within a hot group, and is 0 for groups that aren't split.
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class GroupFunction:
    """A window function that can be computed slice by slice.

    `within` evaluates the function inside a slice, `summary` aggregates each slice given its rows' sort keys,
    `carry` combines the other slices' summaries, and `result` merges the slice-local and carried values.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    result: Callable[[Column, Column], Column]


def row_number() -> GroupFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return GroupFunction(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda sort_key: F.count("*"),
        carry=lambda row_count, slice_window: F.sum(row_count).over(slice_window)
        - row_count,
        result=lambda local, offset: local + F.coalesce(offset, F.lit(0)),
    )


def lag(column: str) -> GroupFunction:
    """Return the column's value in the previous row, or null for a group's first row."""
    return _offset_function(column, shift=F.lag, edge=F.max_by)


def lead(column: str) -> GroupFunction:
    """Return the column's value in the next row, or null for a group's last row."""
    return _offset_function(column, shift=F.lead, edge=F.min_by)


def preceding_max(column: str) -> GroupFunction:
    """Return the column's maximum over all preceding rows, or null for a group's first row."""
    return GroupFunction(
        within=lambda window: F.max(column).over(_preceding_frame(window)),
        summary=lambda sort_key: F.max(column),
        carry=lambda slice_max, slice_window: F.max(slice_max).over(
            _preceding_frame(slice_window)
        ),
        result=F.greatest,
    )


def running_sum(amount: Column) -> GroupFunction:
    """Return the cumulative sum of a non-null amount, including the current row."""
    return GroupFunction(
        within=lambda window: F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: F.sum(amount),
        carry=lambda total, slice_window: F.sum(total).over(
            _preceding_frame(slice_window)
        ),
        result=lambda local, carried: local + F.coalesce(carried, F.lit(0)),
    )


def group_sum(amount: Column) -> GroupFunction:
    """Return the sum of a non-null amount over the row's entire group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return GroupFunction(
        within=lambda window: F.sum(amount).over(window.rowsBetween(*full_frame)),
        summary=lambda sort_key: F.sum(amount),
        carry=lambda total, slice_window: F.sum(total).over(
            slice_window.rowsBetween(*full_frame)
        )
        - total,
        result=lambda local, carried: local + F.coalesce(carried, F.lit(0)),
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _offset_function(
    column: str, shift: Callable[..., Column], edge: Callable[..., Column]
) -> GroupFunction:
    # Wrap the value in a struct to distinguish a null in the adjacent row from having no adjacent row.
    wrapped = F.struct(column)
    return GroupFunction(
        within=lambda window: shift(wrapped).over(window),
        summary=lambda sort_key: edge(wrapped, sort_key),
        carry=lambda edge_value, slice_window: shift(edge_value).over(slice_window),
        result=lambda local, carried: F.coalesce(local, carried)[column],
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered within each group. Create it with `OrderedGroups.of`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_slices: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Detect hot groups and choose their slice boundaries. Runs up to two sampling jobs.

        `order` is ascending with nulls first, and must be unique within each group. With no keys, the whole
        table is one group. `df` is read more than once, so materialize it if it is expensive to compute.
        """
        if not keys:
            sliced_df = _with_slice_ids(df, F.lit(True), order, df.count())
        elif hot_keys := find_hot_keys(df, keys):
            sliced_df = _with_slice_ids(
                df, hot_keys.holds_row(), [*keys, *order], hot_keys.estimated_rows
            )
        else:
            return cls(df, keys, order, has_slices=False)
        return cls(sliced_df, keys, order, has_slices=True)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with the columns added so far, excluding the internal slicing columns."""
        return self.sliced.drop(_IS_HOT_COLUMN, _SLICE_COLUMN)

    def where(self, condition: Column) -> Self:
        """Filter the rows. Later steps see only those that match `condition`."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **functions: GroupFunction) -> Self:
        """Add a column for each function, such as `number=row_number()` or `last_plan=lag("plan")`."""
        window = Window.partitionBy(*self._slice_keys()).orderBy(*self.order)
        df = self.sliced.withColumns(
            {name: function.within(window) for name, function in functions.items()}
        )
        if self.has_slices:
            # Safe to broadcast: at most one row per boundary plus one per hot key, regardless of table size.
            carry_df = F.broadcast(self._carried(functions))
            df = df.join(
                carry_df,
                F.when(F.col(_IS_HOT_COLUMN), self._slice_id()) == F.col("_slice_id"),
                "left",
            )
        result_columns = {
            name: function.result(
                F.col(name), F.col("_carried")[name] if self.has_slices else F.lit(None)
            )
            for name, function in functions.items()
        }
        return replace(
            self, sliced=df.withColumns(result_columns).drop("_slice_id", "_carried")
        )

    def concatenated(self, column: str, sep: str) -> DataFrame:
        """Return one row per group with the keys and a non-null column's `first`, `last` and `joined` values.

        Slices are concatenated in parallel, so a hot group's final task only merges the partial results.
        """
        values = ordered_list(column, self.order)
        partial_df = self.sliced.groupBy(*self._slice_keys()).agg(
            F.element_at(values, 1).alias("first"),
            F.element_at(values, -1).alias("last"),
            F.array_join(values, sep).alias("joined"),
        )
        if not self.has_slices:
            return partial_df
        return partial_df.groupBy(*self.keys).agg(
            F.min_by("first", _SLICE_COLUMN).alias("first"),
            F.max_by("last", _SLICE_COLUMN).alias("last"),
            ordered_concat("joined", [_SLICE_COLUMN], sep).alias("joined"),
        )

    def _slice_keys(self) -> list[str]:
        return (
            [*self.keys, _IS_HOT_COLUMN, _SLICE_COLUMN]
            if self.has_slices
            else [*self.keys]
        )

    def _slice_id(self) -> Column:
        """Return the slice's join key, as a struct so that the join is null-safe."""
        return F.struct(*self.keys, _SLICE_COLUMN)

    def _carried(self, functions: Mapping[str, GroupFunction]) -> DataFrame:
        """For each slice of a hot group, compute the other slices' contribution to each function."""
        summaries = [
            function.summary(F.struct(*self.order)).alias(name)
            for name, function in functions.items()
        ]
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_columns = [
            function.carry(F.col(name), slice_window).alias(name)
            for name, function in functions.items()
        ]
        return (
            self.sliced.where(F.col(_IS_HOT_COLUMN))
            .groupBy(*self._slice_keys())
            .agg(*summaries)
            .select(
                self._slice_id().alias("_slice_id"),
                F.struct(*carry_columns).alias("_carried"),
            )
        )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add the sum of `amount` over the preceding rows in each group, which is 0 for a group's first row.

    Every group is sliced in proportion to its size, so no large group is sorted in a single task. Ties in `order`
    are broken arbitrarily. `df` is read more than once, so materialize it if it is expensive to compute.
    """
    sliced_df = _with_slice_ids(df, F.lit(True), [*keys, *order], df.count())
    slice_id = F.struct(*keys, _SLICE_COLUMN)
    slice_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_window = (
        Window.partitionBy(*keys, _SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only slices after a group's first have a carried total, so there is at most one row per boundary.
    carry_df = (
        sliced_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(F.sum(amount).alias("_total"))
        .select(
            slice_id.alias("_slice_id"),
            F.sum("_total").over(slice_window).alias("_carried"),
        )
        .where(F.col("_carried").isNotNull())
    )
    return (
        sliced_df.withColumn(name, F.sum(amount).over(row_window))
        .join(F.broadcast(carry_df), slice_id == F.col("_slice_id"), "left")
        .withColumn(name, F.zeroifnull(name) + F.zeroifnull("_carried"))
        .drop(_IS_HOT_COLUMN, _SLICE_COLUMN, "_slice_id", "_carried")
    )


def _with_slice_ids(
    df: DataFrame, is_hot: Column, sort_keys: Sequence[str], hot_row_count: int
) -> DataFrame:
    """Assign each hot row a slice id: the number of sampled boundaries that sort at or before it.

    The boundaries are embedded in the plan as literals, so slice ids are deterministic across stages and retries.
    """
    sample_size = min(
        SLICES_PER_PARTITION * get_shuffle_parallelism(df.sparkSession),
        MAX_SLICE_BOUNDARIES // 2,
    )
    sample_df = (
        df.where(is_hot)
        .select(*sort_keys)
        .sample(min(1.0, sample_size / max(hot_row_count, 1)), SAMPLE_SEED)
    )
    encoded_rows = [
        row
        for row in collect_encoded_rows(
            sample_df.orderBy(*sort_keys), MAX_SLICE_BOUNDARIES
        )
        if row
    ]
    boundaries = constant_array(encoded_rows, sample_df.schema)

    def advance_index(index: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(boundaries, index + stride) <= F.struct(
            *sort_keys
        )
        return F.when(can_advance, index + stride).otherwise(index)

    # Binary search over the boundaries, halving the stride at each step.
    strides = [
        2**exponent for exponent in range(len(encoded_rows).bit_length() - 1, 0, -1)
    ] + [1]
    slice_number = F.when(
        is_hot, F.aggregate(F.lit(strides), F.lit(0), advance_index)
    ).otherwise(0)
    return df.withColumns({_IS_HOT_COLUMN: is_hot, _SLICE_COLUMN: slice_number})
