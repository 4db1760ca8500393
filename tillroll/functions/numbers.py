"""Exact arithmetic and deterministic pseudorandom numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column


def money(amount: ColumnOrName) -> Column:
    """Cast a monetary amount to decimal(18,2)."""
    return as_column(amount).cast("decimal(18,2)")


def exact_mean(col: ColumnOrName) -> Column:
    """Aggregate function: return the mean of a decimal column as a double. `avg` keeps only a few decimal places."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def nearest_quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two integers and round to the nearest integer, half away from zero. Returns null if `divisor` is 0.

    Floating-point division would round some ties incorrectly, and decimal division is many times slower.
    """
    dividend = as_column(dividend).cast("bigint")
    divisor = as_column(divisor).cast("bigint")
    rounding_offset = F.when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    return F.when(
        divisor != 0,
        F.call_function("div", dividend * 2 + rounding_offset, divisor * 2),
    )


def whole_percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `count` as an integer percentage of `total`, rounded half up. Returns null if `total` is 0."""
    return nearest_quotient(as_column(count).cast("bigint") * 100, total).cast("int")


def draw_int(key: ColumnOrName, low: int, high: int, seed: int = 42) -> Column:
    """Return a uniformly distributed integer from `low` (inclusive) to `high` (exclusive).

    The value is a hash of the key and the seed. Unlike `rand`, it doesn't depend on how rows are
    partitioned, so it is deterministic across task retries.
    """
    if high <= low:
        raise ValueError(f"nothing to draw from {low} up to {high}")
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(high - low)) + low
