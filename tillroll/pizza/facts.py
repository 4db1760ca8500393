"""The definition of a delivered order, and the order-level fact tables shared across analyses."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    filled_item_count,
    is_blank,
    item_count,
    minutes_between,
    not_null,
)
from tillroll.operators.grouping import aggregate_by_key
from tillroll.operators.pruning import prune_for_join
from tillroll.operators.sizes import repartition_for_join
from tillroll.operators.skew import HotKeys, find_hot_keys, join_skewed
from tillroll.sources import sinks

MEAT_PIZZA_ID = 1
VEGETARIAN_PIZZA_ID = 2


def is_delivered() -> Column:
    """Return a predicate that is true for delivered dispatches, i.e. those with a pickup time."""
    return F.col("pickup_time").isNotNull()


def filter_delivered(runner_orders: DataFrame) -> DataFrame:
    """Return the dispatches that were delivered."""
    return runner_orders.where(is_delivered())


def find_hot_orders(lines: DataFrame) -> HotKeys:
    """Find orders with too many lines for one task. Pass the result as `hot_keys` to avoid a scan per analysis."""
    return find_hot_keys(lines, ["order_id"])


def filter_delivered_lines(
    lines: DataFrame, runner_orders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the lines of delivered orders. If per-order totals are enough, aggregate before joining instead."""
    return join_skewed(
        lines,
        filter_delivered(runner_orders).select("order_id"),
        "order_id",
        "left_semi",
        hot=hot_keys,
    )


def order_summary(
    customer_orders: DataFrame, runner_orders: DataFrame, how: str = "full"
) -> DataFrame:
    """Return one row per order that has lines or a dispatch, with its line counts and dispatch columns.

    `customer_id` and `order_time` are the minimum over the order's lines, and `total_pizza` counts lines with a
    non-null `pizza_id`. `lines` is null for an order with no lines. Spark prunes the columns that a report doesn't
    use, and simplifies the outer join when downstream filters allow it.
    """
    orders = aggregate_by_key(
        customer_orders,
        keys=["order_id"],
        carry=["customer_id", "order_time"],
        aggs=[
            F.count("*").alias("lines"),
            F.count("pizza_id").alias("total_pizza"),
            F.count_if(F.col("pizza_id") == MEAT_PIZZA_ID).alias("meat_lines"),
            F.count_if(not_null("exclusions", "extras")).alias("both_lists_present"),
            F.count_if(~is_blank("exclusions") & ~is_blank("extras")).alias(
                "both_lists_filled"
            ),
            F.sum(item_count("extras")).alias("listed_extras"),
            F.sum(filled_item_count("extras")).alias("filled_extras"),
        ],
    )
    orders, dispatches = repartition_for_join([orders, runner_orders], "order_id")
    # Use a sort-merge join: both sides have one row per order and grow together, so neither is worth broadcasting.
    return orders.join(dispatches.hint("merge"), "order_id", how)


def order_totals(orders: DataFrame) -> DataFrame:
    """Aggregate an `order_summary` by `total_pizza` and delivery status.

    Each row holds the count of `orders`, their summed counts and distances, the mean `delay_minutes` and the latest
    `pickup_time`. Reports that need no finer grain can read this small rollup instead.
    """
    count_cols = (
        "lines",
        "meat_lines",
        "both_lists_present",
        "both_lists_filled",
        "listed_extras",
        "filled_extras",
    )
    return orders.groupBy("total_pizza", is_delivered().alias("delivered")).agg(
        F.count("*").alias("orders"),
        *[F.sum(name).alias(name) for name in (*count_cols, "distance")],
        F.avg(minutes_between("order_time", "pickup_time")).alias("delay_minutes"),
        F.max("pickup_time").alias("pickup_time"),
    )


def filter_fulfilled(orders: DataFrame) -> DataFrame:
    """Filter an `order_summary` to delivered orders that have lines."""
    return orders.where(not_null("lines") & is_delivered())


def order_facts(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Build `order_facts_from_summary` from the source tables, still partitioned by `order_id` for later joins."""
    return order_facts_from_summary(
        order_summary(customer_orders, runner_orders, "inner")
    )


def order_facts_from_summary(orders: DataFrame) -> DataFrame:
    """Return one row per delivered order that has lines, so downstream averages are per order, not per pizza.

    `delay_minutes` is the number of whole minutes from order to pickup, and may be negative.
    """
    return filter_fulfilled(orders).select(
        "order_id",
        "customer_id",
        "runner_id",
        "order_time",
        "pickup_time",
        "total_pizza",
        minutes_between("order_time", "pickup_time").alias("delay_minutes"),
        "distance",
        "duration",
        F.trunc(F.col("pickup_time").cast("date"), "month").alias("pickup_month"),
    )


def store_order_facts(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    path: str,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Write `order_facts` partitioned by `pickup_month`, and return the stored table.

    If `months` is given (any date in each month), overwrite only those partitions and prune the inputs to match.
    """
    month_starts = (
        None if months is None else {month.replace(day=1) for month in months}
    )
    if month_starts:
        start = F.lit(min(month_starts)).cast("timestamp_ntz")
        end = F.add_months(F.lit(max(month_starts)), 1).cast("timestamp_ntz")
        runner_orders = runner_orders.where(
            (F.col("pickup_time") >= start) & (F.col("pickup_time") < end)
        )
        customer_orders = prune_for_join(customer_orders, runner_orders, "order_id")
    facts = order_facts(customer_orders, runner_orders)
    sinks.replace_partitions(facts, path, "pickup_month", month_starts)
    return sinks.read_with_schema(facts.sparkSession, path, facts.schema)
