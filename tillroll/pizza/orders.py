"""Order volume metrics. A line counts as a pizza if its `pizza_id` is non-null, even if the id is unknown.

`orders` is the output of `facts.order_summary`, either computed directly or read from a stored table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    hour_label,
    is_blank,
    month_index,
    month_start,
    not_null,
    weekday_label,
)
from tillroll.operators.grouping import count_distinct_integers
from tillroll.operators.skew import HotKeys, join_skewed
from tillroll.pizza.facts import (
    filter_delivered,
    filter_delivered_lines,
    filter_fulfilled,
    is_delivered,
)

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_PRECISION = 14


def items_ordered(
    customer_orders: DataFrame, counted_in: str | None = None
) -> DataFrame:
    """Count pizzas ordered, delivered or not. For pre-aggregated input, `counted_in` names the count column to sum."""
    pizza_count = F.zeroifnull(F.sum(counted_in)) if counted_in else F.count("pizza_id")
    return customer_orders.agg(pizza_count.alias("total_pizza"))


def unique_customers(customer_orders: DataFrame) -> DataFrame:
    """Return exact distinct counts of non-null customer ids and order ids."""
    return customer_orders.agg(
        F.count_distinct("customer_id").alias("total_unique_customer"),
        F.count_distinct("order_id").alias("total_unique_orders"),
    )


def approx_unique_customers(
    customer_orders: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Count lines with an `order_time` and estimate their distinct customers and orders, per month and overall.

    Only fixed-size HyperLogLog sketches are shuffled. The overall row, 'all', is the union of the monthly sketches.
    """
    monthly = (
        customer_orders.where(not_null("order_time"))
        .groupBy(month_index("order_time").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("customer_id", precision).alias("customers"),
            F.hll_sketch_agg("order_id", precision).alias("orders"),
        )
    )
    first_day = month_start("month")
    labels = F.array(
        F.format_string("%04d-%02d", F.year(first_day), F.month(first_day)),
        F.lit("all"),
    )
    return (
        monthly.withColumn("month_label", F.explode(labels))
        .groupBy("month_label")
        .agg(
            F.sum("lines").alias("total_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
    )


def items_by_type(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Count pizzas ordered and pizzas delivered per `pizza_id`."""
    delivered_flags = filter_delivered(runner_orders).select(
        "order_id", F.lit(True).alias("delivered")
    )
    return (
        join_skewed(
            customer_orders.select("order_id", "pizza_id"),
            delivered_flags,
            "order_id",
            "left",
            hot=hot_keys,
        )
        .groupBy("pizza_id")
        .agg(
            F.count("pizza_id").alias("total_pizza"),
            F.count(F.when(F.col("delivered"), F.col("pizza_id"))).alias(
                "delivered_pizza"
            ),
        )
    )


def customer_item_mix(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Count pizzas ordered per customer and named pizza type."""
    counts = customer_orders.groupBy("customer_id", "pizza_id").agg(
        F.count("*").alias("total_pizza")
    )
    return counts.join(pizza_names, "pizza_id").select(
        "customer_id", "pizza_id", "pizza_name", "total_pizza"
    )


def largest_order(orders: DataFrame) -> DataFrame:
    """Return the maximum pizza count of any order and (`_as_asked`) of any delivered order. Empty without lines."""
    max_sizes = orders.where(not_null("total_pizza")).agg(
        F.max("total_pizza").alias("total_pizza"),
        F.max(F.when(is_delivered(), F.col("total_pizza"))).alias(
            "total_pizza_as_asked"
        ),
    )
    return max_sizes.where(not_null("total_pizza"))


def customisation_counts(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Count each customer's changed and unchanged delivered lines.

    The `_as_asked` columns count a line as changed if it has exclusions or extras. The house rule is inverted:
    a line is 'unchanged' if it has both, and 'changed' otherwise.
    """
    no_exclusions = is_blank("exclusions")
    no_extras = is_blank("extras")
    lines = customer_orders.select(
        "order_id",
        "customer_id",
        (no_exclusions | no_extras).alias("either_blank"),
        (no_exclusions & no_extras).alias("both_blank"),
    )
    return (
        filter_delivered_lines(lines, runner_orders, hot_keys)
        .groupBy("customer_id")
        .agg(
            F.count_if("either_blank").alias("is_change"),
            F.count_if(~F.col("either_blank")).alias("is_notchange"),
            F.count_if(~F.col("both_blank")).alias("is_change_as_asked"),
            F.count_if("both_blank").alias("is_notchange_as_asked"),
        )
    )


def fully_customised_items(orders: DataFrame) -> DataFrame:
    """Count delivered lines with both exclusions and extras; null if nothing was delivered.

    The house rule treats an empty string as a populated list. The `_as_asked` column does not.
    """
    return filter_fulfilled(orders).agg(
        F.sum("both_lists_present").alias("total_pizzas"),
        F.sum("both_lists_filled").alias("total_pizzas_as_asked"),
    )


def hourly_volume(customer_orders: DataFrame) -> DataFrame:
    """Count pizzas per hour of the day, sorted by hour with nulls first."""
    by_hour = customer_orders.groupBy(F.hour("order_time")).agg(
        hour_label(F.min("order_time")).alias("hours"),
        F.count("pizza_id").alias("total_pizza"),
    )
    return by_hour.select("hours", "total_pizza").orderBy(F.asc_nulls_first("hours"))


def weekday_volume(customer_orders: DataFrame) -> DataFrame:
    """Count pizzas and distinct orders per day of the week."""
    lines = customer_orders.withColumn("days", weekday_label("order_time"))
    extra_aggs = {"total_pizza": F.count("pizza_id")}
    return count_distinct_integers(
        lines, ["days"], F.col("order_id"), "total_orders", extra_aggs
    )
