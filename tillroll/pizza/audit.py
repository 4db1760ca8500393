"""Data quality checks for orders that violate the assumptions of the delivery analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import not_null
from tillroll.functions import varies
from tillroll.operators.skew import join_skewed
from tillroll.pizza.facts import is_delivered


def order_integrity_audit(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    runners: DataFrame,
    pizza_names: DataFrame,
) -> DataFrame:
    """Return one row per order and detected `issue`. Orders that pass every check are omitted."""
    known_pizzas = pizza_names.select("pizza_id", F.lit(True).alias("known_pizza"))
    orders = (
        join_skewed(customer_orders, known_pizzas, "pizza_id", "left")
        .groupBy("order_id")
        .agg(
            F.lit(True).alias("has_lines"),
            varies("customer_id").alias("mixed_customer"),
            varies("order_time").alias("mixed_time"),
            F.bool_or(F.col("known_pizza").isNull()).alias("unknown_pizza"),
            F.min("order_time").alias("order_time"),
        )
    )
    known_runners = runners.select("runner_id", F.lit(True).alias("known_runner"))
    dispatches = join_skewed(runner_orders, known_runners, "runner_id", "left")
    dispatches = dispatches.withColumn("dispatched", F.lit(True))

    distance = F.col("distance")
    duration = F.col("duration")
    issue_conditions = {
        "no_dispatch": F.col("dispatched").isNull(),
        "no_lines": F.col("has_lines").isNull(),
        "mixed_customer": F.col("mixed_customer"),
        "mixed_time": F.col("mixed_time"),
        "unknown_pizza": F.col("unknown_pizza"),
        "unknown_runner": F.col("dispatched") & F.col("known_runner").isNull(),
        "pickup_before_order": F.col("pickup_time") < F.col("order_time"),
        "distance_without_pickup": distance.isNotNull() & ~is_delivered(),
        "no_speed": is_delivered()
        & (distance.isNull() | duration.isNull() | (duration <= 0)),
    }
    issue_array = F.array(
        *[F.when(condition, issue) for issue, condition in issue_conditions.items()]
    )
    issues_df = orders.join(dispatches, "order_id", "full").select(
        "order_id", F.explode(issue_array).alias("issue")
    )
    return issues_df.where(not_null("issue"))
