"""Delays, distances and ratings of delivered orders.

`deliveries` is the output of `facts.order_facts`, either computed directly or read from its stored table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import exact_mean, not_null, varies
from tillroll.pizza.couriers import speed_kmh

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def pickup_delay(deliveries: DataFrame) -> DataFrame:
    """Return each courier's mean delay from order to pickup, in minutes."""
    return deliveries.groupBy("runner_id").agg(
        F.avg("delay_minutes").alias("runner_arrive")
    )


def approx_delay_quantiles(
    deliveries: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate each courier's p50, p90 and p99 pickup delay, using mergeable sketches to avoid a sort."""
    quantiles = F.percentile_approx(
        "delay_minutes", list(DELAY_QUANTILES.values()), accuracy
    )
    return (
        deliveries.where(not_null("order_time"))
        .groupBy("runner_id")
        .agg(
            F.count("*").alias("deliveries"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
        )
    )


def prep_time_by_size(deliveries: DataFrame) -> DataFrame:
    """Return the mean minutes from order to pickup, grouped by the number of pizzas in the order."""
    return deliveries.groupBy("total_pizza").agg(
        F.avg("delay_minutes").alias("avg_preptime")
    )


def prep_time_fit(deliveries: DataFrame) -> DataFrame:
    """Fit a least-squares regression of pickup delay on order size, and compute their correlation.

    Slope and intercept are null if order size is constant. The correlation is null if either variable is constant.
    """
    size = F.col("total_pizza")
    delay = F.col("delay_minutes")
    # `corr` would fail on a constant column in ANSI mode.
    correlation = F.try_divide(
        F.covar_pop(size, delay), F.stddev_pop(size) * F.stddev_pop(delay)
    )
    return deliveries.where(not_null("order_time")).agg(
        F.count("*").alias("total_orders"),
        F.when(varies(size), F.regr_slope(delay, size)).alias("slope"),
        F.when(varies(size), F.regr_intercept(delay, size)).alias("intercept"),
        F.when(varies(size) & varies(delay), correlation).alias("correlation"),
    )


def customer_distance(deliveries: DataFrame) -> DataFrame:
    """Return the mean delivery distance per customer, in kilometres."""
    return deliveries.groupBy("customer_id").agg(
        exact_mean("distance").alias("avg_distance")
    )


def delay_spread(deliveries: DataFrame) -> DataFrame:
    """Return the maximum, minimum and range of both pickup delay and delivery duration."""
    delay = F.col("delay_minutes")
    duration = F.col("duration").cast("bigint")
    return deliveries.agg(
        F.max(delay).alias("longest"),
        F.min(delay).alias("shortest"),
        (F.max(delay) - F.min(delay)).alias("difference"),
        F.max(duration).alias("longest_duration"),
        F.min(duration).alias("shortest_duration"),
        (F.max(duration) - F.min(duration)).alias("duration_difference"),
    )


def delivery_report(deliveries: DataFrame, rating_table: DataFrame) -> DataFrame:
    """Return one row per delivered order in the ratings table, with its speed rounded to whole km/h."""
    return deliveries.join(rating_table, "order_id").select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        "pickup_time",
        F.col("delay_minutes").alias("time_order_pickup"),
        "duration",
        speed_kmh(places=0).alias("avg_speed"),
        "total_pizza",
    )
