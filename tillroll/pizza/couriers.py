"""Courier sign-ups, workload, speed and pay."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions import (
    minutes_between,
    money,
    nearest_quotient,
    sunday_week,
    weeks_since,
    whole_percent,
)
from tillroll.operators.grouping import aggregate_by_key
from tillroll.operators.sequences import OrderedGroups, row_number
from tillroll.pizza.facts import filter_delivered, is_delivered
from tillroll.pizza.pricing import STATED_TARIFF, Tariff

FIRST_SIGNUP_WEEK = date(2021, 1, 1)


def speed_kmh(places: int) -> Column:
    """Return the speed in km/h, rounded exactly to `places` decimals; null without a distance and non-zero duration."""
    tenths_of_km = (F.col("distance") * 10).cast("bigint")
    unscaled = nearest_quotient(tenths_of_km * 6 * 10**places, "duration")
    return (
        (unscaled * F.lit(Decimal(10) ** -places)).cast(DecimalType(12, places))
        if places
        else unscaled
    )


def weekly_signups(runners: DataFrame) -> DataFrame:
    """Count sign-ups per week of the year. Weeks start on Sunday, and all years are combined."""
    return _count_signups(runners, sunday_week("registration_date"))


def weekly_signups_as_asked(
    runners: DataFrame, origin: date = FIRST_SIGNUP_WEEK
) -> DataFrame:
    """Count sign-ups per seven-day period starting from `origin`."""
    return _count_signups(runners, weeks_since(origin, "registration_date"))


def _count_signups(runners: DataFrame, week: Column) -> DataFrame:
    return runners.groupBy(week.alias("weeks")).agg(F.count("*").alias("total_runners"))


def delivered_orders(
    runner_orders: DataFrame, counted_in: str | None = None
) -> DataFrame:
    """Count all delivered orders. For pre-aggregated input, `counted_in` names the count column to sum."""
    order_count = F.zeroifnull(F.sum(counted_in)) if counted_in else F.count("*")
    return filter_delivered(runner_orders).agg(
        order_count.alias("total_successful_order")
    )


def delivered_orders_as_asked(runner_orders: DataFrame) -> DataFrame:
    """Count delivered orders per courier. Couriers with no deliveries are omitted."""
    return (
        filter_delivered(runner_orders)
        .groupBy("runner_id")
        .agg(F.count("*").alias("total_successful_order"))
    )


def delivery_success_rate(runner_orders: DataFrame) -> DataFrame:
    """Return the integer percentage of each courier's dispatches that were delivered."""
    percentage = whole_percent(F.count_if(is_delivered()), F.count("*"))
    return runner_orders.groupBy("runner_id").agg(
        percentage.alias("delivery_percentage")
    )


def courier_speed(runner_orders: DataFrame) -> DataFrame:
    """Return each courier's mean speed in km/h to two decimal places, including undelivered dispatches."""
    mean_speed = F.avg(F.try_divide(F.col("distance").cast("double") * 60, "duration"))
    return runner_orders.groupBy("runner_id").agg(
        F.round(mean_speed, 2).alias("avg_speed")
    )


def courier_speed_as_asked(runner_orders: DataFrame) -> DataFrame:
    """Return the speed of each delivery, numbered per courier by pickup time for trend analysis."""
    by_courier = OrderedGroups.of(
        filter_delivered(runner_orders), ["runner_id"], ["pickup_time", "order_id"]
    )
    return by_courier.with_columns(delivery_number=row_number()).rows.select(
        "runner_id",
        "order_id",
        "delivery_number",
        speed_kmh(places=2).alias("avg_speed"),
    )


def courier_scorecard(
    runners: DataFrame,
    runner_orders: DataFrame,
    customer_orders: DataFrame,
    rating_table: DataFrame,
    tariff: Tariff = STATED_TARIFF,
) -> DataFrame:
    """Return each registered courier's dispatch count, plus delivery count, pay, mean delay and mean rating."""

    def when_delivered(value: Column) -> Column:
        return F.when(is_delivered(), value)

    order_times = aggregate_by_key(customer_orders, ["order_id"], carry=["order_time"])
    courier_stats = (
        runner_orders.join(order_times.hint("merge"), "order_id", "left")
        .join(rating_table, "order_id", "left")
        .groupBy("runner_id")
        .agg(
            F.count("*").alias("assigned"),
            F.count_if(is_delivered()).alias("delivered"),
            F.sum(when_delivered(F.col("distance"))).alias("distance"),
            F.avg(minutes_between("order_time", "pickup_time")).alias("avg_delay"),
            F.avg(when_delivered(F.col("rating"))).alias("avg_rating"),
        )
    )
    return runners.join(courier_stats, "runner_id", "left").select(
        "runner_id",
        F.coalesce("assigned", F.lit(0)).alias("assigned"),
        F.coalesce("delivered", F.lit(0)).alias("delivered"),
        money(tariff.courier_pay(F.coalesce("distance", F.lit(0)))).alias("pay"),
        "avg_delay",
        "avg_rating",
    )
