"""Courier payroll: shift sessionization and detection of overpayments from outlier distances."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money, not_null
from tillroll.operators.medians import exact_medians
from tillroll.operators.sessions import sessionize
from tillroll.operators.skew import join_skewed
from tillroll.pizza.facts import filter_delivered, order_facts
from tillroll.pizza.pricing import STATED_TARIFF, Tariff
from tillroll.sources import sinks
from tillroll.sources.folders import materialize

MAX_SHIFT_BREAK = timedelta(minutes=60)


def courier_shifts(
    runner_orders: DataFrame,
    max_break: timedelta = MAX_SHIFT_BREAK,
    tariff: Tariff = STATED_TARIFF,
) -> DataFrame:
    """Sessionize each courier's rides into chronologically numbered shifts, split at gaps longer than `max_break`.

    Shifts have no maximum length. A ride starts at pickup and lasts for its duration, with null or negative durations
    treated as 0. `riding_minutes` counts overlapping time once, while `pay` covers every recorded kilometre.
    Unregistered couriers are included, but rides with a null `runner_id` are dropped.
    """
    ride_minutes = F.greatest("duration", F.lit(0))
    rides = filter_delivered(runner_orders).where(not_null("runner_id"))
    rides = rides.withColumn(
        "ride_end", F.col("pickup_time") + F.make_dt_interval(mins=ride_minutes)
    )
    aggs = [
        F.count("*").alias("deliveries"),
        F.zeroifnull(F.sum("distance")).alias("distance"),
    ]
    shifts = sessionize(
        rides, ["runner_id"], ["pickup_time", "order_id"], "ride_end", max_break, aggs
    )
    riding_seconds = F.col("covered").cast("interval second").cast("decimal(24,6)")
    return shifts.select(
        "runner_id",
        F.col("session").alias("shift_number"),
        F.col("start").alias("shift_start"),
        F.col("end").alias("shift_end"),
        "deliveries",
        (riding_seconds.cast("double") / 60).alias("riding_minutes"),
        money(tariff.courier_pay(F.col("distance"))).alias("pay"),
    )


def store_courier_shifts(
    runner_orders: DataFrame, path: str, max_break: timedelta = MAX_SHIFT_BREAK
) -> DataFrame:
    """Overwrite the whole `courier_shifts` table and return it. A late-arriving ride can merge two shifts."""
    shifts = courier_shifts(runner_orders, max_break)
    sinks.replace_table(shifts, path)
    return sinks.read_with_schema(shifts.sparkSession, path, shifts.schema)


def distance_overpayments(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    factor: int = 5,
    tariff: Tariff = STATED_TARIFF,
) -> DataFrame:
    """Return deliveries recorded at more than `factor` times their customer's `usual_distance`, with the `excess_pay`.

    `usual_distance` is the exact median of the customer's positive delivery distances, so it is robust to the data
    entry errors being detected. An order's customer is the minimum `customer_id` on its lines; guests are excluded.
    """
    deliveries = order_facts(customer_orders, runner_orders).where(
        not_null("customer_id") & (F.col("distance") > 0)
    )
    deliveries = materialize(
        deliveries.select("order_id", "customer_id", "runner_id", "distance")
    )
    threshold = factor * F.col("median")
    # Only the few customers with an outlier are joined back to the deliveries.
    flagged = materialize(
        exact_medians(deliveries, ["customer_id"], "distance").where(
            F.col("highest") > threshold
        )
    )
    excess = (
        tariff.courier_pay(F.col("distance") - F.col("median"))
        .cast("decimal(18,3)")
        .alias("excess_pay")
    )
    outliers = join_skewed(deliveries, flagged, "customer_id").where(
        F.col("distance") > threshold
    )
    return outliers.select(
        *deliveries.columns,
        F.col("median").cast("decimal(7,2)").alias("usual_distance"),
        excess
    )
