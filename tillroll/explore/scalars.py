"""Queries using scalar string, date and math functions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import (
    draw_int,
    hour_label,
    minutes_between,
    sunday_week,
    weekday_label,
)
from tillroll.operators.skew import join_skewed
from tillroll.pizza.facts import filter_delivered
from tillroll.restaurant.points import STANDARD_SCHEME
from tillroll.sources.tables import load, load_table

# Delivery duration promised to customers: a base time plus a per-kilometre allowance.
PROMISED_BASE_MINUTES = 5
PROMISED_MINUTES_PER_KM = 3
NUM_TRIAL_GROUPS = 4


def str_regexp_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each extras list into its first item and the remaining items."""
    return load_table(spark, data_dir, "customer_orders").select(
        "order_id",
        "extras",
        F.regexp_replace("extras", r"(?s),.*", "").alias("first_item"),
        F.regexp_replace("extras", r"\A[^,]*,?", "").alias("other_items"),
    )


def str_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from each order line's exclusions and extras."""
    return load_table(spark, data_dir, "customer_orders").select(
        "order_id",
        F.trim("exclusions").alias("exclusions"),
        F.trim("extras").alias("extras"),
    )


def str_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each dispatch's tracking code, '<courier>-<order>'; null if the courier ID is null."""
    tracking_code = F.concat(
        F.col("runner_id").cast("string"), F.lit("-"), F.col("order_id").cast("string")
    )
    return load_table(spark, data_dir, "runner_orders").select(
        "order_id", tracking_code.alias("tracking_code")
    )


def date_add_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the last day of each member's sign-up bonus period."""
    members_df = load_table(spark, data_dir, "members")
    return members_df.withColumn(
        "last_bonus_date", F.date_add("joindate", STANDARD_SCHEME.last_bonus_day)
    )


def date_hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each dispatch's pickup hour, '00' to '23'."""
    dispatches_df = load_table(spark, data_dir, "runner_orders")
    return dispatches_df.select(
        "order_id", "pickup_time", hour_label("pickup_time").alias("pickup_hour")
    )


def date_weekday_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each dispatch's pickup weekday, 'Mon' to 'Sun'."""
    dispatches_df = load_table(spark, data_dir, "runner_orders")
    return dispatches_df.select(
        "order_id", "pickup_time", weekday_label("pickup_time").alias("pickup_day")
    )


def date_week_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units sold per year and week, with weeks starting on Sunday."""
    group_cols = [
        F.year("order_date").alias("order_year"),
        sunday_week("order_date").alias("order_week"),
    ]
    return (
        load_table(spark, data_dir, "purchases")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("units"))
    )


def date_minutes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the whole minutes from pickup to each rating submission for delivered orders."""
    submissions_df, dispatches_df = load(
        spark, data_dir, "rating_submissions", "runner_orders"
    )
    joined_df = join_skewed(
        submissions_df,
        filter_delivered(dispatches_df).select("order_id", "pickup_time"),
        "order_id",
    )
    elapsed_minutes = minutes_between("pickup_time", "submitted_at")
    return joined_df.select(
        "submission_id", "order_id", elapsed_minutes.alias("minutes_to_rating")
    )


def math_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dispatch's minutes per km (null for zero distance) and minutes over the promised duration."""
    distance = F.col("distance").cast("double")
    duration = F.col("duration")
    promised_minutes = PROMISED_BASE_MINUTES + distance * PROMISED_MINUTES_PER_KM
    return load_table(spark, data_dir, "runner_orders").select(
        "order_id",
        F.try_divide(duration, distance).alias("minutes_per_km"),
        (duration - promised_minutes).alias("overrun"),
    )


def math_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dispatch's speed in km/h to one decimal place, rounding half away from zero."""
    speed = F.round(F.try_divide(F.col("distance") * 60, "duration"), 1).cast(
        "decimal(12,1)"
    )
    return load_table(spark, data_dir, "runner_orders").select(
        "order_id", speed.alias("speed")
    )


def math_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dispatches by distance, rounded down to whole kilometres."""
    dispatches_df = load_table(spark, data_dir, "runner_orders")
    whole_km = F.floor("distance").cast("int").alias("whole_km")
    return dispatches_df.groupBy(whole_km).agg(F.count("*").alias("dispatches"))


def math_random_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each member to one of four promotion test groups, 0 to 3."""
    trial_group = draw_int(F.col("customer_id"), 0, NUM_TRIAL_GROUPS).cast("int")
    return load_table(spark, data_dir, "members").select(
        "customer_id", trial_group.alias("trial_group")
    )
