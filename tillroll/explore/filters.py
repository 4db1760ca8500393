"""Projection and filter queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import filled_item_count, is_blank, money
from tillroll.pizza.facts import MEAT_PIZZA_ID
from tillroll.pizza.pricing import STATED_TARIFF
from tillroll.ratings.submissions import HIGHEST_RATING, LOWEST_RATING
from tillroll.sources.tables import load, load_table

SLOW_MINUTES_PER_KM = 5
NEAR_KM, FAR_KM = 3, 10


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select dispatches with payroll column aliases and the computed courier pay."""
    return load_table(spark, data_dir, "runner_orders").select(
        "order_id",
        F.col("runner_id").alias("courier_id"),
        F.col("distance").alias("kilometres"),
        money(STATED_TARIFF.courier_pay(F.col("distance"))).alias("pay"),
    )


def project_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all order line columns plus the pizza name, dropping lines with no matching pizza."""
    order_lines_df, names_df = load(spark, data_dir, "customer_orders", "pizza_names")
    return order_lines_df.join(
        names_df, order_lines_df["pizza_id"] == names_df["pizza_id"]
    ).select(order_lines_df["*"], "pizza_name")


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatches that took more than five minutes per kilometre."""
    dispatches_df = load_table(spark, data_dir, "runner_orders").where(
        F.col("distance") != 0
    )
    slow_df = dispatches_df.where(
        F.col("duration") > F.col("distance") * SLOW_MINUTES_PER_KM
    )
    return slow_df.select("order_id", "runner_id", "distance", "duration")


def filter_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meat pizza lines with exclusions or extras. If one list is null, the other must be non-empty."""
    is_customized = (F.col("exclusions") != "") | (F.col("extras") != "")
    return load_table(spark, data_dir, "customer_orders").where(
        (F.col("pizza_id") == MEAT_PIZZA_ID) & is_customized
    )


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that were assigned to a courier but never picked up."""
    dispatches_df = load_table(spark, data_dir, "runner_orders")
    not_picked_up_df = dispatches_df.where(
        F.col("pickup_time").isNull() & F.col("runner_id").isNotNull()
    )
    return not_picked_up_df.select("order_id", "runner_id", "distance")


def filter_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose exclusions and extras are both null or empty."""
    return load_table(spark, data_dir, "customer_orders").where(
        is_blank("exclusions") & is_blank("extras")
    )


def filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions with an out-of-range rating. Null ratings are excluded."""
    is_in_range = F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    return load_table(spark, data_dir, "rating_submissions").where(~is_in_range)


def filter_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with multiple extras. The comma check is only a cheap prefilter, since '1,' has one extra."""
    candidates_df = load_table(spark, data_dir, "customer_orders").where(
        F.col("extras").like("%,%")
    )
    return candidates_df.where(filled_item_count("extras") > 1)


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket dispatches into delivery zones by distance; a null distance gives a null zone."""
    distance = F.col("distance")
    zone = (
        F.when(distance < NEAR_KM, "near")
        .when(distance < FAR_KM, "town")
        .when(distance >= FAR_KM, "far")
    )
    return load_table(spark, data_dir, "runner_orders").select(
        "order_id", "distance", zone.alias("zone")
    )


def coalesce_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dispatch's distance and duration, replacing nulls with 0."""
    return load_table(spark, data_dir, "runner_orders").select(
        "order_id",
        F.coalesce("distance", F.lit(0).cast("decimal(6,1)")).alias("kilometres"),
        F.coalesce("duration", F.lit(0)).alias("minutes"),
    )
