"""Grouping and aggregation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import exact_mean, ordered_concat
from tillroll.operators.grouping import aggregate_by_key
from tillroll.pizza.facts import is_delivered
from tillroll.pizza.orders import customer_item_mix
from tillroll.sources.tables import load, load_table


def agg_group_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units sold per day and product."""
    purchases_df = load_table(spark, data_dir, "purchases")
    return purchases_df.groupBy("order_date", "product_id").agg(
        F.count("*").alias("units")
    )


def agg_group_by_expr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units sold per calendar month."""
    month = F.trunc("order_date", "month").alias("month_start")
    return (
        load_table(spark, data_dir, "purchases")
        .groupBy(month)
        .agg(F.count("*").alias("units"))
    )


def agg_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all dispatches into a single row, even if the table is empty."""
    return load_table(spark, data_dir, "runner_orders").agg(
        F.count("*").alias("dispatches"),
        F.min("pickup_time").alias("first_pickup"),
        F.max("pickup_time").alias("last_pickup"),
    )


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units sold per product, both in total and with a non-null customer ID."""
    by_product = load_table(spark, data_dir, "purchases").groupBy("product_id")
    return by_product.agg(
        F.count("*").alias("units"),
        F.count("customer_id").alias("known_customer_units"),
    )


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct non-null customer IDs per product."""
    by_product = load_table(spark, data_dir, "purchases").groupBy("product_id")
    return by_product.agg(F.count_distinct("customer_id").alias("buyers"))


def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum distance and duration per courier; a sum is null if all its inputs are null."""
    by_courier = load_table(spark, data_dir, "runner_orders").groupBy("runner_id")
    return by_courier.agg(
        F.sum("distance").cast("decimal(18,1)").alias("kilometres"),
        F.sum("duration").alias("minutes"),
    )


def agg_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean distance (km) and duration (minutes) per courier, ignoring nulls."""
    by_courier = load_table(spark, data_dir, "runner_orders").groupBy("runner_id")
    return by_courier.agg(
        exact_mean("distance").alias("avg_distance"),
        F.avg("duration").alias("avg_duration"),
    )


def agg_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last visit dates and the number of days between them."""
    first_visit = F.min("order_date")
    last_visit = F.max("order_date")
    by_customer = load_table(spark, data_dir, "purchases").groupBy("customer_id")
    return by_customer.agg(
        first_visit.alias("first_visit"),
        last_visit.alias("last_visit"),
        F.datediff(last_visit, first_visit).alias("days_between"),
    )


def agg_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, rate and total distance of failed dispatches per courier."""
    is_failed = ~is_delivered()
    by_courier = load_table(spark, data_dir, "runner_orders").groupBy("runner_id")
    return by_courier.agg(
        F.count_if(is_failed).alias("failed"),
        F.avg(is_failed.cast("int")).alias("failure_rate"),
        F.sum(F.when(is_failed, F.col("distance")))
        .cast("decimal(18,1)")
        .alias("wasted_kilometres"),
    )


def agg_string_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each customer's pizza names, most ordered first. List size is bounded by the number of pizza types."""
    item_mix_df = customer_item_mix(
        *load(spark, data_dir, "customer_orders", "pizza_names")
    )
    pizza_names = ordered_concat(
        "pizza_name", order=[-F.col("total_pizza"), "pizza_id"], sep=", "
    )
    return item_mix_df.groupBy("customer_id").agg(pizza_names.alias("pizzas"))


def agg_collapse_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines to one row per order, keeping the customer and order time."""
    order_lines_df = load_table(spark, data_dir, "customer_orders")
    return aggregate_by_key(
        order_lines_df,
        ["order_id"],
        ["customer_id", "order_time"],
        [F.count("pizza_id").alias("total_pizza")],
    )


def agg_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order IDs in the order lines."""
    return aggregate_by_key(
        load_table(spark, data_dir, "customer_orders"), ["order_id"]
    )
