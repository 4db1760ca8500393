"""Ranking, sorting and top-k queries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import not_null
from tillroll.operators import ranking
from tillroll.operators.sequences import OrderedGroups, row_number
from tillroll.pizza.facts import filter_delivered
from tillroll.sources.folders import materialize
from tillroll.sources.tables import load, load_table
from tillroll.subscriptions.journeys import (
    CHANGE_ORDER_COLUMNS,
    filter_complete_changes,
)


def window_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a row number to each plan change, partitioned by customer."""
    changes_df = filter_complete_changes(load_table(spark, data_dir, "subscriptions"))
    return (
        OrderedGroups.of(changes_df, ["customer_id"], CHANGE_ORDER_COLUMNS)
        .with_columns(change_number=row_number())
        .rows
    )


def window_over_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank menu items by units sold per month. Each window partition is bounded by the menu size."""
    purchases_df, menu_df = load(spark, data_dir, "purchases", "menu")
    monthly_sales_df = (
        purchases_df.groupBy(
            F.trunc("order_date", "month").alias("month_start"), "product_id"
        )
        .agg(F.count("*").alias("units"))
        .join(menu_df, "product_id", "left_semi")
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("units"), "product_id"
    )
    return monthly_sales_df.select(
        "month_start",
        "product_id",
        "units",
        F.row_number().over(rank_window).alias("place"),
    )


def window_global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by pizzas ordered, descending, excluding null customer IDs."""
    order_lines_df = load_table(spark, data_dir, "customer_orders").where(
        not_null("customer_id")
    )
    totals_df = materialize(
        order_lines_df.groupBy("customer_id").agg(
            F.count("pizza_id").alias("total_pizza")
        )
    )
    with_sort_key_df = totals_df.withColumn("negated_total", -F.col("total_pizza"))
    global_group = OrderedGroups.of(
        with_sort_key_df, keys=[], order=["negated_total", "customer_id"]
    )
    return global_group.with_columns(place=row_number()).rows.drop("negated_total")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort deliveries by courier, then by descending pickup time."""
    deliveries_df = filter_delivered(load_table(spark, data_dir, "runner_orders"))
    return deliveries_df.orderBy(
        F.asc_nulls_first("runner_id"), F.desc("pickup_time"), "order_id"
    )


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery for each courier."""
    deliveries_df = filter_delivered(load_table(spark, data_dir, "runner_orders"))
    return ranking.top_per_group(
        deliveries_df, ["runner_id"], [F.desc("pickup_time"), "order_id"]
    )


def top_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery with the longest duration."""
    deliveries_df = filter_delivered(load_table(spark, data_dir, "runner_orders"))
    return ranking.top_k(deliveries_df, [F.desc_nulls_last("duration"), "order_id"])
