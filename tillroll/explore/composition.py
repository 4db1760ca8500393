"""Set operation, CTE and subquery examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import not_null
from tillroll.operators.grouping import find_common_members
from tillroll.pizza.facts import MEAT_PIZZA_ID, VEGETARIAN_PIZZA_ID, filter_delivered
from tillroll.restaurant.spending import priced
from tillroll.sources.folders import materialize
from tillroll.sources.tables import load, load_table


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union order lines and pickups into a single order event log."""
    order_lines_df, dispatches_df = load(
        spark, data_dir, "customer_orders", "runner_orders"
    )

    def to_events(df: DataFrame, event_type: str, time_col: str) -> DataFrame:
        return df.select(
            "order_id",
            F.lit(event_type).alias("event"),
            F.col(time_col).alias("event_time"),
        )

    order_events_df = to_events(order_lines_df, "ordered", "order_time")
    return order_events_df.unionByName(
        to_events(filter_delivered(dispatches_df), "picked_up", "pickup_time")
    )


def intersect_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have ordered both the meat and the vegetarian pizza."""
    order_lines_df = load_table(spark, data_dir, "customer_orders")
    return find_common_members(
        order_lines_df, "pizza_id", "customer_id", [MEAT_PIZZA_ID, VEGETARIAN_PIZZA_ID]
    )


def cte_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue week over week by self-joining materialized daily totals."""
    purchases_df, menu_df = load(spark, data_dir, "purchases", "menu")
    priced_df = purchases_df.where(not_null("order_date")).transform(priced, menu_df)
    daily_revenue_df = materialize(
        priced_df.groupBy("order_date").agg(F.sum("price").alias("takings"))
    )
    previous_week_df = daily_revenue_df.select(
        F.date_add("order_date", 7).alias("order_date"),
        F.col("takings").alias("takings_week_before"),
    )
    return daily_revenue_df.join(previous_week_df, "order_date", "left")


def scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each courier's share of all deliveries."""
    deliveries_df = filter_delivered(load_table(spark, data_dir, "runner_orders"))
    counts_df = deliveries_df.groupBy("runner_id").agg(F.count("*").alias("deliveries"))
    return counts_df.withColumn(
        "share", F.col("deliveries") / counts_df.agg(F.sum("deliveries")).scalar()
    )
