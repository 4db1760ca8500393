"""Pipeline for the delivery service's 28 recurring reports."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.pizza import (
    changes,
    couriers,
    deliveries,
    facts,
    orders,
    pricing,
    recipes,
    stock,
    tickets,
)
from tillroll.plans.runner import ReportFolder, run_steps, shared, summary
from tillroll.ratings import drawn
from tillroll.sources.tables import load, compute_tables_version

INPUTS = (
    "customer_orders",
    "runner_orders",
    "runners",
    "pizza_names",
    "pizza_recipes",
    "pizza_toppings",
)
# Intermediate tables. The summary avoids aggregating lines and joining dispatches in every report, and the totals
# let reports that only sum over orders skip scanning the summary.
_ORDER_SUMMARY = "_work/order_summary"
_ORDER_TOTALS = "_work/order_totals"


def run_pizza_reports(
    spark: SparkSession, data_dir: str, output_dir: str, refresh: bool = False
) -> DataFrame:
    """Validate the six inputs, write each report to its own directory and return the row counts.

    `order_ratings` is a table of randomly generated ratings with a primary key check, read by `delivery_report`.
    Existing ratings are never overwritten by later runs, even with `refresh`.
    """
    output = ReportFolder(
        spark, output_dir, compute_tables_version(spark, data_dir, *INPUTS), refresh
    )
    lines, dispatches, runners, pizza_names, pizza_recipes, toppings = load(
        spark, data_dir, *INPUTS
    )
    get_hot_keys = shared(lambda: facts.find_hot_orders(lines))

    rating_steps = output.storing(
        {"order_ratings": lambda: drawn.order_ratings(lines)},
        _backfill_and_count_ratings,
    )
    # Submit the longest steps first, so that short ones use the idle capacity at the end.
    builders_from_inputs = {
        _ORDER_SUMMARY: lambda: facts.order_summary(lines, dispatches),
        "ingredient_lists": lambda: tickets.ingredient_lists(
            lines, pizza_recipes, toppings, get_hot_keys()
        ),
        "ingredient_usage": lambda: stock.ingredient_usage(
            lines, dispatches, pizza_recipes, toppings, get_hot_keys()
        ),
        "order_item_labels": lambda: tickets.order_item_labels(lines),
        "unique_customers": lambda: orders.unique_customers(lines),
        "items_by_type": lambda: orders.items_by_type(
            lines, dispatches, get_hot_keys()
        ),
        "customer_item_mix": lambda: orders.customer_item_mix(lines, pizza_names),
        "customisation_counts": lambda: orders.customisation_counts(
            lines, dispatches, get_hot_keys()
        ),
        "weekday_volume": lambda: orders.weekday_volume(lines),
        "hourly_volume": lambda: orders.hourly_volume(lines),
        "top_extra": lambda: changes.top_extra(lines, toppings),
        "top_exclusion": lambda: changes.top_exclusion(lines, toppings),
        "standard_ingredients": lambda: recipes.standard_ingredients(
            pizza_recipes, toppings
        ),
        "courier_speed": lambda: couriers.courier_speed(dispatches),
        "delivery_success_rate": lambda: couriers.delivery_success_rate(dispatches),
        "weekly_signups": lambda: couriers.weekly_signups(runners),
    }
    row_counts = run_steps(spark, rating_steps | output.storing(builders_from_inputs))
    del row_counts[_ORDER_SUMMARY]

    order_summary = spark.read.parquet(output.path(_ORDER_SUMMARY))
    ratings = spark.read.parquet(output.path("order_ratings"))
    delivered = facts.order_facts_from_summary(order_summary)
    builders_from_summary = {
        "delivery_report": lambda: deliveries.delivery_report(delivered, ratings),
        _ORDER_TOTALS: lambda: facts.order_totals(order_summary),
        "customer_distance": lambda: deliveries.customer_distance(delivered),
        "pickup_delay": lambda: deliveries.pickup_delay(delivered),
        "delay_spread": lambda: deliveries.delay_spread(delivered),
    }
    row_counts |= run_steps(spark, output.storing(builders_from_summary))
    del row_counts[_ORDER_TOTALS]

    totals = spark.read.parquet(output.path(_ORDER_TOTALS))
    hourly_volume = spark.read.parquet(output.path("hourly_volume"))
    builders_from_totals = {
        "items_ordered": lambda: orders.items_ordered(
            hourly_volume, counted_in="total_pizza"
        ),
        "delivered_orders": lambda: couriers.delivered_orders(
            totals, counted_in="orders"
        ),
        "prep_time_by_size": lambda: deliveries.prep_time_by_size(
            facts.filter_fulfilled(totals)
        ),
        "largest_order": lambda: orders.largest_order(totals),
        "fully_customised_items": lambda: orders.fully_customised_items(totals),
        "revenue": lambda: pricing.revenue(totals),
        "revenue_with_extras": lambda: pricing.revenue_with_extras(totals),
        "net_revenue": lambda: pricing.net_revenue(totals),
    }
    return summary(
        spark, row_counts | run_steps(spark, output.storing(builders_from_totals))
    )


def _backfill_and_count_ratings(ratings: DataFrame, path: str) -> int:
    """Insert missing ratings and return the table's total row count, including rows from earlier runs."""
    return drawn.backfill_ratings_table(ratings, path).count()
