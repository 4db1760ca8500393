"""Entry points that run the pizza delivery analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.pizza import (
    audit,
    changes,
    couriers,
    deliveries,
    durations,
    facts,
    forecast,
    orders,
    payroll,
    pricing,
    recipes,
    stock,
    tickets,
    workload,
)
from tillroll.sources.folders import new_work_folder
from tillroll.sources.tables import load


def _load_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.order_summary(
        *load(spark, data_dir, "customer_orders", "runner_orders")
    )


def _load_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.order_facts(*load(spark, data_dir, "customer_orders", "runner_orders"))


def items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pizzas ordered."""
    return orders.items_ordered(*load(spark, data_dir, "customer_orders"))


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers and orders."""
    return orders.unique_customers(*load(spark, data_dir, "customer_orders"))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders, per month and overall."""
    return orders.approx_unique_customers(*load(spark, data_dir, "customer_orders"))


def items_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas ordered and delivered per pizza type."""
    return orders.items_by_type(
        *load(spark, data_dir, "customer_orders", "runner_orders")
    )


def customer_item_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas ordered per customer and pizza type."""
    return orders.customer_item_mix(
        *load(spark, data_dir, "customer_orders", "pizza_names")
    )


def largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the largest order and of the largest delivered order."""
    return orders.largest_order(_load_order_summary(spark, data_dir))


def customisation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's delivered pizzas with and without changes."""
    return orders.customisation_counts(
        *load(spark, data_dir, "customer_orders", "runner_orders")
    )


def fully_customised_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered pizzas with both exclusions and extras."""
    return orders.fully_customised_items(_load_order_summary(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas ordered per hour of the day."""
    return orders.hourly_volume(*load(spark, data_dir, "customer_orders"))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas and orders per day of the week."""
    return orders.weekday_volume(*load(spark, data_dir, "customer_orders"))


def pizza_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily demand per pizza type."""
    return forecast.pizza_demand_forecast(
        *load(spark, data_dir, "customer_orders", "pizza_names")
    )


def order_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines or dispatch are missing, inconsistent or implausible."""
    tables = load(
        spark, data_dir, "customer_orders", "runner_orders", "runners", "pizza_names"
    )
    return audit.order_integrity_audit(*tables)


def weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courier sign-ups per week of the year."""
    return couriers.weekly_signups(*load(spark, data_dir, "runners"))


def weekly_signups_as_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courier sign-ups per seven-day period starting from 2021-01-01."""
    return couriers.weekly_signups_as_asked(*load(spark, data_dir, "runners"))


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all delivered orders."""
    return couriers.delivered_orders(*load(spark, data_dir, "runner_orders"))


def delivered_orders_as_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders per courier."""
    return couriers.delivered_orders_as_asked(*load(spark, data_dir, "runner_orders"))


def delivery_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of assigned orders that each courier delivered."""
    return couriers.delivery_success_rate(*load(spark, data_dir, "runner_orders"))


def courier_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier's mean speed."""
    return couriers.courier_speed(*load(spark, data_dir, "runner_orders"))


def courier_speed_as_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed of each delivery, numbered per courier by pickup time."""
    return couriers.courier_speed_as_asked(*load(spark, data_dir, "runner_orders"))


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered courier's workload, pay, pickup delay and rating."""
    tables = load(
        spark, data_dir, "runners", "runner_orders", "customer_orders", "rating_table"
    )
    return couriers.courier_scorecard(*tables)


def courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each courier's shifts, with riding time and pay, to a new work directory and return them."""
    path = new_work_folder(spark, "courier_shifts")
    return payroll.store_courier_shifts(*load(spark, data_dir, "runner_orders"), path)


def distance_overpayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries recorded at over five times their customer's median distance, with the excess courier pay."""
    return payroll.distance_overpayments(
        *load(spark, data_dir, "customer_orders", "runner_orders")
    )


def delivery_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations of recent deliveries, in minutes."""
    return durations.delivery_duration_model(*load(spark, data_dir, "runner_orders"))


def delivered_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per delivered order to a new work directory, partitioned by month, and return the table."""
    tables = load(spark, data_dir, "customer_orders", "runner_orders")
    return facts.store_order_facts(
        *tables, new_work_folder(spark, "delivered_order_facts")
    )


def pickup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier's mean delay from order to pickup."""
    return deliveries.pickup_delay(_load_order_facts(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each courier's p50, p90 and p99 pickup delay."""
    return deliveries.approx_delay_quantiles(_load_order_facts(spark, data_dir))


def prep_time_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean pickup delay per order size."""
    return deliveries.prep_time_by_size(_load_order_facts(spark, data_dir))


def prep_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of pickup delay on order size."""
    return deliveries.prep_time_fit(_load_order_facts(spark, data_dir))


def customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delivery distance per customer."""
    return deliveries.customer_distance(_load_order_facts(spark, data_dir))


def delay_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum, minimum and range of both pickup delay and delivery duration."""
    return deliveries.delay_spread(_load_order_facts(spark, data_dir))


def peak_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly peaks of concurrent orders awaiting pickup and of concurrent orders in transit."""
    return workload.peak_open_orders(_load_order_facts(spark, data_dir))


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered, rated order with its customer, courier, times, speed and size."""
    return deliveries.delivery_report(
        _load_order_facts(spark, data_dir), *load(spark, data_dir, "rating_table")
    )


def standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toppings common to the meat and vegetarian pizzas."""
    return recipes.standard_ingredients(
        *load(spark, data_dir, "pizza_recipes", "pizza_toppings")
    )


def standard_ingredients_as_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topping names for each recipe."""
    return recipes.standard_ingredients_as_asked(
        *load(spark, data_dir, "pizza_recipes", "pizza_toppings")
    )


def explode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the exclusions and extras lists into one row per token, with its matching topping."""
    return changes.resolve_change_toppings(
        *load(spark, data_dir, "customer_orders", "pizza_toppings")
    )


def top_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently requested extra."""
    return changes.top_extra(
        *load(spark, data_dir, "customer_orders", "pizza_toppings")
    )


def top_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently excluded topping."""
    return changes.top_exclusion(
        *load(spark, data_dir, "customer_orders", "pizza_toppings")
    )


def frequent_extra_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of extras that are frequently requested together."""
    return changes.frequent_extra_sets(
        *load(spark, data_dir, "customer_orders", "pizza_toppings")
    )


def approx_popular_customisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common pizza customisations."""
    return changes.popular_customisations(*load(spark, data_dir, "customer_orders"))


def order_item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one of the four fixed labels to each order line."""
    return tickets.order_item_labels(*load(spark, data_dir, "customer_orders"))


def order_item_labels_as_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order line with its pizza name and actual changes."""
    tables = load(spark, data_dir, "customer_orders", "pizza_names", "pizza_toppings")
    return tickets.order_item_labels_as_asked(*tables)


def ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ingredient string per order and pizza type, using the house rule."""
    tables = load(spark, data_dir, "customer_orders", "pizza_recipes", "pizza_toppings")
    return tickets.ingredient_lists(*tables)


def ingredient_lists_as_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its actual ingredients."""
    tables = load(
        spark,
        data_dir,
        "customer_orders",
        "pizza_names",
        "pizza_recipes",
        "pizza_toppings",
    )
    return tickets.ingredient_lists_as_asked(*tables)


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topping totals for delivered orders, using the house rule."""
    tables = load(
        spark,
        data_dir,
        "customer_orders",
        "runner_orders",
        "pizza_recipes",
        "pizza_toppings",
    )
    return stock.ingredient_usage(*tables)


def ingredient_usage_as_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual quantity of each topping used on delivered pizzas."""
    tables = load(
        spark,
        data_dir,
        "customer_orders",
        "runner_orders",
        "pizza_recipes",
        "pizza_toppings",
    )
    return stock.ingredient_usage_as_asked(*tables)


def daily_ingredient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and trailing seven-day demand for each topping."""
    tables = load(spark, data_dir, "customer_orders", "pizza_recipes", "pizza_toppings")
    return stock.daily_ingredient_demand(*tables)


def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from delivered pizzas."""
    return pricing.revenue(_load_order_summary(spark, data_dir))


def revenue_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue including a $1 charge per extra."""
    return pricing.revenue_with_extras(_load_order_summary(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue minus courier pay."""
    return pricing.net_revenue(_load_order_summary(spark, data_dir))


def daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, courier pay, profit and running profit per day."""
    return pricing.daily_profit(_load_order_summary(spark, data_dir))
