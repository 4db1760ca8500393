"""Customer purchase and spend metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import not_null
from tillroll.operators.grouping import count_distinct_integers
from tillroll.operators.ranking import top_k, top_per_group
from tillroll.operators.sequences import OrderedGroups, row_number
from tillroll.operators.skew import join_skewed
from tillroll.sources.folders import materialize


def priced(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Join purchases to the menu to add `price`, dropping off-menu products."""
    return join_skewed(purchases, menu.select("product_id", "price"), "product_id")


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Compute the `total_amount` spent by each customer."""
    return (
        priced(purchases, menu)
        .groupBy("customer_id")
        .agg(F.sum("price").alias("total_amount"))
    )


def customer_spend_ranking(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Rank customers (`place`) by descending spend, excluding null IDs and breaking ties by lowest ID."""
    totals = materialize(customer_spend(purchases.where(not_null("customer_id")), menu))
    with_sort_key = totals.withColumn("negated_amount", -F.col("total_amount"))
    ordered_totals = OrderedGroups.of(
        with_sort_key, keys=[], order=["negated_amount", "customer_id"]
    )
    return ordered_totals.with_columns(place=row_number()).rows.select(
        "customer_id", "total_amount", "place"
    )


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Count distinct purchase dates per customer, including purchases of off-menu products."""
    return count_distinct_integers(
        purchases, ["customer_id"], F.unix_date("order_date"), "total_days"
    )


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the first item each customer bought. Null order dates sort first."""
    first = top_per_group(
        priced(purchases, menu),
        ["customer_id"],
        [F.asc_nulls_first("order_date"), "product_id"],
    )
    return with_product_name(first, menu)


def best_seller(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the most purchased item and its count, or an empty DataFrame if no menu item sold."""
    sales = (
        purchases.groupBy("product_id")
        .agg(F.count("*").alias("total_purchased"))
        .join(menu, "product_id")
    )
    return top_k(sales, [F.desc("total_purchased"), "product_id"]).select(
        "product_name", "total_purchased"
    )


def units_bought(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Count purchases per customer and product as `total_purchased`."""
    return (
        priced(purchases, menu)
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("total_purchased"))
    )


def favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's most frequently purchased `product_id`."""
    order_by = [F.desc("total_purchased"), "product_id"]
    return top_per_group(units_bought(purchases, menu), ["customer_id"], order_by).drop(
        "total_purchased"
    )


def favourite_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the name of each customer's most frequently purchased item."""
    return with_product_name(favourite_products(purchases, menu), menu)


def top_customers_per_product(
    purchases: DataFrame, menu: DataFrame, places: int = 3
) -> DataFrame:
    """Return the top `places` buyers of each item, excluding null customer IDs and breaking ties by lowest ID."""
    purchase_counts = units_bought(purchases.where(not_null("customer_id")), menu)
    order_by = [F.desc("total_purchased"), "customer_id"]
    top_customers = top_per_group(
        purchase_counts, ["product_id"], order_by, places, place="place"
    )
    return top_customers.join(menu, "product_id").select(
        "product_id", "place", "product_name", "customer_id", "total_purchased"
    )


def with_product_name(customer_products: DataFrame, menu: DataFrame) -> DataFrame:
    """Look up the name of each customer's selected product. Names are joined last so shuffles carry only IDs."""
    return customer_products.join(menu, "product_id").select(
        "customer_id", "product_name"
    )
