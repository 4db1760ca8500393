"""Analyses of topping extras and exclusions across all order lines, delivered or not."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import listed_ids, not_null
from tillroll.operators.frequent import find_frequent_itemsets, find_frequent_values
from tillroll.operators.lists import explode_list, lookup_arrays, lookup_tokens
from tillroll.operators.ranking import top_k

CHANGE_LIST_COLUMNS = ("exclusions", "extras")


def explode_change_tokens(customer_orders: DataFrame) -> DataFrame:
    """Explode exclusions and extras into one row per token, labelled by `list_name`. A null list gives a null token."""
    lists_df = customer_orders.unpivot(
        ["order_id", "pizza_id"], list(CHANGE_LIST_COLUMNS), "list_name", "list"
    )
    return explode_list(lists_df, "list")


def resolve_change_toppings(
    customer_orders: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Return the rows of `explode_change_tokens` with each token's matching `topping_id`, or null if there is none."""
    known_ids = pizza_toppings.select("topping_id")
    return lookup_tokens(
        explode_change_tokens(customer_orders), "token", known_ids, "topping_id", "left"
    )


def top_extra(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Return the most frequently added topping."""
    return _most_frequent_topping(customer_orders, pizza_toppings, "extras")


def top_exclusion(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Return the most frequently excluded topping."""
    return _most_frequent_topping(customer_orders, pizza_toppings, "exclusions")


def _most_frequent_topping(
    customer_orders: DataFrame, pizza_toppings: DataFrame, list_column: str
) -> DataFrame:
    topping_counts = (
        customer_orders.where(F.col(list_column) != "")
        .select(F.explode(listed_ids(list_column)).alias("topping_id"))
        .groupBy("topping_id")
        .agg(F.count("*").alias("total"))
    )
    top_topping = top_k(
        topping_counts.join(pizza_toppings, "topping_id"),
        [F.desc("total"), "topping_id"],
    )
    return top_topping.select(
        "topping_id", "topping_name", "total", F.lit(1).alias("number")
    )


def frequent_extra_sets(
    customer_orders: DataFrame,
    pizza_toppings: DataFrame,
    min_share: Fraction = Fraction(1, 100),
    min_baskets: int = 10,
) -> DataFrame:
    """Find frequent itemsets of extra toppings, as candidates for new recipes.

    A basket is the set of known toppings in one order line's extras. Lines with no known extras don't count as baskets.
    """
    extras_df = customer_orders.where(F.col("extras") != "").select("extras")
    id_arrays = {"added": F.array_distinct(listed_ids("extras"))}
    baskets = lookup_arrays(
        extras_df, id_arrays, pizza_toppings, "topping_id", F.col("topping_id")
    )
    return find_frequent_itemsets(baskets, "added", min_share, min_baskets).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("topping_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        "support",
    )


def popular_customisations(
    customer_orders: DataFrame, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find the combinations of pizza, exclusions and extras on at least `min_share` of the customised order lines.

    Lists are compared as strings with spaces removed, so '1,4' differs from '4,1'.
    """
    cleaned_columns = {
        name: F.replace(F.coalesce(name, F.lit("")), F.lit(" "))
        for name in CHANGE_LIST_COLUMNS
    }
    customised_df = (
        customer_orders.where(not_null("pizza_id"))
        .withColumns(cleaned_columns)
        .where((F.col("exclusions") != "") | (F.col("extras") != ""))
    )
    frequent_df = find_frequent_values(
        customised_df, ["pizza_id", *CHANGE_LIST_COLUMNS], min_share
    )
    return frequent_df.withColumnRenamed("count", "approx_lines")
