"""Topping lookups for pizza recipes."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import ordered_concat
from tillroll.operators.grouping import find_common_members
from tillroll.operators.lists import explode_list, lookup_tokens
from tillroll.pizza.facts import MEAT_PIZZA_ID, VEGETARIAN_PIZZA_ID


def recipe_toppings(pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Explode recipes into one row per occurrence of a known topping, keeping the recipe's original `token`."""
    matched = lookup_tokens(
        explode_list(pizza_recipes, "toppings"), "token", pizza_toppings, "topping_id"
    )
    return matched.select("pizza_id", "token", "topping_id", "topping_name")


def standard_ingredients(
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
    pizza_ids: Collection[int] = (MEAT_PIZZA_ID, VEGETARIAN_PIZZA_ID),
) -> DataFrame:
    """Return the toppings common to all of the given pizzas."""
    common = find_common_members(
        recipe_toppings(pizza_recipes, pizza_toppings),
        "pizza_id",
        "topping_id",
        pizza_ids,
    )
    return pizza_toppings.join(common, "topping_id", "left_semi")


def standard_ingredients_as_asked(
    pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Return the sorted, comma-separated names of each recipe's distinct toppings, or '' if it has no known ones."""
    tokens = explode_list(pizza_recipes, "toppings")
    topping_names = ordered_concat("topping_name", order=["topping_name"], sep=", ")
    return (
        lookup_tokens(tokens, "token", pizza_toppings, "topping_id", "left")
        .select("pizza_id", "topping_id", "topping_name")
        .distinct()
        .groupBy("pizza_id")
        .agg(F.coalesce(topping_names, F.lit("")).alias("ingredients"))
    )
