"""Topping usage and demand reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import item_count, list_items, listed_ids, not_null
from tillroll.operators.skew import HotKeys, join_skewed
from tillroll.pizza.changes import CHANGE_LIST_COLUMNS
from tillroll.pizza.facts import (
    filter_delivered,
    filter_delivered_lines,
    find_hot_orders,
)
from tillroll.pizza.recipes import recipe_toppings

_EXCLUDED, _ORDERED, _ADDED = range(3)


def topping_quantities(
    lines: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the `quantity` of each known topping per `keys`, computed as recipe minus exclusions plus extras.

    Only positive quantities are returned. An exclusion removes a topping from its own line's recipe, regardless
    of duplicates in either list. Lines are aggregated before the join to recipes, so only a line's exclusions
    and extras are exploded, and only once.
    """
    entries = _entries(
        lines,
        [*keys, "pizza_id"],
        F.array_distinct(listed_ids("exclusions")),
        listed_ids("extras"),
    )
    counts = entries.groupBy(
        *keys, "pizza_id", "role", F.col("entry").alias("listed_id")
    ).count()

    recipes = recipe_toppings(pizza_recipes, pizza_toppings).select(
        F.col("pizza_id").alias("recipe_id"),
        F.col("topping_id").alias("recipe_topping_id"),
    )
    role, count = F.col("role"), F.col("count")
    matches_recipe = (role == _ORDERED) | (
        (role == _EXCLUDED) & (F.col("listed_id") == F.col("recipe_topping_id"))
    )
    topping_id = F.when(role == _ADDED, F.col("listed_id")).otherwise(
        F.col("recipe_topping_id")
    )
    return (
        counts.join(
            recipes, (F.col("pizza_id") == F.col("recipe_id")) & matches_recipe, "left"
        )
        .groupBy(*keys, topping_id.alias("topping_id"))
        .agg(
            F.sum(F.when(role == _EXCLUDED, -count).otherwise(count)).alias("quantity")
        )
        .where(F.col("quantity") > 0)
        .join(pizza_toppings, "topping_id", "left_semi")
    )


def ingredient_usage_as_asked(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
) -> DataFrame:
    """Return the actual quantity of each topping used on delivered pizzas, in descending order."""
    lines = filter_delivered_lines(
        customer_orders.select("order_id", "pizza_id", *CHANGE_LIST_COLUMNS),
        runner_orders,
    )
    return _sort_by_usage(
        topping_quantities(lines, pizza_recipes, pizza_toppings), pizza_toppings
    )


def daily_ingredient_demand(
    customer_orders: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Return each topping's quantity per order date and its rolling 7-day total, including undelivered orders."""
    lines = customer_orders.where(not_null("order_time")).withColumn(
        "order_date", F.col("order_time").cast("date")
    )
    daily = topping_quantities(lines, pizza_recipes, pizza_toppings, ["order_date"])
    window_7d = (
        Window.partitionBy("topping_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "order_date",
        "topping_id",
        "quantity",
        F.sum("quantity").over(window_7d).alias("quantity_7d"),
    )


def ingredient_usage(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return topping totals for delivered orders under the house rule, in descending order.

    For each line and each topping in its recipe, the rule counts, across the whole order, the exclusion tokens
    that differ from the topping's token and the extras tokens that match it exactly. To avoid joining every line
    to every token, each token is weighted by its order's line count per pizza, and recipe toppings are joined
    only to the aggregated totals.
    """
    toppings = recipe_toppings(pizza_recipes, pizza_toppings)
    # Both sides scale together, so use a sort-merge join rather than a broadcast.
    # Each order has one dispatch, so an inner join does not duplicate rows.
    dispatches = filter_delivered(runner_orders).select("order_id").hint("merge")
    lines = customer_orders.select("order_id", "pizza_id", *CHANGE_LIST_COLUMNS)
    if hot_keys is None:
        hot_keys = find_hot_orders(lines)
    if hot_keys:
        changes = _count_regular_order_changes(
            lines.where(~hot_keys.holds_row()), dispatches, pizza_recipes
        ).unionByName(
            _count_hot_order_changes(
                lines.where(hot_keys.holds_row()), dispatches, toppings
            )
        )
    else:
        changes = _count_regular_order_changes(lines, dispatches, pizza_recipes)
    totals = changes.groupBy("pizza_id", "change").agg(
        *[F.sum(name).alias(name) for name in ("excluded", "added")]
    )
    usage = F.when(F.col("change") == F.col("token"), F.col("added")).otherwise(
        F.col("excluded")
    )
    quantities = (
        totals.join(toppings, "pizza_id")
        .groupBy("topping_id")
        .agg(F.sum(usage).alias("quantity"))
    )
    return _sort_by_usage(quantities.where(F.col("quantity") > 0), pizza_toppings)


def _count_regular_order_changes(
    lines: DataFrame, dispatches: DataFrame, pizza_recipes: DataFrame
) -> DataFrame:
    """Return `excluded` and `added` line counts for each `pizza_id` and `change` token in non-skewed orders.

    Each column of `lines` is shuffled once, unexploded, and the pizza count reuses that partitioning. Lists are
    exploded only just before the final aggregation. Pizzas without a recipe are dropped first to bound the fan-out.
    """
    pizza_counts = (
        lines.join(dispatches, "order_id")
        .groupBy("order_id", "pizza_id")
        .agg(F.count("*").alias("lines"))
    )
    pizza_counts = join_skewed(
        pizza_counts, pizza_recipes.select("pizza_id"), "pizza_id", sample_from=lines
    )
    changed_lines = lines.where(not_null("exclusions") | (F.col("extras") != "")).drop(
        "pizza_id"
    )
    items = F.posexplode(list_items(F.concat_ws(",", "exclusions", "extras"))).alias(
        "position", "item"
    )
    is_exclusion = F.col("position") < F.col("exclusion_count")
    return (
        changed_lines.withColumn("exclusion_count", item_count("exclusions"))
        .hint("merge")
        .join(pizza_counts.hint("merge"), "order_id")
        .select("pizza_id", "lines", "exclusion_count", items)
        .select(
            "pizza_id",
            F.trim("item").alias("change"),
            F.when(is_exclusion, F.col("lines")).otherwise(0).alias("excluded"),
            F.when(is_exclusion, 0).otherwise(F.col("lines")).alias("added"),
        )
    )


def _count_hot_order_changes(
    lines: DataFrame, dispatches: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Like `_count_regular_order_changes`, but use map-side aggregation for orders too large for one task.

    To bound the rows per order, pizzas without toppings are dropped and tokens found in no recipe share one group.
    """
    known_pizzas = join_skewed(
        lines, toppings.select("pizza_id"), "pizza_id", "left_semi"
    )
    pizza_counts = (
        known_pizzas.groupBy("order_id", "pizza_id")
        .count()
        .join(dispatches, "order_id")
    )
    entries = _entries(
        lines,
        ["order_id"],
        *[F.coalesce(list_items(name), F.array()) for name in CHANGE_LIST_COLUMNS]
    )
    recipe_tokens = toppings.select(
        F.col("token").alias("entry"), F.col("token").alias("change")
    ).distinct()
    role = F.col("role")
    token_counts = (
        join_skewed(
            entries.withColumn("entry", F.trim("entry")), recipe_tokens, "entry", "left"
        )
        .groupBy("order_id", "change")
        .agg(
            F.count_if(role == _EXCLUDED).alias("excluded"),
            F.count_if(role == _ADDED).alias("added"),
        )
    )
    weighted_counts = [
        (F.col("count") * F.col(name)).alias(name) for name in ("excluded", "added")
    ]
    return pizza_counts.join(token_counts, "order_id").select(
        "pizza_id", "change", *weighted_counts
    )


def _entries(
    lines: DataFrame, keys: Sequence[str], exclusions: Column, extras: Column
) -> DataFrame:
    """Explode each line into `role` and `entry` rows: one per exclusion, one for the pizza and one per extra."""
    position = F.col("position")
    pizza_position = F.col("pizza_position")
    role = (
        F.when(position < pizza_position, _EXCLUDED)
        .when(position == pizza_position, _ORDERED)
        .otherwise(_ADDED)
    )
    entries = F.posexplode(F.concat("excluded", F.array(F.lit(None)), extras)).alias(
        "position", "entry"
    )
    return (
        lines.withColumn("excluded", exclusions)
        .withColumn("pizza_position", F.size("excluded"))
        .select(*keys, "pizza_position", entries)
        .select(*keys, role.alias("role"), "entry")
    )


def _sort_by_usage(quantities: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    return (
        quantities.join(pizza_toppings, "topping_id")
        .select("topping_id", "topping_name", F.col("quantity").alias("total_toppings"))
        .orderBy(F.desc("total_toppings"), "topping_id")
    )
