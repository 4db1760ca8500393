"""Kitchen ticket text: order item labels and ingredient lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import list_items, listed_ids, ordered_list
from tillroll.operators.lists import constant_map, lookup_arrays
from tillroll.operators.sizes import repartition_if_small
from tillroll.operators.skew import HotKeys, join_skewed
from tillroll.pizza.facts import MEAT_PIZZA_ID, find_hot_orders
from tillroll.pizza.recipes import recipe_toppings

# The four fixed labels of the house rule, in alphabetical order.
FIXED_LABELS = [
    "Meat Lovers",
    "Meat Lovers - Exclude Beef",
    "Meat Lovers - Exclude Cheese, Bacon - Extra Mushroom, Peppers",
    "Meat Lovers - Extra Bacon",
]
_PLAIN, _NO_BEEF, _MANY_CHANGES, _EXTRA_BACON = range(len(FIXED_LABELS))

# Topping ids referenced by the fixed labels.
BACON = "1"
BEEF = "3"
CHEESE = "4"
MUSHROOM = "6"
PEPPERS = "9"

_GROUP_KEYS = ("order_id", "customer_id", "pizza_id")


def _label_index() -> Column:
    """Return a line's index in `FIXED_LABELS`. Integers allow hash aggregation, whereas strings need a sort."""
    has_exclusion = F.col("exclusions").contains
    has_extra = F.col("extras").contains
    customised_index = (
        F.when(
            has_exclusion(CHEESE)
            & has_exclusion(BACON)
            & has_extra(MUSHROOM)
            & has_extra(PEPPERS),
            _MANY_CHANGES,
        )
        .when(has_exclusion(BEEF), _NO_BEEF)
        .when(has_extra(BACON), _EXTRA_BACON)
    )
    return F.coalesce(
        F.when(F.col("pizza_id") == MEAT_PIZZA_ID, customised_index), F.lit(_PLAIN)
    )


def order_item_labels(customer_orders: DataFrame) -> DataFrame:
    """Add one of the four fixed labels to each line as `order_item`.

    This house rule uses substring matching on the raw lists, so '10' matches topping 1. All other pizza
    types get the plain meat label.
    """
    return customer_orders.withColumn("order_item", F.lit(FIXED_LABELS)[_label_index()])


def order_item_labels_as_asked(
    customer_orders: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Add `order_item` to each line, formatted as '<pizza> - Exclude <toppings> - Extra <toppings>'.

    Toppings keep their list order. A section with no known toppings is omitted, and an unknown pizza gets a
    null label.
    """

    def format_section(prefix: str, names_col: str) -> Column:
        return F.when(
            F.size(names_col) > 0,
            F.concat(F.lit(prefix), F.array_join(names_col, ", ")),
        ).otherwise("")

    changes = {"excluded": listed_ids("exclusions"), "added": listed_ids("extras")}
    lines = join_skewed(
        repartition_if_small(customer_orders), pizza_names, "pizza_id", "left"
    )
    lines = lookup_arrays(
        lines, changes, pizza_toppings, "topping_id", F.col("topping_name")
    )
    label = F.concat(
        "pizza_name",
        format_section(" - Exclude ", "excluded"),
        format_section(" - Extra ", "added"),
    )
    return lines.select(*customer_orders.columns, label.alias("order_item"))


def ingredient_lists(
    customer_orders: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one house-rule ingredient string per order, customer and pizza type, sorted by those keys.

    Each line lists every topping in its recipe. A topping excluded k times across the order (by exact token
    match) is listed k times; any other is listed once with a '2x' prefix. Unprefixed toppings come first, each
    section is sorted by name, and extras are omitted. `order_item` is the minimum of the lines' labels.

    Lines and exclusions are aggregated first and the string is built from the counts, which avoids a self-join
    on large orders.
    """
    toppings = recipe_toppings(pizza_recipes, pizza_toppings)
    counts = _count_lines_and_exclusions(customer_orders, toppings)
    if hot_keys is None:
        hot_keys = find_hot_orders(customer_orders)
    if hot_keys:
        hot_order_counts = _count_lines_and_exclusions(
            customer_orders.where(hot_keys.holds_row()), toppings
        )
        groups = _sort_groups_with_hot_orders(
            counts, hot_keys.holds_row(), hot_order_counts
        )
    else:
        groups = _sort_groups(counts, ["order_id"])

    entry = F.struct(
        "token",
        F.concat(F.lit(","), "topping_name").alias("excluded"),
        F.concat(F.lit(",2x"), "topping_name").alias("kept"),
    )
    recipes = toppings.groupBy("pizza_id").agg(
        ordered_list(entry, ["topping_name"]).alias("recipe")
    )
    recipe_map = constant_map(recipes, "pizza_id", F.col("recipe"))
    if recipe_map is None:
        sorted_groups = groups.join(recipes, "pizza_id").orderBy(*_GROUP_KEYS)
        recipe = F.col("recipe")
    else:
        # A literal map can be looked up after the sort, so only ids and counts are shuffled.
        recipe = recipe_map[F.col("pizza_id")]
        sorted_groups = groups.where(recipe.isNotNull())
    label = F.lit(FIXED_LABELS)[F.col("label")]
    return sorted_groups.select(
        *_GROUP_KEYS,
        label.alias("order_item"),
        _format_house_ingredients(recipe).alias("ingredients")
    )


def _count_lines_and_exclusions(
    customer_orders: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Count lines and exclusions in a single scan.

    Returns one row per group with its `lines` and `label`, plus one row per order and excluded recipe `token`
    with its count.
    """
    tokens = F.when(F.col("exclusions") != "", list_items("exclusions")).otherwise(
        F.array()
    )
    entries = (
        customer_orders.withColumn("label", _label_index())
        .select(
            *_GROUP_KEYS,
            "label",
            F.explode(F.concat(F.array(F.lit(None)), tokens)).alias("token")
        )
        .withColumn("token", F.trim("token"))
    )
    recipe_tokens = toppings.select("token", F.lit(True).alias("in_recipe")).distinct()
    is_line = F.col("token").isNull()
    return (
        join_skewed(entries, recipe_tokens, "token", "left")
        .where(is_line | F.col("in_recipe"))
        .groupBy(
            "order_id",
            *[F.when(is_line, F.col(name)).alias(name) for name in _GROUP_KEYS[1:]],
            "token"
        )
        .agg(F.count("*").alias("lines"), F.min("label").alias("label"))
    )


def _collect_token_counts() -> Column:
    """Collect an order's (token, count) pairs. The list size is bounded by the number of distinct recipe tokens."""
    return F.collect_list(
        F.when(F.col("token").isNotNull(), F.struct("token", "lines"))
    )


def _sort_groups(counts: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Sort the groups and add a `times_excluded` map per `partition_cols`. The window and sort share one shuffle."""
    return (
        counts.repartitionByRange(*partition_cols)
        .withColumn(
            "counted", _collect_token_counts().over(Window.partitionBy(*partition_cols))
        )
        .where(F.col("token").isNull())
        .withColumn(
            "times_excluded",
            F.when(F.size("counted") > 0, F.map_from_entries("counted")),
        )
        .sortWithinPartitions(*_GROUP_KEYS)
    )


def _sort_groups_with_hot_orders(
    counts: DataFrame, is_hot: Column, hot_order_counts: DataFrame
) -> DataFrame:
    """Like `_sort_groups`, but split hot orders across partitions and broadcast their exclusion counts."""
    keyed_counts = counts.withColumn("part", F.when(is_hot, F.struct(*_GROUP_KEYS[1:])))
    # Safe to broadcast: one row per hot order, and at most twice as many hot orders as shuffle partitions.
    hot_exclusions = hot_order_counts.groupBy("order_id").agg(
        F.map_from_entries(_collect_token_counts()).alias("in_hot_order")
    )
    groups = _sort_groups(keyed_counts, ["order_id", "part"]).join(
        F.broadcast(hot_exclusions), "order_id", "left"
    )
    times_excluded = F.coalesce("in_hot_order", "times_excluded")
    return groups.withColumn("times_excluded", times_excluded).sortWithinPartitions(
        *_GROUP_KEYS
    )


def _format_house_ingredients(recipe: Column) -> Column:
    """Build a group's ingredient string from `lines` and `times_excluded`. Each recipe entry has a leading comma."""
    line_count = F.col("lines")
    times_excluded = F.col("times_excluded")

    def format_excluded(topping: Column) -> Column:
        return F.repeat(
            topping["excluded"],
            (times_excluded[topping["token"]] * line_count).cast("int"),
        )

    def format_included(topping: Column) -> Column:
        return F.when(
            times_excluded[topping["token"]].isNull(),
            F.repeat(topping["kept"], line_count.cast("int")),
        )

    is_single_plain_line = (line_count == 1) & times_excluded.isNull()
    text = F.concat_ws(
        "",
        F.when(times_excluded.isNotNull(), F.transform(recipe, format_excluded)),
        F.when(is_single_plain_line, recipe["kept"]).otherwise(
            F.transform(recipe, format_included)
        ),
    )
    return F.substr(text, F.lit(2))


def ingredient_lists_as_asked(
    customer_orders: DataFrame,
    pizza_names: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
) -> DataFrame:
    """Add `ingredients` (recipe minus exclusions plus extras) to each line, e.g. '<pizza>: 2xBacon, Beef'.

    Toppings are sorted by name, and an unknown pizza gets a null list. The string is computed per line, except
    that unmodified lines (the common case) reuse their recipe's precomputed text.
    """

    def with_toppings(df: DataFrame, output_col: str, input_col: str) -> DataFrame:
        topping = F.struct("topping_name", "topping_id")
        return lookup_arrays(
            df,
            {output_col: listed_ids(input_col)},
            pizza_toppings,
            "topping_id",
            topping,
        )

    recipes = with_toppings(pizza_recipes, "recipe", "toppings").withColumn(
        "recipe", F.sort_array("recipe")
    )
    recipes = recipes.select(
        "pizza_id", "recipe", _format_toppings(F.col("recipe")).alias("recipe_text")
    )
    lines = (
        with_toppings(repartition_if_small(customer_orders), "added", "extras")
        .withColumn("excluded", listed_ids("exclusions"))
        .transform(join_skewed, pizza_names, "pizza_id", "left")
        .transform(join_skewed, recipes, "pizza_id", "left")
    )

    included = F.filter(
        "recipe",
        lambda topping: ~F.array_contains("excluded", topping["topping_id"]).eqNullSafe(
            True
        ),
    )
    has_changes = F.size("excluded") + F.size("added") > 0
    lines = lines.withColumn(
        "used",
        F.when(
            has_changes,
            F.sort_array(F.concat(F.coalesce(included, F.array()), "added")),
        ),
    )
    text = F.coalesce(_format_toppings(F.col("used")), "recipe_text", F.lit(""))
    return lines.select(
        *customer_orders.columns,
        F.concat("pizza_name", F.lit(": "), text).alias("ingredients")
    )


def _format_toppings(toppings: Column) -> Column:
    """Format a sorted topping array as comma-separated names, collapsing duplicates into an 'Nx' prefix."""
    ids = toppings["topping_id"]

    def format_entry(topping: Column, index: Column) -> Column:
        matches_previous = (
            F.get(toppings, index - 1)["topping_id"] == topping["topping_id"]
        )
        matches_next = F.get(toppings, index + 1)["topping_id"] == topping["topping_id"]
        quantity = F.size(ids) - F.size(F.array_remove(ids, topping["topping_id"]))
        prefixed_name = F.concat(
            quantity.cast("string"), F.lit("x"), topping["topping_name"]
        )
        return (
            F.when(matches_previous, None)
            .when(matches_next, prefixed_name)
            .otherwise(topping["topping_name"])
        )

    return F.array_join(F.transform(toppings, format_entry), ", ")
