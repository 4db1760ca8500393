"""Join queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import token_id
from tillroll.operators.lists import explode_list, lookup_tokens
from tillroll.operators.skew import join_skewed
from tillroll.operators.temporal import nearest_to, relative_to
from tillroll.pizza.recipes import recipe_toppings
from tillroll.restaurant.members import customer_visits
from tillroll.sources.tables import load


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join purchases to the menu to add each item's name and price."""
    purchases_df, menu_df = load(spark, data_dir, "purchases", "menu")
    return join_skewed(purchases_df, menu_df, "product_id")


def join_multiway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join purchases to members and the menu to add the member's join date and the item's name and price."""
    purchases_df, menu_df, members_df = load(
        spark, data_dir, "purchases", "menu", "members"
    )
    return join_skewed(
        join_skewed(purchases_df, members_df, "customer_id"), menu_df, "product_id"
    )


def join_left_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join exclusions to recipe toppings, flagging those that are not in the pizza's recipe."""
    order_lines_df, recipes_df, toppings_df = load(
        spark, data_dir, "customer_orders", "pizza_recipes", "pizza_toppings"
    )
    exclusions_df = explode_list(
        order_lines_df.select("order_id", "pizza_id", "exclusions"),
        "exclusions",
        keep_blank=False,
    )
    recipe_toppings_df = (
        recipe_toppings(recipes_df, toppings_df).drop("token").distinct()
    )
    parsed_exclusions_df = exclusions_df.withColumn("topping_id", token_id("token"))
    return join_skewed(
        parsed_exclusions_df, recipe_toppings_df, ["pizza_id", "topping_id"], "left"
    ).select(
        "order_id",
        "pizza_id",
        "token",
        "topping_name",
        F.col("topping_name").isNull().alias("pointless"),
    )


def join_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions whose rating differs from the stored rating for the same order."""
    submissions_df, ratings_df = load(
        spark, data_dir, "rating_submissions", "rating_table"
    )
    joined_df = join_skewed(
        submissions_df,
        ratings_df.withColumnRenamed("rating", "stored_rating"),
        "order_id",
    )
    mismatched_df = joined_df.where(F.col("rating") != F.col("stored_rating"))
    return mismatched_df.select("submission_id", "order_id", "rating", "stored_rating")


def join_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's visits on or after their join date."""
    purchases_df, menu_df, members_df = load(
        spark, data_dir, "purchases", "menu", "members"
    )
    visits_df = customer_visits(purchases_df, menu_df).drop("lowest_product_id")
    return relative_to(
        visits_df,
        members_df,
        "customer_id",
        "order_date",
        "joindate",
        "after",
        inclusive=True,
    )


def join_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's latest visit before their join date."""
    purchases_df, menu_df, members_df = load(
        spark, data_dir, "purchases", "menu", "members"
    )
    visits_df = customer_visits(purchases_df, menu_df).drop("lowest_product_id")
    return nearest_to(
        visits_df, members_df, "customer_id", "order_date", "joindate", "before"
    )


def join_coerced_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each extras token, such as '4' or '04', and join it to its topping on the parsed ID."""
    order_lines_df, toppings_df = load(
        spark, data_dir, "customer_orders", "pizza_toppings"
    )
    tokens_df = explode_list(
        order_lines_df.select("extras"), "extras", keep_blank=False
    )
    return lookup_tokens(
        tokens_df.groupBy("token").agg(F.count("*").alias("times")),
        "token",
        toppings_df,
        "topping_id",
    )
