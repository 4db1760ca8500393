"""Randomly generated placeholder ratings, for building reports before real ratings are available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import draw_int
from tillroll.pizza.facts import filter_delivered
from tillroll.ratings.submissions import (
    HIGHEST_RATING,
    LOWEST_RATING,
    RATINGS_KEY,
    RATINGS_SCHEMA,
)
from tillroll.sources import sinks

# The house rule never generates the highest rating.
HOUSE_MAX_RATING = 4


def order_ratings(customer_orders: DataFrame, seed: int = 42) -> DataFrame:
    """Generate a random rating from 1 to 4 for every order, delivered or not, under the house rule."""
    return _generate_random_ratings(customer_orders, HOUSE_MAX_RATING, seed)


def order_ratings_as_asked(
    customer_orders: DataFrame, runner_orders: DataFrame, seed: int = 42
) -> DataFrame:
    """Generate a random rating from 1 to 5 for every delivered order with at least one line."""
    return _generate_random_ratings(customer_orders, HIGHEST_RATING, seed).join(
        filter_delivered(runner_orders), "order_id", "left_semi"
    )


def _generate_random_ratings(
    customer_orders: DataFrame, max_rating: int, seed: int
) -> DataFrame:
    rating = draw_int(F.col("order_id"), LOWEST_RATING, max_rating + 1, seed)
    return (
        customer_orders.select("order_id")
        .distinct()
        .withColumn("rating", rating.cast("tinyint"))
    )


def create_ratings_table(ratings: DataFrame, path: str) -> DataFrame:
    """Create a ratings table, insert the ratings with a primary key check and return the stored rows.

    Raises `FileExistsError` if the table already exists.
    """
    spark = ratings.sparkSession
    sinks.create_table(spark, path, RATINGS_SCHEMA, RATINGS_KEY)
    sinks.append_rows(ratings, path)
    return sinks.read_with_schema(spark, path, RATINGS_SCHEMA)


def backfill_ratings_table(ratings: DataFrame, path: str) -> DataFrame:
    """Like `create_ratings_table`, but if the table exists, keep its rows and insert only the missing ratings."""
    spark = ratings.sparkSession
    sinks.ensure_table(spark, path, RATINGS_SCHEMA, RATINGS_KEY)
    sinks.append_missing(ratings, path, RATINGS_KEY)
    return sinks.read_with_schema(spark, path, RATINGS_SCHEMA)
