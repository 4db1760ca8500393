"""Entry points that run the ratings jobs on a data directory. Jobs that write a table use a new work directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.pizza.facts import order_facts
from tillroll.ratings import couriers, drawn, submissions
from tillroll.sources.folders import new_work_folder
from tillroll.sources.tables import load


def order_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a ratings table with a random rating from 1 to 4 for every order."""
    ratings = drawn.order_ratings(*load(spark, data_dir, "customer_orders"))
    return drawn.create_ratings_table(ratings, new_work_folder(spark, "order_ratings"))


def order_ratings_as_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a ratings table with a random rating from 1 to 5 for every delivered order."""
    ratings = drawn.order_ratings_as_asked(
        *load(spark, data_dir, "customer_orders", "runner_orders")
    )
    return drawn.create_ratings_table(
        ratings, new_work_folder(spark, "order_ratings_as_asked")
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submitted order ids that would violate the ratings table's primary key."""
    return submissions.primary_key_check(
        *load(spark, data_dir, "rating_table", "rating_submissions")
    )


def rating_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append submitted ratings to a copy of the ratings table and return each submission's outcome."""
    tables = load(spark, data_dir, "rating_table", "rating_submissions")
    return submissions.rating_append(*tables, new_work_folder(spark, "rating_append"))


def rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert submitted ratings into a copy of the ratings table and return the result."""
    tables = load(spark, data_dir, "rating_table", "rating_submissions")
    return submissions.rating_upsert(*tables, new_work_folder(spark, "rating_upsert"))


def adjusted_courier_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier's rating, adjusted for customer rating bias."""
    deliveries = order_facts(*load(spark, data_dir, "customer_orders", "runner_orders"))
    return couriers.adjusted_courier_ratings(
        deliveries, *load(spark, data_dir, "rating_table")
    )
