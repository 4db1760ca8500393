"""Table scan, create and insert examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions import not_null
from tillroll.pizza.facts import filter_delivered
from tillroll.ratings.drawn import create_ratings_table
from tillroll.sources import sinks
from tillroll.sources.folders import new_work_folder
from tillroll.sources.tables import load_table


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines unchanged, after schema validation."""
    return load_table(spark, data_dir, "customer_orders")


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table with an explicit schema and primary key, and load the existing ratings into it."""
    ratings_df = load_table(spark, data_dir, "rating_table")
    return create_ratings_table(ratings_df, new_work_folder(spark, "create_table"))


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert query results into a new payroll table by column name, leaving `paid_on` null."""
    path = new_work_folder(spark, "insert_select")
    payroll_schema = StructType.fromDDL(
        "runner_id bigint, deliveries bigint, kilometres decimal(18,1), paid_on date"
    )
    sinks.create_table(spark, path, payroll_schema, key="runner_id")
    courier_totals_df = (
        filter_delivered(load_table(spark, data_dir, "runner_orders"))
        .where(not_null("runner_id"))
        .groupBy("runner_id")
        .agg(F.sum("distance").alias("kilometres"), F.count("*").alias("deliveries"))
    )
    sinks.append_rows(courier_totals_df, path)
    return sinks.read_with_schema(spark, path, payroll_schema)
