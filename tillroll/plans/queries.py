"""Entry points that run each report pipeline on a data directory and write to a new work directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.loyalty import run_loyalty_reports
from tillroll.plans.pizza import run_pizza_reports
from tillroll.plans.subscriptions import run_subscription_reports
from tillroll.sources.folders import new_work_folder


def loyalty_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the restaurant's ten recurring reports and return their row counts."""
    return run_loyalty_reports(
        spark, data_dir, new_work_folder(spark, "loyalty_report_run")
    )


def pizza_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivery service's 28 recurring reports and return their row counts."""
    return run_pizza_reports(
        spark, data_dir, new_work_folder(spark, "pizza_report_run")
    )


def subscription_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the subscription service's five customer journey reports and return their row counts."""
    return run_subscription_reports(
        spark, data_dir, new_work_folder(spark, "subscription_report_run")
    )
