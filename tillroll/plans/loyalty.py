"""Pipeline for the restaurant's ten recurring reports."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.runner import ReportFolder, run_steps, summary
from tillroll.restaurant import members as membership
from tillroll.restaurant import points, spending
from tillroll.sources.tables import load, compute_tables_version

INPUTS = ("purchases", "menu", "members")
# Intermediate table shared by the four membership reports, so that purchases are aggregated only once for them.
_VISITS_PATH = "_work/visits"


def run_loyalty_reports(
    spark: SparkSession, data_dir: str, output_dir: str, refresh: bool = False
) -> DataFrame:
    """Validate the three inputs, write each report to its own directory and return the row counts."""
    output = ReportFolder(
        spark, output_dir, compute_tables_version(spark, data_dir, *INPUTS), refresh
    )
    purchases, menu, members = load(spark, data_dir, *INPUTS)

    builders_from_inputs = {
        _VISITS_PATH: lambda: points.bonus_visits(purchases, menu),
        "customer_spend": lambda: spending.customer_spend(purchases, menu),
        "customer_visit_days": lambda: spending.customer_visit_days(purchases),
        "first_purchase": lambda: spending.first_purchase(purchases, menu),
        "best_seller": lambda: spending.best_seller(purchases, menu),
        "favourite_item": lambda: spending.favourite_item(purchases, menu),
        "loyalty_points": lambda: points.loyalty_points(purchases, menu),
    }
    row_counts = run_steps(spark, output.storing(builders_from_inputs))
    del row_counts[_VISITS_PATH]

    visits = spark.read.parquet(output.path(_VISITS_PATH))
    builders_from_visits = {
        "first_after_joining": lambda: membership.first_after_joining(
            visits, menu, members
        ),
        "last_before_joining": lambda: membership.last_before_joining(
            visits, menu, members
        ),
        "spend_before_joining": lambda: membership.spend_before_joining(
            visits, members
        ),
        "promotion_points": lambda: points.promotion_points(visits, members),
    }
    return summary(
        spark, row_counts | run_steps(spark, output.storing(builders_from_visits))
    )
