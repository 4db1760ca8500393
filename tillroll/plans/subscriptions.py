"""Pipeline for the subscription service's five customer journey reports."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.runner import ReportFolder, run_steps, summary
from tillroll.sources.tables import load_table, compute_tables_version
from tillroll.subscriptions import journeys


def run_subscription_reports(
    spark: SparkSession, data_dir: str, output_dir: str, refresh: bool = False
) -> DataFrame:
    """Validate the plan change log, write each report to its own directory and return the row counts."""
    output = ReportFolder(
        spark,
        output_dir,
        compute_tables_version(spark, data_dir, "subscriptions"),
        refresh,
    )
    plan_changes = load_table(spark, data_dir, "subscriptions")
    builders = {
        "customer_journeys": lambda: journeys.customer_journeys(plan_changes),
        "journey_patterns": lambda: journeys.journey_patterns(plan_changes),
        "plan_outcomes": lambda: journeys.plan_outcomes(plan_changes),
        "plan_transitions": lambda: journeys.plan_transitions(plan_changes),
        "churn_by_prior_plan": lambda: journeys.churn_by_prior_plan(plan_changes),
    }
    return summary(spark, run_steps(spark, output.storing(builders)))
