"""Query entry points that run the subscription analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import new_work_folder
from tillroll.sources.tables import load
from tillroll.subscriptions import adoption, billing, churn_risk, journeys, monthly


def customer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's sequence of plans."""
    return journeys.customer_journeys(*load(spark, data_dir, "subscriptions"))


def journey_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers per distinct sequence of plans."""
    return journeys.journey_patterns(*load(spark, data_dir, "subscriptions"))


def plan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subscribers who started on, ever reached and ended on each plan."""
    return journeys.plan_outcomes(*load(spark, data_dir, "subscriptions"))


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers for each direct transition between two different plans."""
    return journeys.plan_transitions(*load(spark, data_dir, "subscriptions"))


def churn_by_prior_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned subscribers by their last plan before churning."""
    return journeys.churn_by_prior_plan(*load(spark, data_dir, "subscriptions"))


def subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each subscriber's plan history to a new work folder and return it."""
    path = new_work_folder(spark, "subscription_periods")
    return journeys.store_subscription_periods(
        *load(spark, data_dir, "subscriptions"), path
    )


def billing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all charges due on the monthly and annual plans to a new work folder and return them."""
    path = new_work_folder(spark, "billing_schedule")
    return billing.store_billing_schedule(*load(spark, data_dir, "subscriptions"), path)


def monthly_plan_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plan's total and new subscribers at each month end."""
    return monthly.monthly_plan_census(*load(spark, data_dir, "subscriptions"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort on a paid plan, by months since signup."""
    return monthly.cohort_retention(*load(spark, data_dir, "subscriptions"))


def time_to_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time from signup to first adoption of each plan, accounting for right-censored recent signups."""
    return adoption.time_to_plan(*load(spark, data_dir, "subscriptions"))


def plan_churn_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each plan's probability of churn within 1 to 24 months."""
    return monthly.plan_churn_outlook(*load(spark, data_dir, "subscriptions"))


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active subscriber's predicted 90-day churn risk and the actual outcome."""
    return churn_risk.churn_risk_model(*load(spark, data_dir, "subscriptions"))
