"""Time from signup to first adoption of each plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.survival import kaplan_meier
from tillroll.sources.folders import materialize
from tillroll.subscriptions.journeys import filter_complete_changes


def time_to_plan(subscriptions: DataFrame) -> DataFrame:
    """Estimate each plan's cumulative adoption rate by days since signup, for days with at least one adoption.

    Customers are observed from their first change (signup) until the latest change in the dataset, even after churning.
    The Kaplan-Meier estimator right-censors recent signups, whereas a simple proportion would count them as never
    adopting the plan. Churn is treated like any other plan, and only a customer's first change to each plan counts.
    """
    epoch_day = F.unix_date(F.col("start_time").cast("date"))
    customer_plans = filter_complete_changes(subscriptions).groupBy(
        "customer_id", "plan_name"
    )
    customer_plans = materialize(
        customer_plans.agg(
            F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")
        )
    )
    follow_up_days = F.lit(customer_plans.agg(F.max("last")).first()[0]).cast(
        "int"
    ) - F.col("signup")
    customers = (
        customer_plans.groupBy("customer_id")
        .agg(F.min("first").alias("signup"))
        .withColumn("last_day", follow_up_days)
    )
    adoptions = customer_plans.join(customers, "customer_id").withColumn(
        "day", F.col("first") - F.col("signup")
    )
    return kaplan_meier(customers, adoptions, "plan_name").withColumnRenamed(
        "day", "days_since_signup"
    )
