"""Monthly subscriber metrics.

A customer's plan for a month is set by their latest change before the next month begins. Reports extend through
the month of the latest change across all customers. To avoid exploding to one row per customer per month, they
aggregate inflows and outflows for the months with changes and forward-fill only the running totals.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions import month_index, month_start, not_null
from tillroll.operators.markov import absorption_by_step
from tillroll.subscriptions.journeys import (
    CHURN,
    TRIAL,
    filter_complete_changes,
    sortable_change_struct,
)

FORECAST_MONTHS = 24


def _get_month_end_plans(subscriptions: DataFrame) -> DataFrame:
    """Return one row per customer and month in which they made a change, with their month-end plan."""
    return (
        filter_complete_changes(subscriptions)
        .groupBy("customer_id", month_index("start_time").alias("month"))
        .agg(F.max(sortable_change_struct())["plan_name"].alias("plan_name"))
    )


def _get_last_month_index(subscriptions: DataFrame) -> Column:
    return (
        filter_complete_changes(subscriptions)
        .agg(month_index(F.max("start_time")))
        .scalar()
    )


def _month_ordered_window(partition_key: str) -> WindowSpec:
    return Window.partitionBy(partition_key).orderBy("month")


def _forward_fill_months(
    totals: DataFrame, partition_key: str, last_month: Column
) -> DataFrame:
    """Forward-fill each row to every `shown_month` before the next row in its partition, or through `last_month`."""
    month_ranges = totals.withColumn(
        "next_month", F.lead("month").over(_month_ordered_window(partition_key))
    )
    month_ranges = month_ranges.withColumn(
        "until", F.coalesce(F.col("next_month") - 1, last_month)
    )
    return month_ranges.withColumn(
        "shown_month", F.explode(F.sequence("month", "until"))
    )


def monthly_plan_census(subscriptions: DataFrame) -> DataFrame:
    """Count the `customers` on each plan at each month end, and how many of them `entered` it that month."""
    transitions = (
        _get_month_end_plans(subscriptions)
        .withColumn(
            "left_plan", F.lag("plan_name").over(_month_ordered_window("customer_id"))
        )
        .where(~F.col("plan_name").eqNullSafe(F.col("left_plan")))
        .select(
            "month",
            F.col("plan_name").alias("entered"),
            F.col("left_plan").alias("left"),
        )
    )
    monthly_flows = (
        transitions.unpivot("month", ["entered", "left"], "direction", "plan_name")
        .where(not_null("plan_name"))
        .groupBy("plan_name", "month")
        .agg(
            *[
                F.count_if(F.col("direction") == direction).alias(direction)
                for direction in ("entered", "left")
            ]
        )
    )
    running_total = F.sum(F.col("entered") - F.col("left")).over(
        _month_ordered_window("plan_name")
    )
    monthly_counts = _forward_fill_months(
        monthly_flows.withColumn("customers", running_total),
        "plan_name",
        _get_last_month_index(subscriptions),
    )
    return monthly_counts.where(F.col("customers") > 0).select(
        month_start("shown_month").alias("month_start"),
        "plan_name",
        "customers",
        F.when(F.col("shown_month") == F.col("month"), F.col("entered"))
        .otherwise(0)
        .alias("entered"),
    )


def cohort_retention(subscriptions: DataFrame) -> DataFrame:
    """Return the share of each monthly signup cohort on a paid plan in its first month and each later month."""
    customer_window = _month_ordered_window("customer_id")
    is_paying = (~F.col("plan_name").isin(TRIAL, CHURN)).cast("int")
    monthly_flows = (
        _get_month_end_plans(subscriptions)
        .select(
            "month",
            F.first("month").over(customer_window).alias("cohort"),
            (is_paying - F.lag(is_paying, default=0).over(customer_window)).alias(
                "gained"
            ),
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("changed"), F.sum("gained").alias("gained"))
    )
    # Every customer has a change in their cohort's first month, so that month's count is the cohort size.
    cohort_window = _month_ordered_window("cohort")
    totals = monthly_flows.withColumns(
        {
            "cohort_size": F.first("changed").over(cohort_window),
            "paying": F.sum("gained").over(cohort_window),
        }
    )
    return _forward_fill_months(
        totals, "cohort", _get_last_month_index(subscriptions)
    ).select(
        month_start("cohort").alias("cohort_month"),
        (F.col("shown_month") - F.col("cohort")).alias("months_since"),
        "cohort_size",
        "paying",
        (F.col("paying") / F.col("cohort_size")).alias("retention"),
    )


def monthly_moves(subscriptions: DataFrame) -> DataFrame:
    """Count month-to-month transitions (`pairs`) from `from_plan` to `to_plan`, including self-transitions."""
    customer_window = _month_ordered_window("customer_id")
    plan_intervals = _get_month_end_plans(subscriptions).withColumns(
        {
            "next_plan": F.lead("plan_name").over(customer_window),
            "next_month": F.lead("month").over(customer_window),
        }
    )
    months_stayed = F.coalesce(
        F.col("next_month") - 1, _get_last_month_index(subscriptions)
    ) - F.col("month")
    interval_transitions = F.array(
        F.struct(
            F.col("plan_name").alias("to_plan"), F.col("months_stayed").alias("pairs")
        ),
        F.struct(F.col("next_plan").alias("to_plan"), F.lit(1).alias("pairs")),
    )
    return (
        plan_intervals.withColumn("months_stayed", months_stayed)
        .select(F.col("plan_name").alias("from_plan"), F.inline(interval_transitions))
        .where(F.col("to_plan").isNotNull() & (F.col("pairs") > 0))
        .groupBy("from_plan", "to_plan")
        .agg(F.sum("pairs").alias("pairs"))
    )


def plan_churn_outlook(
    subscriptions: DataFrame, months: int = FORECAST_MONTHS
) -> DataFrame:
    """Forecast each plan's probability of churn within 1 to `months` months.

    Uses a Markov chain that assumes the observed monthly transition rates stay constant.
    """
    transition_counts = monthly_moves(subscriptions)
    forecast = absorption_by_step(
        transition_counts, "from_plan", "to_plan", "pairs", target=CHURN, steps=months
    )
    return forecast.toDF("plan_name", "months_ahead", "churn_probability")
