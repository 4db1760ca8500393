"""Customer journeys, plan transitions and subscription periods derived from plan changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import not_null
from tillroll.operators.sequences import OrderedGroups, lead, lag, row_number
from tillroll.sources import sinks

TRIAL = "trial"
CHURN = "churn"
CHANGE_ORDER_COLUMNS = ("start_time", "change_id")
PATH_SEPARATOR = " > "


def filter_complete_changes(subscriptions: DataFrame) -> DataFrame:
    """Return the changes with a non-null customer ID, start time and plan name."""
    return subscriptions.where(not_null("customer_id", "start_time", "plan_name"))


def sortable_change_struct() -> Column:
    """Return a struct that sorts chronologically, so `min` and `max` select the earliest and latest change."""
    return F.struct(*CHANGE_ORDER_COLUMNS, "plan_name")


def _group_changes_by_customer(subscriptions: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(
        filter_complete_changes(subscriptions), ["customer_id"], CHANGE_ORDER_COLUMNS
    )


def _deduplicate_consecutive_plans(subscriptions: DataFrame) -> OrderedGroups:
    """Deduplicate each customer's consecutive changes to the same plan, keeping the first."""
    changes = _group_changes_by_customer(subscriptions).with_columns(
        previous_plan=lag("plan_name")
    )
    return changes.where(~F.col("plan_name").eqNullSafe(F.col("previous_plan")))


def customer_journeys(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's first plan, last plan and full `path`, including repeated plans."""
    journeys = _group_changes_by_customer(subscriptions).concatenated(
        "plan_name", PATH_SEPARATOR
    )
    return journeys.withColumnsRenamed(
        {"first": "first_plan", "last": "last_plan", "joined": "path"}
    )


def journey_patterns(subscriptions: DataFrame) -> DataFrame:
    """Count `customers` per full `path`, after deduplicating consecutive repeats of a plan."""
    journeys = _deduplicate_consecutive_plans(subscriptions).concatenated(
        "plan_name", PATH_SEPARATOR
    )
    return journeys.groupBy(F.col("joined").alias("path")).agg(
        F.count("*").alias("customers")
    )


def plan_outcomes(subscriptions: DataFrame) -> DataFrame:
    """Count the customers who `started` on, ever `reached` and `ended` on each plan."""
    sort_key = F.struct(*CHANGE_ORDER_COLUMNS)
    customer_plans = (
        filter_complete_changes(subscriptions)
        .groupBy("customer_id", "plan_name")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
    )
    # After aggregation, each customer has one row per plan, regardless of how many changes they made.
    customer_window = Window.partitionBy("customer_id")
    plan_flags = customer_plans.select(
        "plan_name",
        (F.col("first") == F.min("first").over(customer_window)).alias("started"),
        (F.col("last") == F.max("last").over(customer_window)).alias("ended"),
    )
    return plan_flags.groupBy("plan_name").agg(
        F.count_if("started").alias("started"),
        F.count("*").alias("reached"),
        F.count_if("ended").alias("ended"),
    )


def plan_transitions(subscriptions: DataFrame) -> DataFrame:
    """Count distinct customers for each direct transition between two different plans."""
    transitions = (
        _group_changes_by_customer(subscriptions)
        .with_columns(from_plan=lag("plan_name"))
        .rows
    )
    return (
        transitions.where(F.col("from_plan") != F.col("plan_name"))
        .groupBy("from_plan", F.col("plan_name").alias("to_plan"))
        .agg(F.count_distinct("customer_id").alias("customers"))
    )


def churn_by_prior_plan(subscriptions: DataFrame) -> DataFrame:
    """Count customers whose latest change is churn, grouped by their prior plan (null if they never had one)."""
    latest_plans = (
        filter_complete_changes(subscriptions)
        .groupBy("customer_id")
        .agg(
            F.max(sortable_change_struct())["plan_name"].alias("last_plan"),
            F.max(F.when(F.col("plan_name") != CHURN, sortable_change_struct()))[
                "plan_name"
            ].alias("prior_plan"),
        )
    )
    churned_customers = latest_plans.where(F.col("last_plan") == CHURN)
    return churned_customers.groupBy("prior_plan").agg(F.count("*").alias("customers"))


def subscription_periods(subscriptions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a customer's consecutive changes to the same plan.

    A period is valid from its first change until the next period starts; the latest period has a null `valid_to`.
    """
    periods = _deduplicate_consecutive_plans(subscriptions).with_columns(
        period_number=row_number(), valid_to=lead("start_time")
    )
    return periods.rows.select(
        "customer_id",
        "period_number",
        "plan_name",
        F.col("start_time").alias("valid_from"),
        "valid_to",
    )


def store_subscription_periods(subscriptions: DataFrame, path: str) -> DataFrame:
    """Overwrite the history table at `path` with the output of `subscription_periods` and read it back."""
    periods = subscription_periods(subscriptions)
    sinks.replace_table(periods, path)
    return sinks.read_with_schema(periods.sparkSession, path, periods.schema)
