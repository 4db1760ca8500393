"""Churn risk prediction for active subscribers."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.effects import StagewiseEffects
from tillroll.sources.folders import materialize
from tillroll.subscriptions.journeys import (
    CHURN,
    filter_complete_changes,
    sortable_change_struct,
)

RISK_CUTOFF = date(2021, 10, 1)
# Periods are indexed relative to the cutoff, which starts period 0. The prediction horizon is 90 days.
PERIOD_DAYS = 30
HORIZON_PERIODS = 3
# A group with this many observations gets a risk halfway between its own churn rate and its parent group's.
SHRINKAGE = 30.0


def churn_risk_model(subscriptions: DataFrame, cutoff: date = RISK_CUTOFF) -> DataFrame:
    """Return the predicted 90-day churn `risk` and the actual outcome for each customer active at `cutoff`.

    The model is trained on snapshots of all subscribers at the start of each earlier period whose 90-day horizon
    ended by the cutoff. The risk is the historical churn rate of subscribers with the same plan and similar tenure.
    Changes on or after the cutoff are used only for the `churned` label.
    """
    day_offset = F.datediff(F.col("start_time").cast("date"), F.lit(cutoff))
    changes = filter_complete_changes(subscriptions).withColumns(
        {"day": day_offset, "period": F.floor(day_offset / PERIOD_DAYS)}
    )
    plan_intervals = materialize(
        _build_plan_intervals(changes.where(F.col("period") < 0))
    )

    model = StagewiseEffects.fit(
        materialize(_compute_historical_churn_rates(plan_intervals)),
        target=F.col("churn_rate"),
        factors=[["plan_name"], ["plan_name", "tenure_band"]],
        shrinkage=SHRINKAGE,
        default=0.5,
        weight=F.col("subscribers"),
    )
    active_customers = plan_intervals.where(F.col("next_period").isNull()).withColumn(
        "tenure_band", _tenure_bucket(F.lit(0))
    )
    churned_customers = (
        changes.where(
            (F.col("plan_name") == CHURN)
            & F.col("period").between(0, HORIZON_PERIODS - 1)
        )
        .select("customer_id", F.lit(True).alias("left"))
        .distinct()
    )
    return (
        model.predict(active_customers, "risk")
        .join(churned_customers, "customer_id", "left")
        .select(
            "customer_id",
            "plan_name",
            F.col("left").isNotNull().alias("churned"),
            F.least(F.greatest("risk", F.lit(0.0)), F.lit(1.0)).alias("risk"),
        )
    )


def _build_plan_intervals(changes: DataFrame) -> DataFrame:
    """Return each customer's plan at the end of each period with a change, plus their next change and churn periods."""
    period_end_plans = changes.groupBy("customer_id", "period").agg(
        F.max(sortable_change_struct())["plan_name"].alias("plan_name"),
        F.max("day").alias("since_day"),
        F.bool_or(F.col("plan_name") == CHURN).alias("left"),
    )
    # After aggregation, each customer has at most one row per period.
    later_periods_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.desc("period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    plan_intervals = period_end_plans.withColumns(
        {
            "next_period": F.min("period").over(later_periods_window),
            "next_churn_period": F.min(F.when(F.col("left"), F.col("period"))).over(
                later_periods_window
            ),
        }
    )
    return plan_intervals.where(F.col("plan_name") != CHURN).drop("left")


def _compute_historical_churn_rates(plan_intervals: DataFrame) -> DataFrame:
    """Aggregate all snapshots into `subscribers` and `churn_rate` within the horizon, per plan and tenure bucket."""
    first_snapshot = F.col("period") + 1
    last_snapshot = F.least("next_period", F.lit(-HORIZON_PERIODS))
    snapshot_period = F.col("snapshot")
    churn_count = F.count_if(
        F.col("next_churn_period") < snapshot_period + HORIZON_PERIODS
    )
    return (
        plan_intervals.withColumn(
            "snapshot",
            F.explode(
                F.when(
                    first_snapshot <= last_snapshot,
                    F.sequence(first_snapshot, last_snapshot),
                )
            ),
        )
        .groupBy("plan_name", _tenure_bucket(snapshot_period).alias("tenure_band"))
        .agg(
            F.count("*").alias("subscribers"),
            (churn_count / F.count("*")).alias("churn_rate"),
        )
    )


def _tenure_bucket(snapshot_period: Column) -> Column:
    """Bucket the weeks since the last change on a log2 scale, with the first week in bucket 0."""
    tenure_weeks = (snapshot_period * PERIOD_DAYS - F.col("since_day")) / 7
    return F.greatest(F.ceil(F.log2(tenure_weeks)), F.lit(0))
