"""Forecast of each customer's next-quarter spend.

The baseline is a run rate (`pace`): exponentially decayed visit frequency times average spend per visit. On its own,
this overestimates churned customers and those with a one-off spike. To calibrate it, the run rate is also computed as
of the start of every earlier quarter and compared with the actual spend of customers of similar frequency and recency.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import not_null
from tillroll.operators.effects import StagewiseEffects
from tillroll.restaurant.members import customer_visits
from tillroll.sources.folders import materialize

VALUE_CUTOFF = date(2021, 10, 1)
QUARTER_DAYS = 365.25 / 4
# Exponential decay factor: the weight of a quarter relative to the next one.
DECAY = 0.6
# Smoothing prior: each customer gets this many pseudo-visits at the global mean spend per visit.
PRIOR_VISITS = 3
# Shrinkage: a group's correction is halved when its run rates sum to this multiple of the mean spend per visit.
PRIOR_BILLS = 30


def customer_value_forecast(
    purchases: DataFrame, menu: DataFrame, cutoff: date = VALUE_CUTOFF
) -> DataFrame:
    """Forecast spend in the three months from `cutoff` for each non-null customer ID with an earlier purchase.

    Returns `predicted_amount` with `recent_amount` (the previous three months) and the actual `future_amount`.
    Purchases on or after `cutoff` are used only for `future_amount`. Without training data, the prediction falls back
    to the customer's run rate.
    """
    visits = customer_visits(purchases.where(not_null("order_date")), menu)
    quarter = F.floor(F.months_between("order_date", F.lit(cutoff)) / 3).cast("int")
    quarterly_totals = visits.groupBy("customer_id", quarter.alias("quarter")).agg(
        F.sum("amount").alias("amount"),
        F.count("*").alias("visits"),
        F.min("order_date").alias("first_visit"),
        F.max("order_date").alias("last_visit"),
    )
    history_entry = F.when(
        F.col("quarter") < 0,
        F.struct("quarter", "amount", "visits", "first_visit", "last_visit"),
    )
    # The collected array is bounded: at most one entry per quarter, regardless of the visit count.
    customers = quarterly_totals.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(history_entry)).alias("history"),
        F.sum(F.when(F.col("quarter") == -1, F.col("amount")).otherwise(0)).alias(
            "recent_amount"
        ),
        F.sum(F.when(F.col("quarter") == 0, F.col("amount")).otherwise(0)).alias(
            "future_amount"
        ),
    )
    customers = materialize(customers.where(F.size("history") > 0))
    visit_stats = customers.select(F.inline("history")).agg(
        F.sum(F.greatest("amount", F.lit(0))) / F.sum("visits")
    )
    mean_visit_spend = visit_stats.first()[0] or 1.0

    first_quarter = F.col("history")[0]["quarter"]
    as_of = F.col("as_of")
    snapshots = customers.where(first_quarter < -1)
    snapshots = snapshots.withColumn(
        "as_of", F.explode(F.sequence(first_quarter + 1, F.lit(-1)))
    )
    actual_spend = F.get(
        F.filter("history", lambda entry: entry["quarter"] == as_of), 0
    )["amount"]
    bucket_totals = (
        _compute_customer_features(snapshots, cutoff, mean_visit_spend)
        .groupBy("regularity", "absence")
        .agg(
            F.sum(F.pow(DECAY, -1 - as_of) * F.col("pace")).alias("pace"),
            F.sum(F.pow(DECAY, -1 - as_of) * F.greatest(actual_spend, F.lit(0))).alias(
                "spent"
            ),
        )
    )
    # Weighting each ratio by its run rate gives total spend over total run rate, which minimizes Poisson loss.
    correction_model = StagewiseEffects.fit(
        materialize(bucket_totals.where(F.col("pace") > 0)),
        target=F.col("spent") / F.col("pace"),
        factors=[["absence"], ["regularity", "absence"]],
        shrinkage=PRIOR_BILLS * mean_visit_spend,
        default=1.0,
        weight=F.col("pace"),
    )
    scored = correction_model.predict(
        _compute_customer_features(
            customers.withColumn("as_of", F.lit(0)), cutoff, mean_visit_spend
        ),
        "correction",
    )
    predicted_amount = F.col("pace") * F.greatest("correction", F.lit(0.0))
    return scored.select(
        "customer_id",
        "recent_amount",
        "future_amount",
        predicted_amount.alias("predicted_amount"),
    )


def _compute_customer_features(
    customers: DataFrame, cutoff: date, mean_visit_spend: float
) -> DataFrame:
    """Add point-in-time features computed from the quarters before `as_of`.

    `pace` is the run rate in dollars per quarter. `regularity` and `absence` are log2 buckets of frequency and recency.
    """
    as_of = F.col("as_of")
    prior_quarters = F.col("known")
    as_of_date = F.add_months(F.lit(cutoff), 3 * as_of)

    def decayed_sum(field: str) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            return acc + F.greatest(entry[field], F.lit(0)) * F.pow(
                DECAY, as_of - 1 - entry["quarter"]
            )

        return F.aggregate(prior_quarters, F.lit(0.0), accumulate)

    # Pad tenure by a third of a quarter, since a few days of history would give new customers an unstable visit rate.
    tenure_quarters = (
        F.datediff(as_of_date, prior_quarters[0]["first_visit"]) / QUARTER_DAYS + 1 / 3
    )
    visit_rate = (
        decayed_sum("visits") * (1 - DECAY) / (1 - F.pow(DECAY, tenure_quarters))
    )
    visit_spend = (decayed_sum("amount") + PRIOR_VISITS * mean_visit_spend) / (
        decayed_sum("visits") + PRIOR_VISITS
    )
    visit_count = F.aggregate(
        prior_quarters, F.lit(0.0), lambda acc, entry: acc + entry["visits"]
    )
    recency_weeks = (
        F.datediff(as_of_date, F.element_at(prior_quarters, -1)["last_visit"]) / 7
    )
    return customers.withColumn(
        "known", F.filter("history", lambda entry: entry["quarter"] < as_of)
    ).withColumns(
        {
            "pace": visit_rate * visit_spend,
            "regularity": F.floor(F.log2(visit_count)),
            "absence": F.floor(F.log2(1 + recency_weeks)),
        }
    )
