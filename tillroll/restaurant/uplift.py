"""Difference-in-differences estimate of the loyalty programme's effect on spend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import not_null
from tillroll.restaurant.spending import priced
from tillroll.sources.folders import materialize


def membership_uplift(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, weeks: int = 8
) -> DataFrame:
    """Estimate spend uplift, with one row per week for `weeks` weeks on either side of the join date.

    Members are eligible, with or without purchases, if that whole window lies within the date range of the purchase
    data. The result is empty if no member is eligible. `member_spend` is their mean spend in the week, and
    `baseline_spend` is that of non-members (the control group) on the same dates. `uplift` is the difference minus
    its pre-join mean. `baseline_spend` and `uplift` are null if there are no non-members.
    """
    visits = priced(
        purchases.where(not_null("customer_id", "order_date")), menu
    ).groupBy("customer_id", "order_date")
    # Pre-aggregate to at most one row per customer and day before the join.
    visits = visits.agg(F.sum("price").alias("spend"))
    visits = materialize(
        visits.join(members.withColumn("is_member", F.lit(True)), "customer_id", "left")
    )
    is_control = F.col("is_member").isNull()
    first_day, last_day, control_count = visits.agg(
        F.min(F.unix_date("order_date")),
        F.max(F.unix_date("order_date")),
        F.count_distinct(F.when(is_control, F.col("customer_id"))),
    ).first()

    first_offset = -7 * weeks
    last_offset = 7 * weeks - 1
    join_day = F.unix_date("joindate")
    is_eligible = (join_day + first_offset >= first_day) & (
        join_day + last_offset <= last_day
    )
    # The next three DataFrames have at most one row per join date and day offset, regardless of the member count.
    cohort_days = (
        members.where(is_eligible)
        .groupBy("joindate")
        .agg(F.count("*").alias("members"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(first_offset), F.lit(last_offset)))
        )
        .withColumn("order_date", F.date_add("joindate", "offset"))
    )
    in_window = F.datediff("order_date", "joindate").between(first_offset, last_offset)
    cohort_spend = (
        visits.where(is_eligible & in_window)
        .groupBy("joindate", "order_date")
        .agg(F.sum("spend").alias("own"))
    )
    control_spend = (
        visits.where(is_control)
        .groupBy("order_date")
        .agg(F.sum("spend").cast("double").alias("outside"))
    )

    member_count = F.sum(F.when(F.col("offset") % 7 == 0, F.col("members")))
    weekly_spend = (
        cohort_days.join(cohort_spend, ["joindate", "order_date"], "left")
        .join(control_spend, "order_date", "left")
        .groupBy(F.floor(F.col("offset") / 7).cast("int").alias("weeks_from_joining"))
        .agg(
            member_count.alias("total_members"),
            (F.zeroifnull(F.sum("own")) / member_count).alias("member_spend"),
            (
                F.zeroifnull(F.sum(F.col("members") * F.col("outside"))) / member_count
            ).alias("baseline_spend"),
        )
        .withColumn(
            "baseline_spend", F.try_divide("baseline_spend", F.lit(control_count))
        )
    )
    spend_diff = F.col("member_spend") - F.col("baseline_spend")
    pre_period_diff = F.avg(F.when(F.col("weeks_from_joining") < 0, spend_diff)).over(
        Window.partitionBy()
    )
    return weekly_spend.withColumn("uplift", spend_diff - pre_period_diff)
