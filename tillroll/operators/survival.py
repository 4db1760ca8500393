"""Survival analysis: time to first event with right-censored subjects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.folders import materialize


def kaplan_meier(subjects: DataFrame, events: DataFrame, event_type: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate for each `event_type` and each `day` on which it occurred.

    Returns the number of subjects `at_risk`, the event count (`reached`) and the cumulative incidence
    (`share_reached`). `subjects` has one row per subject, with the `last_day` on which they were observed. `events`
    has each subject's first event of each type, with its `day` and the subject's `last_day`.

    A subject is at risk of every event type until that event occurs or they are censored. To avoid cross joining
    subjects and types, the number at risk is the number still under observation, minus those of them who already had
    the event. Both come from daily counts, so no window partition has more than one row per day.
    """
    reverse_window = Window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    delta_specs = [("day", 1, 1), ("last_day", 0, -1)]
    deltas = [
        F.struct(
            F.col(day_column).alias("day"),
            F.lit(event_count).alias("reached"),
            F.lit(delta).alias("change"),
        )
        for day_column, event_count, delta in delta_specs
    ]
    grouped_deltas = events.select(event_type, F.inline(F.array(*deltas))).groupBy(
        event_type, "day"
    )
    daily_df = materialize(
        grouped_deltas.agg(
            F.sum("reached").alias("reached"), F.sum("change").alias("change")
        )
    )
    observed_df = (
        subjects.select(F.col("last_day").alias("day"), F.lit(1).alias("subjects"))
        .union(daily_df.select("day", F.lit(0)))
        .groupBy("day")
        .agg(F.sum(F.sum("subjects")).over(reverse_window).alias("watched"))
    )
    at_risk = F.col("watched") + F.sum("change").over(
        reverse_window.partitionBy(event_type)
    )
    survival = F.product(1 - F.col("reached") / F.col("at_risk")).over(
        Window.partitionBy(event_type).orderBy("day")
    )
    return (
        daily_df.join(observed_df, "day")
        .withColumn("at_risk", at_risk)
        .where(F.col("reached") > 0)
        .select(
            event_type,
            "day",
            "at_risk",
            "reached",
            (1 - survival).alias("share_reached"),
        )
    )
