"""Billing schedule for paid subscription plans."""

from collections.abc import Mapping
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import month_index
from tillroll.operators.sequences import OrderedGroups, row_number
from tillroll.sources import sinks
from tillroll.sources.folders import materialize
from tillroll.subscriptions.journeys import subscription_periods

BILLED_UNTIL = date(2022, 1, 1)
MONTHS_BETWEEN_CHARGES: Mapping[str, int] = {
    "basic monthly": 1,
    "pro monthly": 1,
    "pro annual": 12,
}


def billing_schedule(
    subscriptions: DataFrame,
    until: date = BILLED_UNTIL,
    billing_intervals: Mapping[str, int] = MONTHS_BETWEEN_CHARGES,
) -> DataFrame:
    """Return all charges due before `until`, numbered chronologically per customer.

    `billing_intervals` maps each billable plan to the number of months between charges. A subscription period is
    charged at its start and then once per interval until the next period starts. Due dates are offset from the
    period start, so a charge on the 31st returns to the 31st after a shorter month.
    """
    interval_months = F.create_map(
        *map(F.lit, chain.from_iterable(billing_intervals.items()))
    )[F.col("plan_name")]
    start = F.col("valid_from")
    end = F.least("valid_to", F.lit(until).cast("timestamp_ntz"))
    charges = (
        subscription_periods(subscriptions)
        .where(interval_months.isNotNull() & (start < end))
        .withColumn(
            "months",
            F.explode(
                F.sequence(
                    F.lit(0), month_index(end) - month_index(start), interval_months
                )
            ),
        )
        .withColumn("due_time", start + F.make_ym_interval(months=F.col("months")))
        .where(F.col("due_time") < end)
        .select("customer_id", "plan_name", "due_time")
    )
    charges_by_customer = OrderedGroups.of(
        materialize(charges), ["customer_id"], ["due_time"]
    )
    numbered_charges = charges_by_customer.with_columns(charge_number=row_number()).rows
    return numbered_charges.select(
        "customer_id", "charge_number", "plan_name", "due_time"
    )


def store_billing_schedule(
    subscriptions: DataFrame, path: str, until: date = BILLED_UNTIL
) -> DataFrame:
    """Overwrite the table at `path` with the output of `billing_schedule` and read it back."""
    charges = billing_schedule(subscriptions, until)
    sinks.replace_table(charges, path)
    return sinks.read_with_schema(charges.sparkSession, path, charges.schema)
