"""Loyalty member purchases before and after the join date.

Purchases are pre-aggregated with `customer_visits` before the join to `members`. This limits skew: even a hot key
such as a company card contributes at most one row per day. `visits` is that aggregate, recomputed or materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import not_null
from tillroll.operators.ranking import top_per_group
from tillroll.operators.temporal import Side, nearest_to, relative_to
from tillroll.restaurant.spending import favourite_products, priced, with_product_name


def customer_visits(
    purchases: DataFrame, menu: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate purchases by non-null customer ID and date, keeping null dates and adding any `extra_aggs`."""
    base_aggs = [F.count("*").alias("items"), F.sum("price").alias("amount")]
    return (
        priced(purchases.where(not_null("customer_id")), menu)
        .groupBy("customer_id", "order_date")
        .agg(*base_aggs, F.min("product_id").alias("lowest_product_id"), *extra_aggs)
    )


def first_after_joining(
    visits: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the first item each member bought strictly after the join date."""
    return _nearest_item(visits, menu, members, "after")


def last_before_joining(
    visits: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the last item each member bought strictly before the join date."""
    return _nearest_item(visits, menu, members, "before")


def _nearest_item(
    visits: DataFrame, menu: DataFrame, members: DataFrame, side: Side
) -> DataFrame:
    nearest_visits = nearest_to(
        visits, members, "customer_id", "order_date", "joindate", side
    )
    return with_product_name(
        nearest_visits.withColumnRenamed("lowest_product_id", "product_id"), menu
    )


def spend_before_joining(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Sum each member's items and spend strictly before the join date, omitting members with no such purchases."""
    prior_visits = relative_to(
        visits, members, "customer_id", "order_date", "joindate", "before"
    )
    return prior_visits.groupBy("customer_id").agg(
        F.sum("items").alias("total_items"), F.sum("amount").alias("total_amount")
    )


def purchases_nearest_joining(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Count units per product, including off-menu products, for the visits on either side of each member's join date.

    `side` is 'before' for the last visit before the join date, and 'from' for the first on or after it.
    """
    daily_units = (
        purchases.where(not_null("order_date", "product_id"))
        .groupBy("customer_id", "order_date", "product_id")
        .agg(F.count("*").alias("units"))
    )
    days_from_joining = F.datediff("order_date", "joindate")
    member_units = daily_units.join(
        members.where(not_null("joindate")), "customer_id"
    ).select(
        "customer_id",
        F.when(days_from_joining < 0, "before").otherwise("from").alias("side"),
        "product_id",
        "order_date",
        days_from_joining.alias("days_from_joining"),
        "units",
    )
    return top_per_group(
        member_units,
        ["customer_id", "side"],
        [F.abs("days_from_joining")],
        keep_ties=True,
    )


def member_profile(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each member's spend before, on and after the join date, plus visits and favourite product.

    Spend with a null order date or join date goes to `spend_undated`, so the four columns sum to the total.
    """
    days_from_joining = F.datediff("order_date", "joindate")
    period_conditions = {
        "spend_before": days_from_joining < 0,
        "spend_on": days_from_joining == 0,
        "spend_after": days_from_joining > 0,
        "spend_undated": days_from_joining.isNull(),
    }
    spend_aggs = [
        F.coalesce(F.sum(F.when(in_period, F.col("amount"))), F.lit(0)).alias(name)
        for name, in_period in period_conditions.items()
    ]
    profiles = (
        members.join(customer_visits(purchases, menu), "customer_id", "left")
        .groupBy("customer_id", "joindate")
        .agg(
            *spend_aggs,
            F.count("order_date").alias("visit_days"),
            F.max("order_date").alias("last_visit")
        )
    )
    favourites = favourite_products(purchases, menu).withColumnRenamed(
        "product_id", "favourite_product_id"
    )
    return profiles.join(favourites, "customer_id", "left")
