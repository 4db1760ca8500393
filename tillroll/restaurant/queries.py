"""Entry points that load the input tables from a data directory and run the restaurant queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.restaurant import (
    members,
    points,
    recommendations,
    segments,
    spending,
    uplift,
    value,
)
from tillroll.sources.tables import load


def _load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.bonus_visits(*load(spark, data_dir, "purchases", "menu"))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spend per customer."""
    return spending.customer_spend(*load(spark, data_dir, "purchases", "menu"))


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by total spend in descending order, excluding null customer IDs."""
    return spending.customer_spend_ranking(*load(spark, data_dir, "purchases", "menu"))


def customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visit days per customer."""
    return spending.customer_visit_days(*load(spark, data_dir, "purchases"))


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first item each customer bought."""
    return spending.first_purchase(*load(spark, data_dir, "purchases", "menu"))


def best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling item and its purchase count."""
    return spending.best_seller(*load(spark, data_dir, "purchases", "menu"))


def favourite_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequently purchased item."""
    return spending.favourite_item(*load(spark, data_dir, "purchases", "menu"))


def top_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent buyers of each item."""
    return spending.top_customers_per_product(
        *load(spark, data_dir, "purchases", "menu")
    )


def first_after_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first item each member bought after joining."""
    return members.first_after_joining(
        _load_visits(spark, data_dir), *load(spark, data_dir, "menu", "members")
    )


def last_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last item each member bought before joining."""
    return members.last_before_joining(
        _load_visits(spark, data_dir), *load(spark, data_dir, "menu", "members")
    )


def spend_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's item count and spend before joining."""
    return members.spend_before_joining(
        _load_visits(spark, data_dir), *load(spark, data_dir, "members")
    )


def purchases_nearest_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases from each member's last visit before the join date and first visit on or after it."""
    return members.purchases_nearest_joining(
        *load(spark, data_dir, "purchases", "members")
    )


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's spend before, on and after the join date, plus visits and favourite product."""
    return members.member_profile(
        *load(spark, data_dir, "purchases", "menu", "members")
    )


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's points: 10 per dollar, doubled for the bonus product."""
    return points.loyalty_points(*load(spark, data_dir, "purchases", "menu"))


def promotion_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's points, with all purchases earning double during the sign-up bonus period."""
    return points.promotion_points(
        _load_visits(spark, data_dir), *load(spark, data_dir, "members")
    )


def membership_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare members' weekly spend around the join date with non-members' spend on the same dates."""
    return uplift.membership_uplift(
        *load(spark, data_dir, "purchases", "menu", "members")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(*load(spark, data_dir, "purchases", "menu"))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's next-quarter spend, alongside actuals for that quarter and the previous one."""
    return value.customer_value_forecast(*load(spark, data_dir, "purchases", "menu"))


def menu_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five items each customer hasn't bought, using collaborative filtering."""
    return recommendations.menu_recommendations(
        *load(spark, data_dir, "purchases", "menu")
    )
