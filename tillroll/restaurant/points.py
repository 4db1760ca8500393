"""Loyalty points calculations."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.restaurant.members import customer_visits
from tillroll.restaurant.spending import priced

PROMOTION_END = date(2021, 1, 31)


@dataclass(frozen=True)
class PointsScheme:
    """Rules for earning points per dollar. The multiplier applies to the bonus product and to all member purchases
    from the join date through `last_bonus_day` days after it. The two bonuses never stack.
    """

    points_per_dollar: int = 10
    multiplier: int = 2
    bonus_product_id: int = 1
    last_bonus_day: int = 7

    def bonus_product_amount(self) -> Column:
        """Return an aggregate expression that sums spend on the bonus product over priced purchases."""
        return F.sum(
            F.when(
                F.col("product_id") == self.bonus_product_id, F.col("price")
            ).otherwise(0)
        )

    def points(self, amount: Column, bonus_amount: Column) -> Column:
        """Compute the points for `amount` dollars, of which `bonus_amount` qualifies for the multiplier."""
        return (amount + bonus_amount * (self.multiplier - 1)) * self.points_per_dollar


STANDARD_SCHEME = PointsScheme()


def loyalty_points(
    purchases: DataFrame, menu: DataFrame, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Compute each customer's points with the product bonus but without the sign-up bonus."""
    points = scheme.points(F.sum("price"), scheme.bonus_product_amount())
    return priced(purchases, menu).groupBy("customer_id").agg(points.alias("points"))


def bonus_visits(
    purchases: DataFrame, menu: DataFrame, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Return `customer_visits` with an additional `bonus_product_amount` column."""
    return customer_visits(
        purchases, menu, scheme.bonus_product_amount().alias("bonus_product_amount")
    )


def promotion_points(
    visits: DataFrame,
    members: DataFrame,
    scheme: PointsScheme = STANDARD_SCHEME,
    through: date = PROMOTION_END,
) -> DataFrame:
    """Compute members' points with both bonuses. `visits` must come from `bonus_visits` with the same scheme.

    `points` follows the restaurant's own rule: all purchases count, the sign-up bonus lasts eight days, and
    neither bonus applies if the order date or join date is null. `points_as_asked` is the balance as of
    `through`, with a sign-up bonus that is one day shorter: one week including the join date.
    """
    has_dates = F.col("order_date").isNotNull() & F.col("joindate").isNotNull()
    base_points = scheme.points(F.col("amount"), F.lit(0))
    visit_points = F.when(
        has_dates, _compute_visit_points(scheme, scheme.last_bonus_day)
    ).otherwise(base_points)
    as_of_points = F.when(
        F.col("order_date") <= through,
        _compute_visit_points(scheme, scheme.last_bonus_day - 1),
    )
    return (
        visits.join(members, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.sum(visit_points).alias("points"),
            F.sum(as_of_points.otherwise(0)).alias("points_as_asked"),
        )
    )


def points_balances(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    scheme: PointsScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Compute `total_items` and `points` per non-null customer ID, including the sign-up bonus for members."""
    return (
        bonus_visits(purchases, menu, scheme)
        .join(members, "customer_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("items").alias("total_items"),
            F.sum(_compute_visit_points(scheme, scheme.last_bonus_day)).alias("points"),
        )
    )


def _compute_visit_points(scheme: PointsScheme, last_bonus_day: int) -> Column:
    in_bonus_period = F.datediff("order_date", "joindate").between(0, last_bonus_day)
    bonus_amount = F.when(in_bonus_period, F.col("amount")).otherwise(
        F.col("bonus_product_amount")
    )
    return scheme.points(F.col("amount"), bonus_amount)
