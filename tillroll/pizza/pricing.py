"""Revenue, courier pay and profit, computed with exact arithmetic.

`orders` is the output of `facts.order_summary`, either computed directly or read from a stored table.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money, not_null
from tillroll.pizza.facts import filter_fulfilled, is_delivered


@dataclass(frozen=True)
class Tariff:
    """Prices in dollars. Every line other than the meat pizza costs `other_pizza`, even if its `pizza_id` is null."""

    meat_pizza: int
    other_pizza: int
    extra: int = 1
    per_km: Decimal = Decimal("0.30")

    def pizza_money(self) -> Column:
        """Return the total price of an order's pizzas, based on its `lines` and `meat_lines` columns."""
        meat_lines = F.col("meat_lines")
        return (
            meat_lines * self.meat_pizza
            + (F.col("lines") - meat_lines) * self.other_pizza
        )

    def courier_pay(self, distance: Column) -> Column:
        """Return the courier pay for a distance in kilometres."""
        return distance * F.lit(self.per_km)


STATED_TARIFF = Tariff(meat_pizza=12, other_pizza=10)
# The house rule swaps the two pizza prices.
HOUSE_TARIFF = Tariff(meat_pizza=10, other_pizza=12)


def _sum_delivered(value: Column) -> Column:
    return F.sum(F.when(is_delivered(), value))


def revenue(
    orders: DataFrame, house: Tariff = HOUSE_TARIFF, stated: Tariff = STATED_TARIFF
) -> DataFrame:
    """Return delivered pizza revenue under both tariffs, with no charge for changes; null if nothing was delivered."""
    return filter_fulfilled(orders).agg(
        F.sum(house.pizza_money()).alias("total_money"),
        F.sum(stated.pizza_money()).alias("total_money_as_asked"),
    )


def revenue_with_extras(
    orders: DataFrame, house: Tariff = HOUSE_TARIFF, stated: Tariff = STATED_TARIFF
) -> DataFrame:
    """Return `revenue` plus a charge for each item in the extras lists, even if it matches no topping.

    The house rule also charges for empty items and for extras on undelivered orders. The `_as_asked` column does not.
    """
    house_revenue = (
        _sum_delivered(house.pizza_money()) + F.sum("listed_extras") * house.extra
    )
    stated_revenue = _sum_delivered(
        stated.pizza_money() + F.col("filled_extras") * stated.extra
    )
    orders_with_lines = orders.where(not_null("lines"))
    return orders_with_lines.agg(
        house_revenue.alias("total_money"), stated_revenue.alias("total_money_as_asked")
    )


def net_revenue(
    orders: DataFrame, house: Tariff = HOUSE_TARIFF, stated: Tariff = STATED_TARIFF
) -> DataFrame:
    """Return `revenue` minus courier pay; null if there are no deliveries or no recorded distances.

    Distance is paid once per order, including orders with no lines. The house rule pays for every recorded distance,
    while the `_as_asked` column pays only for delivered orders.
    """
    distance = F.col("distance")
    house_net = _sum_delivered(house.pizza_money()) - house.courier_pay(F.sum(distance))
    stated_net = _sum_delivered(stated.pizza_money()) - stated.courier_pay(
        _sum_delivered(distance)
    )
    payable = orders.where(is_delivered() | distance.isNotNull())
    return payable.agg(
        money(house_net).alias("leftover_money"),
        money(stated_net).alias("leftover_money_as_asked"),
    )


def daily_profit(orders: DataFrame, tariff: Tariff = STATED_TARIFF) -> DataFrame:
    """Return revenue, courier pay, profit and running profit of delivered orders, by the date of their earliest line.

    Orders with no `order_time` are grouped under a null date, which sorts first in the running profit.
    """
    daily = price_daily_volumes(daily_volumes(orders), tariff)
    # An unpartitioned window is safe here: there is one row per calendar day, regardless of order volume.
    running_window = Window.orderBy(F.asc_nulls_first("order_date")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily.withColumn(
        "running_profit", money(F.sum("profit").over(running_window))
    )


def daily_volumes(orders: DataFrame) -> DataFrame:
    """Aggregate the quantities needed to price delivered orders by `order_date`. All measures are additive."""
    by_day = filter_fulfilled(orders).groupBy(
        F.col("order_time").cast("date").alias("order_date")
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("lines", "meat_lines", "filled_extras", "distance")
    ]
    return by_day.agg(F.count("*").alias("total_orders"), *sums)


def price_daily_volumes(
    volumes: DataFrame, tariff: Tariff = STATED_TARIFF
) -> DataFrame:
    """Compute revenue, courier pay and profit from the output of `daily_volumes`."""
    return volumes.select(
        "order_date",
        "total_orders",
        tariff.pizza_money().alias("pizza_money"),
        (F.col("filled_extras") * tariff.extra).alias("extras_money"),
        money(tariff.courier_pay(F.zeroifnull("distance"))).alias("courier_pay"),
    ).withColumn(
        "profit",
        money(F.col("pizza_money") + F.col("extras_money") - F.col("courier_pay")),
    )
