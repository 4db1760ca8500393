"""Daily demand forecasting by pizza type."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.folders import materialize

FORECAST_START = date(2021, 12, 4)
FORECAST_DAYS = 28
HALF_LIFE_WEEKS = 8.0
# At this many sales, a pizza type's own day-of-week seasonality and the global seasonality are weighted equally.
SEASONALITY_SHRINKAGE = 2_000


def pizza_demand_forecast(
    customer_orders: DataFrame,
    pizza_names: DataFrame,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return the daily `forecast` and actual `total_pizza` per named pizza type, for `days` days from `start`.

    The model is trained on orders before `start`. It fits a linear trend to each type's weekly totals since its
    first order, with weights that halve every `half_life_weeks`, then splits each week into days using day-of-week
    seasonality from the type's full history. Order lines are scanned once and aggregated by type and day.
    """
    end = F.date_add(F.lit(start), days).cast("timestamp_ntz")
    daily = materialize(
        customer_orders.where(F.col("order_time") < end)
        .groupBy(
            "pizza_id",
            F.datediff(F.col("order_time").cast("date"), F.lit(start)).alias("day"),
        )
        .agg(F.count("*").alias("lines"))
    )
    day, lines = F.col("day"), F.col("lines")
    week = F.floor(day / 7)
    weekday = F.pmod(day, F.lit(7))
    is_past = day < 0

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    weekday_sums = [sum_if(lines, is_past & (weekday == offset)) for offset in range(7)]
    history = daily.groupBy("pizza_id").agg(
        sum_if(lines, is_past).alias("sold"),
        F.array(*weekday_sums).alias("sold_by_weekday"),
        F.map_from_entries(
            F.collect_list(F.when(~is_past, F.struct("day", "lines")))
        ).alias("actual"),
    )
    global_shares = daily.agg(
        F.array(*[F.try_divide(sold, sum_if(lines, is_past)) for sold in weekday_sums])
    ).scalar()
    smoothed_sales = (
        F.get("sold_by_weekday", weekday)
        + F.get(global_shares, weekday) * SEASONALITY_SHRINKAGE
    )
    weekday_share = smoothed_sales / (F.col("sold") + SEASONALITY_SHRINKAGE)
    weekly = (
        daily.where(is_past)
        .groupBy("pizza_id", week.alias("week"))
        .agg(F.sum(lines).cast("double").alias("sold"))
    )
    return (
        pizza_names.join(history, "pizza_id", "left")
        .join(_fit_trends(weekly, half_life_weeks), "pizza_id", "left")
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .select(
            "pizza_id",
            F.date_add(F.lit(start), day).alias("order_date"),
            F.coalesce(F.col("actual")[day], F.lit(0)).alias("total_pizza"),
            F.greatest(
                (F.col("level") + F.col("slope") * week) * weekday_share, F.lit(0.0)
            ).alias("forecast"),
        )
    )


def _fit_trends(weekly: DataFrame, half_life_weeks: float) -> DataFrame:
    """Fit a weighted least-squares trend per pizza type, returning its `level` at week 0 and its `slope`.

    Weeks without sales count as 0. The slope is scaled by t^2 / (t^2 + 1), where t is its t-statistic, so it shrinks
    smoothly towards zero when the history is short or noisy.
    """
    week, sold = F.col("week"), F.col("sold")

    def weight(week_offset: Column) -> Column:
        return F.pow(F.lit(2.0), week_offset / half_life_weeks)

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        all_weeks = F.sequence(F.min(week), F.lit(-1))
        return F.aggregate(
            all_weeks, F.lit(0.0), lambda acc, x: acc + weight(x) * term(x)
        )

    total_weight = weighted_sum(lambda _: F.lit(1))
    means = weekly.groupBy("pizza_id").agg(
        (weighted_sum(lambda x: x) / total_weight).alias("week"),
        (weighted_sum(lambda x: x * x) / total_weight).alias("week_squared"),
        (total_weight * total_weight / weighted_sum(weight)).alias("effective_weeks"),
        (F.sum(weight(week) * sold) / total_weight).alias("sold"),
        (F.sum(weight(week) * sold * sold) / total_weight).alias("sold_squared"),
        (F.sum(weight(week) * sold * week) / total_weight).alias("sold_times_week"),
    )
    covariance = F.col("sold_times_week") - sold * week
    raw_slope = F.try_divide(covariance, F.col("week_squared") - week * week)
    signal = (
        raw_slope * covariance * F.greatest(F.col("effective_weeks") - 2, F.lit(0.0))
    )
    noise = F.greatest(
        F.col("sold_squared") - sold * sold - raw_slope * covariance, F.lit(0.0)
    )
    slope = F.zeroifnull(raw_slope * F.try_divide(signal, signal + noise))
    return means.withColumn("slope", slope).select(
        "pizza_id", "slope", (sold - F.col("slope") * week).alias("level")
    )
