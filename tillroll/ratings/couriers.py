"""Courier ratings adjusted for each customer's rating bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import not_null
from tillroll.operators.two_way import fit_subject_effects
from tillroll.sources.folders import materialize

# Regularisation strength: equivalent to giving every courier and customer this many extra, exactly average ratings.
EFFECT_PENALTY = 5.0


def mean_ratings(rated_orders: DataFrame) -> DataFrame:
    """Return each courier's `rated_orders` count and unadjusted `avg_rating`."""
    return rated_orders.groupBy("runner_id").agg(
        F.count("*").alias("rated_orders"), F.avg("rating").alias("avg_rating")
    )


def adjusted_courier_ratings(
    deliveries: DataFrame, rating_table: DataFrame, penalty: float = EFFECT_PENALTY
) -> DataFrame:
    """Return `mean_ratings` plus `adjusted_rating`, each courier's expected rating from an average customer.

    A rating is modelled as the global mean plus a courier effect and a customer effect. Only delivered
    orders with a non-null rating, courier and customer are included.
    """
    columns = ["runner_id", "customer_id", "rating"]
    rated_orders = materialize(
        deliveries.join(rating_table, "order_id")
        .select(*columns)
        .where(not_null(*columns))
    )
    global_mean = F.lit(rated_orders.agg(F.avg("rating")).first()[0]).cast("double")
    effects = fit_subject_effects(
        rated_orders, "runner_id", "customer_id", F.col("rating") - global_mean, penalty
    )
    adjusted_ratings = effects.select(
        "runner_id", (global_mean + F.col("effect")).alias("adjusted_rating")
    )
    return mean_ratings(rated_orders).join(adjusted_ratings, "runner_id")
