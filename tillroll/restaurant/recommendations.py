"""Recommendations of menu items a customer hasn't bought, from a latent factor model of all customers' purchases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.factors import FactorModel
from tillroll.restaurant.spending import units_bought
from tillroll.sources.folders import materialize

TRAINING_CUTOFF = date(2021, 10, 1)


def fit_preference_model(
    purchases: DataFrame, menu: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> FactorModel:
    """Fit a factor model using only purchases before `cutoff` that have a non-null customer ID.

    The implicit rating is log1p of the units bought, so repeat purchases count but outliers such as a company card
    don't dominate the model.
    """
    training_data = purchases.where(
        F.col("customer_id").isNotNull() & (F.col("order_date") < cutoff)
    )
    ratings = units_bought(training_data, menu).select(
        "customer_id", "product_id", F.log1p("total_purchased")
    )
    return FactorModel.fit(
        materialize(ratings.toDF("user", "item", "liking")),
        menu.select("product_id").toDF("item"),
    )


def menu_recommendations(
    purchases: DataFrame,
    menu: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    places: int = 5,
) -> DataFrame:
    """Return the top `places` unpurchased products, ranked by `place`, per customer with a purchase before `cutoff`.

    Null customer IDs are excluded, and products with no purchases rank last. A customer gets fewer rows only if
    there are fewer candidate products.
    """
    return (
        fit_preference_model(purchases, menu, cutoff)
        .best_new_items(places)
        .toDF("customer_id", "place", "product_id")
    )
