"""Delivery duration prediction from features known at pickup."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.effects import StagewiseEffects
from tillroll.pizza.facts import filter_delivered

TRAINING_CUTOFF = date(2021, 10, 1)
BINS_PER_DOUBLING = 6
# The effect of a distance bin, hour or courier with this many deliveries is shrunk by half.
SHRINKAGE = 2.0
# Fallback pace in minutes per kilometre, used only when the training set is empty.
DEFAULT_PACE = 3.0


def delivery_duration_model(
    runner_orders: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on deliveries picked up before `cutoff` and predict the duration in minutes of the remaining ones.

    Only deliveries with a positive distance and duration are used. Pace (minutes per kilometre) is modelled as
    a product of distance, hour-of-day and courier effects. Distance is binned rather than fitted as a curve,
    which also lets the model account for the largest values being mostly data entry errors. Fitting in log
    space limits the influence of outliers that took hours.
    """
    distance = F.col("distance").cast("double")
    duration = F.col("duration")
    trips = (
        filter_delivered(runner_orders)
        .where((F.col("distance") > 0) & (duration > 0))
        .withColumns(
            {
                "band": F.floor(F.log2(distance) * BINS_PER_DOUBLING),
                "hour": F.hour("pickup_time"),
            }
        )
    )
    is_training = F.col("pickup_time") < F.lit(cutoff).cast("timestamp_ntz")
    model = StagewiseEffects.fit(
        trips.where(is_training),
        target=F.log(duration / distance),
        factors=[["band"], ["hour"], ["runner_id"]],
        shrinkage=SHRINKAGE,
        default=math.log(DEFAULT_PACE),
    )
    return model.predict(trips.where(~is_training), "log_pace").select(
        "order_id",
        "duration",
        (distance * F.exp("log_pace")).alias("predicted_duration"),
    )
