"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import not_null
from tillroll.restaurant.members import customer_visits
from tillroll.sources.folders import materialize

# K-means has converged once the centroids move less than this many standard deviations.
CENTROID_TOLERANCE = 0.01
MAX_ITERATIONS = 50


def customer_segments(
    purchases: DataFrame, menu: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster customers with k-means, ignoring null customer IDs and order dates. Segment labels are arbitrary.

    The features are recency (days from the customer's last visit to the latest visit overall), visit count and
    spend. The last two are log-transformed so that outliers such as a company card don't dominate. Each feature
    is standardized to mean 0 and variance 1.
    """
    customers = materialize(
        customer_visits(purchases.where(not_null("order_date")), menu)
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("order_date")).alias("last_day"),
            F.count("*").alias("visit_days"),
            F.sum("amount").alias("total_amount"),
        )
    )
    features = [
        -F.col("last_day"),
        F.log1p("visit_days"),
        F.log1p(F.greatest("total_amount", F.lit(0))),
    ]
    latest_day, means, stddevs = customers.agg(
        F.max("last_day"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()

    if latest_day is None:
        segmented = customers.withColumn("segment", F.lit(0))
    else:
        scaled_features = [
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(features, means, stddevs)
        ]
        training_data = customers.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            tol=CENTROID_TOLERANCE,
            maxIter=MAX_ITERATIONS,
            predictionCol="segment",
        )
        segmented = kmeans.fit(training_data).transform(training_data)

    recency = F.lit(latest_day).cast("int") - F.col("last_day")
    return segmented.select(
        "customer_id",
        recency.alias("recency_days"),
        "visit_days",
        "total_amount",
        "segment",
    )
