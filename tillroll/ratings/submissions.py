"""Append and upsert jobs that load submitted ratings into a copy of the ratings table.

Both jobs write the table to the `ratings` subdirectory of their output location and are idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.operators.keys import (
    ALREADY_STORED,
    NULL_KEY,
    REPEATED_KEY,
    find_key_violations,
)
from tillroll.operators.skew import join_skewed
from tillroll.sources import sinks
from tillroll.sources.folders import join_path
from tillroll.sources.incremental import IncrementalTable
from tillroll.sources.schemas import SCHEMAS

RATINGS_SCHEMA = SCHEMAS["rating_table"]
RATINGS_KEY = "order_id"
LOWEST_RATING, HIGHEST_RATING = 1, 5

BAD_RATING = "bad_rating"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

_OUTCOMES_SCHEMA = StructType(
    [*SCHEMAS["rating_submissions"], StructField("outcome", StringType())]
)


def is_valid_submission() -> Column:
    """Return a predicate for a non-null `order_id` and an in-range rating. A null result means invalid."""
    return F.col("order_id").isNotNull() & F.col("rating").between(
        LOWEST_RATING, HIGHEST_RATING
    )


def latest_per_order(submissions: DataFrame) -> DataFrame:
    """Return the latest submission for each order. Partial aggregation reduces hot keys before the shuffle."""
    sort_cols = ["submitted_at", "submission_id"]
    value_cols = [
        name for name in submissions.columns if name not in ("order_id", *sort_cols)
    ]
    latest = submissions.groupBy("order_id").agg(
        F.max(F.struct(*sort_cols, *value_cols)).alias("latest")
    )
    return latest.select("order_id", "latest.*")


def primary_key_check(
    rating_table: DataFrame, rating_submissions: DataFrame
) -> DataFrame:
    """Return the order ids that would violate the primary key if every submitted row were inserted as is."""
    return find_key_violations(rating_submissions, RATINGS_KEY, rating_table)


def classify_submissions(
    submissions: DataFrame, stored_orders: DataFrame, inserted_orders: DataFrame
) -> DataFrame:
    """Deduplicate submissions and add an `outcome`: the first matching rejection reason, or 'inserted'.

    For an order that is not already stored, the earliest valid submission is inserted, unless a previous run
    already inserted that order.
    """
    sort_key = F.struct("submitted_at", "submission_id")
    order_status = (
        submissions.where(is_valid_submission())
        .groupBy("order_id")
        .agg(F.min(sort_key)["submission_id"].alias("earliest_id"))
        .join(
            stored_orders.select("order_id", F.lit(True).alias("stored")),
            "order_id",
            "left",
        )
        .join(
            inserted_orders.select("order_id", F.lit(True).alias("inserted")),
            "order_id",
            "left",
        )
    )
    outcome = (
        F.when(F.col("order_id").isNull(), NULL_KEY)
        .when(~is_valid_submission().eqNullSafe(True), BAD_RATING)
        .when(F.col("stored"), ALREADY_STORED)
        .when(
            F.col("inserted") | (F.col("submission_id") != F.col("earliest_id")),
            REPEATED_KEY,
        )
        .otherwise(INSERTED)
    )
    joined = join_skewed(submissions, order_status, "order_id", "left")
    return joined.select(*submissions.columns, outcome.alias("outcome")).distinct()


def rating_append(
    rating_table: DataFrame, rating_submissions: DataFrame, output_dir: str
) -> DataFrame:
    """Append the first valid rating of each new order, and return every submission's outcome.

    Existing ratings are never updated. Rejected submissions are written to `quarantine` with their reason.

    The `outcomes` directory acts as a write-ahead log: outcomes are recorded there first, and the ratings and
    quarantine tables are then updated from it. A rerun therefore completes an interrupted run, classifies only
    new submissions and never writes duplicates.
    """
    spark = rating_table.sparkSession
    target_path = join_path(output_dir, "ratings")
    quarantine_path = join_path(output_dir, "quarantine")
    sinks.write_once(rating_table, target_path)

    is_inserted = F.col("outcome") == INSERTED
    outcome_log = IncrementalTable(
        spark, join_path(output_dir, "outcomes"), _OUTCOMES_SCHEMA
    )
    previous_outcomes = outcome_log.read()
    new_submissions = rating_submissions.join(
        previous_outcomes, "submission_id", "left_anti"
    )
    outcome_log.write_batch(
        classify_submissions(
            new_submissions, rating_table, previous_outcomes.where(is_inserted)
        ),
        outcome_log.next_batch_id(),
    )

    outcomes = outcome_log.read()
    sinks.append_missing(
        outcomes.where(is_inserted).select(*RATINGS_SCHEMA.names),
        target_path,
        RATINGS_KEY,
    )
    sinks.replace_table(
        outcomes.where(~is_inserted).withColumnRenamed("outcome", "reason"),
        quarantine_path,
    )
    return outcomes.drop("submitted_at")


def merge_ratings(
    stored_ratings: DataFrame, rating_submissions: DataFrame
) -> DataFrame:
    """Return the ratings table with each order's latest valid submission upserted."""
    updates = latest_per_order(rating_submissions.where(is_valid_submission()))
    updates = updates.select(
        "order_id", F.col("rating").cast("tinyint").alias("submitted")
    )
    merged = stored_ratings.join(updates, "order_id", "full")
    return merged.select("order_id", F.coalesce("submitted", "rating").alias("rating"))


def rating_upsert(
    rating_table: DataFrame, rating_submissions: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert new and revised ratings, and return the stored table with each row's `action`.

    The action is derived by comparing the stored table with `rating_table`, so a rerun returns the same result.
    """
    spark = rating_table.sparkSession
    target_path = join_path(output_dir, "ratings")
    sinks.write_once(rating_table, target_path)
    sinks.replace_table(
        merge_ratings(
            sinks.read_with_schema(spark, target_path, RATINGS_SCHEMA),
            rating_submissions,
        ),
        target_path,
    )

    original_ratings = rating_table.select(
        "order_id", F.struct("rating").alias("given")
    )
    action = (
        F.when(F.col("given").isNull(), INSERTED)
        .when(F.col("rating").eqNullSafe(F.col("given.rating")), UNCHANGED)
        .otherwise(UPDATED)
    )
    stored_ratings = sinks.read_with_schema(spark, target_path, RATINGS_SCHEMA)
    return stored_ratings.join(original_ratings, "order_id", "left").select(
        "order_id", "rating", action.alias("action")
    )
