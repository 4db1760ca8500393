"""Primary key validation, since Parquet doesn't enforce constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY = "null_key"
ALREADY_STORED = "already_stored"
REPEATED_KEY = "repeated_key"

_MAX_ERROR_EXAMPLES = 5


class KeyViolation(ValueError):
    """Raised when an insert would produce a null or duplicate primary key."""


def find_key_violations(
    incoming_df: DataFrame, key: str, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the key values that would be null or duplicated if `incoming_df` were appended to `existing_df`.

    Output columns: the key, `stored_rows`, `incoming_rows` and `violation`. Both sides are counted in one
    aggregation, so hot keys are partially aggregated before the shuffle.
    """
    keys_df = incoming_df.select(key, F.lit(False).alias("stored"))
    if existing_df is not None:
        keys_df = keys_df.unionByName(
            existing_df.select(key, F.lit(True).alias("stored"))
        )
    counts_df = keys_df.groupBy(key).agg(
        F.count_if("stored").alias("stored_rows"),
        F.count_if(~F.col("stored")).alias("incoming_rows"),
    )
    violation = (
        F.when(F.col(key).isNull(), NULL_KEY)
        .when(F.col("stored_rows") > 0, ALREADY_STORED)
        .when(F.col("incoming_rows") > 1, REPEATED_KEY)
    )
    return counts_df.withColumn("violation", violation).where(
        (F.col("incoming_rows") > 0) & F.col("violation").isNotNull()
    )


def require_valid_key(
    incoming_df: DataFrame, key: str, existing_df: DataFrame | None = None
) -> None:
    """Raise `KeyViolation`, listing the lowest offending values, if the insert would violate the primary key."""
    examples = (
        find_key_violations(incoming_df, key, existing_df)
        .orderBy(key)
        .take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        details = ", ".join(f"{row[key]} ({row.violation})" for row in examples)
        raise KeyViolation(f"the insert would break the primary key {key}: {details}")
