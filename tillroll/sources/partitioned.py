"""Copies of the five log tables partitioned by day, month or pizza. Any job can use them instead of flat tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import sinks
from tillroll.sources.tables import load, table_path

MONTH_COLUMN = "dt"
# Maps each table partitioned by a derived month column to the timestamp column it is derived from.
_MONTH_SOURCE_COLUMNS = {
    "runner_orders": "pickup_time",
    "rating_submissions": "submitted_at",
    "subscriptions": "start_time",
}
PARTITION_COLUMNS: Mapping[str, str] = {
    "purchases": "order_date",
    "customer_orders": "pizza_id",
    **dict.fromkeys(_MONTH_SOURCE_COLUMNS, MONTH_COLUMN),
}


def with_partition_column(df: DataFrame, table_name: str) -> DataFrame:
    """Add a first-day-of-month partition column if the table is partitioned by month."""
    if table_name not in _MONTH_SOURCE_COLUMNS:
        return df
    return df.withColumn(
        MONTH_COLUMN,
        F.trunc(F.col(_MONTH_SOURCE_COLUMNS[table_name]).cast("date"), "month"),
    )


def store_partitioned_logs(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Copy each log table in full, including its null partition. A rerun replaces a copy only once fully written."""
    for (name, column), df in zip(
        PARTITION_COLUMNS.items(), load(spark, data_dir, *PARTITION_COLUMNS)
    ):
        sinks.replace_table(
            with_partition_column(df, name),
            table_path(output_dir, name),
            partition_by=column,
        )
