"""Data quality queries on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.profile import column_completeness
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import load


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every input table against its declared schema and report column completeness."""
    return column_completeness(dict(zip(SCHEMAS, load(spark, data_dir, *SCHEMAS))))
