"""Column completeness profiling."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField


def column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and empty strings per table and column, scanning each table once."""
    profiles = [
        df.agg(F.array(*map(_column_counts, df.schema)).alias("columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def _column_counts(field: StructField) -> Column:
    column = F.col(field.name)
    row_count = F.count("*")
    empty_count = (
        F.count_if(column == "")
        if isinstance(field.dataType, StringType)
        else F.lit(0).cast("bigint")
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        row_count.alias("row_count"),
        (row_count - F.count(column)).alias("null_count"),
        empty_count.alias("empty_count"),
    )
