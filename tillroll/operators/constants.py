"""Convert a small DataFrame to a literal, for lookups inside expressions where a join isn't possible.

Rows are serialized as JSON, which Spark constant-folds back into a literal. Building the literal value by value
would take several JVM calls per value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

MAX_ROW_BYTES = 2_048

# Spark's default JSON formats would truncate timestamps to milliseconds.
_LOSSLESS_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def collect_encoded_rows(df: DataFrame, max_rows: int) -> list[str | None]:
    """Collect the first `max_rows` rows as JSON for `constant_array`. Rows over `MAX_ROW_BYTES` are returned as None."""
    row_json = F.to_json(F.struct(*df.columns), _LOSSLESS_TIMESTAMP_FORMATS)
    return [
        row[0]
        for row in df.select(
            F.when(F.octet_length(row_json) <= MAX_ROW_BYTES, row_json)
        ).take(max_rows)
    ]


def constant_array(json_rows: Sequence[str], schema: StructType) -> Column:
    """Build a constant array of structs from JSON-encoded rows."""
    return F.from_json(
        F.lit(f"[{','.join(json_rows)}]"),
        ArrayType(schema),
        _LOSSLESS_TIMESTAMP_FORMATS,
    )


def collect_as_constant_array(df: DataFrame, max_rows: int) -> Column | None:
    """Collect all rows as a constant array of structs, or None if they exceed the count or size limit. Triggers a job."""
    json_rows = collect_encoded_rows(df, max_rows + 1)
    if len(json_rows) > max_rows or None in json_rows:
        return None
    return constant_array(json_rows, df.schema)
