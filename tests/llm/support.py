"""Helpers for building small test corpora from synthetic words."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key _key copies _place count root fingerprint component_id nearest score lang_pred spans blob rules item_id size
    start tape target taken draw weight file frame n_tokens part dimensions vector rank _salt _slice with.dot
    ids chunk chunks begin end groups tree position width hash block below proof found place leaf
""".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to two partitions."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in `CONFLICTING_COLUMN_NAMES` that is not already in the DataFrame."""
    return df.select(
        "*",
        *[
            F.lit("clash").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(rng, num_words, alphabet))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
