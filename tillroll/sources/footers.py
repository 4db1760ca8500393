"""Schema drift detection across the files of a Parquet table. By default, Spark infers the schema from only one file.

Executors check every file and select a few for closer inspection, in a number of jobs independent of the file count.
Where Arrow can open the files, tasks compare their footers. Other file systems, such as `viewfs:`, fall back to
Spark's readers: schema merging detects type mismatches, and sentinel default values detect missing columns.
"""

import hashlib
import json
import re
from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tillroll.sources import folders
from tillroll.sources.files import open_file

_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
# Field metadata key for the default value Spark uses when a file was written before the column was added.
_EXISTS_DEFAULT_KEY = "EXISTS_DEFAULT"
# One sentinel per type, outside the range of real data so that files can be skipped using min/max statistics.
_SENTINEL_VALUES = {
    "byte": "-113",
    "integer": "-2147483587",
    "long": "-9223372036854775783",
    "decimal": "-99991",
    "string": "\U0010ffff",
    "date": "9999-11-23",
    "timestamp_ntz": "9999-11-23 05:08:13",
}


def read_stored_schemas(
    spark: SparkSession, path: str, expected_schema: StructType
) -> Iterator[tuple[str, StructType, list[str]]]:
    """Yield the path, schema and partition columns of representative files in the table.

    If any file is missing a column of `expected_schema` or has a type mismatch, at least one such file is yielded. The
    Spark fallback ignores two harmless cases: an empty file missing a column, and a decimal with fewer integer digits.
    """
    if folders.is_file(spark, path):
        yield path, spark.read.parquet(path).schema, []
        return
    table_path = folders.qualify_path(spark, path)
    for file in _find_representative_files(spark, table_path, expected_schema):
        yield file, spark.read.parquet(
            _escape_glob(file)
        ).schema, _parse_partition_columns(table_path, file)


def _find_representative_files(
    spark: SparkSession, table_path: str, expected_schema: StructType
) -> Iterator[str]:
    """Yield one file per physical schema of the expected columns, plus possible mismatches that Arrow can't read."""
    column_names = expected_schema.names

    def compute_digests(paths: pa.Array) -> pa.Array:
        return pa.array(
            [_footer_digest(path, column_names) for path in paths.to_pylist()],
            pa.string(),
        )

    digest = F.arrow_udf(compute_digests, "string")("path").alias("digest")
    schema_variants = (
        folders.list_data_files(spark, table_path)
        .groupBy(digest)
        .agg(F.min("path").alias("path"))
    )
    for variant in schema_variants.toLocalIterator():
        yield variant.path
        if variant.digest is None:
            partition_columns = _parse_partition_columns(table_path, variant.path)
            data_fields = [
                field
                for field in expected_schema
                if field.name not in partition_columns
            ]
            yield from _find_type_mismatch_files(spark, table_path, data_fields)
            yield from _find_missing_column_files(spark, table_path, data_fields)


def _footer_digest(path: str, column_names: Collection[str]) -> str | None:
    """Hash the footer schema of the given columns, or return None if Arrow can't read the file."""
    try:
        with open_file(path) as file:
            footer = pq.read_metadata(file)
    except (OSError, pa.ArrowException):
        return None
    parquet_types = [
        (
            column.path,
            column.physical_type,
            str(column.logical_type),
            column.max_repetition_level,
        )
        for column in footer.schema
        if column.path.partition(".")[0] in column_names
    ]
    spark_fields = json.loads((footer.metadata or {}).get(_SPARK_SCHEMA_KEY, "{}")).get(
        "fields", []
    )
    spark_types = [
        (field["name"], str(field["type"]))
        for field in spark_fields
        if field["name"] in column_names
    ]
    return hashlib.sha256(
        repr((sorted(parquet_types), sorted(spark_types))).encode()
    ).hexdigest()


def _find_type_mismatch_files(
    spark: SparkSession, table_path: str, fields: Sequence[StructField]
) -> Iterator[str]:
    """Yield files with a type mismatch. One job checks the whole table, and the files are bisected only if that fails.

    Type conflicts in columns outside `fields` also fail the schema merge, so those files are bisected until separated.
    """

    def bisect_files(files: Sequence[str]) -> Iterator[str]:
        if len(files) == 1:
            yield files[0]
            return
        for half in (files[: len(files) // 2], files[len(files) // 2 :]):
            if not _types_match(spark, [_escape_glob(file) for file in half], fields):
                yield from bisect_files(half)

    if not _types_match(spark, [table_path], fields):
        yield from bisect_files(
            sorted(
                folders.list_data_files(spark, table_path)
                .select("path")
                .toArrow()["path"]
                .to_pylist()
            )
        )


def _types_match(
    spark: SparkSession, paths: Sequence[str], fields: Sequence[StructField]
) -> bool:
    """Return whether the file schemas can be merged and the result has no type mismatch with `fields`."""
    try:
        merged_schema = (
            spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            .parquet(*paths)
            .schema
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return False
    return all(
        merged_schema[field.name].dataType == field.dataType
        for field in fields
        if field.name in merged_schema.names
    )


def _find_missing_column_files(
    spark: SparkSession, table_path: str, fields: Sequence[StructField]
) -> Iterator[str]:
    """Yield files whose first row contains a sentinel default, which Spark substitutes for a missing column.

    Predicate pushdown skips files that have all columns, using their footer statistics. Spark doesn't push down
    filters on TIMESTAMP_NTZ columns, so those are scanned separately.
    """
    defaults = {
        field.name: f"CAST('{_SENTINEL_VALUES[field.dataType.typeName()]}' AS {field.dataType.simpleString()})"
        for field in fields
    }
    probe_fields = [
        StructField(
            field.name,
            field.dataType,
            True,
            {_EXISTS_DEFAULT_KEY: defaults[field.name]},
        )
        for field in fields
    ]
    df = (
        spark.read.schema(StructType(probe_fields))
        .option("recursiveFileLookup", True)
        .parquet(table_path)
    )
    ntz_columns = [
        field.name for field in fields if isinstance(field.dataType, TimestampNTZType)
    ]
    probes = [
        df.where(
            reduce(
                or_, (F.col(name) == F.expr(defaults[name]) for name in column_names)
            )
        )
        .where(F.col("_metadata.row_index") == 0)
        .select("_metadata.file_path")
        for column_names in (
            ntz_columns,
            [name for name in defaults if name not in ntz_columns],
        )
        if column_names
    ]
    if probes:
        for row in reduce(DataFrame.union, probes).distinct().toLocalIterator():
            yield unquote(row.file_path)


def _parse_partition_columns(table_path: str, file: str) -> list[str]:
    return re.findall(r"/([^/=]+)=[^/]*(?=/)", file.removeprefix(table_path))


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)
