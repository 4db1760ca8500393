"""Batch and streaming readers for the input tables.

Each table is stored at `<data_dir>/<name>.parquet` as a single Parquet file or a folder of files. A folder may
be partitioned into `column=value` subfolders by declared or undeclared columns.
"""

import hashlib
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.folders import join_path, fingerprint, is_file
from tillroll.sources.footers import read_stored_schemas
from tillroll.sources.schemas import SCHEMAS, check_schema

# Cap the input size of a micro-batch so that a large backlog is committed incrementally.
MAX_BATCH_BYTES = 256 * 2**30
# By default, Spark silently skips files over a week older than the newest one, such as a restored backup.
MAX_FILE_AGE = "36500d"

_validated_versions: dict[str, str] = {}


def table_path(data_dir: str, name: str) -> str:
    """Return the storage path of the named table."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; the tables are {', '.join(SCHEMAS)}")
    return join_path(data_dir, f"{name}.parquet")


def check_table(
    spark: SparkSession, data_dir: str, name: str, again: bool = False
) -> None:
    """Validate every file of the table against the declared schema, raising `SchemaMismatch` on failure.

    Validation takes a few Spark jobs regardless of the file count, so a successful result is cached. The table is
    revalidated only if `again` is set or a file's name, size or modification time changes.
    """
    path = table_path(data_dir, name)
    version = fingerprint(spark, path)
    if again or _validated_versions.get(path) != version:
        _validated_versions.pop(path, None)
        for file, schema, partition_columns in read_stored_schemas(
            spark, path, SCHEMAS[name]
        ):
            check_schema(name, file, schema, partition_columns)
        _validated_versions[path] = version


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Validate the table's schema and read its declared columns. No rows are dropped or modified."""
    check_table(spark, data_dir, name)
    return _select_declared_columns(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)), name
    )


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in order, since Spark appends partition columns, including undeclared ones."""
    return df if df.columns == SCHEMAS[name].names else df.select(*SCHEMAS[name].names)


def load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Validate and load the named tables, in the order given."""
    return [load_table(spark, data_dir, name) for name in names]


def compute_tables_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a short content hash that changes only when the rows of the named tables change.

    The rows are hashed in a single scan, because a file can change without affecting its size or modification time.
    Schemas are revalidated for the same reason. Reordering, compacting or moving files does not affect the hash.
    """
    checksum_dfs = []
    for name in names:
        check_table(spark, data_dir, name, again=True)
        df = load_table(spark, data_dir, name)
        # xxhash64 skips nulls, so hash null flags too in order to detect a value moving to an adjacent null column.
        row_hash = F.xxhash64(*map(F.isnull, df.columns), *df.columns)
        checksum_dfs.append(
            df.agg(F.count("*"), F.sum(row_hash.cast("decimal(19,0)"))).select(
                F.lit(name), "*"
            )
        )
    checksums = sorted(map(tuple, reduce(DataFrame.union, checksum_dfs).collect()))
    return hashlib.sha256(repr(checksums).encode()).hexdigest()[:16]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream with its declared schema, including files added later.

    Files present at startup are validated as in a batch read and determine the partition layout, so start
    streaming a partitioned table only after its first partition exists.
    """
    check_table(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file source accepts a folder or a glob but not a single file, so turn the path into a glob.
        path = re.sub(r"parquet\Z", "{parquet}", path)
    return _select_declared_columns(reader.parquet(path), name)
