"""Parquet writes that can be retried after a failure. Concurrent writers to the same table are not supported."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.keys import require_valid_key
from tillroll.session import cached
from tillroll.sources import folders

SUCCESS_MARKER = "_SUCCESS"
_UNCOMMITTED_FOLDER = "_temporary"
_STAGING_FOLDER = "_staging"
_DATA_FILES = "part-*"
_TABLE_PARTS = "{part-*,[^_.]*=*}"
_VISIBLE_NAMES = "[^_.]*"
_PRIMARY_KEY_FLAG = "primary_key"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the success marker of a completed write."""
    return folders.exists(spark, folders.join_path(path, SUCCESS_MARKER))


def _write(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: str | None = None,
) -> None:
    if partition_by:
        # Rebalance to avoid small files and to split skewed partitions across several tasks.
        rows = rows.hint("rebalance", partition_by)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(str(path), mode=mode, partitionBy=partition_by)


def _move_table_to_backup(spark: SparkSession, path: str) -> None:
    """Move a table to backup. Raise if the folder has non-table contents, which guards against mistyped paths."""
    if folders.count_matching(spark, path, _VISIBLE_NAMES) > folders.count_matching(
        spark, path, _TABLE_PARTS
    ):
        raise FileExistsError(f"{path} holds something other than a table")
    folders.move_to_backup(spark, path)


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, which skips the inference job and supports tables with no files."""
    return spark.read.schema(schema).parquet(str(path))


def create_table(
    spark: SparkSession, path: str, schema: StructType, key: str | None = None
) -> None:
    """Create an empty table with the given schema, raising if the path already exists.

    The primary key is recorded in the schema metadata and enforced by `append_rows`.
    """
    if folders.exists(spark, path):
        raise FileExistsError(f"a table already exists at {path}")
    empty_df = empty_table(spark, schema)
    _write(
        empty_df.withMetadata(key, {_PRIMARY_KEY_FLAG: True}) if key else empty_df, path
    )


def ensure_table(
    spark: SparkSession, path: str, schema: StructType, key: str | None = None
) -> None:
    """Create the table unless a previous run already wrote a success marker or a data file."""
    if not is_complete(spark, path) and not folders.count_matching(
        spark, path, _DATA_FILES
    ):
        _move_table_to_backup(spark, path)
        create_table(spark, path, schema, key)


def append_rows(rows: DataFrame, path: str, key: str | None = None) -> None:
    """Append rows by column name, casting to the table's types and filling missing columns with null.

    If the table has a primary key, or `key` specifies one, a null or duplicate key raises `KeyViolation`
    before anything is written. The rows are cached between validation and the write. They must be
    deterministic, because cached partitions are recomputed if an executor is lost.
    """
    existing_df = rows.sparkSession.read.parquet(str(path))
    aligned_df = _align_to_schema(rows, existing_df.schema)
    key = key or next(
        (
            field.name
            for field in existing_df.schema
            if field.metadata.get(_PRIMARY_KEY_FLAG)
        ),
        None,
    )
    if not key:
        _append(aligned_df, path)
        return
    with cached(aligned_df):
        # Leave an empty table out of the check, so rows already partitioned by key avoid another shuffle.
        require_valid_key(
            aligned_df, key, None if existing_df.isEmpty() else existing_df
        )
        _append(aligned_df, path)


def append_missing(rows: DataFrame, path: str, key: str) -> None:
    """Append like `append_rows`, but skip rows whose key already exists, making the append idempotent."""
    existing_df = rows.sparkSession.read.parquet(str(path))
    with cached(_align_to_schema(rows, existing_df.schema)) as aligned_df:
        require_valid_key(aligned_df, key)
        _append(
            aligned_df.join(existing_df, key, "left_anti").select(*existing_df.columns),
            path,
        )


def _append(rows: DataFrame, path: str) -> None:
    # An interrupted append leaves uncommitted task output here, which the next commit would otherwise publish.
    folders.move_to_backup(
        rows.sparkSession, folders.join_path(path, _UNCOMMITTED_FOLDER)
    )
    _write(rows, path, mode="append")


def _align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    unknown_columns = [name for name in rows.columns if name not in schema.names]
    if unknown_columns:
        raise ValueError(f"the table has no column {', '.join(unknown_columns)}")
    missing_columns = {
        name: F.lit(None) for name in schema.names if name not in rows.columns
    }
    return rows.withColumns(missing_columns).select(
        *[
            F.col(field.name)
            .cast(field.dataType)
            .alias(field.name, metadata=field.metadata)
            for field in schema
        ]
    )


def write_once(rows: DataFrame, path: str) -> None:
    """Write the rows unless the folder holds a completed write. Partial output is moved to backup first."""
    spark = rows.sparkSession
    _recover_interrupted_replace(spark, path)
    if not is_complete(spark, path):
        _move_table_to_backup(spark, path)
        _write(rows, path)


def replace_table(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite the table, keeping a backup of the old contents under `_previous`.

    The new data is staged and swapped in only once fully written, so `rows` may be derived from the old table.
    """
    spark = rows.sparkSession
    staging_path = folders.sibling_path(spark, path, _STAGING_FOLDER)
    folders.move_to_backup(spark, staging_path)
    if not folders.exists(spark, path):
        _write(rows, path, partition_by=partition_by)
        return
    _write(rows, staging_path, partition_by=partition_by)
    _move_table_to_backup(spark, path)
    folders.move(spark, staging_path, path)


def _recover_interrupted_replace(spark: SparkSession, path: str) -> None:
    """Finish a `replace_table` interrupted between backing up the old folder and moving the staged one in."""
    staging_path = folders.sibling_path(spark, path, _STAGING_FOLDER)
    if is_complete(spark, staging_path) and not folders.exists(spark, path):
        folders.move(spark, staging_path, path)


def replace_partitions(
    rows: DataFrame, path: str, column: str, values: Collection[object] | None = None
) -> None:
    """Overwrite the `column=value` partitions for the given dates or numbers, or all partitions by default.

    A targeted partition with no new rows is dropped from the table. Other partitions are left unchanged.
    """
    spark = rows.sparkSession
    if values is not None:
        rows = rows.where(F.col(column).isin(list(values)))
    staging_path = folders.join_path(
        path, _STAGING_FOLDER, folders.generate_unique_name("build")
    )
    _write(rows, staging_path, partition_by=column)

    staged_partitions = folders.list_matching(spark, staging_path, f"{column}=*")
    existing_partitions = folders.list_matching(spark, path, f"{column}=*")
    stale_partitions = (
        existing_partitions
        if values is None
        else [f"{column}={value}" for value in values]
    )
    for partition in sorted({*staged_partitions, *stale_partitions}):
        folders.move_to_backup(spark, folders.join_path(path, partition))
        if partition in staged_partitions:
            folders.move(
                spark,
                folders.join_path(staging_path, partition),
                folders.join_path(path, partition),
            )
