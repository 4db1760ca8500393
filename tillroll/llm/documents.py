"""Shared column expressions for documents, and helpers for filtering, replicating and sampling rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import top_per_group
from tillroll.operators.sizes import get_shuffle_parallelism
from tillroll.operators.skew import join_skewed
from tillroll.sources.folders import materialize

# Number of copies of a row generated per batch, within a single task.
COPIES_PER_LOT = 2**14


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def row_key(*content: str) -> Column:
    """Build a composite key from `doc_id` and a content hash, to handle null and duplicate IDs. Null IDs sort last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        doc_id(),
        F.xxhash64(*content).alias("content"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def take_copies(
    documents: DataFrame, key: Column, all_keys: DataFrame, target_counts: DataFrame
) -> DataFrame:
    """Resample `documents` so that each `key` has the number of `copies` in `target_counts`; other keys are dropped.

    `all_keys` is a narrow table with the `key` of every row. A key's copies are divided evenly among its rows, and the
    remainder goes to the first row when ordered by the non-text columns. Only keys whose row count changes are joined
    to the documents, so texts are not shuffled as long as those keys fit in a broadcast. Beyond that, texts are
    shuffled for a salted join.
    """
    copies_per_row = F.expr("zeroifnull(copies) div count")
    remainder = F.expr("zeroifnull(copies) % count")
    key_counts = all_keys.groupBy("key").count().join(target_counts, "key", "left")
    allocations = key_counts.select(
        "key", copies_per_row.alias("each"), remainder.alias("left_over")
    )
    changed_keys = materialize(
        allocations.where((F.col("each") != 1) | (F.col("left_over") > 0))
    )

    keyed_rows = documents.select(key.alias("key"), F.struct("*").alias("row"))
    rows_with_counts = join_skewed(
        keyed_rows, changed_keys.drop("left_over"), "key", "left", sample_from=all_keys
    )
    replicated = _repeat_rows(rows_with_counts, F.coalesce("each", F.lit(1)))
    remainder_keys = changed_keys.where(F.col("left_over") > 0).drop("each")
    if remainder_keys.isEmpty():
        return replicated
    return replicated.union(
        _replicate_remaining_copies(
            join_skewed(
                keyed_rows, materialize(remainder_keys), "key", sample_from=all_keys
            )
        )
    )


def _replicate_remaining_copies(rows: DataFrame) -> DataFrame:
    """Replicate the first `row` of each `key` `left_over` times, spreading the copies of a hot key across tasks."""
    first_rows = top_per_group(
        rows, ["key"], [F.to_json(F.col("row").dropFields("text"))]
    )
    copy_batches = first_rows.withColumn(
        "done",
        F.explode(F.sequence(F.lit(0), F.col("left_over") - 1, F.lit(COPIES_PER_LOT))),
    )
    repartitioned = copy_batches.repartition(
        get_shuffle_parallelism(rows.sparkSession), "key", "done"
    )
    return _repeat_rows(
        repartitioned,
        F.least(F.col("left_over") - F.col("done"), F.lit(COPIES_PER_LOT)),
    )


def _repeat_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    return (
        rows.where(num_copies > 0)
        .select("row", F.explode(F.sequence(F.lit(1), num_copies)))
        .select("row.*")
    )


def bounded_sample(rows: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Sample the `size` rows with the lowest seeded hashes, for fitting a classifier. Independent of partitioning."""
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(2**52))
    # Pre-filter so that only about twice the requested rows are shuffled, regardless of the number of tasks.
    sample_fraction = (2 * size + 100) / max(rows.count(), 1)
    return rows.where(row_hash < sample_fraction * 2**52).orderBy(row_hash).limit(size)
