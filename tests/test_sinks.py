"""Tests for table writes, including recovery from interrupted writes."""

import shutil

import pytest
from pyspark.sql import functions as F
from tests.support import assert_matches_sql, assert_rows_equal
from tillroll.operators.keys import KeyViolation
from tillroll.pizza.facts import store_order_facts
from tillroll.ratings.submissions import RATINGS_SCHEMA
from tillroll.sources import folders, incremental, sinks
from tillroll.sources.tables import load
from tillroll.subscriptions.journeys import store_subscription_periods


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table")


@pytest.fixture
def ratings_path(spark, path):
    sinks.create_table(spark, path, RATINGS_SCHEMA, key="order_id")
    return path


def ratings(spark, *rows):
    return spark.createDataFrame(rows, "order_id int, rating int")


def test_create_table_writes_empty_table_with_schema_and_never_overwrites(
    spark, ratings_path
):
    df = spark.read.parquet(ratings_path)
    assert (
        df.dtypes == [("order_id", "bigint"), ("rating", "tinyint")] and df.count() == 0
    )
    with pytest.raises(FileExistsError):
        sinks.create_table(spark, ratings_path, RATINGS_SCHEMA)


def test_append_matches_columns_by_name_and_casts_to_table_schema(spark, ratings_path):
    sinks.append_rows(ratings(spark, (1, 5)).select("rating", "order_id"), ratings_path)
    sinks.append_rows(ratings(spark, (2, 5)).select("order_id"), ratings_path)
    assert_rows_equal(
        sinks.read_with_schema(spark, ratings_path, RATINGS_SCHEMA), [(1, 5), (2, None)]
    )
    with pytest.raises(ValueError, match="no column stars"):
        sinks.append_rows(
            ratings(spark, (3, 5)).toDF("order_id", "stars"), ratings_path
        )


@pytest.mark.parametrize(
    ("key", "violation"),
    [(None, "null_key"), (1, "already_stored"), (2, "repeated_key")],
)
def test_key_violation_aborts_entire_append(spark, ratings_path, key, violation):
    sinks.append_rows(ratings(spark, (1, 5)), ratings_path)
    with pytest.raises(KeyViolation, match=violation):
        sinks.append_rows(ratings(spark, (2, 4), (key, 3)), ratings_path)
    assert_rows_equal(spark.read.parquet(ratings_path), [(1, 5)])


def test_temporary_files_from_interrupted_append_are_not_committed(spark, ratings_path):
    ratings(spark, (1, 5)).write.parquet(
        f"{ratings_path}/_temporary/0/task_20210101_0001_m_000000"
    )
    for _ in range(2):
        sinks.append_missing(ratings(spark, (1, 5), (2, 4)), ratings_path, "order_id")
    assert_rows_equal(spark.read.parquet(ratings_path), [(1, 5), (2, 4)])


def test_write_once_skips_complete_output_and_rewrites_partial_output(
    spark, path, tmp_path
):
    sinks.write_once(spark.range(2), path)
    sinks.write_once(spark.range(9), path)
    assert spark.read.parquet(path).count() == 2
    (tmp_path / "a table" / sinks.SUCCESS_MARKER).unlink()
    sinks.write_once(spark.range(3), path)
    assert_rows_equal(spark.read.parquet(path), zip(range(3)))


def test_replace_table_can_read_from_target_and_keeps_backup(spark, path, tmp_path):
    sinks.replace_table(spark.range(2), path)
    sinks.replace_table(
        spark.read.parquet(path).select((F.col("id") + 10).alias("id")), path
    )
    assert_rows_equal(spark.read.parquet(path), [(10,), (11,)])
    (backup_path,) = tmp_path.glob("_previous/*/a table")
    assert_rows_equal(spark.read.parquet(str(backup_path)), [(0,), (1,)])


@pytest.mark.parametrize("write", [sinks.replace_table, sinks.write_once])
def test_non_table_directory_is_not_overwritten(spark, tmp_path, write):
    directory = tmp_path / "home"
    directory.mkdir()
    (directory / "payroll.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write(spark.range(2), str(directory))
    assert [file.name for file in directory.iterdir()] == ["payroll.txt"]


def test_failed_replace_leaves_table_unchanged(spark, path):
    sinks.replace_table(spark.range(2), path)
    with pytest.raises(Exception, match="lost"):
        sinks.replace_table(
            spark.range(1).select(F.raise_error("lost").cast("bigint").alias("id")),
            path,
        )
    assert_rows_equal(spark.read.parquet(path), [(0,), (1,)])


def test_replace_interrupted_after_backup_is_completed_on_next_write(
    spark, path, tmp_path
):
    sinks.replace_table(spark.range(2), path)
    spark.range(5).write.parquet(str(tmp_path / "_staging" / "a table"))
    folders.move_to_backup(spark, path)
    sinks.write_once(spark.range(1), path)
    assert spark.read.parquet(path).count() == 5


def test_store_subscription_periods_is_idempotent(spark, awkward_dir, path):
    for _ in range(2):
        store_subscription_periods(*load(spark, awkward_dir, "subscriptions"), path)
    assert_matches_sql(spark.read.parquet(path), "subscription_periods", awkward_dir)


def test_upserts_apply_exactly_once_across_replays_and_compactions(
    spark, path, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "COMPACTION_FACTOR", 2)

    def make_batch(batch_id):
        return spark.range(4, numPartitions=1).select(
            (F.col("id") % 2).alias("key"), F.lit(10**batch_id).alias("sum")
        )

    schema = spark.createDataFrame([], "key bigint, sum bigint").schema
    table = incremental.IncrementalTable(
        spark, path, schema, lambda df: df.groupBy("key").agg(F.sum("sum").alias("sum"))
    )
    assert_rows_equal(table.read(), [])
    for batch_id in range(7):
        table.upsert(make_batch(batch_id), batch_id)
        table.upsert(make_batch(batch_id), batch_id)
        assert_rows_equal(
            table.read(), [(key, int("2" * (batch_id + 1))) for key in (0, 1)]
        )
    assert_rows_equal(table.read(before=3), [(0, 222), (1, 222)])
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 3

    ignore_success_marker = shutil.ignore_patterns(sinks.SUCCESS_MARKER)
    shutil.copytree(
        f"{path}/batch-0000000006",
        f"{path}/batch-0000000007",
        ignore=ignore_success_marker,
    )
    assert table.next_batch_id() == 7
    with pytest.raises(ValueError, match="lacks batch 7"):
        table.upsert(make_batch(8), 8)
    table.upsert(make_batch(7), 7)
    assert_rows_equal(table.read(), [(0, 22_222_222), (1, 22_222_222)])
