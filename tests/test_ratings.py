"""Tests for the jobs that populate and maintain the ratings table."""

from collections import Counter

import pytest

from tests.datasets import WORKED_EXAMPLE, append_table_file, at, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
    run_reference_sql,
)
from tillroll.ratings import drawn, queries, submissions
from tillroll.sources import folders, sinks
from tillroll.sources.tables import load


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*args, **kwargs):
    raise SimulatedCrash


@pytest.mark.parametrize(
    ("query", "condition", "values"),
    [
        (queries.order_ratings, "true", 4),
        (queries.order_ratings_as_asked, "pickup_time IS NOT NULL", 5),
    ],
)
def test_each_order_gets_one_uniformly_distributed_rating(
    spark, sample_dir, query, condition, values
):
    ratings_df = query(spark, sample_dir)
    rows = collect_rows(ratings_df)
    assert ratings_df.dtypes == [("order_id", "bigint"), ("rating", "tinyint")]
    orders_sql = f"SELECT DISTINCT order_id FROM customer_orders LEFT JOIN runner_orders USING (order_id) WHERE {condition}"
    assert_rows_equal(
        [row[:1] for row in rows], connect_duckdb(sample_dir).sql(orders_sql).fetchall()
    )
    expected_count = pytest.approx(len(rows) / values, rel=0.1)
    assert Counter(rating for _, rating in rows) == dict.fromkeys(
        range(1, values + 1), expected_count
    )
    assert_rows_equal(ratings_df, rows)


def test_backfill_keeps_existing_ratings_and_adds_missing_ones(
    spark, worked_dir, tmp_path
):
    path = str(tmp_path / "ratings")
    ratings_df = drawn.order_ratings(*load(spark, worked_dir, "customer_orders"))
    drawn.create_ratings_table(spark.createDataFrame([(2, 5)], ratings_df.schema), path)
    with pytest.raises(FileExistsError):
        drawn.create_ratings_table(ratings_df, path)
    assert_rows_equal(
        drawn.backfill_ratings_table(ratings_df, path),
        (dict(collect_rows(ratings_df)) | {2: 5}).items(),
    )


@pytest.mark.parametrize("stopped_in", ["append_missing", "replace_table"])
def test_append_is_complete_and_idempotent_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch, stopped_in
):
    initial_df, feed_df = load(spark, awkward_dir, "rating_table", "rating_submissions")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(sinks, stopped_in, stop)
        submissions.rating_append(initial_df, feed_df, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            submissions.rating_append(initial_df, feed_df, str(tmp_path)),
            "rating_append",
            awkward_dir,
        )

    outcomes = collect_rows(run_reference_sql("rating_append", awkward_dir))
    stored_df = spark.read.option("mergeSchema", "true").parquet(
        str(tmp_path / "ratings")
    )
    assert stored_df.dtypes == initial_df.dtypes
    assert_rows_equal(
        stored_df,
        collect_rows(initial_df)
        + [row[1:3] for row in outcomes if row[3] == "inserted"],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).drop(
        "submitted_at"
    )
    assert quarantine_df.columns == ["submission_id", "order_id", "rating", "reason"]
    assert_rows_equal(quarantine_df, [row for row in outcomes if row[3] != "inserted"])


def test_late_submission_does_not_overwrite_appended_rating(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", WORKED_EXAMPLE)
    output_dir = str(tmp_path / "out")
    submissions.rating_append(
        *load(spark, data_dir, "rating_table", "rating_submissions"), output_dir
    )
    append_table_file(
        data_dir, "rating_submissions", [(6, 3, 1, at("01-01")), (7, 4, 1, at("01-05"))]
    )
    outcomes_df = submissions.rating_append(
        *load(spark, data_dir, "rating_table", "rating_submissions"), output_dir
    )
    expected = [(1, 3, 2, "inserted"), (6, 3, 1, "repeated_key"), (7, 4, 1, "inserted")]
    assert_rows_equal(outcomes_df.where("submission_id IN (1, 6, 7)"), expected)
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/ratings"), [(1, 4), (2, None), (3, 2), (4, 1)]
    )


def test_incremental_append_of_time_ordered_feed_matches_single_run(
    spark, awkward_dir, tmp_path
):
    initial_df, feed_df = load(spark, awkward_dir, "rating_table", "rating_submissions")
    submissions.rating_append(
        initial_df,
        feed_df.where("submitted_at < TIMESTAMP_NTZ '2021-06-01'"),
        str(tmp_path),
    )
    assert_matches_sql(
        submissions.rating_append(initial_df, feed_df, str(tmp_path)),
        "rating_append",
        awkward_dir,
    )
    rejected_rows = [
        row
        for row in collect_rows(run_reference_sql("rating_append", awkward_dir))
        if row[3] != "inserted"
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("submitted_at"),
        rejected_rows,
    )


def test_upsert_is_idempotent_after_crash(spark, awkward_dir, tmp_path, monkeypatch):
    initial_df, feed_df = load(spark, awkward_dir, "rating_table", "rating_submissions")
    original_move = folders.move
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            folders,
            "move",
            lambda *args: stop() if "_staging" in args[1] else original_move(*args),
        )
        submissions.rating_upsert(initial_df, feed_df, str(tmp_path))
    for replay_df in (feed_df, feed_df.union(feed_df)):
        assert_matches_sql(
            submissions.rating_upsert(initial_df, replay_df, str(tmp_path)),
            "rating_upsert",
            awkward_dir,
        )
    expected = [
        row[:2] for row in collect_rows(run_reference_sql("rating_upsert", awkward_dir))
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "ratings")), expected)
