"""Tests that streaming views match the batch result regardless of arrival order or restarts."""

import os
import random
import shutil

import pytest

from tests.datasets import (
    INVALID_ORDER_KEY_TABLES,
    WORKED_EXAMPLE,
    append_table_file,
    at,
    generate_edge_case_tables,
    make_date,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    large_data_plans,
    collect_rows,
)
from tillroll.sources import incremental, sinks
from tillroll.streaming import pickup_matching
from tillroll.streaming.courier_ratings import CourierRatings
from tillroll.streaming.current_plan import CurrentPlan
from tillroll.streaming.daily_profit import DailyProfit
from tillroll.streaming.hourly_volume import HourlyVolume
from tillroll.streaming.loyalty_points import LoyaltyPoints
from tillroll.streaming.pickup_matching import PickupMatching

VIEWS = {
    "stream_hourly_volume": (HourlyVolume, ["customer_orders"]),
    "stream_pickup_matching": (PickupMatching, ["customer_orders", "runner_orders"]),
    "stream_loyalty_points": (LoyaltyPoints, ["purchases"]),
    "stream_current_plan": (CurrentPlan, ["subscriptions"]),
    "stream_courier_ratings": (CourierRatings, ["rating_submissions"]),
    "stream_daily_profit": (DailyProfit, ["customer_orders", "runner_orders"]),
}
NUM_FILES = 5


@pytest.mark.parametrize("late", ["customer_orders", "runner_orders"])
def test_pickup_matching_handles_either_join_side_arriving_late(spark, tmp_path, late):
    data_dir = write_tables(tmp_path / "in", WORKED_EXAMPLE | {late: []})
    view = PickupMatching(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(view.catch_up(), [])
    append_table_file(data_dir, late, WORKED_EXAMPLE[late])
    matches_df = view.catch_up().select("order_id", "delay_minutes", "total_pizza")
    assert_rows_equal(matches_df, [(1, 11, 1), (2, 20, 2), (3, 15, 1)])


def test_compaction_evicts_matched_lines_and_late_rows_still_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "COMPACTION_FACTOR", 2)
    data_dir = write_tables(tmp_path / "in", WORKED_EXAMPLE | {"runner_orders": []})
    view = PickupMatching(spark, data_dir, str(tmp_path / "out"))
    view.catch_up()
    assert_rows_equal(view.early_lines.read().select("order_id"), zip([1, 2, 3, 4]))
    append_table_file(data_dir, "runner_orders", WORKED_EXAMPLE["runner_orders"][:2])
    view.catch_up()
    assert_rows_equal(view.early_lines.read().select("order_id"), zip([3, 4]))
    append_table_file(data_dir, "runner_orders", WORKED_EXAMPLE["runner_orders"][2:])
    append_table_file(
        data_dir, "customer_orders", WORKED_EXAMPLE["customer_orders"][:1]
    )
    assert_rows_equal(
        view.catch_up().select("order_id", "total_pizza"), [(1, 2), (2, 2), (3, 1)]
    )


@pytest.mark.parametrize("name", VIEWS)
def test_micro_batch_is_read_once(spark, worked_dir, tmp_path, name):
    view_class, source_tables = VIEWS[name]
    with large_data_plans(spark):
        query = view_class(spark, worked_dir, str(tmp_path)).start()
        query.awaitTermination()
    rows_read = sum(progress.numInputRows for progress in query.recentProgress)
    assert rows_read == sum(len(WORKED_EXAMPLE[table]) for table in source_tables)


def test_late_order_line_reassigns_whole_order_to_another_date(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", WORKED_EXAMPLE)
    view = DailyProfit(spark, data_dir, str(tmp_path / "out"))
    view.catch_up()
    append_table_file(
        data_dir, "customer_orders", [(3, 20, None, None, None, at("01-02 23:59"))]
    )
    daily_df = view.catch_up().select("order_date", "total_orders", "pizza_money")
    assert_rows_equal(
        daily_df, [(make_date("01-01"), 1, 12), (make_date("01-02"), 2, 44)]
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Record the optimized plan of the last batch written to each of a view's tables.

    Each plan is a list of node names that stops at cached relations.
    """
    write_once, plans = sinks.write_once, {}

    def collect_node_names(node):
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        return [
            node.nodeName(),
            *(name for child in children for name in collect_node_names(child)),
        ]

    def spy_write_once(df, path):
        plans[path.split("/")[-2]] = collect_node_names(
            df._jdf.queryExecution().optimizedPlan()
        )
        write_once(df, path)

    monkeypatch.setattr(sinks, "write_once", spy_write_once)
    return plans


def run_view_with_invalid_keys(spark, view_class, tmp_path, batches):
    null_key_line = (None, None, 2, None, "1", at("01-04 09:00"))
    tables = INVALID_ORDER_KEY_TABLES | {
        "customer_orders": [*INVALID_ORDER_KEY_TABLES["customer_orders"], null_key_line]
    }
    data_dir = write_tables(tmp_path / "in", tables, files=batches)
    return collect_rows(
        view_class(spark, data_dir, str(tmp_path / "out"), files_per_batch=1).catch_up()
    )


def test_new_pickups_are_joined_without_rereading_from_storage(
    spark, tmp_path, monkeypatch
):
    join_skewed = pickup_matching.join_skewed
    batch_dirs_read = set()

    def spy_join_skewed(lines_df, pickups_df, *args):
        batch_dirs_read.update(file.split("/")[-2] for file in pickups_df.inputFiles())
        return join_skewed(lines_df, pickups_df, *args)

    monkeypatch.setattr(pickup_matching, "join_skewed", spy_join_skewed)
    data_dir = write_tables(tmp_path / "in", WORKED_EXAMPLE, files=2)
    with large_data_plans(spark):
        matches_df = PickupMatching(
            spark, data_dir, str(tmp_path / "out"), files_per_batch=1
        ).catch_up()
    assert_matches_sql(matches_df, "stream_pickup_matching", data_dir)
    assert batch_dirs_read == {"batch-0000000000"}


def test_pickup_matching_with_null_and_duplicate_order_ids(
    spark, tmp_path, either_plans
):
    """Null IDs and timestamps never match, and an order line is counted once per dispatch of its order."""
    expected = [
        (1, 1, at("01-01 10:00:50"), at("01-01 10:12:10"), 11, 2),
        (2, 1, at("01-02 23:50"), at("01-03 00:10"), 20, 2),
        (3, 1, at("01-03 12:00"), at("01-03 12:20"), 20, 1),
        (3, 2, at("01-03 12:00"), at("01-03 12:15"), 15, 1),
    ]
    assert_rows_equal(
        run_view_with_invalid_keys(spark, PickupMatching, tmp_path, batches=1), expected
    )


def test_processes_file_with_old_modification_time(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", WORKED_EXAMPLE)
    view = LoyaltyPoints(spark, data_dir, str(tmp_path / "out"))
    view.catch_up()
    append_table_file(data_dir, "purchases", WORKED_EXAMPLE["purchases"])
    os.utime(f"{data_dir}/purchases.parquet/part-2.parquet", (1, 1))
    assert_matches_sql(view.catch_up(), "stream_loyalty_points", data_dir)


def test_rejects_existing_tables_without_checkpoint(spark, worked_dir, tmp_path):
    CurrentPlan(spark, worked_dir, str(tmp_path / "out")).catch_up()
    shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(FileExistsError, match="progress"):
        CurrentPlan(spark, worked_dir, str(tmp_path / "copy")).start()


def test_running_view_is_readable_and_keeps_latest_plan_after_out_of_order_change(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", {"subscriptions": [(1, 5, at("03-01"), "pro annual")]}
    )
    view = CurrentPlan(spark, data_dir, str(tmp_path / "out"))
    query = view.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows_equal(view.read(), [(5, "pro annual", at("03-01"), None, 1)])
        append_table_file(data_dir, "subscriptions", [(2, 5, at("01-01"), "trial")])
        query.processAllAvailable()
        assert_rows_equal(view.read(), [(5, "pro annual", at("03-01"), "trial", 2)])
    finally:
        query.stop()
