"""Tests that peak open-order counts are exact and that larger inputs add partitions rather than enlarge them."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    large_data_plans,
    get_physical_plan,
    collect_rows,
)
from tillroll.operators import sizes
from tillroll.pizza import facts, workload
from tillroll.session import overridden
from tillroll.sources.folders import materialize

NOON = datetime(2021, 3, 13, 12)
DELIVERY_SCHEMA = "order_time timestamp_ntz, pickup_time timestamp_ntz, duration int"


def brute_force_peaks(deliveries):
    wait_intervals = [
        (order_time, pickup_time)
        for order_time, pickup_time, _ in deliveries
        if order_time and order_time < pickup_time
    ]
    ride_intervals = [
        (pickup_time, pickup_time + timedelta(minutes=minutes))
        for _, pickup_time, minutes in deliveries
        if (minutes or 0) > 0
    ]
    timestamps_by_hour = {}
    for start, _ in wait_intervals + ride_intervals:
        hour = start.replace(minute=0, second=0, microsecond=0)
        timestamps_by_hour.setdefault(hour, {hour}).add(start)

    def get_peak_concurrency(intervals, hour):
        return max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp in timestamps_by_hour[hour]
        )

    return [
        (
            hour,
            get_peak_concurrency(wait_intervals, hour),
            get_peak_concurrency(ride_intervals, hour),
        )
        for hour in timestamps_by_hour
    ]


def make_evenly_spaced_orders(spark, num_orders, seconds):
    """Generate orders `seconds` apart, each with a 10-minute pickup delay and a 20-minute ride."""
    order_time = F.lit(str(NOON)).cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.col("id") * seconds
    )
    time_columns = {
        "order_time": order_time,
        "pickup_time": order_time + timedelta(minutes=10),
        "duration": F.lit(20),
    }
    return spark.range(num_orders).withColumns(time_columns)


def count_rows_per_partition(df):
    return (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )


@pytest.fixture
def stored(monkeypatch):
    """Capture the intermediate DataFrames that the query passes to `materialize`."""
    captured_dfs = []

    def spy_materialize(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(workload, "materialize", spy_materialize)
    return captured_dfs


@pytest.fixture(scope="module")
def order_tables(spark):
    """Return two lines for each of 20,000 orders, and dispatches that omit the first 100 orders and add 100 unmatched ones."""
    lines_df = spark.range(40_000).selectExpr(
        "id div 2 AS order_id",
        "id % 7 AS customer_id",
        "id % 3 AS pizza_id",
        "'' AS exclusions",
        "'1, 2' AS extras",
        f"timestamp_ntz'{NOON}' AS order_time",
    )
    return materialize(lines_df), materialize(
        spark.range(100, 20_100).selectExpr("id AS order_id", "id % 50 AS duration")
    )


def test_peaks_match_brute_force(spark, either_plans):
    rng = random.Random(1)
    deliveries = []
    # One busy hour plus several sparse days, on a 15-minute grid so that interval endpoints often
    # coincide with each other and with hour boundaries.
    for quarter_hour in [rng.randrange(4) for _ in range(100)] + [
        rng.randrange(600) for _ in range(150)
    ]:
        pickup_time = NOON + timedelta(
            minutes=15 * quarter_hour, microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        wait_minutes, ride_minutes = (
            rng.choice([None, -15, 0, 15, 15, 30, 45, 60, 3_000]) for _ in range(2)
        )
        deliveries.append(
            (
                (
                    None
                    if wait_minutes is None
                    else pickup_time - timedelta(minutes=wait_minutes)
                ),
                pickup_time,
                ride_minutes,
            )
        )
    assert_rows_equal(
        workload.peak_open_orders(spark.createDataFrame(deliveries, DELIVERY_SCHEMA)),
        brute_force_peaks(deliveries),
    )


def test_partition_count_scales_with_order_count(spark, stored, monkeypatch):
    monkeypatch.setattr(workload, "ORDERS_PER_TASK", 100, raising=False)
    num_tasks = 3 * sizes.get_shuffle_parallelism(spark)
    peaks_df = workload.peak_open_orders(
        make_evenly_spaced_orders(spark, 100 * num_tasks, seconds=3_600)
    )
    assert_rows_equal(
        peaks_df,
        [(NOON + timedelta(hours=hour), 1, 1) for hour in range(100 * num_tasks)],
    )
    assert len(count_rows_per_partition(stored[-1])) >= num_tasks


def test_skewed_hour_is_spread_across_partitions(spark, stored):
    with large_data_plans(spark):
        assert_rows_equal(
            workload.peak_open_orders(
                make_evenly_spaced_orders(spark, 1_500, seconds=1)
            ),
            [(NOON, 600, 1_200)],
        )
        partition_sizes = count_rows_per_partition(stored[-1])
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_large_join_uses_more_partitions_than_session_default(
    spark, order_tables, monkeypatch
):
    expected = collect_rows(facts.order_summary(*order_tables))
    monkeypatch.setattr(sizes, "BYTES_PER_JOIN_TASK", 8_000, raising=False)
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        orders_df = facts.order_summary(*order_tables)
        assert_rows_equal(orders_df, expected)
        assert max(count_rows_per_partition(orders_df)) < 1_500


def test_join_shuffles_each_side_once_with_enough_shuffle_partitions(
    spark, order_tables, monkeypatch
):
    monkeypatch.setattr(sizes, "BYTES_PER_JOIN_TASK", 100_000, raising=False)
    num_partitions = 2 * sizes.get_shuffle_parallelism(spark)
    with overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        orders_df = facts.order_summary(*order_tables)
        assert get_physical_plan(orders_df).count("Exchange") == 2
        assert len(count_rows_per_partition(orders_df)) == num_partitions


def test_join_skips_repartition_when_table_size_is_unknown(spark, order_tables):
    dispatches_df = spark.sparkContext.parallelize([(1, 20)]).toDF(
        "order_id bigint, duration int"
    )
    orders_df = facts.order_summary(order_tables[0], dispatches_df, "inner")
    assert "REPARTITION" not in get_physical_plan(orders_df)
    assert_rows_equal(orders_df.select("order_id", "lines", "duration"), [(1, 2, 20)])
