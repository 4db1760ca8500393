"""Tests that skew handling spreads hot keys across tasks and gives the same results as the plain operations."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    large_data_plans,
    get_physical_plan,
    collect_rows,
)
from tillroll.operators.medians import exact_medians
from tillroll.operators.sequences import (
    OrderedGroups,
    lead,
    lag,
    row_number,
    with_running_total,
)
from tillroll.operators.sessions import sessionize
from tillroll.operators.sizes import fits_broadcast, repartition_if_small
from tillroll.operators.skew import SALT_COLUMN, find_hot_keys, join_skewed
from tillroll.pizza import stock
from tillroll.session import overridden
from tillroll.sources.folders import materialize
from tillroll.sources.tables import load

NUM_ROWS = 120_000


@pytest.fixture(scope="module")
def facts(spark):
    """Return skewed data: key 7 and the null key each hold a third of the rows, and half the rows tie on time."""
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, 7)
        .when(row_id % 3 == 1, None)
        .otherwise(100 + row_id % 5_000)
    )
    time = F.when(row_id % 2 == 0, 0).when(row_id % 101 != 0, F.hash(row_id) % 1_000)
    value = F.when(row_id % 4 != 0, (row_id % 10).cast("string"))
    return spark.range(NUM_ROWS, numPartitions=16).select(
        "id", key.cast("int").alias("key"), time.alias("time"), value.alias("value")
    )


def largest_task_share(df):
    with overridden(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_detects_hot_keys(facts):
    hot_keys = find_hot_keys(facts, ["key"])
    assert_rows_equal(
        facts.where(hot_keys.holds_row()).select("key").distinct(), [(7,), (None,)]
    )
    assert hot_keys.estimated_rows == pytest.approx(NUM_ROWS * 2 / 3, rel=0.2)
    assert not find_hot_keys(facts, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, facts, how):
    lookup_df = spark.range(3_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    with overridden(spark, NO_BROADCAST_CONF):
        joined_df = join_skewed(facts, lookup_df, "key", how)
        assert "_salt" in get_physical_plan(joined_df)
        assert_rows_equal(joined_df, collect_rows(facts.join(lookup_df, "key", how)))


def test_salting_spreads_hot_keys_across_tasks(spark, facts):
    lookup_df = spark.range(3_000).toDF("key")
    with overridden(spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "32"}):
        assert largest_task_share(facts.join(lookup_df, "key", "left")) > 1 / 3
        assert largest_task_share(join_skewed(facts, lookup_df, "key", "left")) < 1 / 8


def test_salting_spreads_duplicate_rows_and_single_partition_input(spark, facts):
    hot_keys = find_hot_keys(facts, ["key"])
    for df in (facts.select("key"), facts.coalesce(1)):
        assert (
            hot_keys.salted(df.where("key = 7")).select(SALT_COLUMN).distinct().count()
            >= 8
        )


def test_salts_are_deterministic_when_retry_reorders_rows(facts):
    hot_keys = find_hot_keys(facts, ["key"])
    assert_rows_equal(
        hot_keys.salted(facts.sortWithinPartitions(F.desc("id"))),
        collect_rows(hot_keys.salted(facts)),
    )


def test_small_lookup_is_broadcast_instead_of_salted(spark, facts):
    plan = get_physical_plan(join_skewed(facts, spark.range(3_000).toDF("key"), "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_fits_broadcast_measures_actual_size_of_small_table_join(spark):
    joined_df = spark.range(3_000).join(spark.range(3_000), "id")
    assert fits_broadcast(joined_df)
    assert not fits_broadcast(
        joined_df.withColumn("text", F.repeat(F.col("id").cast("string"), 2_000))
    )
    assert not fits_broadcast(spark.range(10**12))


def test_only_small_tables_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        repartition_if_small(spark.range(10, numPartitions=1))
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(10**12))
    )


def test_join_skewed_rejects_unsupported_join_type(facts):
    with pytest.raises(ValueError):
        join_skewed(facts, facts, "key", "full")


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_groups_match_plain_windows(facts, keys):
    predicate = ~F.col("value").eqNullSafe(F.col("previous")) & (
        F.col("id") % 20_000 < 9_000
    )
    groups = OrderedGroups.of(facts, keys, ["time", "id"]).with_columns(
        previous=lag("value")
    )
    result = groups.where(predicate).with_columns(
        number=row_number(), next=lead("value")
    )
    assert result.has_slices

    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected_df = facts.withColumn("previous", F.lag("value").over(window)).where(
        predicate
    )
    expected_df = expected_df.withColumns(
        {"number": F.row_number().over(window), "next": F.lead("value").over(window)}
    )
    assert_rows_equal(result.rows, collect_rows(expected_df))


@pytest.mark.parametrize("keys", [["key"], []])
def test_slicing_spreads_hot_groups_across_tasks(spark, facts, keys):
    with overridden(spark, {"spark.sql.shuffle.partitions": "32"}):
        numbered_groups = OrderedGroups.of(facts, keys, ["time", "id"]).with_columns(
            number=row_number()
        )
        assert largest_task_share(numbered_groups.rows) < 1 / 8


def test_sliced_concatenation_is_complete_and_ordered(facts):
    df = facts.dropna(subset=["time", "value"])
    values_by_key = {}
    for _, key, _, value in sorted(collect_rows(df), key=lambda row: (row[2], row[0])):
        values_by_key.setdefault(key, []).append(value)
    groups = OrderedGroups.of(df, ["key"], ["time", "id"])
    assert groups.has_slices
    expected = [
        (key, values[0], values[-1], ">".join(values))
        for key, values in values_by_key.items()
    ]
    assert_rows_equal(groups.concatenated("value", ">"), expected)


def test_uses_single_plain_window_without_hot_groups(facts):
    groups = OrderedGroups.of(facts.where(F.col("key") >= 100), ["key"], ["time", "id"])
    plan = get_physical_plan(
        groups.with_columns(number=row_number()).with_columns(next=lead("value")).rows
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_plain_window_and_spread_across_tasks(facts, keys):
    amount = F.col("value").cast("bigint") - 3
    window = (
        Window.partitionBy(*keys)
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = with_running_total(facts, keys, ["time", "id"], amount, "before")
    assert_rows_equal(
        totals_df.select("id", "before"),
        collect_rows(facts.select("id", F.zeroifnull(F.sum(amount).over(window)))),
    )
    assert largest_task_share(totals_df) < 0.3


def test_join_skewed_on_struct_key_with_materialized_table(spark):
    # Non-nullable struct fields become nullable when materialized.
    key = F.struct(F.least("id", F.lit(3)).alias("number")).alias("key")
    facts_df = spark.range(100).select(key)
    lookup_df = materialize(spark.range(2, 4).select(key, "id"))
    with large_data_plans(spark):
        assert_rows_equal(
            join_skewed(facts_df, lookup_df, "key").groupBy("id").count(),
            [(2, 1), (3, 97)],
        )


def test_sessionize_with_hot_keys_matches_sequential_reference(facts):
    start = F.expr(
        "timestamp_ntz '2021-03-01' + make_dt_interval(0, 0, pmod(hash(id), 400000))"
    )
    # A few events are long enough to keep their session open across several slices.
    minutes = F.when(F.col("id") % 9_973 == 0, 30_000).otherwise(F.col("id") % 7)
    events_df = facts.select(
        "key",
        start.alias("begin"),
        "id",
        (start + F.make_dt_interval(mins=minutes)).alias("finish"),
    )
    gap, sessions_by_key = timedelta(minutes=15), {}
    for key, event_start, _, event_end in sorted(
        collect_rows(events_df), key=lambda event: event[1:3]
    ):
        sessions = sessions_by_key.setdefault(key, [])
        if not sessions or event_start - sessions[-1][1] > gap:
            sessions.append([event_start, event_start, timedelta(0), 0])
        _, session_end, active_time, count = sessions[-1]
        sessions[-1][1:] = (
            max(session_end, event_end),
            active_time + max(event_end - max(event_start, session_end), timedelta(0)),
            count + 1,
        )
    expected = [
        (key, number, *session)
        for key, sessions in sessions_by_key.items()
        for number, session in enumerate(sessions, 1)
    ]
    sessions_df = sessionize(
        events_df, ["key"], ["begin", "id"], "finish", gap, [F.count("*")]
    )
    assert "_slice" in get_physical_plan(sessions_df)
    assert_rows_equal(sessions_df, expected)


def test_medians_are_exact_for_hot_keys_with_high_cardinality_values(facts):
    df = facts.withColumn(
        "amount", F.when(F.col("id") % 50 != 0, F.hash("id") % 100_000)
    )
    expected_df = (
        df.groupBy("key")
        .agg(F.median("amount").alias("median"), F.max("amount"))
        .dropna(subset="median")
    )
    medians_df = exact_medians(df, ["key"], "amount")
    assert "_slice" in get_physical_plan(medians_df)
    assert_rows_equal(medians_df, collect_rows(expected_df))


def test_hot_order_lines_are_partially_aggregated_before_shuffle(spark, worked_dir):
    """Every order line is a meat pizza with extra bacon, whose exclusions are cheese and one invalid token."""
    columns = [
        "1L AS order_id",
        "1L AS pizza_id",
        "concat('4, x', id) AS exclusions",
        "'1' AS extras",
    ]
    lines_df = materialize(spark.range(NUM_ROWS, numPartitions=16).selectExpr(*columns))
    usage_df = stock.ingredient_usage(
        lines_df,
        *load(spark, worked_dir, "runner_orders", "pizza_recipes", "pizza_toppings"),
    )
    topping_counts = {1: 3, 3: 2, 6: 2, 10: 2, 4: 1}
    assert_rows_equal(
        usage_df.drop("topping_name"),
        [(topping, count * NUM_ROWS**2) for topping, count in topping_counts.items()],
        True,
    )
    partial_aggregates = re.findall(
        r"Exchange hashpartitioning\(\S+, (?:pizza_id|change).*\n.*partial_count",
        get_physical_plan(usage_df),
    )
    assert len(partial_aggregates) == 2
