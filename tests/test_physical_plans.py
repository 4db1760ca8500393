"""Tests for the physical plan properties that determine how queries scale to large tables."""

import re

import pytest

from tests.support import NO_BROADCAST_CONF, get_physical_plan, run_concurrently
from tillroll.catalog import QUERIES
from tillroll.pizza import forecast
from tillroll.session import overridden

FULL_PLAN_TEXT_CONF = {"spark.sql.maxMetadataStringLength": "2000"}
# The lookup tables fit under this broadcast threshold, while every table that grows with business volume exceeds it.
LOOKUP_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "4k"}

# These queries use unpartitioned windows only on aggregated data: one row per slice or per calendar day.
AGGREGATE_WINDOW_QUERIES = {
    "customer_spend_ranking",
    "window_global_rank",
    "daily_profit",
    "time_to_plan",
}
JOB_PACKAGES = ("tillroll.plans", "tillroll.streaming")
BATCH_QUERIES = [
    name
    for name, query in QUERIES.items()
    if not query.__module__.startswith(JOB_PACKAGES)
]


@pytest.fixture(scope="module")
def batch_plans(request, spark, worked_dir):
    return run_concurrently(
        request, lambda name: get_physical_plan(QUERIES[name](spark, worked_dir))
    )


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cross_join_python_udf_or_global_window(batch_plans, name):
    plan = batch_plans[name].result()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    if name not in AGGREGATE_WINDOW_QUERIES:
        assert not re.search(r"windowspecdefinition\([^,]* (ASC|DESC) ", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("explode_list", 0),
        ("order_item_labels", 0),
        ("order_item_labels_as_asked", 0),
        ("ingredient_lists_as_asked", 0),
        ("customer_spend", 1),
        ("first_purchase", 1),
        ("top_extra", 1),
        ("courier_speed_as_asked", 1),
        ("customer_journeys", 1),
        ("net_revenue", 2),
        ("revenue_with_extras", 2),
        ("delivery_report", 3),
        ("journey_patterns", 2),
    ],
)
def test_shuffle_count(spark, sample_dir, name, shuffles):
    with overridden(spark, LOOKUP_BROADCAST_CONF):
        plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"Exchange \w+[pP]artitioning", plan)) == shuffles


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [("ingredient_usage", 2, 3), ("ingredient_lists", 1, 2)],
)
def test_ingredient_queries_rescan_only_order_id_and_limit_shuffles(
    spark, sample_dir, name, scans, shuffles
):
    with overridden(spark, LOOKUP_BROADCAST_CONF | FULL_PLAN_TEXT_CONF):
        plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    read_schemas = re.findall(r"/customer_orders.parquet.*ReadSchema: (.*)", plan)
    non_key_columns = re.findall(r"\b(?!order_id)(\w+):", " ".join(read_schemas))
    assert len(read_schemas) == scans and len(non_key_columns) == len(
        set(non_key_columns)
    )
    assert len(re.findall(r"Exchange \w+partitioning\(order_id", plan)) == shuffles


@pytest.mark.parametrize(
    ("name", "table", "pushed", "columns"),
    [
        (
            "customer_spend",
            "purchases",
            "IsNotNull(product_id)",
            ["customer_id", "product_id"],
        ),
        (
            "revenue",
            "runner_orders",
            "IsNotNull(pickup_time)",
            ["order_id", "pickup_time"],
        ),
        ("revenue", "customer_orders", "IsNotNull(order_id)", ["order_id", "pizza_id"]),
        (
            "pickup_delay",
            "customer_orders",
            "IsNotNull(order_id)",
            ["order_id", "order_time"],
        ),
        ("top_extra", "customer_orders", "IsNotNull(extras)", ["extras"]),
        (
            "spend_before_joining",
            "members",
            "IsNotNull(joindate)",
            ["customer_id", "joindate"],
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, sample_dir, name, table, pushed, columns
):
    with overridden(spark, FULL_PLAN_TEXT_CONF):
        assert_scan(
            get_physical_plan(QUERIES[name](spark, sample_dir)), table, pushed, columns
        )


def assert_scan(plan, table, pushed_filter, expected_columns):
    scans = [line for line in plan.splitlines() if f"/{table}.parquet" in line]
    assert scans
    for scan in scans:
        filters, _, read_schema = scan.partition("PushedFilters")[2].partition(
            "ReadSchema: "
        )
        assert pushed_filter in filters
        assert re.findall(r"(\w+):", read_schema) == expected_columns


def test_forecast_pushes_down_horizon_filter(spark, sample_dir, monkeypatch):
    materialized_plans = []

    def record_plan(df):
        materialized_plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(forecast, "materialize", record_plan)
    with overridden(spark, FULL_PLAN_TEXT_CONF):
        QUERIES["pizza_demand_forecast"](spark, sample_dir)
    assert_scan(
        *materialized_plans,
        "customer_orders",
        "LessThan(order_time",
        ["pizza_id", "order_time"],
    )


def test_top_k_applies_partial_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(QUERIES["first_purchase"](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "promotion_points",
        "order_integrity_audit",
        "ingredient_usage",
        "courier_scorecard",
    ],
)
def test_no_forced_broadcast_of_input_tables(spark, sample_dir, name):
    with overridden(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_physical_plan(QUERIES[name](spark, sample_dir))
