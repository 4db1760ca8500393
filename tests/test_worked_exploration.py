"""Tests for the `explore` queries against hand-computed results."""

from decimal import Decimal

import pytest

from tests.datasets import WORKED_EXAMPLE, at, make_date, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_concurrently,
)
from tillroll.catalog import QUERIES

PURCHASES, LINES, DISPATCHES, SUBMISSIONS, CHANGES = (
    WORKED_EXAMPLE[name]
    for name in (
        "purchases",
        "customer_orders",
        "runner_orders",
        "rating_submissions",
        "subscriptions",
    )
)
SUSHI = ("sushi", 7)
NOODLES = ("noodles", 11)
SOUP = ("soup", 5)
PURCHASED_PRODUCTS = [NOODLES, SUSHI, SOUP, NOODLES, NOODLES, SUSHI, SOUP, SUSHI, SUSHI]
PURCHASES_BY_PRODUCT = [
    (product, customer, date) for customer, date, product in PURCHASES
]
PICKUP_TIMES = [at("01-01 10:12:10"), at("01-03 00:10"), at("01-03 12:15"), None]
JANUARY = make_date("01-01")
FEBRUARY = make_date("02-01")


def make_order_rows(*columns):
    return list(zip([1, 2, 3, 4], *columns, strict=True))


def make_order_line_rows(*columns):
    return list(zip([1, 2, 2, 3, 4], *columns, strict=True))


EXPECTED_RESULTS = {
    "scan_table": LINES,
    "create_table": [(1, 4), (2, None)],
    "insert_select": [(1, 2, 16, None), (2, 1, Decimal("12.5"), None)],
    "project_alias": make_order_rows(
        [1, 1, 2, 2], [10, 6, 12.5, None], [3, Decimal("1.80"), 3.75, None]
    ),
    "project_star": [
        (*line, "Vegetarian" if line is LINES[3] else "Meat Lovers") for line in LINES
    ],
    "filter_compare": [],
    "filter_boolean": [LINES[1], LINES[4]],
    "filter_null": [(4, 2, None)],
    "filter_blank": [LINES[0], LINES[2]],
    "filter_between": [SUBMISSIONS[3], SUBMISSIONS[5]],
    "filter_like": [],
    "case_when": make_order_rows([10, 6, 12.5, None], ["far", "town", "far", None]),
    "coalesce_default": make_order_rows([10, 6, 12.5, 0], [30, 0, 25, 0]),
    "join_inner": [
        (*purchase, *item)
        for purchase, item in zip(PURCHASES_BY_PRODUCT, PURCHASED_PRODUCTS)
    ],
    "join_multiway": [
        (*purchase, make_date(join_date), *item)
        for purchase, join_date, item in zip(
            PURCHASES_BY_PRODUCT, ["01-10"] * 6 + ["01-20"], PURCHASED_PRODUCTS
        )
    ],
    "join_left_composite": [
        (2, 1, "4", "Cheese", False),
        (3, 2, "4", "Cheese", False),
        (3, 2, "9", "Peppers", False),
    ],
    "join_theta": [],
    "join_temporal": [
        *[
            (1, make_date(date), 1, amount, make_date("01-10"))
            for date, amount in [("01-10", 5), ("01-16", 11), ("01-17", 11)]
        ],
        (1, make_date("02-02"), 1, 7, make_date("01-10")),
        (2, make_date("01-25"), 1, 5, make_date("01-20")),
    ],
    "join_asof": [(1, make_date("01-05"), 2, 18, make_date("01-10"))],
    "join_coerced_key": [
        ("1", 1, 1, "Bacon"),
        ("5", 1, 5, "Anchovy"),
        ("10", 1, 10, "Salami"),
    ],
    "agg_group_by": [
        (make_date("01-03"), 1, 2),
        *[(date, product, 1) for _, date, product in PURCHASES[:7]],
    ],
    "agg_group_by_expr": [(JANUARY, 8), (FEBRUARY, 1)],
    "agg_global": [(4, PICKUP_TIMES[0], PICKUP_TIMES[2])],
    "agg_count": [(1, 4, 4), (2, 3, 3), (3, 2, 2)],
    "agg_count_distinct": [(1, 2), (2, 1), (3, 2)],
    "agg_sum": [(1, 16, 30), (2, 12.5, 25)],
    "agg_avg": [(1, 8.0, 15.0), (2, 12.5, 25.0)],
    "agg_min_max": [
        (1, make_date("01-05"), make_date("02-02"), 28),
        (2, make_date("01-25"), make_date("01-25"), 0),
        (3, make_date("01-03"), make_date("01-03"), 0),
    ],
    "agg_conditional": [(1, 0, 0.0, None), (2, 1, 0.5, None)],
    "agg_string_concat": [(10, "Meat Lovers"), (20, "Meat Lovers, Vegetarian")],
    "agg_collapse_grain": make_order_rows(
        [10, 10, 20, 20],
        map(at, ["01-01 10:00:50", "01-02 23:50", "01-03 12:00", "01-03 12:30"]),
        [1, 2, 1, 1],
    ),
    "agg_distinct_keys": make_order_rows(),
    "window_row_number": [
        (*change, row_number)
        for change, row_number in zip(CHANGES, [1, 2, 3, 1, 2, 1, 2, 3])
    ],
    "window_over_aggregate": [
        (JANUARY, 1, 3, 1),
        (JANUARY, 2, 3, 2),
        (JANUARY, 3, 2, 3),
        (FEBRUARY, 1, 1, 1),
    ],
    "window_global_rank": [(10, 3, 1), (20, 2, 2)],
    "sort_rows": [DISPATCHES[1], DISPATCHES[0], DISPATCHES[2]],
    "top_per_group": [DISPATCHES[1], DISPATCHES[2]],
    "top_global": [DISPATCHES[0]],
    "union_all": [(line[0], "ordered", line[5]) for line in LINES]
    + make_order_rows(["picked_up"] * 4, PICKUP_TIMES)[:3],
    "intersect_members": [(20,)],
    "cte_chain": [
        *[
            (make_date("01-03"), 14, None),
            (make_date("01-05"), 18, None),
            (make_date("01-10"), 5, 14),
            (make_date("01-16"), 11, None),
        ],
        *[
            (make_date("01-17"), 11, 5),
            (make_date("01-25"), 5, None),
            (make_date("02-02"), 7, None),
        ],
    ],
    "scalar_subquery": [(1, 2, 2 / 3), (2, 1, 1 / 3)],
    "str_regexp_replace": make_order_line_rows(
        [None, "1", "", "5", "10"], [None, "1", "", "5", "10"], [None, "", "", "", ""]
    ),
    "str_trim": make_order_line_rows(
        [None, "4", "", "4, 9", None], [None, "1", "", "5", "10"]
    ),
    "str_concat": make_order_rows(["1-1", "1-2", "2-3", "2-4"]),
    "date_add_days": [
        (1, make_date("01-10"), make_date("01-17")),
        (2, make_date("01-20"), make_date("01-27")),
    ],
    "date_hour_label": make_order_rows(PICKUP_TIMES, ["10", "00", "12", None]),
    "date_weekday_label": make_order_rows(PICKUP_TIMES, ["Fri", "Sun", "Sun", None]),
    "date_week_number": [
        (2021, 1, 4),
        (2021, 2, 2),
        (2021, 3, 1),
        (2021, 4, 1),
        (2021, 5, 1),
    ],
    "date_minutes_between": [
        (1, 3, 1245),
        (1, 3, 1245),
        (2, 3, 1305),
        (3, 3, 1185),
        (4, 2, 2090),
    ],
    "math_arithmetic": make_order_rows(
        [3.0, 0.0, 2.0, None], [-5.0, -23.0, -17.5, None]
    ),
    "math_round": make_order_rows([20, None, 30, None]),
    "math_floor": [(6, 1), (10, 1), (12, 1), (None, 1)],
}


@pytest.fixture(scope="module")
def results(request, spark, worked_dir):
    return run_concurrently(
        request, lambda name: collect_rows(QUERIES[name](spark, worked_dir))
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(
        results[name].result(), EXPECTED_RESULTS[name], ordered=name == "sort_rows"
    )


def test_all_queries_except_random_int_have_expected_results():
    explore_queries = {
        name
        for name, query in QUERIES.items()
        if query.__module__.startswith("tillroll.explore")
    }
    assert explore_queries - EXPECTED_RESULTS.keys() == {"math_random_int"}


# Synthetic rows with malformed comma-separated lists and boundary values.
EDGE_CASE_TABLES = WORKED_EXAMPLE | {
    "customer_orders": [
        (1, 10, 1, "04", "1,", None),
        (2, 10, 2, "012, 3", ", 4", None),
        (3, 10, 1, " 012 ", "4, ", None),
        (4, 10, 1, "4x", "1,,4", None),
    ],
    "runner_orders": [
        (1, 1, None, Decimal(2), 10),
        (2, 1, None, Decimal(2), 11),
        (3, 1, None, Decimal(0), 9),
    ],
    "rating_submissions": [
        (1, 1, 4, at("01-04")),
        (2, 1, 5, at("01-04")),
        (3, 1, None, at("01-04")),
    ],
}
EXPECTED_EDGE_CASE_RESULTS = {
    "join_left_composite": [
        *[(1, 1, "04", "Cheese", False), (2, 2, "012", "Corn", False)],
        *[(2, 2, "3", None, True), (3, 1, "012", None, True), (4, 1, "4x", None, True)],
    ],
    "filter_like": [(4, 10, 1, "4x", "1,,4", None)],
    "filter_compare": [(2, 1, 2, 11)],
    "join_theta": [(2, 1, 5, 4)],
    "str_regexp_replace": make_order_rows(
        ["1,", ", 4", "4, ", "1,,4"], ["1", "", "4", "1"], ["", " 4", " ", ",4"]
    ),
    "str_trim": make_order_rows(
        ["04", "012, 3", "012", "4x"], ["1,", ", 4", "4,", "1,,4"]
    ),
}


@pytest.mark.parametrize("name", EXPECTED_EDGE_CASE_RESULTS)
def test_query_handles_edge_cases(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, EDGE_CASE_TABLES)
    result_df = QUERIES[name](spark, data_dir)
    assert_rows_equal(result_df, EXPECTED_EDGE_CASE_RESULTS[name])
    assert_matches_sql(result_df, name, data_dir)
