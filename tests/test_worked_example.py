"""Tests against hand-computed results, to catch logic errors shared by a query and its reference SQL."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.datasets import append_table_file, at, make_date, write_tables
from tests.support import assert_rows_equal
from tillroll.catalog import QUERIES
from tillroll.pizza import couriers, deliveries, facts, payroll, pricing, recipes
from tillroll.restaurant import points, uplift
from tillroll.sources.tables import load

EXPECTED_RESULTS = {
    "customer_spend": [(1, 52), (2, 5), (3, 14)],
    "customer_spend_ranking": [(1, 52, 1), (3, 14, 2), (2, 5, 3)],
    "customer_visit_days": [(1, 5), (2, 1), (3, 1)],
    "first_purchase": [(1, "sushi"), (2, "soup"), (3, "sushi")],
    "best_seller": [("sushi", 4)],
    "favourite_item": [(1, "noodles"), (2, "soup"), (3, "sushi")],
    "first_after_joining": [(1, "noodles"), (2, "soup")],
    "last_before_joining": [(1, "sushi")],
    "spend_before_joining": [(1, 2, 18)],
    "loyalty_points": [(1, 660), (2, 50), (3, 280)],
    "promotion_points": [(1, 930, 680), (2, 100, 100)],
    "member_profile": [
        (1, make_date("01-10"), 18, 5, 29, 0, 5, make_date("02-02"), 2),
        (2, make_date("01-20"), 0, 0, 5, 0, 1, make_date("01-25"), 3),
    ],
    "purchases_nearest_joining": [
        (1, "before", 1, make_date("01-05"), -5, 1),
        (1, "before", 2, make_date("01-05"), -5, 1),
        (1, "from", 3, make_date("01-10"), 0, 1),
        (2, "from", 3, make_date("01-25"), 5, 1),
    ],
    "items_ordered": [(5,)],
    "unique_customers": [(2, 4)],
    "delivered_orders": [(3,)],
    "delivered_orders_as_asked": [(1, 2), (2, 1)],
    "items_by_type": [(1, 4, 3), (2, 1, 1)],
    "largest_order": [(2, 2)],
    "customisation_counts": [(10, 2, 1, 1, 2), (20, 0, 1, 1, 0)],
    "fully_customised_items": [(3, 2)],
    "hourly_volume": [("10", 1), ("12", 2), ("23", 2)],
    "weekday_volume": [("Fri", 1, 1), ("Sat", 2, 1), ("Sun", 2, 2)],
    "weekly_signups": [(0, 1), (1, 2)],
    "weekly_signups_as_asked": [(0, 2), (1, 1)],
    "pickup_delay": [(1, 15.5), (2, 15.0)],
    "prep_time_by_size": [(1, 13.0), (2, 20.0)],
    "prep_time_fit": [(3, 7.0, 6.0, 7 / 61**0.5)],
    "customer_distance": [(10, 8.0), (20, 12.5)],
    "delay_spread": [(20, 11, 9, 30, 0, 30)],
    "courier_speed": [(1, 20.0), (2, 30.0)],
    "courier_speed_as_asked": [
        (1, 1, 1, Decimal(20)),
        (1, 2, 2, None),
        (2, 3, 1, Decimal(30)),
    ],
    "delivery_success_rate": [(1, 100), (2, 50)],
    "courier_scorecard": [
        (1, 2, 2, Decimal("4.80"), 15.5, 4.0),
        (2, 2, 1, Decimal("3.75"), 15.0, None),
        (3, 0, 0, Decimal("0.00"), None, None),
    ],
    "standard_ingredients": [(4, "Cheese"), (6, "Mushroom")],
    "standard_ingredients_as_asked": [
        (1, "Bacon, Beef, Cheese, Mushroom, Salami"),
        (2, "Cheese, Corn, Mushroom, Olives, Peppers, Spinach"),
    ],
    "top_extra": [(1, "Bacon", 1, 1)],
    "top_exclusion": [(4, "Cheese", 2, 1)],
    "revenue": [(42, 46)],
    "revenue_with_extras": [(46, 48)],
    "net_revenue": [(Decimal("33.45"), Decimal("37.45"))],
    "delivery_report": [
        (10, 1, 1, 4, at("01-01 10:00:50"), at("01-01 10:12:10"), 11, 30, 20, 1),
        (10, 2, 1, None, at("01-02 23:50"), at("01-03 00:10"), 20, 0, None, 2),
    ],
    "daily_profit": [
        (
            make_date("01-01"),
            1,
            12,
            0,
            Decimal("3.00"),
            Decimal("9.00"),
            Decimal("9.00"),
        ),
        (
            make_date("01-02"),
            1,
            24,
            1,
            Decimal("1.80"),
            Decimal("23.20"),
            Decimal("32.20"),
        ),
        (
            make_date("01-03"),
            1,
            10,
            1,
            Decimal("3.75"),
            Decimal("7.25"),
            Decimal("39.45"),
        ),
    ],
    "daily_ingredient_demand": [
        *[(make_date("01-01"), topping, 1, 1) for topping in (1, 3, 4, 6, 10)],
        *[
            (make_date("01-02"), *demand)
            for demand in [(1, 3, 4), (3, 2, 3), (4, 1, 2), (6, 2, 3), (10, 2, 3)]
        ],
        *[
            (make_date("01-03"), *demand)
            for demand in [(1, 1, 5), (3, 1, 4), (4, 1, 3), (6, 2, 5), (10, 2, 5)]
        ],
        *[(make_date("01-03"), topping, 1, 1) for topping in (2, 5, 11, 12)],
    ],
    "order_integrity_audit": [(2, "no_speed")],
    "peak_open_orders": [
        (at("01-01 10:00"), 1, 1),
        (at("01-02 23:00"), 1, 0),
        (at("01-03 12:00"), 1, 1),
    ],
    "primary_key_check": [
        (None, 0, 1, "null_key"),
        (2, 1, 1, "already_stored"),
        (3, 0, 4, "repeated_key"),
    ],
    "rating_append": [
        (1, 3, 2, "inserted"),
        (2, 3, 5, "repeated_key"),
        (3, 3, 300, "bad_rating"),
        (4, 2, 3, "already_stored"),
        (5, None, 9, "null_key"),
    ],
    "rating_upsert": [(1, 4, "unchanged"), (2, 3, "updated"), (3, 5, "inserted")],
    "customer_journeys": [
        (1, "trial", "pro annual", "trial > basic monthly > pro annual"),
        (2, "trial", "churn", "trial > churn"),
        (3, "trial", "churn", "trial > pro monthly > churn"),
    ],
    "plan_outcomes": [
        ("trial", 3, 3, 0),
        ("basic monthly", 0, 1, 0),
        ("pro monthly", 0, 1, 0),
        ("pro annual", 0, 1, 1),
        ("churn", 0, 2, 2),
    ],
    "churn_by_prior_plan": [("trial", 1), ("pro monthly", 1)],
    "journey_patterns": [
        ("trial > basic monthly > pro annual", 1),
        ("trial > churn", 1),
        ("trial > pro monthly > churn", 1),
    ],
    "plan_transitions": [
        *[("trial", plan, 1) for plan in ("basic monthly", "churn", "pro monthly")],
        ("basic monthly", "pro annual", 1),
        ("pro monthly", "churn", 1),
    ],
    "monthly_plan_census": [
        *[
            (make_date("01-01"), plan, 1, 1)
            for plan in ("basic monthly", "churn", "pro monthly")
        ],
        *[
            (make_date("02-01"), "pro annual", 1, 1),
            (make_date("02-01"), "churn", 1, 0),
            (make_date("02-01"), "pro monthly", 1, 0),
        ],
        *[
            (make_date("03-01"), "pro annual", 1, 0),
            (make_date("03-01"), "churn", 2, 1),
        ],
    ],
    "billing_schedule": [
        (1, 1, "basic monthly", at("01-08")),
        (1, 2, "pro annual", at("02-01")),
        (3, 1, "pro monthly", at("01-10")),
        (3, 2, "pro monthly", at("02-10")),
    ],
    "cohort_retention": [
        (make_date("01-01"), 0, 3, 2, 2 / 3),
        (make_date("01-01"), 1, 3, 2, 2 / 3),
        (make_date("01-01"), 2, 3, 1, 1 / 3),
    ],
}

EXPECTED_TEXTS_BY_ORDER = {
    "order_item_labels": [
        (1, "Meat Lovers"),
        (2, "Meat Lovers"),
        (2, "Meat Lovers - Extra Bacon"),
        (3, "Meat Lovers"),
        (4, "Meat Lovers - Extra Bacon"),
    ],
    "order_item_labels_as_asked": [
        (1, "Meat Lovers"),
        (2, "Meat Lovers"),
        (2, "Meat Lovers - Exclude Cheese - Extra Bacon"),
        (3, "Vegetarian - Exclude Cheese, Peppers - Extra Anchovy"),
        (4, "Meat Lovers - Extra Salami"),
    ],
    "ingredient_lists": [
        (1, "2xBacon,2xBeef,2xCheese,2xMushroom,2xSalami"),
        (
            2,
            "Cheese,Cheese,2xBacon,2xBacon,2xBeef,2xBeef,2xMushroom,2xMushroom,2xSalami,2xSalami",
        ),
        (3, "Cheese,Peppers,2xCorn,2xMushroom,2xOlives,2xSpinach"),
        (4, "2xBacon,2xBeef,2xCheese,2xMushroom,2xSalami"),
    ],
    "ingredient_lists_as_asked": [
        (1, "Meat Lovers: Bacon, Beef, Cheese, Mushroom, Salami"),
        (2, "Meat Lovers: 2xBacon, Beef, Mushroom, Salami"),
        (2, "Meat Lovers: Bacon, Beef, Cheese, Mushroom, Salami"),
        (3, "Vegetarian: Anchovy, Corn, Mushroom, Olives, Spinach"),
        (4, "Meat Lovers: Bacon, Beef, Cheese, Mushroom, 2xSalami"),
    ],
}

EXPECTED_TOPPING_TOTALS = {
    "ingredient_usage": dict(
        Bacon=6,
        Mushroom=6,
        Beef=4,
        Salami=4,
        Cheese=3,
        Spinach=2,
        Olives=2,
        Corn=2,
        Peppers=1,
    ),
    "ingredient_usage_as_asked": dict(
        Bacon=4,
        Mushroom=4,
        Beef=3,
        Salami=3,
        Cheese=2,
        Spinach=1,
        Anchovy=1,
        Olives=1,
        Corn=1,
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, worked_dir, name):
    assert_rows_equal(QUERIES[name](spark, worked_dir), EXPECTED_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_TEXTS_BY_ORDER)
def test_item_labels_and_ingredient_lists(spark, worked_dir, name):
    result_df = QUERIES[name](spark, worked_dir)
    assert_rows_equal(
        result_df.select("order_id", result_df.columns[-1]),
        EXPECTED_TEXTS_BY_ORDER[name],
    )


@pytest.mark.parametrize("name", EXPECTED_TOPPING_TOTALS)
def test_topping_totals_are_sorted_descending(spark, worked_dir, name):
    assert_rows_equal(
        QUERIES[name](spark, worked_dir).drop("topping_id"),
        EXPECTED_TOPPING_TOTALS[name].items(),
        ordered=True,
    )


def test_promotion_points_with_custom_scheme(spark, worked_dir):
    purchases_df, menu_df, members_df = load(
        spark, worked_dir, "purchases", "menu", "members"
    )
    scheme = points.PointsScheme(
        points_per_dollar=1, multiplier=3, bonus_product_id=2, last_bonus_day=5
    )
    visits_df = points.bonus_visits(purchases_df, menu_df, scheme)
    assert_rows_equal(
        points.promotion_points(
            visits_df, members_df, scheme, through=make_date("01-25")
        ),
        [(1, 128, 121), (2, 15, 5)],
    )


def test_revenue_with_custom_tariff(spark, worked_dir):
    orders_df = facts.order_summary(
        *load(spark, worked_dir, "customer_orders", "runner_orders")
    )
    tariff = pricing.Tariff(
        meat_pizza=20, other_pizza=5, extra=3, per_km=Decimal("1.25")
    )
    assert_rows_equal(
        pricing.revenue_with_extras(orders_df, tariff, tariff), [(77, 71)]
    )
    assert_rows_equal(
        pricing.net_revenue(orders_df, stated=tariff),
        [(Decimal("33.45"), Decimal("29.38"))],
    )


@pytest.mark.parametrize(
    ("constant", "varying", "line"),
    [
        ("total_pizza", "delay_minutes", (None, None)),
        ("delay_minutes", "total_pizza", (0.0, 1.0)),
    ],
)
def test_correlation_is_null_for_constant_column_across_partitions(
    spark, constant, varying, line
):
    """In double precision 1 / 49 * 49 != 1, so merging the means of 49-row partitions gives a tiny nonzero variance."""
    orders_df = spark.range(3 * 49, numPartitions=3).toDF(varying)
    orders_df = orders_df.withColumns(
        {constant: F.lit(1), "order_time": F.lit(make_date("01-01"))}
    )
    assert_rows_equal(deliveries.prep_time_fit(orders_df), [(3 * 49, *line, None)])


def test_weekly_signups_with_custom_origin(spark, worked_dir):
    signups_df = couriers.weekly_signups_as_asked(
        *load(spark, worked_dir, "runners"), origin=date(2021, 1, 2)
    )
    assert_rows_equal(signups_df, [(-1, 1), (0, 2)])


def test_standard_ingredients_is_empty_when_recipe_is_missing(spark, worked_dir):
    tables = load(spark, worked_dir, "pizza_recipes", "pizza_toppings")
    assert_rows_equal(recipes.standard_ingredients(*tables, pizza_ids=[1, 2, 3]), [])


def test_renewals_are_collapsed_and_due_dates_stay_anchored_to_month_end(
    spark, tmp_path
):
    plans = {
        "01-31 02:30": "pro monthly",
        "02-15": "pro monthly",
        "04-30 02:30": "churn",
        "12-31": "pro monthly",
    }
    changes = [
        (change_id, 7, at(time), plan)
        for change_id, (time, plan) in enumerate(plans.items())
    ]
    data_dir = write_tables(tmp_path, {"subscriptions": changes})
    assert_rows_equal(
        QUERIES["journey_patterns"](spark, data_dir),
        [("pro monthly > churn > pro monthly", 1)],
    )
    due_times = map(at, ["01-31 02:30", "02-28 02:30", "03-31 02:30", "12-31"])
    assert_rows_equal(
        QUERIES["billing_schedule"](spark, data_dir).select(
            "charge_number", "due_time"
        ),
        enumerate(due_times, 1),
    )


def test_uplift_one_week_before_and_after_joining(spark, worked_dir):
    """Members spend 18 and 0 before joining and 16 and 5 after. The only non-member spends 14 in one of those weeks."""
    result_df = uplift.membership_uplift(
        *load(spark, worked_dir, "purchases", "menu", "members"), weeks=1
    )
    assert_rows_equal(result_df, [(-1, 2, 9.0, 7.0, 0.0), (0, 2, 10.5, 0.0, 8.5)])


def test_shifts_span_midnight_and_nested_rides_and_merge_on_late_ride(spark, tmp_path):
    """Ride 2 is nested within ride 1. Ride 3 follows a gap of exactly one hour, and ride 4 a slightly longer gap."""
    rides = [
        (1, 7, at("01-01 23:00"), Decimal("10.0"), 120),
        (2, 7, at("01-01 23:10"), None, 10),
        (3, 7, at("01-02 02:00"), Decimal("0.5"), -5),
        (4, 7, at("01-02 03:00:30"), Decimal("1.0"), 20),
        (5, None, at("01-02 02:30"), Decimal("1.0"), 20),
        (6, 7, None, Decimal("1.0"), 20),
    ]
    data_dir = write_tables(tmp_path / "in", {"runner_orders": rides})
    shifts_path = str(tmp_path / "shifts")
    first_shift = (
        7,
        1,
        at("01-01 23:00"),
        at("01-02 02:00"),
        3,
        120.0,
        Decimal("3.15"),
    )
    second_shift = (
        7,
        2,
        at("01-02 03:00:30"),
        at("01-02 03:20:30"),
        1,
        20.0,
        Decimal("0.30"),
    )
    for _ in range(2):
        assert_rows_equal(
            payroll.store_courier_shifts(
                *load(spark, data_dir, "runner_orders"), shifts_path
            ),
            [first_shift, second_shift],
        )
    append_table_file(data_dir, "runner_orders", [(8, 7, at("01-02 02:59"), None, 2)])
    merged_shift = (
        7,
        1,
        at("01-01 23:00"),
        at("01-02 03:20:30"),
        5,
        141.5,
        Decimal("3.45"),
    )
    assert_rows_equal(
        payroll.store_courier_shifts(
            *load(spark, data_dir, "runner_orders"), shifts_path
        ),
        [merged_shift],
    )


def test_overpayment_requires_distance_strictly_above_five_times_median(
    spark, tmp_path
):
    """Customer 1's median is 2.05 and customer 2's is 2. Customer 3 has only two orders, so the outlier inflates the median."""
    distances_by_customer = {
        1: ["2.0", "2.0", "2.1", "20.0", "0.0"],
        2: ["2.0", "2.0", "10.0"],
        3: ["1.0", "90.0"],
    }
    orders = list(
        enumerate(
            (customer_id, Decimal(km))
            for customer_id, distances in distances_by_customer.items()
            for km in distances
        )
    )
    tables = {
        "customer_orders": [
            (order_id, customer_id, 1, None, None, None)
            for order_id, (customer_id, _) in orders
        ]
        * 2,
        "runner_orders": [
            (order_id, None, at("01-01"), km, 5) for order_id, (_, km) in orders
        ],
    }
    result_df = QUERIES["distance_overpayments"](spark, write_tables(tmp_path, tables))
    assert_rows_equal(
        result_df, [(3, 1, None, Decimal("20.0"), Decimal("2.05"), Decimal("5.385"))]
    )


def test_time_to_plan_right_censors_recent_signups(spark, tmp_path):
    """Customer 3 is observed for four days and customer 4 for none, so only customer 2 is still at risk on day 10."""
    events = [
        (1, "01-01", "trial"),
        (1, "01-03", "pro"),
        (1, "01-09", "pro"),
        (2, "01-01 23:59", "trial"),
    ]
    events += [(2, "01-11", "pro"), (3, "01-07", "trial"), (4, "01-11", "trial")]
    changes = [
        (change_id, customer_id, at(time), plan)
        for change_id, (customer_id, time, plan) in enumerate(events * 2)
    ]
    result_df = QUERIES["time_to_plan"](
        spark, write_tables(tmp_path, {"subscriptions": changes})
    )
    assert_rows_equal(
        result_df,
        [("trial", 0, 4, 4, 1.0), ("pro", 2, 3, 1, 1 / 3), ("pro", 10, 1, 1, 1.0)],
    )
