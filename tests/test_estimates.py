"""Validate sketches against exact counts and models against held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.datasets import at, make_date, write_tables
from tests.support import assert_rows_equal, connect_duckdb, collect_rows
from tillroll.catalog import QUERIES
from tillroll.pizza import durations, forecast
from tillroll.restaurant import recommendations, value
from tillroll.sources.tables import load
from tillroll.subscriptions import churn_risk

MODEL_QUERIES = [
    "adjusted_courier_ratings",
    "churn_risk_model",
    "customer_segments",
    "customer_value_forecast",
    "delivery_duration_model",
    "menu_recommendations",
    "pizza_demand_forecast",
]


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def is_realistic(data_dir, sample_dir):
    """Return whether the dataset has learnable patterns. Only the sample data does; the edge-case rows are noise."""
    return data_dir == sample_dir


def fetch_sql_rows(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


@pytest.mark.parametrize(
    "name",
    [
        *MODEL_QUERIES,
        "approx_delay_quantiles",
        "approx_unique_customers",
        "order_ratings",
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, name):
    assert_rows_equal(QUERIES[name](spark, empty_dir), [])


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    order_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT unnest([strftime(order_time, '%Y-%m'), 'all']) AS label, customer_id, order_id
        FROM customer_orders WHERE order_time IS NOT NULL
        """,
    )
    rows = collect_rows(QUERIES["approx_unique_customers"](spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in rows], Counter(row[0] for row in order_rows).items()
    )
    for label, _, *estimates in rows:
        exact_counts = [
            len({row[column] for row in order_rows if row[0] == label} - {None})
            for column in (1, 2)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_members_are_assigned_uniformly_to_random_groups(spark, data_dir, is_realistic):
    groups = dict(collect_rows(QUERIES["math_random_int"](spark, data_dir)))
    assert_rows_equal(
        list(zip(groups)), fetch_sql_rows(data_dir, "SELECT customer_id FROM members")
    )
    assert set(groups.values()) <= set(range(4))
    if is_realistic:
        assert Counter(groups.values()) == dict.fromkeys(
            range(4), pytest.approx(len(groups) / 4, rel=0.25)
        )


def test_adjusted_ratings_match_regularized_least_squares_solution(spark, data_dir):
    orders = fetch_sql_rows(
        data_dir,
        """
        SELECT runner_id, min(customer_id), rating
        FROM rating_table JOIN runner_orders USING (order_id) JOIN customer_orders USING (order_id)
        WHERE rating IS NOT NULL AND pickup_time IS NOT NULL AND runner_id IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY order_id, runner_id, rating
        """,
    )
    runner_ids, customer_ids, ratings = np.array(orders).T
    runners, runner_idx = np.unique(runner_ids, return_inverse=True)
    _, customer_idx = np.unique(customer_ids, return_inverse=True)
    centred = ratings - ratings.mean()
    counts = np.bincount(runner_idx)
    runner_bias = np.zeros(len(runners))
    for _ in range(3_000):
        customer_bias = np.bincount(customer_idx, centred - runner_bias[runner_idx]) / (
            np.bincount(customer_idx) + 5
        )
        runner_bias = np.bincount(runner_idx, centred - customer_bias[customer_idx]) / (
            counts + 5
        )

    expected = np.column_stack(
        [
            runners,
            counts,
            np.bincount(runner_idx, ratings) / counts,
            ratings.mean() + runner_bias,
        ]
    )
    actual = sorted(collect_rows(QUERIES["adjusted_courier_ratings"](spark, data_dir)))
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-7)


def test_segments_have_low_within_cluster_variance(spark, data_dir, is_realistic):
    rows = collect_rows(QUERIES["customer_segments"](spark, data_dir))
    rfm_sql = """
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date), count(DISTINCT order_date), sum(price)
        FROM purchases JOIN menu USING (product_id)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY customer_id
    """
    assert_rows_equal([row[:4] for row in rows], fetch_sql_rows(data_dir, rfm_sql))

    _, recency, visits, amount, segment = np.array(rows).T
    features = np.column_stack([recency, np.log1p(visits), np.log1p(amount.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == set(range(5))
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segment
    ).mean() >= 0.9
    if is_realistic:
        assert ((features - centroids[segment]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_identical_customers_share_a_segment(spark, tmp_path):
    tables = {
        "menu": [(1, "soup", 5)],
        "purchases": [(customer, make_date("01-01"), 1) for customer in range(7)],
    }
    result_df = QUERIES["customer_segments"](spark, write_tables(tmp_path, tables))
    assert_rows_equal(result_df, [(customer, 0, 1, 5, 0) for customer in range(7)])


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, data_dir, is_realistic
):
    train_products = defaultdict(set)
    test_products = defaultdict(set)
    purchases_sql = """
        SELECT customer_id, product_id, order_date < '2021-10-01' FROM purchases JOIN menu USING (product_id)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    """
    for customer, product, in_training in fetch_sql_rows(data_dir, purchases_sql):
        (train_products if in_training else test_products)[customer].add(product)
    buyer_counts = Counter(
        product for products in train_products.values() for product in products
    )
    menu = [
        product
        for (product,) in fetch_sql_rows(data_dir, "SELECT product_id FROM menu")
    ]
    menu.sort(key=lambda product: (-buyer_counts[product], product))

    recommended = defaultdict(list)
    for customer, rank, product in sorted(
        collect_rows(QUERIES["menu_recommendations"](spark, data_dir))
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    assert recommended.keys() <= train_products.keys()
    hits = baseline_hits = 0
    for customer in train_products:
        candidates = [
            product for product in menu if product not in train_products[customer]
        ]
        assert (
            len(set(recommended[customer]) & set(candidates))
            == len(recommended[customer])
            == len(candidates[:5])
        )
        hits += len(test_products[customer] & set(recommended[customer]))
        baseline_hits += len(test_products[customer] & set(candidates[:5]))
    if is_realistic:
        assert hits >= 1.3 * baseline_hits


def test_recommendations_solve_implicit_als_over_all_products(spark, either_plans):
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 5, (30, 50)) * (rng.random((30, 50)) < 0.5)
    rows = [
        (int(customer), int(product))
        for customer, product in np.argwhere(counts)
        for _ in range(counts[customer, product])
    ]
    training_date = F.lit(recommendations.TRAINING_CUTOFF - timedelta(days=1))
    purchases = spark.createDataFrame(
        rows, "customer_id bigint, product_id bigint"
    ).withColumn("order_date", training_date)
    menu = spark.range(50).selectExpr(
        "id AS product_id", "'dish' AS product_name", "1 AS price"
    )

    model = recommendations.fit_preference_model(purchases, menu)
    user_factors = np.array(
        [
            features
            for _, features in sorted(
                collect_rows(model.users.select("user", "features"))
            )
        ]
    )
    item_factors = np.array(
        [
            features
            for _, features in sorted(
                collect_rows(model.items.select("item", "features"))
            )
        ]
    )
    # Each customer's factor vector solves the weighted least squares problem over all products, purchased or not.
    weighted_residuals = (1 + 3 * np.log1p(counts)) * (
        (counts > 0) - user_factors @ item_factors.T
    )
    assert weighted_residuals @ item_factors == pytest.approx(
        0.3 * (counts > 0).sum(axis=1, keepdims=True) * user_factors, abs=1e-4
    )

    top_products = np.argsort(
        np.where(counts, np.inf, -user_factors @ item_factors.T), axis=1
    )[:, :5]
    expected = [
        (customer, rank + 1, int(product))
        for (customer, rank), product in np.ndenumerate(top_products)
    ]
    assert_rows_equal(model.best_new_items(5), expected)
    assert_rows_equal(model.best_new_items(5, block_items=17), expected)


def test_recommendations_ignore_purchases_after_cutoff(spark, awkward_dir):
    purchases, menu = load(spark, awkward_dir, "purchases", "menu")
    train_df = purchases.where(F.col("order_date") < recommendations.TRAINING_CUTOFF)
    expected = collect_rows(recommendations.menu_recommendations(train_df, menu))
    assert_rows_equal(recommendations.menu_recommendations(purchases, menu), expected)


def test_unsold_products_do_not_change_recommendations(spark, sample_dir):
    purchases, menu = load(spark, sample_dir, "purchases", "menu")

    def recommend_with_menu_size(size):
        unsold_df = spark.range(size - menu.count()).selectExpr(
            "id + 1000000", "'unsold'", "1"
        )
        return collect_rows(
            recommendations.menu_recommendations(purchases, menu.union(unsold_df))
        )

    assert_rows_equal(recommend_with_menu_size(1_001), recommend_with_menu_size(1_000))


def test_predicted_spend_beats_previous_quarter_baseline(spark, data_dir, is_realistic):
    rows = collect_rows(QUERIES["customer_value_forecast"](spark, data_dir))
    spend_sql = """
        SELECT customer_id, coalesce(sum(price) FILTER (order_date BETWEEN '2021-07-01' AND '2021-09-30'), 0),
               coalesce(sum(price) FILTER (order_date BETWEEN '2021-10-01' AND '2021-12-31'), 0)
        FROM purchases JOIN menu USING (product_id) WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING min(order_date) < '2021-10-01'
    """
    assert_rows_equal([row[:3] for row in rows], fetch_sql_rows(data_dir, spend_sql))
    assert all(0 <= predicted < math.inf for *_, predicted in rows)

    def poisson_loss(column):
        pairs = [(row[2], max(row[column], 1)) for row in rows]
        return sum(
            (
                actual * math.log(actual / predicted) - actual + predicted
                if actual > 0
                else predicted
            )
            for actual, predicted in pairs
        )

    if is_realistic:
        assert poisson_loss(3) <= 0.85 * poisson_loss(1)


def test_predicted_spend_ignores_purchases_after_cutoff(spark, sample_data):
    purchases, menu = load(spark, str(sample_data / "sf0.001"), "purchases", "menu")
    train_df = purchases.where(F.col("order_date") < value.VALUE_CUTOFF)
    expected = collect_rows(
        value.customer_value_forecast(train_df, menu).drop("future_amount")
    )
    assert_rows_equal(
        value.customer_value_forecast(purchases, menu).drop("future_amount"), expected
    )


def test_predicted_durations_beat_median_baseline(spark, data_dir, is_realistic):
    rows = collect_rows(QUERIES["delivery_duration_model"](spark, data_dir))
    trips_sql = "FROM runner_orders WHERE distance > 0 AND duration > 0 AND pickup_time"
    assert_rows_equal(
        [row[:2] for row in rows],
        fetch_sql_rows(
            data_dir, f"SELECT order_id, duration {trips_sql} >= '2021-10-01'"
        ),
    )
    assert all(0 < predicted < math.inf for _, _, predicted in rows)
    if is_realistic:
        [(median,)] = fetch_sql_rows(
            data_dir, f"SELECT median(duration) {trips_sql} < '2021-10-01'"
        )
        _, actual, predicted = np.array(rows).T
        assert abs(actual - predicted).mean() <= 0.5 * abs(actual - median).mean()


def test_predicted_durations_ignore_held_out_labels(spark, awkward_dir):
    (runner_orders,) = load(spark, awkward_dir, "runner_orders")
    is_held_out = (F.col("pickup_time").cast("date") >= durations.TRAINING_CUTOFF) & (
        F.col("duration") > 0
    )
    modified_df = runner_orders.withColumn(
        "duration", F.when(is_held_out, 777).otherwise(F.col("duration"))
    )
    expected = collect_rows(
        durations.delivery_duration_model(runner_orders).drop("duration")
    )
    assert_rows_equal(
        durations.delivery_duration_model(modified_df).drop("duration"), expected
    )

    untrained_rows = collect_rows(
        durations.delivery_duration_model(runner_orders.where(is_held_out))
    )
    assert len(untrained_rows) == len(expected) and all(
        0 < row[2] < math.inf for row in untrained_rows
    )


def test_churn_risk_ranks_churned_customers_higher(spark, data_dir, is_realistic):
    rows = collect_rows(QUERIES["churn_risk_model"](spark, data_dir))
    subscribers_sql = """
        SELECT customer_id, last(plan_name ORDER BY start_time, change_id) FILTER (start_time < '2021-10-01') AS held,
               bool_or(plan_name = 'churn' AND start_time >= '2021-10-01' AND start_time < '2021-12-30')
        FROM subscriptions
        WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND plan_name IS NOT NULL
        GROUP BY customer_id HAVING held <> 'churn'
    """
    assert_rows_equal(
        [row[:3] for row in rows], fetch_sql_rows(data_dir, subscribers_sql)
    )
    churned = np.array([row[2] for row in rows])
    risk = np.array([row[3] for row in rows])
    assert ((0 <= risk) & (risk <= 1)).all()
    if is_realistic:
        assert (np.sign(risk[churned, None] - risk[~churned]).mean() + 1) / 2 >= 0.7
        assert risk.mean() == pytest.approx(churned.mean(), abs=0.03)


def test_churn_risk_ignores_plan_changes_after_cutoff(spark, awkward_dir):
    (changes,) = load(spark, awkward_dir, "subscriptions")
    train_df = changes.where(F.col("start_time").cast("date") < churn_risk.RISK_CUTOFF)
    expected = collect_rows(churn_risk.churn_risk_model(train_df).drop("churned"))
    assert_rows_equal(churn_risk.churn_risk_model(changes).drop("churned"), expected)


def test_churn_risk_trains_on_oldest_plan_changes(spark, tmp_path):
    history_start = at("01-01") - timedelta(days=3_000)
    changes = [
        (1, history_start, "brief"),
        (1, history_start + timedelta(days=45), "churn"),
    ]
    changes += [
        (2, history_start, "lasting"),
        (2, history_start + timedelta(days=900), "churn"),
    ]
    changes += [(3, at("09-20"), "brief"), (4, at("09-20"), "lasting")]
    input_dir = write_tables(
        tmp_path,
        {
            "subscriptions": [
                (change_id, *change) for change_id, change in enumerate(changes)
            ]
        },
    )
    risk_by_plan = dict(
        collect_rows(
            QUERIES["churn_risk_model"](spark, input_dir).select("plan_name", "risk")
        )
    )
    assert risk_by_plan["brief"] > risk_by_plan["lasting"]


DAILY_DEMAND_SQL = """
    SELECT pizza_id, day, count(order_id)
    FROM (SELECT pizza_id, DATE '{}' + unnest(range(28))::INT AS day FROM pizza_names)
    LEFT JOIN (SELECT *, order_time::DATE AS day FROM customer_orders) USING (pizza_id, day)
    GROUP BY ALL
"""


def test_forecast_covers_every_pizza_and_day_without_leakage(spark, data_dir):
    rows = collect_rows(QUERIES["pizza_demand_forecast"](spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in rows],
        fetch_sql_rows(data_dir, DAILY_DEMAND_SQL.format("2021-12-04")),
    )
    assert all(0 <= row[3] < math.inf for row in rows)

    order_lines, pizza_names = load(spark, data_dir, "customer_orders", "pizza_names")
    train_df = order_lines.where(
        F.col("order_time").cast("date") < forecast.FORECAST_START
    )
    train_only_forecast_df = forecast.pizza_demand_forecast(train_df, pizza_names).drop(
        "total_pizza"
    )
    assert_rows_equal(
        train_only_forecast_df,
        [(pizza, date, predicted) for pizza, date, _, predicted in rows],
    )


def test_forecast_extrapolates_trend_and_is_zero_for_unsold_pizza(spark, tmp_path):
    saturdays = [
        at("12-04 19:00") - timedelta(weeks=weeks_ago) for weeks_ago in range(10, 0, -1)
    ]
    order_lines = [
        (1, 1, 1, None, None, time)
        for week, time in enumerate(saturdays)
        for _ in range(week + 1)
    ]
    input_dir = write_tables(
        tmp_path,
        {"customer_orders": order_lines, "pizza_names": [(1, "rising"), (2, "unsold")]},
    )
    result_df = QUERIES["pizza_demand_forecast"](spark, input_dir)
    assert result_df.count() == 2 * 28
    expected = [
        (1, make_date("12-04") + timedelta(weeks=week), 0, 11.0 + week)
        for week in range(4)
    ]
    assert_rows_equal(result_df.where(~F.col("forecast").eqNullSafe(0.0)), expected)


def test_oldest_week_affects_forecast(spark, tmp_path):
    def forecast_saturdays(oldest_week_demand):
        weeks_ago = [60] * oldest_week_demand + list(range(1, 60)) * 3
        order_lines = [
            (1, 1, 1, None, None, at("12-04 19:00") - timedelta(weeks=weeks))
            for weeks in weeks_ago
        ]
        input_dir = write_tables(
            tmp_path / str(oldest_week_demand),
            {"customer_orders": order_lines, "pizza_names": [(1, "steady")]},
        )
        return [
            row[3]
            for row in sorted(
                collect_rows(QUERIES["pizza_demand_forecast"](spark, input_dir))
            )[::7]
        ]

    assert forecast_saturdays(oldest_week_demand=3) == pytest.approx([3] * 4)
    assert forecast_saturdays(oldest_week_demand=500) != pytest.approx(
        [3] * 4, rel=0.01
    )


def test_forecast_beats_recent_mean_baseline(spark, sample_data):
    recent_mean = Counter()
    for pizza, _, demand in fetch_sql_rows(
        sample_data / "sf0.1", DAILY_DEMAND_SQL.format("2021-11-06")
    ):
        recent_mean[pizza] += demand / 28
    rows = collect_rows(
        QUERIES["pizza_demand_forecast"](spark, str(sample_data / "sf0.1"))
    )
    total_abs_error = sum(abs(actual - predicted) for _, _, actual, predicted in rows)
    assert total_abs_error <= 0.6 * sum(
        abs(actual - recent_mean[pizza]) for pizza, _, actual, _ in rows
    )
