"""Test column expressions against plain Python reference implementations."""

import itertools
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.datasets import MAX_LONG, MALFORMED_TOKENS, at
from tests.support import assert_rows_equal, collect_rows
from tillroll import functions as fn


def spelled_id(token):
    return (
        int(token)
        if token.isascii() and token.isdigit() and int(token) <= MAX_LONG
        else None
    )


def test_list_expressions_match_python_on_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("07, x", repeat=length)
    ]
    texts += [",".join(pair) for pair in itertools.product(MALFORMED_TOKENS, repeat=2)]
    result_df = spark.createDataFrame(
        [(text,) for text in [*texts, None]], "list string"
    ).select(
        "list",
        fn.item_count("list"),
        fn.filled_item_count("list"),
        F.array_compact(fn.listed_ids("list")),
    )

    def expected_row(text):
        tokens = [item.strip(" ") for item in text.split(",")]
        ids = [value for value in map(spelled_id, tokens) if value is not None]
        return text, len(tokens), sum(token != "" for token in tokens), ids

    assert_rows_equal(result_df, [*map(expected_row, texts), (None, 0, 0, [])])


def test_token_id_parses_only_ascii_digits(spark):
    df = spark.createDataFrame([(token,) for token in MALFORMED_TOKENS], "token string")
    assert_rows_equal(
        df.select("token", fn.token_id("token")),
        [(token, spelled_id(token)) for token in MALFORMED_TOKENS],
    )


def test_calendar_expressions_match_python_over_seventy_years(spark):
    start_date = date(1965, 1, 1)
    origin = date(2021, 1, 1)
    num_days = 70 * 365
    df = spark.range(num_days).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )
    result_df = df.select(
        "day",
        fn.sunday_week("day"),
        fn.weeks_since(origin, "day"),
        fn.weekday_label("day"),
        fn.month_start(fn.month_index("day")),
    )
    weekdays = "Mon Tue Wed Thu Fri Sat Sun".split()
    expected = [
        (
            day,
            int(day.strftime("%U")),
            (day - origin).days // 7,
            weekdays[day.weekday()],
            day.replace(day=1),
        )
        for day in (start_date + timedelta(offset) for offset in range(num_days))
    ]
    assert_rows_equal(result_df, expected)


def test_minutes_between_truncates_elapsed_time_toward_zero(spark):
    cases = [
        (at("01-01 10:00:50"), at("01-01 10:02:10"), 1),
        (at("01-01 10:02:10"), at("01-01 10:00:50"), -1),
        (at("01-01 10:00:00.000001"), at("01-01 10:01"), 0),
        (at("01-01 10:00:30"), at("01-01 10:00"), 0),
        (at("03-14 01:30"), at("03-14 03:30"), 120),
        (at("11-07 00:30"), at("11-07 02:30"), 120),
        (None, at("01-01"), None),
    ]
    df = spark.createDataFrame(
        [case[:2] for case in cases], "start timestamp_ntz, end timestamp_ntz"
    )
    assert_rows_equal(
        df.withColumn("minutes", fn.minutes_between("start", "end")), cases
    )


def test_hour_in_session_time_zone_dst_gap_is_not_shifted(spark):
    df = spark.createDataFrame([(at("03-14 02:30:15.5"),)], "time timestamp_ntz")
    assert_rows_equal(
        df.select(fn.hour_label("time"), fn.hour_start("time")),
        [("02", at("03-14 02:00"))],
    )


def test_time_expressions_return_null_for_null_timestamp(spark):
    df = spark.createDataFrame([(None,)], "time timestamp_ntz")
    time_funcs = [fn.hour_label, fn.hour_start, fn.weekday_label, fn.month_index]
    assert_rows_equal(
        df.select(*[func("time") for func in time_funcs]), [(None,) * len(time_funcs)]
    )


def test_nearest_quotient_rounds_half_away_from_zero(spark):
    pairs = list(itertools.product(range(-9, 10), range(-4, 5)))
    result_df = spark.createDataFrame(pairs, "a int, b int").withColumn(
        "nearest", fn.nearest_quotient("a", "b")
    )
    assert_rows_equal(
        result_df,
        [
            (a, b, (Decimal(a) / b).to_integral_value(ROUND_HALF_UP) if b else None)
            for a, b in pairs
        ],
    )


def test_whole_percent_rounds_half_up(spark):
    cases = [
        (1, 8, 13),
        (29, 200, 15),
        (0, 3, 0),
        (3, 3, 100),
        (0, 0, None),
        (10**15 - 1, 8 * 10**15, 12),
    ]
    df = spark.createDataFrame(
        [case[:2] for case in cases], "part bigint, whole bigint"
    )
    assert_rows_equal(
        df.withColumn("percent", fn.whole_percent("part", "whole")), cases
    )


def test_exact_mean_preserves_precision(spark):
    rows = [
        (1, Decimal("0.1")),
        (1, Decimal("0.0")),
        (1, Decimal("0.0")),
        (1, None),
        (2, None),
    ]
    df = spark.createDataFrame(rows, "key int, value decimal(6,1)")
    assert_rows_equal(
        df.groupBy("key").agg(fn.exact_mean("value")), [(1, 0.1 / 3), (2, None)]
    )


def test_draw_int_is_uniform_and_depends_only_on_key_and_seed(spark):
    def collect_samples(num_partitions, seed):
        keys_df = spark.range(0, 80_000, step=4).repartition(num_partitions)
        return dict(collect_rows(keys_df.select("id", fn.draw_int("id", 1, 5, seed))))

    samples = collect_samples(1, seed=1)
    assert samples == collect_samples(7, seed=1) != collect_samples(1, seed=2)
    assert Counter(samples.values()) == {
        value: pytest.approx(5_000, rel=0.05) for value in (1, 2, 3, 4)
    }
    with pytest.raises(ValueError):
        fn.draw_int("id", 3, 3)


def test_is_blank_matches_only_null_and_empty_string(spark):
    cases = [(None, True), ("", True), (" ", False), ("null", False)]
    df = spark.createDataFrame([case[:1] for case in cases], "text string")
    assert_rows_equal(df.withColumn("blank", fn.is_blank("text")), cases)


def test_ordered_concat_keeps_duplicates_and_skips_nulls(spark):
    rows = [
        (1, 3, "a"),
        (1, 1, "b"),
        (1, 2, None),
        (1, 4, "a"),
        (2, 1, None),
        (3, 1, ""),
    ]
    df = spark.createDataFrame(rows, "key int, position int, value string")
    result_df = df.groupBy("key").agg(fn.ordered_concat("value", ["position"], "|"))
    assert_rows_equal(result_df, [(1, "b|a|a"), (2, None), (3, "")])
