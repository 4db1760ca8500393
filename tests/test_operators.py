"""Tests for the DataFrame operators, checked against results computed in plain Python."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.datasets import at
from tests.support import assert_rows_equal, get_physical_plan, collect_rows
from tillroll.operators import constants, frequent, lists, markov
from tillroll.operators.effects import StagewiseEffects
from tillroll.operators.frequent import find_frequent_itemsets, find_frequent_values
from tillroll.operators.grouping import (
    aggregate_by_key,
    find_common_members,
    count_distinct_integers,
)
from tillroll.operators.keys import find_key_violations
from tillroll.operators.pruning import prune_for_join
from tillroll.operators.ranking import top_k, top_per_group
from tillroll.operators.temporal import nearest_to, relative_to
from tillroll.operators.two_way import fit_subject_effects
from tillroll.session import overridden


def test_top_k_overall_and_per_group(spark):
    rows = [(1, 9, "a"), (1, 9, "b"), (1, 5, "c"), (None, 1, "d")]
    scores_df = spark.createDataFrame(rows, "key int, score int, name string")
    order_by = [F.desc("score"), "name"]
    assert_rows_equal(top_k(scores_df, order_by, 3), rows[:3], ordered=True)
    assert_rows_equal(top_per_group(scores_df, ["key"], order_by), [rows[0], rows[3]])
    assert_rows_equal(
        top_per_group(scores_df, ["key"], order_by[:1], keep_ties=True),
        [rows[0], rows[1], rows[3]],
    )
    ranked_df = top_per_group(scores_df, ["key"], order_by, 2, place="place")
    assert_rows_equal(ranked_df.select("name", "place"), [("a", 1), ("b", 2), ("d", 1)])


@pytest.mark.parametrize(
    ("join", "side", "options", "expected"),
    [
        (relative_to, "before", {}, "abc"),
        (relative_to, "after", {"inclusive": True}, "de"),
        (nearest_to, "before", {}, "bc"),
        (nearest_to, "before", {"ties": ["name"]}, "b"),
        (nearest_to, "before", {"inclusive": True}, "d"),
        (nearest_to, "after", {}, "e"),
    ],
)
def test_temporal_joins(spark, join, side, options, expected):
    rows = [
        (1, 1, "a"),
        (1, 4, "b"),
        (1, 4, "c"),
        (1, 5, "d"),
        (1, 9, "e"),
        (1, None, "f"),
        (2, 1, "g"),
        (3, 1, "h"),
    ]
    facts_df = spark.createDataFrame(rows, "key int, time int, name string")
    anchors_df = spark.createDataFrame([(1, 5), (2, None)], "key int, anchor int")
    assert_rows_equal(
        join(facts_df, anchors_df, "key", "time", "anchor", side, **options).select(
            "name"
        ),
        zip(expected),
    )


def test_temporal_join_rejects_invalid_side(spark):
    with pytest.raises(ValueError, match="side"):
        relative_to(spark.range(1), spark.range(1), "id", "id", "id", "earlier")


def test_aggregate_by_key_keeps_minimum_value(spark):
    df = spark.createDataFrame(
        [(1, 7), (1, None), (1, 3), (2, None)], "key int, value int"
    )
    assert_rows_equal(
        aggregate_by_key(df, ["key"], ["value"], [F.count("*")]),
        [(1, 3, 3), (2, None, 1)],
    )
    assert_rows_equal(aggregate_by_key(df, ["key"]), [(1,), (2,)])


def test_count_distinct_integers_at_word_boundaries_and_bigint_limits(spark):
    values = [*range(-130, 130), 2**32, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame(
        [(1, value) for value in values * 2] + [(1, None), (2, None)],
        "key int, id bigint",
    )
    counts_df = count_distinct_integers(
        df, ["key"], F.col("id"), "distinct", {"rows": F.count("*")}
    )
    assert_rows_equal(counts_df, [(1, 2 * len(values) + 1, len(values)), (2, 1, 0)])


def test_find_common_members_ignores_duplicates(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("b", 2),
        ("b", 2),
        ("c", 1),
        ("a", None),
        ("b", None),
    ]
    members_df = spark.createDataFrame(rows, "group string, member int")
    assert_rows_equal(
        find_common_members(members_df, "group", "member", ["a", "b", "a"]), [(2,)]
    )


def test_find_key_violations_without_existing_table(spark):
    keys_df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "key int")
    assert_rows_equal(
        find_key_violations(keys_df, "key"),
        [(None, 0, 1, "null_key"), (2, 0, 2, "repeated_key")],
    )


def test_explode_list_with_custom_separator(spark):
    df = spark.createDataFrame(
        [(1, "a | b||"), (2, None), (3, "")], "key int, list string"
    )
    tokens = [(1, 1, "a"), (1, 2, "b")]
    assert_rows_equal(
        lists.explode_list(df, "list", "|"),
        [*tokens, (1, 3, ""), (1, 4, ""), (2, None, None), (3, 1, "")],
    )
    assert_rows_equal(lists.explode_list(df, "list", "|", keep_blank=False), tokens)


@pytest.mark.parametrize(
    ("name", "shuffles"), [('"two"\n海苔', False), ("long " * 500, True)]
)
def test_lookup_arrays_inlines_only_small_lookups(spark, name, shuffles):
    lookup_df = spark.createDataFrame(
        [(1, "one"), (2, name), (3, None), (None, "none")], "id bigint, name string"
    )
    df = spark.createDataFrame(
        [(1, [2, 9, None, 1, 3, 2]), (2, []), (3, None)], "key int, ids array<bigint>"
    )
    result_df = lists.lookup_arrays(
        df, {"names": F.col("ids")}, lookup_df, "id", F.col("name")
    )
    assert ("Exchange" in get_physical_plan(result_df)) == shuffles
    assert_rows_equal(
        result_df.drop("ids"), [(1, [name, "one", name]), (2, []), (3, None)]
    )


def test_constant_array_preserves_exact_values(spark):
    rows = [(2**63 - 1, at("03-14 02:30:00.123456"), 0.1), (None, None, -1e300)]
    df = spark.createDataFrame(rows, "id bigint, time timestamp_ntz, value double")
    assert_rows_equal(
        spark.range(1).select(F.inline(constants.collect_as_constant_array(df, 2))),
        rows,
    )
    assert constants.collect_as_constant_array(df, 1) is None


@pytest.mark.parametrize(
    ("threshold", "kept"), [("100", [40, 42]), ("-1", [40, 41, 42])]
)
def test_prune_for_join_keeps_all_matching_rows(spark, threshold, kept):
    increment_df = spark.range(40, 43, step=2)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_rows_equal(
            prune_for_join(spark.range(1_000), increment_df, "id"), zip(kept)
        )
        assert_rows_equal(
            prune_for_join(spark.range(1_000), increment_df.limit(0), "id"), []
        )


def test_frequent_values_are_exact_at_the_threshold(spark):
    values = ["common"] * 300 + ["just enough"] * 20 + [None] * 20 + ["one short"] * 19
    values += [f"rare {index}" for index in range(2_000 - len(values))]
    result_df = find_frequent_values(
        spark.createDataFrame(zip(values), "value string"), ["value"], Fraction(1, 100)
    )
    assert_rows_equal(result_df, [("common", 300), ("just enough", 20), (None, 20)])


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(3)
    baskets = [sorted(rng.sample(range(8), rng.randint(1, 5))) for _ in range(100)]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 6)
        for subset in itertools.combinations(basket, size)
    )
    result_df = find_frequent_itemsets(
        spark.createDataFrame(zip(baskets), "basket array<int>"),
        "basket",
        Fraction(7, 100),
    )
    assert_rows_equal(
        result_df,
        [
            (list(subset), count, count / 100)
            for subset, count in counts.items()
            if count >= 7
        ],
    )


def test_frequent_itemsets_do_not_recompute_smaller_itemsets(
    spark, monkeypatch, either_plans
):
    plans = []
    original_materialize = frequent.materialize
    monkeypatch.setattr(
        frequent,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    baskets = [[4, 3, 2, 1, 10 + index] for index in range(30)] + [[], None]
    result_df = find_frequent_itemsets(
        spark.createDataFrame(zip(baskets), "items array<int>"), "items", Fraction(1, 2)
    )
    subsets = [
        subset
        for size in range(1, 5)
        for subset in itertools.combinations([1, 2, 3, 4], size)
    ]
    assert_rows_equal(result_df, [(list(subset), 30, 1.0) for subset in subsets])
    assert [plan.count("posexplode") for plan in plans] == [1] * 5


def test_frequent_itemsets_are_empty_below_min_count_even_for_large_baskets(spark):
    baskets_df = spark.createDataFrame([(list(range(40)),)], "basket array<int>")
    assert find_frequent_itemsets(
        baskets_df, "basket", Fraction(1, 100), min_count=10
    ).isEmpty()


@pytest.mark.parametrize("max_local_moves", [1_000, 2])
def test_absorption_by_step(spark, monkeypatch, max_local_moves):
    monkeypatch.setattr(markov, "MAX_LOCAL_MOVES", max_local_moves)
    rows = [
        ("a", "a", 1),
        ("a", "b", 2),
        ("a", "stuck", 1),
        ("b", "end", 1),
        ("b", "b", 1),
        ("end", "a", 5),
    ]
    transitions_df = spark.createDataFrame(
        rows, "here string, there string, times bigint"
    )
    expected = [
        ("a", 1, 0.0),
        ("a", 2, 0.25),
        ("a", 3, 0.4375),
        ("b", 1, 0.5),
        ("b", 2, 0.75),
        ("b", 3, 0.875),
    ]
    assert_rows_equal(
        markov.absorption_by_step(
            transitions_df, "here", "there", "times", "end", steps=3
        ),
        expected,
    )


def test_stagewise_effects_shrink_toward_global_mean(spark):
    df = spark.createDataFrame(
        [("a", 10.0, 3), ("b", 2.0, 1)], "level string, value double, weight int"
    )
    model = StagewiseEffects.fit(
        df,
        F.col("value"),
        [["level"]],
        shrinkage=1.0,
        default=0.0,
        weight=F.col("weight"),
    )
    levels_df = spark.createDataFrame(zip(["a", "b", "new", None]), "level string")
    assert_rows_equal(
        model.predict(levels_df, "guess"),
        [("a", 9.5), ("b", 5.0), ("new", 8.0), (None, 8.0)],
    )


def test_subject_effects_match_closed_form_ridge_solution(spark, either_plans):
    rng = np.random.default_rng(5)
    num_rows = 3_000
    num_subjects = 12
    num_raters = 60
    penalty = 5.0
    subject_ids = np.where(
        rng.random(num_rows) < 1 / 3, 0, rng.integers(num_subjects, size=num_rows)
    )
    rater_ids = np.where(
        rng.random(num_rows) < 1 / 3,
        0,
        (subject_ids * 4 + rng.integers(9, size=num_rows)) % num_raters,
    )
    values = (
        rng.normal(size=num_subjects)[subject_ids]
        + rng.normal(size=num_raters)[rater_ids]
        + rng.normal(size=num_rows)
    )
    design_matrix = np.hstack(
        [np.eye(num_subjects)[subject_ids], np.eye(num_raters)[rater_ids]]
    )
    normal_matrix = design_matrix.T @ design_matrix + penalty * np.eye(
        num_subjects + num_raters
    )
    expected = np.linalg.pinv(normal_matrix, hermitian=True) @ design_matrix.T @ values

    df = spark.createDataFrame(
        zip(subject_ids.tolist(), rater_ids.tolist(), values.tolist()),
        "a int, b int, value double",
    )
    actual = dict(
        collect_rows(
            fit_subject_effects(df, "a", "b", F.col("value"), penalty, tolerance=1e-7)
        )
    )
    assert actual == pytest.approx(dict(enumerate(expected[:num_subjects])), abs=1e-7)
    with pytest.raises(ArithmeticError):
        fit_subject_effects(df, "a", "b", F.col("value"), penalty, max_steps=1)
