import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.support import read_sample_rows, table, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    large_data_plans,
    get_physical_plan,
    collect_rows,
)
from tillroll.llm import mixing, queries
from tillroll.llm.mixing import apportion_blocks, assign_cyclic_weights, plan_mix

SOURCE_TEXT_SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in weights
                if shares[source] > 2 * source_sizes[source]
            ]
        ):
            return {
                source: float(target) for source, target in (targets | shares).items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining -= targets[source]
            del weights[source]


def assert_valid_mix(actual, rows, block_words):
    doc_sizes = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source)
        for doc_id, text, source in rows
    ]
    source_sizes, sampled_words = Counter(), Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = reference_targets(source_sizes)
    expected = [
        (doc_id, size, source_sizes[source], targets[source])
        for doc_id, size, source in doc_sizes
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    for _, size, _, _, words, source in actual:
        assert 0 <= words <= 2 * size
        sampled_words[source] += words
    assert all(
        abs(sampled_words[source] - targets[source]) <= block_words
        for source in source_sizes
    )


def test_quotas_match_sequential_block_allocation(spark):
    targets = {
        "a": 5_310.0,
        "b": 24.0,
        "c": 730.0,
        "d": 730.0,
        "e": 3.0,
        "f": 0.0,
        None: 730.0,
    }
    allocated, expected = Counter(), defaultdict(list)
    for block in range(753):
        source = max(
            targets, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        expected[block // 37, source].append(allocated[source])
        allocated[source] += 1
    rows = [({"source": source}, target) for source, target in targets.items()]
    quotas = apportion_blocks(
        table(spark, rows, "tape struct<source: string>, target double"), 10, 37
    )
    actual = quotas.select("shard", "tape.source", "first_block", "blocks")
    assert_rows_equal(
        actual, [(*key, blocks[0], len(blocks)) for key, blocks in expected.items()]
    )


def test_handles_edge_case_rows_and_skewed_source(spark):
    sources = ["hot", "hot", "Z", "é", None, "hot", "𝒜", "ｚ"]
    rows = [(i, "w " * (i % 23), sources[i % 8]) for i in range(300)]
    rows += [
        (300, None, "blank"),
        (301, "a\xa0b\x0bc", ""),
        (302, "w " * 100_000, "hot"),
        (None, "x y", "Z"),
    ] * 2
    documents = with_conflicting_columns(table(spark, rows, SOURCE_TEXT_SCHEMA))
    with large_data_plans(spark):
        mix = plan_mix(
            documents,
            assign_cyclic_weights(documents, (3, 1, 2)),
            block_words=4,
            shard_blocks=5_000,
        )
        amounts = collect_rows(mix.amounts())
        mixed_df = mix.apply(documents)
        assert_valid_mix(amounts, rows, block_words=4)
        assert mixed_df.columns == documents.columns
        copies = [
            (doc_id,)
            for doc_id, size, _, _, taken, _ in amounts
            for _ in range(int(taken / (size or 1) + 0.5))
        ]
        assert_rows_equal(mixed_df.select("doc_id"), copies)


def test_pieces_fill_quotas_and_sum_to_sampled_amounts(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), "abcd"[i % 4]) for i in range(120)]
    weights = table(
        spark,
        [("a", 5.0), ("a", 1.0), ("b", 1.0), ("c", None)],
        "source string, weight double",
    )
    mix = plan_mix(
        table(spark, rows, SOURCE_TEXT_SCHEMA),
        weights,
        share=0.5,
        max_repeats=3,
        block_words=5,
        shard_blocks=12,
    )

    words_by_document = Counter()
    words_by_quota = Counter()
    sampled_positions = []
    for shard, source, doc_id, repeat, first_word, words in collect_rows(mix.pieces()):
        words_by_document[doc_id] += words
        words_by_quota[shard, source] += words
        sampled_positions += [
            (doc_id, repeat, word) for word in range(first_word, first_word + words)
        ]
    assert len(sampled_positions) == len(set(sampled_positions))
    assert words_by_document == Counter(
        dict(collect_rows(mix.amounts().select("doc_id", "taken")))
    )
    quotas = collect_rows(mix.quotas.select("shard", "tape.source", "blocks"))
    assert words_by_quota == {
        (shard, source): 5 * blocks for shard, source, blocks in quotas
    }
    assert (words_by_quota[0, "a"], words_by_quota[0, "b"]) == (50, 10)
    assert {source for _, source in words_by_quota} == {"a", "b"}


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    documents = table(
        spark, [(i, "w " * 16, "a") for i in range(60)], SOURCE_TEXT_SCHEMA
    )
    weights = assign_cyclic_weights(documents, [1])
    baseline, repartitioned, reseeded = (
        sorted(collect_rows(plan_mix(df, weights, share=0.5, seed=seed).amounts()))
        for df, seed in [(documents, 1), (documents.repartition(5), 1), (documents, 2)]
    )
    assert baseline == repartitioned != reseeded


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            queries.plan_weighted_mix(table(spark, [], SOURCE_TEXT_SCHEMA)).amounts()
        )
        == []
    )


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError, match="block size"):
        plan_mix(
            table(spark, [], SOURCE_TEXT_SCHEMA),
            table(spark, [], "source string, weight double"),
            block_words=0,
        )


def test_query_meets_targets_without_python_udfs(spark, sample_dir, monkeypatch):
    plans, materialize = [], mixing.materialize
    monkeypatch.setattr(
        mixing,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    result = queries.source_mix(spark, sample_dir)
    assert_valid_mix(
        collect_rows(result),
        read_sample_rows(sample_dir, "documents", "doc_id", "text", "source"),
        block_words=16,
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result)]),
    )
