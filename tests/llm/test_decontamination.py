import random
import re
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, large_data_plans, collect_rows
from tillroll.llm import decontamination, queries
from tillroll.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(documents, items, percent=80):
    def extract_shingles(text, width):
        tokens = re.findall(r"[^\W_]+", (text or "").casefold())
        return {
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        }

    expected, shingles_by_width = [], {}
    for item_id, item_text in set(items):
        width = min(5, len(re.findall(r"[^\W_]+", (item_text or "").casefold())))
        item_shingles = extract_shingles(item_text, width)
        if width not in shingles_by_width:
            shingles_by_width[width] = [
                extract_shingles(text, width) for _, text in documents
            ]
        for (doc_id, _), doc_shingles in zip(documents, shingles_by_width[width]):
            if width and 100 * len(item_shingles & doc_shingles) >= percent * len(
                item_shingles
            ):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles & doc_shingles),
                        len(item_shingles),
                        len(item_shingles & doc_shingles) / len(item_shingles),
                    )
                )
    return expected


@pytest.mark.parametrize(("percent", "block_bytes"), [(80, 2**20), (50, 9_000)])
def test_edited_and_truncated_items_match_only_when_overlap_meets_threshold(
    spark, percent, block_bytes
):
    rng = random.Random(1)
    items = [
        (item_id, random_text(rng, rng.choice([5, 9, 14, 37, 68, 300])))
        for item_id in range(40)
    ]
    documents = []
    for doc_id in range(300):
        leaked_words = rng.choice(items)[1].split()
        leaked_words = leaked_words[: round(len(leaked_words) * rng.uniform(0.5, 1.2))]
        if doc_id % 2:
            leaked_words[rng.randrange(len(leaked_words))] = "edited"
        documents.append(
            (
                doc_id,
                " ".join(
                    words(rng, 50) + leaked_words + words(rng, rng.choice([0, 900]))
                ),
            )
        )

    expected = brute_force_contamination(documents, items, percent)
    assert 50 < len(expected) < 280
    matches_df = find_contamination(
        table(spark, documents),
        table(spark, items, BENCHMARK_SCHEMA),
        5,
        percent / 100,
        block_bytes,
    )
    assert_rows_equal(matches_df, expected)


def test_multi_block_benchmark_scans_corpus_twice(spark):
    rng = random.Random(4)
    rows_scanned = spark.sparkContext.accumulator(0)
    items = [(item_id, random_text(rng, 30)) for item_id in range(200)]
    documents = [
        (doc_id, f"{random_text(rng, 40)} {items[doc_id][1] * (doc_id % 2)}")
        for doc_id in range(60)
    ]
    documents.append((60, " ".join(text for _, text in items)))

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    corpus_df = table(spark, documents)
    matches_df = find_contamination(
        corpus_df.mapInArrow(count_scanned_rows, corpus_df.schema),
        table(spark, items, BENCHMARK_SCHEMA),
        block_bytes=1_000,
    )
    assert_rows_equal(matches_df, brute_force_contamination(documents, items))
    assert rows_scanned.value == 2 * len(documents)


def test_skewed_joins_keep_all_matches_with_hot_text_and_shared_phrase(spark):
    rng = random.Random(5)
    shared_phrase = random_text(rng, 8)
    items = [
        (item_id, f"{shared_phrase} {random_text(rng, 12)}") for item_id in range(30)
    ]
    documents = [
        (doc_id, f"{random_text(rng, 20)} {shared_phrase}") for doc_id in range(80)
    ]
    documents += [(doc_id, f"see {items[3][1]}") for doc_id in range(80, 120)]
    with large_data_plans(spark):
        matches_df = find_contamination(
            table(spark, documents),
            table(spark, items, BENCHMARK_SCHEMA),
            block_bytes=500,
        )
    assert_rows_equal(
        matches_df, [(doc_id, 3, 16, 16, 1.0) for doc_id in range(80, 120)]
    )


def test_sketch_filter_has_no_false_negatives_and_few_false_positives(spark):
    sketch_hashes, other_hashes = np.random.default_rng(1).integers(
        -(2**63), 2**63 - 1, (2, 2_000)
    )
    entries_df = table(
        spark,
        [(5, value) for value in sketch_hashes.tolist()],
        "width bigint, hash bigint",
    )
    sketch_filter = decontamination._SketchFilter.of(entries_df, 8_000)
    assert (
        sketch_filter.may_hold(sketch_hashes).all()
        and sketch_filter.may_hold(other_hashes).mean() < 0.02
    )


def search_locally(texts, items):
    """Run a single task's contamination search without Spark and return the matches."""
    item_batch = pa.record_batch(list(map(list, zip(*items))), ["item_id", "text"])
    sketches = pa.Table.from_batches(
        decontamination._sketch_items([item_batch], 5, Fraction(4, 5))
    )
    doc_batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return [
        row
        for matches in decontamination._ItemIndex.of(sketches).search([doc_batch])
        for row in collect_rows(matches)
    ]


@pytest.mark.parametrize("piece_chars", [1, 40, 333])
def test_finds_items_spanning_or_scattered_across_chunks(monkeypatch, piece_chars):
    rng = random.Random(3)
    items = [
        (item_id, random_text(rng, length, "abcßΣ\u0345"))
        for item_id, length in enumerate([2, 5, 12, 60, 200])
    ]
    halves = [
        " ".join(items[4][1].split()[half]) for half in (slice(100), slice(100, None))
    ]
    passages = [text for _, text in items[:4]] + halves
    texts = [
        ", ".join(
            f"{random_text(rng, 30)} {passage.upper()}"
            for passage in rng.sample(passages, 4)
        )
        for _ in range(12)
    ]
    expected = [
        row[:4] for row in brute_force_contamination(list(enumerate(texts)), items)
    ]
    assert {row[1] for row in expected} == set(range(5))
    monkeypatch.setattr(decontamination, "PIECE_CHARS", piece_chars)
    assert_rows_equal(search_locally(texts, items), expected)


def test_working_memory_does_not_grow_with_text_length():
    item_text, filler = (
        random_text(random.Random(seed), num_words)
        for seed, num_words in ((1, 20), (2, 50_000))
    )

    def measure_peak_bytes(repeats):
        text = f"{filler} " * repeats + item_text
        tracemalloc.start()
        assert search_locally([text], [(1, item_text)]) == [(0, 1, 16, 16)]
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak - len(text)

    assert measure_peak_bytes(8) < 1.2 * measure_peak_bytes(2)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 100])
def test_handles_edge_case_rows(spark, block_bytes):
    rng = random.Random(2)
    question = "Which straße leads to the 2nd café, and why so?"
    items = [
        (1, question),
        (1, question),
        (None, "a b c d e f g h i"),
        (3, None),
        (4, " ?! "),
        (5, "two words"),
    ]
    documents = [
        (1, f"{random_text(rng, 100_000)} {question.upper()}"),
        (2, "x a b c d e f g h"),
        (2, "x a b c d e f g h"),
        (3, "a b c d e f g"),
        (None, "Just two... WORDS"),
        (5, "ends in two"),
        (6, "words begin this"),
        (7, None),
        (8, ""),
    ]
    documents = with_conflicting_columns(table(spark, documents))
    items = with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))
    matches_df = find_contamination(documents, items, block_bytes=block_bytes)
    assert_rows_equal(
        matches_df,
        [
            (1, 1, 6, 6, 1.0),
            (2, None, 4, 5, 0.8),
            (2, None, 4, 5, 0.8),
            (None, 5, 1, 1, 1.0),
        ],
    )


def test_handles_empty_tables(spark):
    assert (
        collect_rows(
            find_contamination(
                table(spark, []), table(spark, [(1, "a b")], BENCHMARK_SCHEMA)
            )
        )
        == []
    )
    assert (
        collect_rows(
            find_contamination(
                table(spark, []),
                table(spark, [(1, "a b")], BENCHMARK_SCHEMA),
                block_bytes=1,
            )
        )
        == []
    )
    assert_rows_equal(
        drop_contaminated(
            table(spark, [(1, "a b")]), table(spark, [], BENCHMARK_SCHEMA)
        ),
        [(1, "a b")],
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_contamination(
            table(spark, []), table(spark, [], BENCHMARK_SCHEMA), threshold=0
        )


def test_query_matches_brute_force(spark, sample_dir):
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = brute_force_contamination(
        documents, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    assert expected
    assert_rows_equal(queries.benchmark_contamination(spark, sample_dir), expected)
