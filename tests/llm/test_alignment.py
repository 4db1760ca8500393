import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows
from tillroll.llm import alignment, fragments, queries
from tillroll.llm.alignment import (
    TokenizerPair,
    align_tokens,
    count_pairs,
    score_links,
    explode_token_groups,
)
from tillroll.llm.fragments import EMPTY_FRAGMENT, Fragment, build_decimal_id_table
from tillroll.llm.pieces import SENTENCEPIECE_MODEL_FILE
from tillroll.llm.tokenizing import default_tokenizer_file

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "    ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    "　",
    "the",
    "ing",
    "'s",
    "2024",
    "é",
    "Привет",
    ".",
]
TEXT_FRAGMENTS += [
    "梦想",
    "😀",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "=" * 70,
    "internationalization",
    "\0",
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.load(
        default_tokenizer_file(), default_tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    )


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(default_tokenizer_file())
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=default_tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    )


def reference_alignment(text):
    """Compute a text's token groups and links by mapping each byte to the token covering it in each tokenizer."""
    if not text or "▁" in text:
        return [], []
    tokenizer_a, tokenizer_b = libraries()
    encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    a_ids = encoding.ids
    b_lengths = [
        (
            1
            if tokenizer_b.is_byte(i)
            else len(tokenizer_b.id_to_piece(i).replace("▁", " ").encode())
        )
        for i in b_ids
    ]
    a_index_by_byte = [
        index for index, token in enumerate(encoding.tokens) for _ in token
    ]
    b_index_by_byte = [
        index for index, length in enumerate(b_lengths) for _ in range(length)
    ]
    overlaps = list(dict.fromkeys(zip(a_index_by_byte, b_index_by_byte, strict=True)))
    groups = []
    for (prev_a, prev_b), (a_index, b_index) in pairwise([(-1, -1), *overlaps]):
        if a_index != prev_a and b_index != prev_b:
            groups.append(([], []))
        groups[-1][0].extend([a_ids[a_index]] * (a_index != prev_a))
        groups[-1][1].extend([b_ids[b_index]] * (b_index != prev_b))
    return groups, [(a_ids[a_index], b_ids[b_index]) for a_index, b_index in overlaps]


def reference_report(rows):
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    counts = Counter(link for _, _, links in aligned for link in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    report = []
    for doc_id, groups, links in aligned:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        num_best_links = sum(counts[link] == max_counts[link[0]] for link in links)
        total_count = sum(map(counts.get, links))
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        report.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(links),
                num_best_links,
                total_count,
                digest,
            )
        )
    return report


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    *[st.lists(st.integers(1, 5), max_size=15)] * 2,
    st.lists(st.integers(0, 60), min_size=2, max_size=2),
)
def test_fragments_form_monoid_and_merge_to_full_alignment(
    a_lengths, b_lengths, split_points
):
    a_ends, b_ends = (
        np.array([*accumulate(lengths), 99]) for lengths in (a_lengths, b_lengths)
    )

    def make_fragment(start, end):
        a, b = (ends[(start < ends) & (ends <= end)] for ends in (a_ends, b_ends))
        return Fragment.unpacked(Fragment.of(a * 1_000, a, b, b).packed())

    (x, y, z), expected = (
        make_fragment(*bounds) for bounds in pairwise([0, *sorted(split_points), 99])
    ), make_fragment(0, 99)
    assert ((x + y) + z).packed() == (x + (y + z)).packed() == expected.packed()
    assert (EMPTY_FRAGMENT + y).packed() == (y + EMPTY_FRAGMENT).packed() == y.packed()


def test_fragment_has_open_prefix_closed_groups_and_open_suffix():
    first = Fragment.of(
        np.array([1, 2, 3, 4]),
        np.array([2, 4, 6, 7]),
        np.array([11, 12, 13]),
        np.array([4, 5, 6]),
    )
    assert (first.a_sizes.tolist(), first.b_sizes.tolist()) == ([2, 1, 1], [1, 2, 0])
    no_shared_boundary = Fragment.of(
        np.full(254, 5), np.arange(8, 262), np.array([14]), np.array([262])
    )
    last = Fragment.of(np.array([6]), np.array([263]), np.array([15]), np.array([263]))
    merged = sum(
        (
            Fragment.unpacked(part.packed())
            for part in (first, no_shared_boundary, last)
        ),
        EMPTY_FRAGMENT,
    )
    assert (
        merged.written(build_decimal_id_table(16)).decode()
        == f"1,2|11;3|12,13;4,{'5,' * 254}6|14,15"
    )


def test_chunked_alignment_matches_full_text_alignment(spark, pair, monkeypatch):
    rng, tree_sizes = random.Random(1), []
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([1, 5, 40, 90])))
        for _ in range(60)
    ]
    texts += [
        f"{random_text(rng, 30)} ▁ {random_text(rng, 30)}",
        "梦" * 200,
        f"{random_text(rng, 20)} ",
    ]
    original_reduce = alignment._reduced
    monkeypatch.setattr(
        alignment,
        "_reduced",
        lambda *args: tree_sizes.append(args[1]) or original_reduce(*args),
    )
    aligned_df = align_tokens(
        table(spark, enumerate(texts)), pair, chunk_bytes=23, fan_in=3
    )
    expected = [
        (doc_id, position, *group)
        for doc_id, text in enumerate(texts)
        for position, group in enumerate(reference_alignment(text)[0])
    ]
    assert_rows_equal(explode_token_groups(aligned_df).drop("row"), expected)
    assert tree_sizes[0] > 3**2 and aligned_df.count() == len(texts)


def test_pairs_over_broadcast_limit_are_joined(spark, pair):
    rng = random.Random(2)
    rows = [(i % 25, random_text(rng, i, "aeinst")) for i in range(30)]
    aligned_df = align_tokens(table(spark, rows), pair)
    counts_df = count_pairs(aligned_df, pair)
    assert counts_df.count() > 100
    expected = [(row[0], *row[4:7]) for row in reference_report(rows)]
    assert_rows_equal(
        score_links(aligned_df, counts_df, pair, max_sent_pairs=20).drop("row"),
        expected,
    )


def test_handles_edge_case_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fragments, "GROUPS_AT_ONCE", 1_000)
    long_text = random_text(random.Random(3), 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a▁b"),
        (None, "twice"),
        (None, "twice"),
        (5, long_text),
        (5, long_text),
    ]
    with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "1 AS row"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.tokenizer_alignment(spark, str(tmp_path)), reference_report(rows)
    )


def test_handles_empty_table_and_rejects_invalid_fan_in(spark, pair, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(queries.tokenizer_alignment(spark, str(tmp_path))) == []
    with pytest.raises(ValueError, match="at least two"):
        align_tokens(table(spark, []), pair, fan_in=1)


def test_query_matches_byte_level_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    result_df = queries.tokenizer_alignment(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert_rows_equal(
        result_df,
        reference_report(read_sample_rows(data_dir, "documents", "doc_id", "text")),
    )
