import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, large_data_plans, collect_rows
from tillroll.llm import queries, simhash
from tillroll.llm.components import connected_components
from tillroll.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_links,
    near_duplicate_groups,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def to_signed_int64(value):
    return value - 2**64 if value >= 2**63 else value


def reference_connected_components(nodes, links):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in links:
        low, high = sorted([find_root(a), find_root(b)])
        parents[high] = low
    return {node: find_root(node) for node in nodes}


@pytest.mark.parametrize(("max_distance", "tile_size"), [(3, 8), (1, 512), (4, 512)])
def test_links_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, tile_size
):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(150):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(3):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    # Add a skewed bucket of fingerprints whose lower 32 bits differ by at most one bit.
    fingerprints += [
        rng.getrandbits(17) << 40 | 12_344 + rng.getrandbits(1) for _ in range(200)
    ]

    near_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]
    fingerprints_df = table(
        spark,
        [(to_signed_int64(value),) for value in fingerprints],
        "fingerprint bigint",
    )
    links = [
        (a % 2**64, b % 2**64)
        for a, b in collect_rows(
            build_fingerprint_links(fingerprints_df, max_distance, tile_size)
        )
    ]
    assert reference_connected_components(
        fingerprints, links
    ) == reference_connected_components(fingerprints, near_pairs)


def get_candidate_tile_pairs(spark, fingerprints, tile_size):
    """Return the candidate tile pairs for each segment width."""
    fingerprints_df = table(
        spark,
        [(to_signed_int64(value),) for value in fingerprints],
        "fingerprint bigint",
    )
    return [
        collect_rows(tiles)
        for tiles in simhash._generate_candidate_tiles(fingerprints_df, 3, tile_size)
    ]


def test_candidates_include_all_near_pairs_when_skew_persists_at_every_width(spark):
    rng = random.Random(5)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [3, 17, *range(32, 64)]
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 5)))
        for _ in range(700)
    }
    with large_data_plans(spark):
        tiles_by_width = get_candidate_tile_pairs(spark, fingerprints, tile_size=2)
    assert len(tiles_by_width) == 4
    candidate_pairs = {
        frozenset([a, b])
        for tiles in tiles_by_width
        for left, right in tiles
        for a in left
        for b in right
    }
    near_pairs = {
        frozenset([to_signed_int64(a), to_signed_int64(b)])
        for a in fingerprints
        for b in fingerprints
        if 0 < (a ^ b).bit_count() <= 3
    }
    assert near_pairs <= candidate_pairs


def test_skewed_bucket_avoids_all_pairs_comparison(spark):
    rng = random.Random(6)
    fingerprints = {
        rng.getrandbits(32) << 32 | 12_344 + rng.getrandbits(1) for _ in range(3_000)
    }
    tiles_by_width = get_candidate_tile_pairs(spark, fingerprints, tile_size=16)
    assert (
        sum(len(left) * len(right) for tiles in tiles_by_width for left, right in tiles)
        < len(fingerprints) ** 2 / 50
    )


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(40), 40)
    links = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 200)],
        (7, 7),
        (None, 3),
        (999, 100),
    ]
    with large_data_plans(spark):
        actual = connected_components(table(spark, links, "a bigint, b bigint"))
    assert_rows_equal(
        actual,
        [(node, 0) for node in range(1, 40)]
        + [(node, 100) for node in [*range(101, 200), 999]],
    )


def make_edge_case_rows():
    long_text = random_text(random.Random(3), 80_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  ",
        "ÉA b",
        "éa b",
        "a\xa0b",
        long_text,
        f"{long_text} more",
        "x y z " * 9,
    ]
    return [
        *enumerate(texts),
        (4, "one  "),
        (None, "ONE"),
        (None, "all alone here"),
        (None, "and another one"),
    ]


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    components = [0, 0, 0, 3, 3, 5, 6, 7, 8, 8, 10, 3, 3, None, None]
    expected = [
        (doc_id, to_signed_int64(reference_fingerprint(text)), component)
        for (doc_id, text), component in zip(rows, components)
    ]
    assert_rows_equal(
        near_duplicate_groups(with_conflicting_columns(table(spark, rows))), expected
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = make_edge_case_rows() + [(3, "One")] * 30
    documents = with_conflicting_columns(table(spark, rows))
    with large_data_plans(spark):
        deduplicated_df = drop_near_duplicates(documents)
        assert deduplicated_df.columns == documents.columns
        assert_rows_equal(
            deduplicated_df.select("doc_id", "text"),
            [rows[i] for i in (0, 3, 5, 6, 7, 8, 10, 13, 14)],
        )


def test_handles_empty_input(spark):
    assert collect_rows(near_duplicate_groups(table(spark, []))) == []


def test_query_matches_brute_force(spark, sample_dir):
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in documents}
    near_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(
            fingerprints, near_pairs
        ).items()
    ]
    assert_rows_equal(queries.near_duplicates(spark, sample_dir), expected)
