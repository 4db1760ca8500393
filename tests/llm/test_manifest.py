import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import table, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    sort_nulls_first,
    large_data_plans,
    get_physical_plan,
    collect_rows,
)
from tillroll.llm.manifest import build_manifest, folded_root

MANIFEST_INPUT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fanout):
    """Return the Merkle root and each node's inclusion proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [
        nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
    ]
    root, parent_proofs = reference_merkle_tree(
        [digest(*siblings) for siblings in sibling_groups], fanout
    )
    return root, [
        [
            {
                "left": "".join(siblings[:index]),
                "right": "".join(siblings[index + 1 :]),
            },
            *proof,
        ]
        for siblings, proof in zip(sibling_groups, parent_proofs)
        for index in range(len(siblings))
    ]


def reference_proofs(rows, fanout=2):
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    leaves_per_lang = [
        sort_nulls_first(
            (row[0], reference_leaf_hash(row)) for row in rows if row[2] == lang
        )
        for lang in languages
    ]
    subtrees = [
        reference_merkle_tree([leaf for _, leaf in leaves], fanout)
        for leaves in leaves_per_lang
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for leaves, (subroot, proofs), subroot_proof in zip(
            leaves_per_lang, subtrees, subroot_proofs
        )
        for (doc_id, leaf), proof in zip(leaves, proofs)
    ]


def assert_proofs(manifest, expected):
    assert sorted(map(repr, collect_rows(manifest.proofs()))) == sorted(
        map(repr, expected)
    )


def make_skewed_rows():
    counts_by_lang = {None: 5, "": 1, "en": 67, "de": 16, "Zu": 2, "￿": 17, "😀": 9}
    languages = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    doc_ids = random.Random(1).sample(range(-50, 2_000), len(languages))
    rows = [
        (doc_id, "web", lang, doc_id % 7, f"text é {doc_id}")
        for doc_id, lang in zip(doc_ids, languages)
    ]
    rows += [
        (None, None, "en", None, None),
        (None, "-", "en", 0, ""),
        (5_000, "", "en", 1, "long " * 400_000),
    ]
    return (
        rows
        + [(6_000, "web", "en", 1, "twice")] * 2
        + [(6_000, "web", None, 1, "same id")]
    )


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(
        with_conflicting_columns(
            table(spark, make_skewed_rows(), MANIFEST_INPUT_SCHEMA)
        ),
        block_nodes=8,
    )


def test_proofs_match_reference_and_reproduce_root(manifest):
    expected = reference_proofs(make_skewed_rows())
    assert_proofs(manifest, expected)
    assert manifest.root() == expected[0][3]
    assert_rows_equal(
        manifest.proofs().select(folded_root(F.col("leaf"), F.col("proof"))).distinct(),
        [(manifest.root(),)],
    )


def test_higher_fanout_matches_reference_with_large_data_plans(spark):
    with large_data_plans(spark):
        ternary_manifest = build_manifest(
            table(spark, make_skewed_rows(), MANIFEST_INPUT_SCHEMA),
            fanout=3,
            block_nodes=10,
        )
        assert_proofs(ternary_manifest, reference_proofs(make_skewed_rows(), fanout=3))


def test_only_unchanged_rows_pass_verification(spark, manifest):
    rows = make_skewed_rows()
    doc_id, source, lang, n_chars, text = rows[10]
    tampered_rows = [
        (doc_id, source, lang, n_chars, f"{text}."),
        (doc_id, source, "de", n_chars, text),
        (doc_id, None, lang, n_chars, text),
        (None, "-", "en", 0, None),
        (9_999, source, lang, n_chars, text),
    ]
    rows_to_verify = [*rows, *[rows[0]] * 60, *tampered_rows]
    with large_data_plans(spark):
        actual = manifest.verify(
            with_conflicting_columns(
                table(spark, rows_to_verify, MANIFEST_INPUT_SCHEMA)
            )
        )
        actual = collect_rows(
            actual.select(
                "doc_id",
                "verified",
                F.isnull("leaf"),
                F.col("folded_root") == manifest.root(),
            )
        )
    expected = [
        (row[0], row in rows, False, row in rows) for row in rows_to_verify[:-1]
    ]
    assert_rows_equal(actual, [*expected, (9_999, False, True, None)])


def test_proof_plan_avoids_python_udfs_and_text_column(manifest):
    plan = get_physical_plan(manifest.proofs())
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "text#", "collect_list", "Cartesian")
    )


def test_single_leaf_is_root(spark):
    row = (1, "web", "en", 2, "hi")
    assert_proofs(
        build_manifest(table(spark, [row], MANIFEST_INPUT_SCHEMA)),
        [(1, *[reference_leaf_hash(row)] * 3, [])],
    )


def test_empty_table_has_no_root(spark):
    empty_manifest = build_manifest(table(spark, [], MANIFEST_INPUT_SCHEMA))
    assert empty_manifest.root() is None and collect_rows(empty_manifest.proofs()) == []
    assert_rows_equal(
        empty_manifest.verify(
            table(spark, [(1, "web", "en", 2, "hi")], MANIFEST_INPUT_SCHEMA)
        ),
        [(1, *[None] * 5, False)],
    )
    with pytest.raises(ValueError, match="two slots"):
        build_manifest(table(spark, [], MANIFEST_INPUT_SCHEMA), fanout=1)
