"""Tests for PII detection. All names, addresses and numbers are fictitious."""

import hashlib
import itertools
import random
import re
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.llm.written_cases import HELD_OUT_CASES, DEV_CASES, parse_annotated_cases
from tests.support import assert_rows_equal, collect_rows
from tillroll.llm import pii, queries
from tillroll.llm.message_passing import BeliefPropagation, Edges, softmax
from tillroll.llm.pii import BASE_RULES, find_pii, fit_pii_model
from tillroll.llm.pii_examples import generate_self_supervised_examples
from tillroll.llm.skip_chain import UNLABELED, SPOKE_TYPES, Graph, RandomField

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
TEXT_FRAGMENTS = [
    "a",
    "b" * 20,
    "@",
    "@x.y",
    ".",
    "-",
    " ",
    "+",
    "+1",
    "(",
    "1",
    "256",
    "007",
    ".2",
    "1.2.3",
    "é",
    "😀",
    "٣",
]
TEXT_FRAGMENTS += ["4111 1111", "11111111", "5550123"]


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits):
        doubled = [
            digit * 2 if i % 2 else digit for i, digit in enumerate(reversed(digits))
        ]
        return sum(digit - 9 if digit > 9 else digit for digit in doubled) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark, sample_dir):
    return queries.load_corpus_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_pii_model(generate_self_supervised_examples(corpus))


def detect_pii_strings(spark, model, texts, **options):
    results = sorted(
        collect_rows(
            find_pii(
                with_conflicting_columns(table(spark, enumerate(texts))),
                model,
                **options,
            )
        )
    )
    return [
        [(span["kind"], texts[doc_id][span["start"] : span["end"]]) for span in spans]
        for doc_id, spans in results
    ]


@settings(max_examples=600, deadline=None, derandomize=True)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_rules_match_reference_regexes(text):
    actual = [
        (rule.kind, start, end)
        for rule in BASE_RULES
        for _, start, end in rule.find(pa.array([text]))
    ]
    assert actual == reference_spans(text)


def brute_force_marginals(node_potentials, edge_sets):
    """Compute exact marginals by enumerating every label assignment."""
    assignments = np.array(
        list(
            itertools.product(
                range(len(node_potentials)), repeat=node_potentials.shape[1]
            )
        )
    ).T
    scores = sum(
        potentials[labels] for potentials, labels in zip(node_potentials.T, assignments)
    )
    for edges in edge_sets:
        for edge, (src, dst) in enumerate(edges.ends.T):
            scores = scores + edges.potentials[assignments[src], assignments[dst], edge]
    weights = np.exp(scores - scores.max())
    return (
        np.array(
            [(assignments == label) @ weights for label in range(len(node_potentials))]
        )
        / weights.sum()
    )


def make_edges(endpoints, potential):
    return Edges(
        np.array(endpoints),
        np.repeat(np.array(potential)[..., None], len(endpoints[0]), axis=2),
    )


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([[0], [4]], 1e-4), ([[0, 1], [3, 4]], 0.02)]
)
def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph(
    skips, tolerance
):
    rng = np.random.default_rng(1)
    nodes = rng.normal(size=(3, 6))[:, :5]
    potentials = rng.normal(size=(2, 3, 3))
    nodes[:, 2] = [-40, 0, -40]
    edges = [
        make_edges([[0, 1, 3], [1, 2, 4]], potentials[0]),
        make_edges(skips, potentials[1]),
    ]
    assert (
        np.abs(
            BeliefPropagation(nodes, edges).marginals()
            - brute_force_marginals(nodes, edges)
        ).max()
        < tolerance
    )


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize(
    ("chain", "tolerance"), [([[0, 4], [1, 5]], 1e-4), ([range(6), range(1, 7)], 0.02)]
)
def test_marginals_with_hub_nodes_match_brute_force(seed, chain, tolerance):
    """Use two word families (four and two mentions) and a singleton. The short chain forms no cycle via the hubs."""
    rng = np.random.default_rng(seed)
    words = np.arange(7, dtype=np.uint64)
    families, spellings = np.array(
        [[1, 2, 1, 1, 1, 3, 2], [1, 2, 1, 4, 1, 3, 2]], np.uint64
    )
    edge_types = np.arange(len(chain[0])) % 2
    graph = Graph(
        words[None],
        np.full(7, UNLABELED),
        families,
        spellings,
        rng.integers(0, 4, 7),
        np.array(chain),
        edge_types,
    )
    shapes = [(3, 8), (3, 3, 2), (3, 3, SPOKE_TYPES), (3, 1)]
    model = RandomField(words, *(rng.normal(size=shape) for shape in shapes))
    potentials = model.potentials(graph)
    assert potentials.nodes.shape == (3, 9) and potentials.spokes.ends.tolist() == [
        [7, 8, 7, 7, 7, 8],
        [0, 1, 2, 3, 4, 6],
    ]
    expected = brute_force_marginals(
        potentials.nodes, [potentials.chain, potentials.spokes]
    )[:, :7]
    assert np.abs(softmax(model.beliefs(graph)) - expected).max() < tolerance


@pytest.mark.parametrize(
    "text",
    ["Mr. Zabrowski met Zabrowskis and Zabrowski, Zabrowska", "Hi Odo, saw Odo, Odo"],
)
def test_fitted_crf_marginals_approximate_brute_force(model, text):
    graph = pii._Reading.of([text], [], model.lexicon).graph
    potentials = model.field.potentials(graph)
    assert len(graph.known) == len(text.split()) == potentials.nodes.shape[1] - 1
    expected = brute_force_marginals(
        potentials.nodes, [potentials.chain, potentials.spokes]
    )[:, :-1]
    assert np.abs(softmax(model.field.beliefs(graph)) - expected).max() < 0.02


def test_belief_propagation_runs_until_convergence():
    positions = np.arange(200)
    nodes = np.zeros((2, 200))
    nodes[1, 0] = -40
    chain = make_edges(
        [positions[:-1], positions[1:]], np.log([[0.999, 0.001], [0.001, 0.999]])
    )
    assert (
        np.abs(
            BeliefPropagation(nodes, [chain]).marginals()[0]
            - (1 + 0.998**positions) / 2
        ).max()
        < 0.005
    )


def test_belief_propagation_terminates_on_unsatisfiable_constraints():
    edges = make_edges(
        np.array(list(itertools.combinations(range(7), 2))).T, -20 * np.eye(3)
    )
    assert np.allclose(
        BeliefPropagation(np.random.default_rng(1).normal(size=(3, 7)), [edges])
        .marginals()
        .sum(axis=0),
        1,
    )


@pytest.mark.parametrize(
    ("name", "count"),
    [("Quillfeather", 129), ("Quillfeather", 1_000), ("Li", 2), ("Wu", 300)],
)
def test_single_context_cue_labels_all_mentions(spark, model, name, count):
    rng = random.Random(1)
    # This alphabet cannot spell an honorific, so the filler words give no context cue for the mentions.
    uncued_text = "".join(
        f"{random_text(rng, 8, 'bcfghjkqvwxyz')} {name} " for _ in range(count - 1)
    )
    cue = f"and we asked Mr. {name} about it "
    actual = detect_pii_strings(
        spark,
        model,
        [uncued_text + cue, f"{cue}{uncued_text}left", f"{uncued_text}left"],
    )
    assert actual == [[("name", name)] * count, [("name", name)] * count, []]


def test_label_propagates_to_distant_mentions_only_within_document(spark, model):
    filler = random_text(random.Random(1), 60_000)
    texts = [
        f"we asked Mr. Quillfeather about it {filler} and then Quillfeather left",
        "and then Quillfeather left",
        "write to odo.brandywick@mail.example or ask Brandywick about it",
        "ring +1 202 555 0143 today, since 202 555 0143 is free",
        "we made 202 555 0143 of them",
    ]
    assert detect_pii_strings(spark, model, texts) == [
        [("name", "Quillfeather")] * 2,
        [],
        [("email", "odo.brandywick@mail.example"), ("name", "Brandywick")],
        [("phone", "+1 202 555 0143"), ("phone", "202 555 0143")],
        [],
    ]


def test_detects_cued_name_that_is_also_a_common_word(spark, model):
    filler = random_text(random.Random(1), 60_000)
    texts = [
        f"Dear Mr. Brown, we sent {filler} in a brown box",
        f"see /users/quillfeather for {filler} as Mr. Quillfeather said, and then Quillfeather left",
        f"we asked Mr. Tumblewick about it {filler} tumblewick tumblewick tumblewick",
        "it came in a brown box. Brown paper lay inside",
    ]
    expected = [
        [("name", "Brown")],
        [("name", "Quillfeather")] * 2,
        [("name", "Tumblewick")],
        [],
    ]
    assert detect_pii_strings(spark, model, texts) == expected


def test_detects_cued_name_despite_consecutive_repeats_elsewhere(spark, model):
    text = "we asked Mr. Tumblewick about it, and they sang Tumblewick Tumblewick Tumblewick all night"
    assert detect_pii_strings(spark, model, [text])[0][:1] == [("name", "Tumblewick")]


def test_held_out_accuracy_depends_on_skip_edges(spark, corpus, model):
    held_out = collect_rows(
        generate_self_supervised_examples(
            corpus.where("length(text) > 2000"), 150, max_chars=3_000, seed=7
        )
    )
    true_spans = {
        (doc_id, *span.values())
        for doc_id, (_, spans) in enumerate(held_out)
        for span in spans
    }
    documents = table(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(held_out)]
    )

    def compute_precision_and_recall(pii_model):
        detected = [
            (doc_id, *span.values())
            for doc_id, spans in collect_rows(find_pii(documents, pii_model))
            for span in spans
        ]
        model_spans, pattern_spans = (
            {span[:4] for span in detected if span[4] == by_pattern}
            for by_pattern in (False, True)
        )
        return len(model_spans & true_spans) / len(model_spans), len(
            model_spans & true_spans
        ) / len(true_spans - pattern_spans)

    precision, recall = compute_precision_and_recall(model)
    assert precision > 0.95 and recall > 0.85
    assert (
        min(
            compute_precision_and_recall(
                replace(model, field=model.field.without_skips())
            )
        )
        < 0.7
    )


@pytest.mark.parametrize(
    ("written", "least"),
    [(DEV_CASES, 0.85), (HELD_OUT_CASES, 0.75)],
    ids=["worked on", "kept aside"],
)
def test_accuracy_on_hand_annotated_cases(
    spark, model, record_property, written, least
):
    texts, annotations = zip(*parse_annotated_cases(written))
    true_spans = {
        (doc_id, *span) for doc_id, spans in enumerate(annotations) for span in spans
    }
    results = collect_rows(find_pii(table(spark, enumerate(texts)), model))
    model_spans = {
        (doc_id, *span.values())[:4]
        for doc_id, spans in results
        for span in spans
        if not span["by_pattern"]
    }
    record_property(
        "right, found, marked",
        (len(model_spans & true_spans), len(model_spans), len(true_spans)),
    )
    assert len(model_spans & true_spans) >= least * max(
        len(model_spans), len(true_spans)
    )


def test_detects_names_regardless_of_word_shape(spark, model):
    names = ["john smith", "SMITH", "O'Brien", "van der Berg"]
    texts = [
        f"my name is {names[0]}",
        *(f"we asked Mr. {name} about it" for name in names[1:]),
    ]
    assert detect_pii_strings(spark, model, texts) == [
        [("name", name)] for name in names
    ]


def test_label_propagates_to_spelling_variants(spark, model):
    variants_text = "we saw the Zabrowskis, then Zabrowska, ZABROWSKI and Żabrowski, but not Zabrov or Dabrowskin there"
    names = ["Zabrowski", "Zabrowskis", "Zabrowska", "ZABROWSKI", "Żabrowski"]
    actual = detect_pii_strings(
        spark,
        model,
        [f"we asked Mr. Zabrowski about it, and {variants_text}", variants_text],
    )
    assert actual == [[("name", name) for name in names], []]


def test_chunked_detection_matches_whole_text(spark, model):
    rng = random.Random(1)
    mentions = [
        "Quillfeather",
        "Ottoline Quillfeather",
        "a.b@mail.example",
        "202 555 0143",
        "Tumblewick",
        "10.0.0.1",
    ]
    uncued_text = "".join(
        f"{random_text(rng, 4, 'bcfghjkqvwxyz')} {rng.choice(mentions)} "
        for _ in range(600)
    )
    text = f"ring +1 202 555 0143 today {uncued_text}and we asked Mrs. Ottoline Quillfeather about it"
    expected = detect_pii_strings(spark, model, [text])
    assert (
        len(expected[0]) > 450
        and detect_pii_strings(spark, model, [text], piece_chars=700) == expected
    )


def test_peak_memory_does_not_grow_with_text_length(model):
    def measure_peak_bytes(num_words):
        batch = pa.record_batch(
            {"doc_id": [1], "text": [random_text(random.Random(1), num_words)]}
        )
        tracemalloc.start()
        list(pii._find_pii_in_batches([batch], model, 0.85, piece_chars=2**15))
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak - batch.nbytes

    assert measure_peak_bytes(100_000) < 1.2 * measure_peak_bytes(20_000)


def test_handles_edge_case_rows(spark, model):
    adversarial_texts = [
        "a" * 300_000 + " a@b.example",
        "1" * 300_000 + " 😀 10.0.0.255",
        "1.2.3.256 or 4111111111111112",
    ]
    expected = [[], [], [], [], [("email", "a@b.example")], [("ip", "10.0.0.255")], []]
    assert (
        detect_pii_strings(spark, model, [None, "", "…", "İß", *adversarial_texts])
        == expected
    )
    assert (
        collect_rows(find_pii(table(spark, [(None, None)] * 2), model))
        == [(None, [])] * 2
    )
    assert collect_rows(find_pii(table(spark, []), model)) == []


@pytest.mark.parametrize(
    "examples",
    [[], [(None, None), ("Ab", [None, {"kind": "other", "start": 0, "end": 2}])]],
)
def test_falls_back_to_patterns_without_valid_training_examples(spark, examples):
    untrained_model = fit_pii_model(table(spark, examples, EXAMPLE_SCHEMA))
    assert detect_pii_strings(
        spark, untrained_model, ["Mr. Odo has 4111 1111 1111 1111"]
    ) == [[("card", "4111 1111 1111 1111")]]


def test_query_preserves_pattern_spans_and_does_not_flag_clean_documents(
    spark, sample_dir
):
    expected, pattern_spans = [], {}
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        pattern_spans[doc_id] = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(pattern_spans[doc_id]).encode()).hexdigest(),
            )
        )
    actual = collect_rows(queries.personal_data(spark, sample_dir))
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert all(
        set(pattern_spans[doc_id]) <= set(spans.split(","))
        for doc_id, *_, spans in actual
    )
    assert [
        doc_id for doc_id, *_, spans in actual if spans and not pattern_spans[doc_id]
    ] == []
