import random
import zlib
from collections import Counter, defaultdict
from itertools import count

import pytest
from pyspark.sql import Row

from tests.llm.support import read_sample_rows, table, with_conflicting_columns
from tests.support import assert_rows_equal, large_data_plans, collect_rows
from tillroll.llm import queries, sharding
from tillroll.llm.sharding import assign_shards, build_duplicate_links

SIZES = "doc_id bigint, size bigint"
LINKS = "doc_id bigint, other_id bigint"


def validate_and_get_shard_loads(rows):
    """Check that each shard's slots are contiguous from zero, then return the total bytes per shard."""
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for size, shard, slot in rows:
        loads[shard] += max(size or 0, 0)
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return loads


def reference_moves(assignment, sizes, neighbours, free_capacity, to_smaller_id):
    """Compute the moves for one label propagation pass, one document at a time."""
    proposals = {}
    for node, adjacent in neighbours.items():
        votes = Counter(assignment[neighbour] for neighbour in adjacent)
        _, min_neighbour, target = min(
            (-votes[assignment[neighbour]], neighbour, assignment[neighbour])
            for neighbour in adjacent
        )
        if (
            votes[target] > votes[assignment[node]]
            and (min_neighbour < node) == to_smaller_id
        ):
            proposals[node] = (
                votes[target] - votes[assignment[node]],
                zlib.crc32(b"%d" % node),
                node,
                target,
            )
    conflicts = [
        (a, b)
        for a in proposals
        for b in neighbours[a] & proposals.keys()
        if proposals[a][-1] == assignment[b]
    ]
    flows = defaultdict(list)
    for gain, _, node, target in map(
        proposals.get,
        proposals.keys() - {min(pair, key=proposals.get) for pair in conflicts},
    ):
        flows[assignment[node], target].append(
            (sizes[node] / gain, node, sizes[node], gain)
        )
    demands = []
    for (shard, target), candidates in flows.items():
        *_, move_sizes, gains = zip(*candidates)
        totals = {
            "size": sum(move_sizes),
            "least": min(move_sizes),
            "most": max(move_sizes),
            "gain": sum(gains),
        }
        demands.append(Row(shard=shard, target=target, **totals))
    moves = {}
    for shard, target, quota in sharding._compute_transfer_quotas(
        demands, free_capacity
    ):
        cumulative_size = 0
        for _, node, size, _ in sorted(flows[shard, target]):
            if size <= quota and (cumulative_size := cumulative_size + size) <= quota:
                moves[node] = target
    return moves


def reference_label_propagation(assignment, sizes, links, num_shards, capacity):
    """Yield the document-to-shard assignment initially and after each iteration."""
    neighbours = defaultdict(set)
    for a, b in (
        edge for link in links for edge in (link, link[::-1]) if link[0] != link[1]
    ):
        neighbours[a].add(b)
    for iteration in count():
        yield assignment
        loads = [
            sum(sizes[node] for node in sizes if assignment[node] == shard)
            for shard in range(num_shards)
        ]
        free_capacity = [max(capacity - load, 0) for load in loads]
        primary_moves, fallback_moves = (
            reference_moves(
                assignment, sizes, neighbours, free_capacity, iteration % 2 == parity
            )
            for parity in (0, 1)
        )
        if not primary_moves and not fallback_moves:
            return
        assignment = assignment | (primary_moves or fallback_moves)


def make_community_graph(seed, num_nodes):
    rng = random.Random(seed)
    ids = rng.sample(range(num_nodes), num_nodes)
    links = [
        (node, rng.choice(ids[i // 30 * 30 :][:30]))
        for i, node in enumerate(ids)
        for _ in range(4)
    ]
    return {node: rng.randint(1, 3) for node in ids}, links


def count_cut_edges(assignment, links):
    return sum(
        assignment[a] != assignment[b]
        for a, b in {tuple(sorted(link)) for link in links}
    )


@pytest.mark.parametrize("seed", range(10))
def test_each_iteration_reduces_edge_cut_and_respects_capacity(seed):
    sizes, links = make_community_graph(seed, 300)
    initial_assignment = {node: node % 4 for node in sizes}
    capacity = sum(sizes.values()) // 4 + 20
    assignments = list(
        reference_label_propagation(initial_assignment, sizes, links, 4, capacity)
    )
    edge_cuts = [count_cut_edges(assignment, links) for assignment in assignments]
    assert (
        edge_cuts == sorted(set(edge_cuts), reverse=True)
        and edge_cuts[-1] < 0.5 * edge_cuts[0]
    )
    loads = [
        [
            sum(sizes[n] for n in sizes if assignment[n] == shard)
            for assignment in assignments
        ]
        for shard in range(4)
    ]
    assert all(max(history) <= max(capacity, history[0]) for history in loads)


def test_label_propagation_converges_to_reference_and_stays_balanced(
    spark, monkeypatch
):
    sizes, links = make_community_graph(1, 1_200)
    original_propagate = sharding._propagate
    reference_assignments = []

    def propagate_with_reference(assigned_df, edges, shards, capacity):
        initial_assignment = dict(collect_rows(assigned_df.select("doc_id", "shard")))
        reference_assignments.extend(
            reference_label_propagation(
                initial_assignment, sizes, links, shards, capacity
            )
        )
        return original_propagate(assigned_df, edges, shards, capacity)

    monkeypatch.setattr(sharding, "_propagate", propagate_with_reference)
    rows = collect_rows(
        assign_shards(
            table(spark, sizes.items(), SIZES),
            table(spark, links, LINKS),
            shards=4,
            slack=0.02,
        )
    )
    loads = validate_and_get_shard_loads(row[1:] for row in rows)
    assignment = {row[0]: row[2] for row in rows}
    assert len(rows) == 1_200 and assignment == reference_assignments[-1]
    assert max(loads.values()) < loads.total() / 4 * 1.02 + 1
    assert count_cut_edges(assignment, links) < 0.5 * count_cut_edges(
        reference_assignments[0], links
    )


def test_splits_oversized_group_and_colocates_small_groups(spark):
    texts = (
        ["hot"] * 200
        + [f"pair {i // 2}" for i in range(100)]
        + [str(i) for i in range(300)]
    )
    documents = table(spark, enumerate(texts + [None, None])).selectExpr(
        "*", "10 AS size"
    )
    with large_data_plans(spark):
        assigned_df = assign_shards(
            documents,
            build_duplicate_links(with_conflicting_columns(documents), "text"),
            shards=6,
        )
        rows = collect_rows(assigned_df.select("text", "size", "shard", "slot"))
    assert all(
        980 <= load <= 1_020
        for load in validate_and_get_shard_loads(row[1:] for row in rows).values()
    )
    assert (
        len({(text, shard) for text, _, shard, _ in rows if text and "pair" in text})
        == 50
    )
    assert (
        max(Counter(shard for text, _, shard, _ in rows if text == "hot").values()) > 50
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 5),
        (1, 5),
        (2, None),
        (3, -4),
        (None, 7),
        (None, 7),
        (4, 2**40),
        (5, 5),
    ]
    sizes_df = with_conflicting_columns(table(spark, rows, SIZES)).selectExpr(
        "*", "'old' AS shard", "'old' AS row", "1 AS anchor"
    )
    links_df = with_conflicting_columns(
        table(spark, [(1, 5), (5, 1), (1, 5), (2, 2), (None, 3), (4, 99)], LINKS)
    )
    assigned_df = assign_shards(sizes_df, links_df, shards=3)
    assert assigned_df.columns == [*sizes_df.drop("shard").columns, "shard", "slot"]
    actual = collect_rows(assigned_df.select("doc_id", "size", "shard", "slot"))
    assert_rows_equal([row[:2] for row in actual], rows)
    assert set(validate_and_get_shard_loads(row[1:] for row in actual)) <= {0, 1, 2}
    assert len({shard for doc_id, _, shard, _ in actual if doc_id in (1, 5)}) == 1


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert (
        collect_rows(assign_shards(table(spark, [], SIZES), table(spark, [], LINKS)))
        == []
    )
    with pytest.raises(ValueError, match="shards must be"):
        assign_shards(table(spark, [], SIZES), table(spark, [], LINKS), shards=0)


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, sample_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    result = queries.balanced_shards(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    actual = collect_rows(result)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([(*row[:4], row[6]) for row in actual], expected)

    loads = validate_and_get_shard_loads((row[1], row[4], row[5]) for row in actual)
    max_doc_size = max(row[1] for row in actual)
    assert all(
        abs(loads[shard] - loads.total() / 16) <= max_doc_size for shard in range(16)
    )
    assert len({(texts[row[0]], row[4]) for row in actual}) == len(set(texts.values()))


def test_query_groups_null_texts_with_empty_strings(spark, tmp_path):
    texts = [None, ""] * 3 + [f"text number {i}" for i in range(200)] + [None]
    with_conflicting_columns(table(spark, enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = [
        row
        for row in collect_rows(queries.balanced_shards(spark, str(tmp_path)))
        if not texts[row[0]]
    ]
    assert (
        len(actual) == 7
        and len({row[1:5] for row in actual}) == 1
        and actual[0][1:3] == (1, 0)
    )
