import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import read_sample_rows, table, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan, collect_rows
from tillroll.llm import neighbours, queries
from tillroll.llm.neighbours import build_index, search_index
from tillroll.llm.pruned_graph import NO_NODE, beam_search, build_graph, robust_prune
from tillroll.sources.folders import materialize

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(results, vectors, query_ids, k=20):
    """Validate the scores and ranking of the results, then return recall@k."""
    results, hits = sorted(results), 0
    assert [row[:2] for row in results] == [
        (query, rank) for query in query_ids for rank in range(1, k + 1)
    ]
    for i, query in enumerate(query_ids):
        rows, scores = results[i * k : i * k + k], vectors @ vectors[query]
        scores[query] = -np.inf
        assert [score for *_, score in rows] == pytest.approx(
            [scores[row[2]] for row in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row[3], row[2]))
        hits += len(
            {row[2] for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(results)


def test_pruning_prefers_diverse_directions_and_relaxes_with_alpha():
    angles = np.array([0, 0.1, 0.12, -0.3, 1.0])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[4, 3, 2, 1, 1, 0, NO_NODE]])
    assert robust_prune(points, np.array([0]), candidates, 4, alpha=1.0).tolist() == [
        [1, 3, NO_NODE, NO_NODE]
    ]
    assert robust_prune(points, np.array([0]), candidates, 4, alpha=1.2).tolist() == [
        [1, 3, 4, NO_NODE]
    ]
    assert robust_prune(points, np.array([0]), candidates, 1, alpha=1.2).tolist() == [
        [1]
    ]


def test_all_nodes_are_reachable_at_low_degree():
    points = np.random.default_rng(1).normal(size=(400, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    edges, entry_points = build_graph(points, degree=2, width=8, alpha=1.2)
    assert edges.shape == (400, 2)
    assert sorted(
        beam_search(points, edges, entry_points, points[:1], width=400)[0]
    ) == list(range(400))


@pytest.mark.parametrize("shape", ["uneven lengths", "a third in one clump"])
def test_recall_across_multiple_shards_and_query_blocks(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6_000, 32))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, size=(6_000, 1))
    else:
        vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    embeddings = table(spark, enumerate(vectors), EMBEDDING_SCHEMA)
    index = materialize(build_index(embeddings, shard_bytes=3_000 * (8 * 32 + 4 * 32)))
    results = collect_rows(
        search_index(index, embeddings.where("vec_id % 100 = 0"), block_rows=25)
    )
    assert validate_and_compute_recall(results, vectors, range(0, 6_000, 100)) >= 0.9


def test_approximate_and_exact_recall_on_random_384_dimensional_vectors(spark):
    vectors = np.random.default_rng(4).normal(size=(4_000, 384))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings = materialize(table(spark, enumerate(vectors), EMBEDDING_SCHEMA))
    index = materialize(build_index(embeddings))
    query_df = embeddings.where("vec_id % 10 = 0")
    assert index.select("shard").distinct().count() == 1
    assert (
        validate_and_compute_recall(
            collect_rows(search_index(index, query_df)), vectors, range(0, 4_000, 10)
        )
        >= 0.9
    )
    assert (
        validate_and_compute_recall(
            collect_rows(search_index(index, query_df, recall=1)),
            vectors,
            range(0, 4_000, 10),
        )
        == 1
    )


def test_beam_widens_to_reach_target_recall():
    vectors = np.random.default_rng(3).normal(size=(2_000, 32))
    rows = pa.table(
        {
            "dimensions": [32] * 2_000,
            "shard": [0] * 2_000,
            "vec_id": range(2_000),
            "vector": list(vectors),
        }
    )
    shard = neighbours._Shard.of(
        neighbours._build_shard(rows, degree=8, width=24, alpha=1.2)
    )
    scores = vectors[:500] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    true_pairs = {
        (query, vec_id)
        for query, top_ids in enumerate(np.argsort(-scores)[:, :10])
        for vec_id in top_ids
    }

    def measure_recall(target_recall):
        results = shard.best_rows(
            np.arange(500), vectors[:500], k=10, recall=target_recall
        )
        return len(
            true_pairs
            & set(collect_rows(pa.table(results).select(["query_id", "vec_id"])))
        ) / len(true_pairs)

    assert (
        measure_recall(0.1) < 0.8 < 0.9 <= measure_recall(0.93)
        and measure_recall(0.999) >= 0.99
    )


def test_large_norm_outlier_does_not_degrade_recall():
    vectors = np.random.default_rng(6).normal(size=(400, 8))
    vectors[-1] *= 1e30
    rows = pa.table(
        {
            "dimensions": [8] * 400,
            "shard": [0] * 400,
            "vec_id": range(400),
            "vector": list(vectors),
        }
    )
    shard = neighbours._Shard.of(
        neighbours._build_shard(rows, degree=8, width=24, alpha=1.2)
    )
    results = collect_rows(
        shard.best_rows(np.arange(50), vectors[:50], k=20, recall=0.96)
    )
    assert (
        validate_and_compute_recall(
            [(row[0], i % 20 + 1, *row[1:]) for i, row in enumerate(results)],
            vectors,
            range(50),
        )
        >= 0.9
    )


def test_each_shard_has_own_partition_and_index_is_not_replicated(spark):
    embeddings = table(
        spark,
        enumerate(np.random.default_rng(5).normal(size=(1_100, 4))),
        EMBEDDING_SCHEMA,
    )
    index = materialize(
        build_index(embeddings, shard_bytes=16_000).withColumn(
            "task", F.spark_partition_id()
        )
    )
    shard_sizes = collect_rows(index.groupBy("shard", "task").count())
    assert sorted(row[:2] for row in shard_sizes) == [
        (shard, shard) for shard in range(11)
    ]
    assert all(70 <= count <= 130 for *_, count in shard_sizes)
    plan = get_physical_plan(search_index(index.drop("task"), embeddings, block_rows=1))
    assert plan.count("edges:array") == 1
    assert not any("edges" in line for line in plan.split("\n") if "Generate" in line)


@pytest.mark.parametrize("wanted", [0.96, 1])
def test_handles_edge_case_rows_and_ties(spark, wanted):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [
        (50, [3.0, 1.0]),
        (50, [3.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (60, [1.0, 1.0, 1e150]),
        (61, [-1.0, 0.0, 0.0]),
        (70, [5.0]),
        *enumerate(invalid_vectors, 80),
    ]
    embeddings = with_conflicting_columns(table(spark, rows, EMBEDDING_SCHEMA))
    index = materialize(build_index(embeddings, shard_bytes=15 * (8 * 2 + 4 * 32)))
    expected = [
        (1, 1, 50, 3.0),
        (1, 2, 0, 1.0),
        (1, 3, 2, 1.0),
        (50, 1, 0, 3.0),
        (50, 2, 1, 3.0),
        (50, 3, 2, 3.0),
    ]
    expected += [(60, 1, 61, -1.0), (61, 1, 60, -1.0)]
    query_df = embeddings.where("vec_id = 1 OR vec_id >= 50 OR vec_id IS NULL")
    assert_rows_equal(search_index(index, query_df, k=3, recall=wanted), expected)


def test_handles_empty_input(spark):
    empty_df = table(spark, [], EMBEDDING_SCHEMA)
    assert (
        collect_rows(search_index(materialize(build_index(empty_df)), empty_df)) == []
    )


def test_query_reaches_90_percent_recall(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    ids, vectors = zip(
        *sorted(read_sample_rows(data_dir, "embeddings", "vec_id", "embedding"))
    )
    assert ids == tuple(range(len(ids)))
    assert (
        validate_and_compute_recall(
            collect_rows(queries.nearest_embeddings(spark, data_dir)),
            np.array(vectors),
            ids[::20],
        )
        >= 0.9
    )
