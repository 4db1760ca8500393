"""Approximate maximum inner product search on robust-pruned graphs.

Vectors are hash-partitioned into shards by id, which keeps shards balanced however the vectors cluster. One task per
shard builds its graph and stores it as table rows. At search time, a task loads its shard's graph once and streams the
queries through it in blocks. Beam search generates candidates, which are rescored exactly and merged.

The required beam width depends on the vectors' distribution as much as on their number, so it is tuned at run time: a
sample of each query block is also searched exactly, and the beam widens until it reaches the target recall on that sample.

Pruning needs a distance metric, which the inner product is not. Graphs are therefore built on the inverted vectors,
x / |x|^2, which links the high-norm vectors that dominate most results, and then searched by inner product (Zhou et al.,
'Möbius Transformation for Fast Inner Product Search on Graph', 2019).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.arrays import (
    Batches,
    to_list_array,
    positions_in_runs,
    concat_ranges,
    find_runs,
    lengths_to_offsets,
)
from tillroll.llm.pruned_graph import (
    NUM_ENTRY_POINTS,
    NO_NODE,
    beam_search,
    build_graph,
)
from tillroll.operators.ranking import top_per_group
from tillroll.operators.skew import join_skewed
from tillroll.sources.folders import materialize

# Target size of one shard's vectors and edges. A task needs about five times this much memory to build or search it.
SHARD_BYTES = 2**26
# Shards shrink to give every core one, but not below this size, because every query is sent to every shard.
MIN_SHARD_ROWS = 2**11
QUERY_BLOCK_ROWS = 2**13
# Number of queries per block used to estimate recall, and the beam width's growth factor while recall is too low.
PROBES, _WIDENING = 128, 1.5
_MAX_SCORE_MATRIX_CELLS = 2**21
# Upper bound on the rounding error of a vector's inner product with a unit vector, relative to its L1 norm.
_ROUNDING_TOLERANCE = 1e-12

_INDEX_SCHEMA = pa.schema(
    {
        "dimensions": pa.int32(),
        "shard": pa.int64(),
        "node": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "vector": pa.list_(pa.float64()),
        "edges": pa.list_(pa.int32()),
        "is_entry": pa.bool_(),
    }
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings_df: DataFrame,
    degree: int = 32,
    width: int = 48,
    alpha: float = 1.2,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build a sharded graph index over `vec_id` and `embedding`, as a table that can be stored and searched later.

    Rows with a null id are dropped, as are vectors that are null, all zeros, or contain a null or non-finite value.
    Rows are deduplicated, and identical vectors within a shard share a node. Each dimensionality gets its own
    shards of up to about `shard_bytes`; larger shards take longer to build but make searching cheaper.
    """
    vectors_df = _filter_valid_embeddings(embeddings_df)
    row_count = F.col("count")
    shards_for_memory = F.ceil(
        row_count * (8 * F.col("dimensions") + 4 * degree) / shard_bytes
    )
    shards_for_cores = F.least(
        F.floor(row_count / MIN_SHARD_ROWS),
        F.lit(embeddings_df.sparkSession.sparkContext.defaultParallelism),
    )
    # This unpartitioned window only sees one row per dimensionality.
    first_shard = F.sum("shards").over(Window.orderBy("dimensions")) - F.col("shards")
    shard_counts_df = (
        vectors_df.groupBy("dimensions")
        .count()
        .select(
            "dimensions",
            F.greatest(shards_for_memory, shards_for_cores).alias("shards"),
        )
    )
    layout_df = materialize(shard_counts_df.withColumn("first", first_shard))
    shard_id = F.col("first") + F.pmod(F.xxhash64("vec_id", "vector"), "shards")
    sharded_df = join_skewed(vectors_df, layout_df, "dimensions").select(
        *vectors_df.columns, shard_id.alias("shard")
    )

    def build_partition(batches: Batches) -> Batches:
        for _, shard_batches in _group_sorted_batches(batches, "shard"):
            yield from _build_shard(
                pa.Table.from_batches(shard_batches), degree, width, alpha
            ).to_batches()

    return (
        _repartition_by_shard(sharded_df, layout_df)
        .sortWithinPartitions("shard")
        .mapInArrow(build_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def search_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top `k` matches, excluding its own id: `query_id`, `rank`, `vec_id` and `score`.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller id. A query
    only matches vectors of the same dimensionality, and gets all of them if there are fewer than `k`. Queries are
    filtered and deduplicated as in `build_index`; queries with the same id share a ranking. Empty input gives no rows.

    For each shard and each block of `block_rows` queries, the beam widens without limit until `PROBES` sample queries
    reach the target `recall`. A `recall` of 1 runs an exact search, which scores every node. The index is shuffled
    once regardless of the number of queries, and each query once per shard. Store or materialize the index first.
    """
    if not 0 < recall <= 1 or min(k, block_rows) < 1:
        raise ValueError(
            "recall must be above 0 and at most 1, and k and a block need a row"
        )
    first_shard = F.min("shard").alias("first")
    num_shards = (F.max("shard") - F.min("shard") + 1).alias("shards")
    layout_df = materialize(index_df.groupBy("dimensions").agg(first_shard, num_shards))
    shard_id = F.explode(
        F.sequence("first", F.col("first") + F.col("shards") - 1)
    ).alias("shard")
    shard_queries_df = join_skewed(
        _filter_valid_embeddings(queries_df), layout_df, "dimensions"
    ).select(shard_id, "vec_id", "vector")
    # Nodes sort before queries. Query order is deterministic, so a retried task forms the same blocks.
    combined_df = _repartition_by_shard(
        index_df.drop("dimensions").unionByName(
            shard_queries_df, allowMissingColumns=True
        ),
        layout_df,
    )
    combined_df = combined_df.withColumn(
        "section", 2 * F.col("shard") + F.isnull("node").cast("int")
    )
    sorted_df = combined_df.sortWithinPartitions(
        "section", "node", F.xxhash64("vec_id", "vector")
    )
    candidates_df = sorted_df.mapInArrow(
        partial(_search_batches, k=k, recall=recall, block_rows=block_rows),
        from_arrow_schema(_SEARCH_RESULT_SCHEMA),
    )
    top_k_df = top_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, place="rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings_df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_df = embeddings_df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    valid_df = valid_df.select(
        F.col("vec_id").cast("bigint"),
        vector.alias("vector"),
        F.size(vector).alias("dimensions"),
    )
    return materialize(valid_df.distinct())


def _repartition_by_shard(df: DataFrame, layout_df: DataFrame) -> DataFrame:
    """Use the shard id as the partition id. Hash partitioning would give some tasks several shards and others none."""
    return df.repartitionById(
        layout_df.agg(F.sum("shards")).first()[0] or 1, F.col("shard").cast("int")
    )


def _group_sorted_batches(
    batches: Batches, column: str
) -> Iterator[tuple[int, Batches]]:
    """Group batches that are sorted by `column`, yielding each value with the batch slices that contain it."""
    batch_slices = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(batch[column].to_numpy()))
    )
    return groupby(batch_slices, lambda batch_slice: batch_slice[column][0].as_py())


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )


def _scale_by_max_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by the same factor so that the largest L2 norm is 1."""
    scaled = vectors / np.abs(vectors).max()
    return scaled / np.linalg.norm(scaled, axis=1).max()


def _build_shard(shard: pa.Table, degree: int, width: int, alpha: float) -> pa.Table:
    shard = shard.sort_by("vec_id")
    unique_vectors, inverse_indices = np.unique(
        _to_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    # Permute the sorted vectors with a fixed seed, so a retried task builds the same graph.
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    row_to_node = np.argsort(permutation)[inverse_indices]
    nodes = np.arange(len(unique_vectors))
    scaled = _scale_by_max_norm(vectors)
    squared_norms = np.maximum((scaled**2).sum(axis=1), np.finfo(np.float32).tiny)
    edges, entry_points = build_graph(
        scaled / squared_norms[:, None], degree, width, alpha
    )
    top_norm_nodes = np.argsort(-squared_norms, kind="stable")[:NUM_ENTRY_POINTS]
    columns = [
        shard["dimensions"][: len(nodes)],
        shard["shard"][: len(nodes)],
        nodes,
        to_list_array(
            shard["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")],
            np.bincount(row_to_node),
        ),
        to_list_array(vectors.ravel(), np.full(len(nodes), vectors.shape[1])),
        to_list_array(edges.ravel(), np.full(len(nodes), degree)),
        np.isin(nodes, np.append(entry_points, top_norm_nodes)),
    ]
    return pa.table(columns, schema=_INDEX_SCHEMA)


def _search_batches(
    batches: Batches, k: int, recall: float, block_rows: int
) -> Batches:
    for section, section_batches in _group_sorted_batches(batches, "section"):
        if section % 2 == 0:
            shard = _Shard.of(pa.Table.from_batches(section_batches))
            continue
        for batch in section_batches:
            for start in range(0, len(batch), block_rows):
                block = pa.table(batch.slice(start, block_rows))
                yield shard.best_rows(
                    block["vec_id"].to_numpy(), _to_matrix(block["vector"]), k, recall
                )


@dataclass(frozen=True)
class _Shard:
    """An in-memory graph: each node's vector, scaled vector (`shrunk`), score error bound, edges and member ids."""

    vectors: np.ndarray
    shrunk: np.ndarray
    errors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray
    members: pa.ListArray

    @classmethod
    def of(cls, nodes: pa.Table) -> "_Shard":
        vectors = _to_matrix(nodes["vector"])
        entry_points = np.flatnonzero(nodes["is_entry"])
        scaled = _scale_by_max_norm(vectors)
        error_bounds = _ROUNDING_TOLERANCE * np.abs(scaled).sum(axis=1)
        return cls(
            vectors,
            scaled,
            error_bounds,
            _to_matrix(nodes["edges"]),
            entry_points,
            nodes["vec_ids"].combine_chunks(),
        )

    def best_rows(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> pa.RecordBatch:
        """Return up to `k` matches per query. One extra node is retrieved, as the best may be the query itself."""
        unit_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
        if recall == 1:
            query_indices, nodes = self.exact_nodes(unit_queries, k + 1)
        else:
            query_indices, nodes = self.beam_nodes(
                unit_queries,
                k + 1,
                self.width_for(unit_queries[:PROBES], k + 1, recall),
            )

        member_counts = self.members.value_lengths().to_numpy()
        chunk_size = _MAX_SCORE_MATRIX_CELLS // queries.shape[1] + 1
        scores = np.empty(len(nodes))
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(nodes), chunk_size)
        ):
            # Sum from left to right, so identical vectors get exactly the same score in every shard.
            scores[chunk] = np.cumsum(
                queries[query_indices[chunk]] * self.vectors[nodes[chunk]], axis=1
            )[:, -1]
        # Among rows that share a node, only those with the smallest ids can make the top k.
        rows_per_node = np.minimum(member_counts[nodes], k + 1)
        query_indices = np.repeat(query_indices, rows_per_node)
        scores = np.repeat(scores, rows_per_node)
        vec_ids = self.members.flatten().to_numpy()[
            concat_ranges(lengths_to_offsets(member_counts)[nodes], rows_per_node)
        ]
        order = np.lexsort([vec_ids, -scores, query_indices])
        order = order[vec_ids[order] != query_ids[query_indices[order]]]
        top_k = order[positions_in_runs(query_indices[order]) < k]
        return pa.record_batch(
            [query_ids[query_indices[top_k]], vec_ids[top_k], scores[top_k]],
            schema=_SEARCH_RESULT_SCHEMA,
        )

    def width_for(self, sample_queries: np.ndarray, top_n: int, recall: float) -> int:
        """Return the first beam width that reaches `recall` on the sample's `top_n` nodes, or that covers all nodes."""
        query_indices, nodes = self.exact_nodes(sample_queries, top_n)
        ground_truth = query_indices * len(self.vectors) + nodes
        width = 2 * top_n
        while width < len(self.vectors):
            query_indices, nodes = self.beam_nodes(sample_queries, top_n, width)
            hits = np.bincount(
                query_indices[
                    np.isin(query_indices * len(self.vectors) + nodes, ground_truth)
                ],
                minlength=len(sample_queries),
            )
            if np.minimum(hits, top_n).mean() >= recall * top_n:
                break
            width = math.ceil(width * _WIDENING)
        return width

    def exact_nodes(self, unit_queries: np.ndarray, top_n: int) -> np.ndarray:
        """Return the query and node indices of each query's `top_n` nodes, found by brute-force search."""
        results = []
        chunk_size = _MAX_SCORE_MATRIX_CELLS // len(self.vectors) + 1
        for start in range(0, len(unit_queries), chunk_size):
            query_indices, nodes = _select_top_candidates(
                unit_queries[start : start + chunk_size] @ self.shrunk.T,
                self.errors,
                top_n,
            )
            results.append(np.stack([query_indices + start, nodes]))
        return np.hstack(results)

    def beam_nodes(
        self, unit_queries: np.ndarray, top_n: int, width: int
    ) -> np.ndarray:
        """Return the query and node indices of each query's `top_n` nodes, found by beam search of the given width."""
        results = []
        chunk_size = _MAX_SCORE_MATRIX_CELLS // width + 1
        for start in range(0, len(unit_queries), chunk_size):
            beams = beam_search(
                self.shrunk,
                self.edges,
                self.entries,
                unit_queries[start : start + chunk_size],
                width,
            )
            scores = np.array(
                [
                    self.shrunk[beam] @ query
                    for beam, query in zip(beams, unit_queries[start:])
                ]
            )
            query_indices, beam_positions = _select_top_candidates(
                np.where(beams == NO_NODE, -np.inf, scores), self.errors[beams], top_n
            )
            results.append(
                np.stack([query_indices + start, beams[query_indices, beam_positions]])
            )
        return np.hstack(results)


def _select_top_candidates(
    scores: np.ndarray, error_bounds: np.ndarray, top_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's `top_n` scores, plus any within rounding error of the cutoff."""
    cutoff_index = max(scores.shape[1] - top_n, 0)
    return np.nonzero(
        (
            scores + error_bounds
            >= np.partition(scores - error_bounds, cutoff_index)[:, [cutoff_index]]
        )
        & (scores > -np.inf)
    )
