"""Partition documents into evenly sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom, 'Balanced Label Propagation for Partitioning Massive Graphs', 2013. Linked documents are
first distributed evenly, grouped by their smallest neighbour id. Each iteration uses joins to count every document's
neighbours per shard and proposes a move to the shard with the most. Each shard pair gets a byte quota, based on what
the two can swap and on the target's free capacity, and the moves that remove the most cut edges per byte are approved
within it. Unlinked documents can go anywhere, so they are assigned last to balance the shards.

A document never moves towards a neighbour that moves away in the same iteration. Every iteration that moves a document
therefore removes at least one cut edge, which guarantees termination.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillroll.llm.documents import doc_id
from tillroll.operators.sequences import with_running_total
from tillroll.operators.skew import join_skewed
from tillroll.sources.folders import materialize

# Quotas are computed on the driver, from up to one row per shard pair.
MAX_SHARDS = 1_024


def build_duplicate_links(documents_df: DataFrame, content: str) -> DataFrame:
    """Link each `doc_id` to the smallest `other_id` with the same non-null `content`, such as a text hash."""
    content_df = documents_df.select(doc_id(), F.col(content).alias("content")).dropna()
    groups_df = content_df.groupBy("content").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")
    )
    canonical_df = materialize(
        groups_df.where(F.col("other_id") != F.col("last_id")).drop("last_id")
    )
    return (
        join_skewed(content_df, canonical_df, "content")
        .where(F.col("doc_id") != F.col("other_id"))
        .drop("content")
    )


def assign_shards(
    sizes_df: DataFrame,
    links: DataFrame,
    shards: int = 16,
    slack: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Assign each row of `sizes_df` (`doc_id`, `size`) a `shard` and a zero-based `slot` within it, ordered by id.

    `links` (`doc_id`, `other_id`) are undirected and deduplicated; self-loops and null or unknown endpoints are
    ignored. No move grows a shard beyond the mean size times `1 + slack`, so larger groups are split. Iteration stops
    when no move is approved. Null or negative sizes count as 0. Linked rows with the same id move together, and rows
    with a null id are unlinked. Ties go to the smaller id. Other columns are passed through, so drop the text first;
    existing `shard` and `slot` columns are replaced. Empty input returns no rows.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    rows = sizes_df.drop("shard", "slot").select(
        doc_id(), size.alias("size"), F.struct("*").alias("row")
    )
    edges = materialize(_both_ways(links))
    anchors_df = materialize(
        edges.groupBy("doc_id").agg(
            F.least("doc_id", F.min("other_id")).alias("anchor")
        )
    )
    rows = materialize(join_skewed(rows, anchors_df, "doc_id", "left"))
    linked_df = rows.where(F.col("anchor").isNotNull())
    unlinked_df = rows.where(F.col("anchor").isNull())

    nodes_df = materialize(
        linked_df.groupBy("doc_id", "anchor").agg(F.sum("size").alias("size"))
    )
    placed = materialize(
        _fill_least_loaded_shards(nodes_df, "anchor", [0] * shards, seed).drop("anchor")
    )
    capacity = math.ceil(_total_size(rows) / shards * (1 + slack))
    placed = _propagate(placed, edges, shards, capacity)

    assigned_df = _fill_least_loaded_shards(
        unlinked_df, "doc_id", _compute_shard_loads(placed, shards), seed
    )
    assigned_df = materialize(
        assigned_df.unionByName(join_skewed(linked_df, placed.drop("size"), "doc_id"))
    )
    slotted_df = with_running_total(
        assigned_df, ["shard"], ["doc_id", "size"], F.lit(1), "slot"
    )
    return slotted_df.select("row.*", "shard", "slot")


def _both_ways(links: DataFrame) -> DataFrame:
    edges = links.select(doc_id(), F.col("other_id").cast("bigint")).where(
        F.col("doc_id") != F.col("other_id")
    )
    reversed_edge = F.struct(
        F.col("other_id").alias("doc_id"), F.col("doc_id").alias("other_id")
    )
    return edges.select(
        F.inline(F.array(F.struct("doc_id", "other_id"), reversed_edge))
    ).distinct()


def _total_size(rows: DataFrame) -> int:
    return rows.agg(F.zeroifnull(F.sum("size"))).first()[0]


def _compute_shard_loads(placed: DataFrame, shards: int) -> list[int]:
    loads = dict(placed.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(shards)]


def _fill_least_loaded_shards(
    rows: DataFrame, group_col: str, loads: Sequence[int], seed: int
) -> DataFrame:
    """Order rows by a seeded hash and split by cumulative size, filling the least loaded shards to an equal load."""
    total_size = _total_size(rows)
    target_load = min(
        (total_size + load_sum) / n
        for n, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = list(accumulate(max(target_load - load, 0.0) for load in loads))
    hashed_df = rows.withColumn("draw", F.xxhash64(F.lit(seed), group_col))
    offsets_df = with_running_total(
        hashed_df, [], ["draw", "doc_id", "size"], F.col("size"), "before"
    )
    shard_index = F.size(
        F.filter(
            F.lit(boundaries),
            lambda boundary: boundary <= F.col("before") + F.col("size") / 2,
        )
    )
    return offsets_df.withColumn(
        "shard", F.least(shard_index, F.lit(len(loads) - 1))
    ).drop("draw", "before")


def _propagate(
    placed: DataFrame, edges: DataFrame, shards: int, capacity: int
) -> DataFrame:
    """Run label propagation, alternating moves towards smaller and larger ids so each group converges on one shard."""
    for iteration in count():
        moves_df = materialize(_propose_moves(placed, edges))
        directions = [
            row.to_smaller for row in moves_df.select("to_smaller").distinct().collect()
        ]
        headroom = (
            [max(capacity - load, 0) for load in _compute_shard_loads(placed, shards)]
            if directions
            else []
        )
        for direction in sorted(directions, reverse=iteration % 2 == 0):
            approved_df = _approve_moves(
                moves_df.where(F.col("to_smaller") == direction), edges, headroom
            )
            if approved_df is not None:
                break
        else:
            return placed
        updated_df = placed.join(approved_df, "doc_id", "left").withColumn(
            "shard", F.coalesce("target", "shard")
        )
        placed = materialize(updated_df.drop("target"))


def _approve_moves(
    moves_df: DataFrame, edges: DataFrame, headroom: Sequence[int]
) -> DataFrame | None:
    """Return the approved moves, or None. If a move follows a neighbour that is leaving, defer the lower-gain one."""

    def key_moves_by(join_key: str, alias: str) -> DataFrame:
        # Break ties by hash; otherwise, on a path of increasing ids, every node would wait for the first.
        move = F.struct(
            "gain",
            F.crc32(F.col("doc_id").cast("string")).alias("draw"),
            "doc_id",
            "shard",
            "target",
        )
        return moves_df.select(F.col("doc_id").alias(join_key), move.alias(alias))

    move_edges_df = join_skewed(edges, key_moves_by("doc_id", "joining"), "doc_id")
    move_pairs_df = join_skewed(
        move_edges_df,
        key_moves_by("other_id", "leaving"),
        "other_id",
        sample_from=edges,
    )
    conflicts_df = move_pairs_df.where(
        F.col("joining.target") == F.col("leaving.shard")
    )
    deferred_df = conflicts_df.select(
        F.least("joining", "leaving")["doc_id"].alias("doc_id")
    ).distinct()
    eligible_df = materialize(moves_df.join(deferred_df, "doc_id", "left_anti"))
    # Every quota admits at least the top-ranked move that fits within it.
    quotas = _compute_transfer_quotas(_aggregate_move_requests(eligible_df), headroom)
    return (
        materialize(_select_moves_within_quota(eligible_df, quotas)) if quotas else None
    )


def _propose_moves(placed: DataFrame, edges: DataFrame) -> DataFrame:
    """Return documents with more neighbours in a `target` shard than in their own, with the difference as `gain`."""
    neighbours_df = placed.select(
        F.col("doc_id").alias("other_id"), F.col("shard").alias("target")
    )
    counts_df = (
        join_skewed(edges, neighbours_df, "other_id")
        .groupBy("doc_id", "target")
        .agg((-F.count("*")).alias("cut"), F.min("other_id").alias("smallest"))
    )
    # Each collected list has at most one entry per shard.
    votes_df = counts_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("cut", "smallest", "target")).alias("votes")
    )
    best_vote = F.array_min("votes")
    current_shard_vote = F.get(
        F.filter("votes", lambda vote: vote["target"] == F.col("shard")), 0
    )
    move_columns = {
        "target": best_vote["target"],
        "gain": F.zeroifnull(current_shard_vote["cut"]) - best_vote["cut"],
        "to_smaller": best_vote["smallest"] < F.col("doc_id"),
    }
    return (
        placed.join(votes_df, "doc_id")
        .withColumns(move_columns)
        .drop("votes")
        .where(F.col("gain") > 0)
    )


def _aggregate_move_requests(moves_df: DataFrame) -> list[Row]:
    """Aggregate the proposed moves by source and target shard, and collect them to the driver."""
    flows_df = moves_df.groupBy("shard", "target").agg(
        F.sum("size").alias("size"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        F.sum("gain").alias("gain"),
    )
    return flows_df.collect()


def _compute_transfer_quotas(
    demands: Sequence[Row], headroom: Sequence[int]
) -> list[tuple[int, int, int]]:
    """Compute a byte quota for each (shard, target) pair so that no shard grows by more than its headroom.

    Two shards first swap the smaller of their two demands. Documents are indivisible, so one side may fall short of
    its quota by almost a document, and that much headroom is reserved on the shard sending it. The remaining headroom
    goes to the flows with the highest gain per byte.
    """
    headroom = list(headroom)
    flows = {(demand.shard, demand.target): demand for demand in demands}
    ranked_pairs = sorted(
        flows, key=lambda pair: (-flows[pair].gain / max(flows[pair].size, 1), pair)
    )
    quotas = dict.fromkeys(flows, 0)
    for shard, target in ranked_pairs:
        fwd = flows[shard, target]
        rev = flows.get((target, shard))
        if (
            rev
            and not quotas[shard, target]
            and fwd.most - 1 <= headroom[shard]
            and rev.most - 1 <= headroom[target]
        ):
            quotas[shard, target] = quotas[target, shard] = min(fwd.size, rev.size)
            headroom[shard] -= max(fwd.most - 1, 0)
            headroom[target] -= max(rev.most - 1, 0)
    for shard, target in ranked_pairs:
        extra_bytes = min(
            flows[shard, target].size - quotas[shard, target], headroom[target]
        )
        if quotas[shard, target] + extra_bytes >= flows[shard, target].least:
            quotas[shard, target] += extra_bytes
            headroom[target] -= extra_bytes
    return [
        (*pair, quota) for pair, quota in quotas.items() if quota >= flows[pair].least
    ]


def _select_moves_within_quota(
    moves_df: DataFrame, quotas: Sequence[tuple[int, int, int]]
) -> DataFrame:
    # Safe to broadcast: at most one row per shard pair.
    quotas_df = F.broadcast(
        moves_df.sparkSession.createDataFrame(
            quotas, "shard int, target int, quota bigint"
        )
    )
    eligible_df = moves_df.join(quotas_df, ["shard", "target"]).where(
        F.col("size") <= F.col("quota")
    )
    scored_df = materialize(
        eligible_df.withColumn("cost", F.col("size") / F.col("gain"))
    )
    cumulative_df = with_running_total(
        scored_df, ["shard", "target"], ["cost", "doc_id"], F.col("size"), "before"
    )
    return cumulative_df.where(
        F.col("before") + F.col("size") <= F.col("quota")
    ).select("doc_id", "target")
