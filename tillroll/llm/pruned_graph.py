"""Batched construction and search of a robust-pruned (Vamana) directed graph over the points of one shard.

Based on Subramanya et al., 'DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a Single Node', 2019.
Points are compared by half their squared Euclidean distance. Rows of node ids are padded with `NO_NODE`.
"""

import numpy as np

from tillroll.llm.arrays import positions_in_runs, find_runs

NO_NODE = -1
NUM_ENTRY_POINTS = 32
_POINT_BATCH_SIZE = 256
_PRUNE_BATCH_SIZE = 64


def build_graph(
    points: np.ndarray, degree: int, width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `degree` out-edges per point, and entry points from which every node is reachable.

    Points are inserted in order, in batches that double in size up to `_POINT_BATCH_SIZE`. The nodes expanded by a
    greedy search for a new point are its candidate neighbors. Pruning selects among them, and each selected neighbor
    gets a reverse edge. A node may exceed `degree` by 50% before it is pruned again.
    """
    edges = np.full((len(points), degree + degree // 2), NO_NODE, np.int32)
    # Augment the vectors so that the dot product of an `index_vectors` row and a `query_vectors` row is their distance.
    half_sq_norms = (points**2).sum(axis=1) / 2
    ones = np.ones(len(points))
    index_vectors = np.column_stack([points, half_sq_norms, ones])
    query_vectors = np.column_stack([-points, ones, half_sq_norms])
    num_inserted = 1
    while num_inserted < len(points):
        nodes = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted, _POINT_BATCH_SIZE), len(points)),
        )
        _, expanded = _greedy_search(
            index_vectors[:num_inserted],
            edges,
            np.arange(min(num_inserted, NUM_ENTRY_POINTS)),
            query_vectors[nodes],
            width,
        )
        edges[nodes, :degree] = robust_prune(points, nodes, expanded, degree, alpha)
        _add_reverse_edges(points, edges, nodes, degree, alpha)
        num_inserted += len(nodes)
    overfull_nodes = np.flatnonzero((edges[:, degree:] != NO_NODE).any(axis=1))
    edges[overfull_nodes, :degree] = robust_prune(
        points, overfull_nodes, edges[overfull_nodes], degree, alpha
    )
    return edges[:, :degree], _select_entry_points(edges[:, :degree])


def beam_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the approximate top `width` nodes by inner product for each query. All norms must be at most 1."""
    index_vectors, query_vectors = (
        np.column_stack([matrix, np.ones(len(matrix))])
        for matrix in (vectors, -queries)
    )
    batches = (
        query_vectors[start : start + _POINT_BATCH_SIZE]
        for start in range(0, len(queries), _POINT_BATCH_SIZE)
    )
    return np.concatenate(
        [
            _greedy_search(index_vectors, edges, entry_points, batch, width)[0]
            for batch in batches
        ]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` directionally diverse neighbors for each node from its row of candidates.

    Candidates are selected nearest first, skipping any that are closer to an already selected neighbor than to the
    node. A second pass fills the remaining slots with candidates that are closer by less than a factor of `alpha`.
    """
    neighbors = np.full((len(nodes), degree), NO_NODE, np.int32)
    for start in range(0, len(nodes), _PRUNE_BATCH_SIZE):
        batch = slice(start, start + _PRUNE_BATCH_SIZE)
        candidate_ids = -np.sort(-candidates[batch], axis=1)
        candidate_ids = candidate_ids[
            :, : max((candidate_ids != NO_NODE).sum(axis=1).max(), 1)
        ]
        is_invalid = (
            (candidate_ids == NO_NODE)
            | (candidate_ids == nodes[batch, None])
            | (np.diff(candidate_ids, prepend=NO_NODE) == 0)
        )
        deltas = points[candidate_ids] - points[nodes[batch], None]
        gram = deltas @ deltas.transpose(0, 2, 1)
        half_sq_norms = gram.diagonal(axis1=1, axis2=2) / 2
        dist_to_node = np.where(is_invalid, np.inf, half_sq_norms)
        dist_to_selected = np.full(candidate_ids.shape, np.inf)
        num_selected = np.zeros(len(candidate_ids), np.int64)
        for factor in (1, alpha**2):
            while True:
                eligible_dists = np.where(
                    factor * dist_to_selected > dist_to_node, dist_to_node, np.inf
                )
                nearest = eligible_dists.argmin(axis=1)
                rows = np.flatnonzero(
                    (eligible_dists[np.arange(len(nearest)), nearest] < np.inf)
                    & (num_selected < degree)
                )
                if not len(rows):
                    break
                neighbors[start + rows, num_selected[rows]] = candidate_ids[
                    rows, nearest[rows]
                ]
                num_selected[rows] += 1
                dist_to_node[rows, nearest[rows]] = np.inf
                dist_to_nearest = (
                    half_sq_norms[rows]
                    + half_sq_norms[rows, nearest[rows], None]
                    - gram[rows, nearest[rows]]
                )
                dist_to_selected[rows] = np.minimum(
                    dist_to_selected[rows], dist_to_nearest
                )
    return neighbors


def _greedy_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's final beam and all its expanded nodes. Each step expands every query's best unexpanded node.

    A node's distance is its dot product with the query. Each beam entry packs the distance's bit pattern into an
    int64, with the lowest bits replaced by the node id and an "expanded" flag, so sorting keeps all three together.
    """
    low_bits_mask = (2 << len(points).bit_length()) - 1
    empty_entry = np.iinfo(np.int64).max
    beams = np.full((len(queries), width), empty_entry)
    # The extra column is for `NO_NODE`, so padding always counts as visited.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, NO_NODE] = True
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    expanded = []
    while len(active):
        rows, columns = np.nonzero(~visited[active[:, None], candidates])
        query_ids = active[rows]
        nodes = candidates[rows, columns]
        visited[query_ids, nodes] = True
        distances = np.abs(
            np.einsum(
                "nd,nd->n", points.take(nodes, axis=0), queries.take(query_ids, axis=0)
            )
        )
        new_entries = np.full(candidates.shape, empty_entry)
        new_entries[rows, columns] = (
            distances.view(np.int64) & ~low_bits_mask | nodes << 1
        )
        beams[active] = np.sort(np.hstack([beams[active], new_entries]), axis=1)[
            :, :width
        ]

        best = (beams[active] & 1).argmin(axis=1)
        is_unexpanded = beams[active, best] & 1 == 0
        active = active[is_unexpanded]
        best = best[is_unexpanded]
        beams[active, best] |= 1
        expanded.append(np.full(len(queries), NO_NODE))
        expanded[-1][active] = (beams[active, best] & low_bits_mask) >> 1
        candidates = edges[expanded[-1][active]]
    return np.where(
        beams == empty_entry, NO_NODE, (beams & low_bits_mask) >> 1
    ), np.stack(expanded, axis=1)


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    """Add reverse edges for the new nodes in place, pruning any target whose adjacency list overflows."""
    rows, columns = np.nonzero(edges[nodes] != NO_NODE)
    order = np.argsort(edges[nodes[rows], columns], kind="stable")
    sources = nodes[rows[order]]
    targets = edges[sources, columns[order]]
    run_starts, run_lengths = find_runs(targets)
    slots = (edges[targets] != NO_NODE).sum(axis=1) + positions_in_runs(targets)

    capacity = edges.shape[1]
    unique_targets = targets[run_starts]
    extended_edges = np.pad(
        edges[unique_targets], [(0, 0), (0, run_lengths.max())], constant_values=NO_NODE
    )
    extended_edges[np.repeat(np.arange(len(run_starts)), run_lengths), slots] = sources
    overflows = extended_edges[:, capacity] != NO_NODE
    edges[unique_targets] = np.where(
        overflows[:, None], NO_NODE, extended_edges[:, :capacity]
    )
    edges[unique_targets[overflows], :degree] = robust_prune(
        points, unique_targets[overflows], extended_edges[overflows], degree, alpha
    )


def _select_entry_points(edges: np.ndarray) -> np.ndarray:
    """Return the first `NUM_ENTRY_POINTS` nodes, plus one for each subgraph that pruning left unreachable."""
    visited = np.zeros(len(edges) + 1, bool)
    visited[NO_NODE] = True
    entry_points = frontier = np.arange(min(len(edges), NUM_ENTRY_POINTS))
    while len(frontier):
        visited[frontier] = True
        neighbors = np.unique(edges[frontier])
        frontier = neighbors[~visited[neighbors]]
        if not len(frontier):
            frontier = np.flatnonzero(~visited)[:1]
            entry_points = np.append(entry_points, frontier)
    return entry_points
