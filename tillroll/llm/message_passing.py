"""Loopy belief propagation (sum-product) on a pairwise Markov random field.

The result is exact for acyclic graphs. Arrays have one row per label and one column per node or edge. Potentials,
messages and beliefs are in log space.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A node resends its messages once any of its label probabilities has changed by at least this much.
TOLERANCE = 5e-5
# After the first few, each reversal of a message's direction shrinks its steps by this factor. Without damping, beliefs
# can oscillate around a cycle. With it every message converges, since its potential bounds how far it can move one way.
_DAMPING, _FREE_TURNS = 0.8, 4
_MIN_EXPONENT = -40.0


@dataclass(frozen=True)
class Edges:
    """The two endpoints (`ends`) of each edge, and its log `potentials` indexed by first and second endpoint label."""

    ends: np.ndarray
    potentials: np.ndarray


class BeliefPropagation:
    """Runs message passing until the node probabilities converge, then exposes the marginals."""

    def __init__(
        self,
        node_potentials: np.ndarray,
        edge_sets: Sequence[Edges],
        tolerance: float = TOLERANCE,
    ):
        self.values = node_potentials.copy()
        self._both_ways = [_Messages.both_ways(edges) for edges in edge_sets]
        directions = [
            (forward, reverse)
            for pair in self._both_ways
            for forward, reverse in (pair, pair[::-1])
        ]
        last_sent = softmax(node_potentials)
        pending = np.ones((len(directions), node_potentials.shape[1]), bool)
        while pending.any():
            for senders, (messages, reverse) in zip(pending, directions):
                edges = np.flatnonzero(senders[reverse.receivers])
                senders[:] = False
                cavities = reverse.left_out_of(self.values, edges)
                receivers = messages.update(edges, cavities, self.values)
                probs = softmax(self.values.take(receivers, axis=1))
                changed = np.flatnonzero(
                    np.abs(probs - last_sent.take(receivers, axis=1)).max(axis=0)
                    >= tolerance
                )
                last_sent[:, receivers[changed]], pending[:, receivers[changed]] = (
                    probs.take(changed, axis=1),
                    True,
                )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return softmax(self.values)

    def pair_marginals(self, edge_set_index: int) -> np.ndarray:
        """Return the joint probability of each pair of endpoint labels, for every edge in the given set."""
        to_first, to_second = self._both_ways[edge_set_index]
        edges = np.arange(len(to_first.receivers))
        first = to_first.left_out_of(self.values, edges)
        second = to_second.left_out_of(self.values, edges)
        weights = first[:, None] * to_first.factors * second
        return weights / weights.sum(axis=(0, 1))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Normalize each column of log scores into probabilities."""
    scaled = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_EXPONENT))
    return scaled / scaled.sum(axis=0)


class _Messages:
    """The messages sent in one direction along an edge set. `factors` is indexed by receiver, then sender label."""

    def __init__(self, receivers: np.ndarray, factors: np.ndarray):
        self.receivers, self.factors = receivers, factors
        self.values, self.last_steps = np.zeros((2, *factors.shape[1:]), factors.dtype)
        self.turns = np.zeros(len(receivers), factors.dtype)

    @classmethod
    def both_ways(cls, edges: Edges) -> tuple["_Messages", "_Messages"]:
        factors = np.exp(edges.potentials)
        return cls(edges.ends[0], factors), cls(
            edges.ends[1], factors.transpose(1, 0, 2)
        )

    def left_out_of(self, beliefs: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Return the cavity distribution of each edge's receiver: its probabilities excluding that edge's message."""
        return softmax(
            beliefs.take(_select_edge_values(self.receivers, edges), axis=1)
            - _select_edge_values(self.values, edges)
        )

    def update(
        self, edges: np.ndarray, cavities: np.ndarray, beliefs: np.ndarray
    ) -> np.ndarray:
        """Update messages from the senders' cavity distributions, add the deltas to `beliefs`, and return receivers."""
        targets = np.log(
            np.einsum("rse,se->re", _select_edge_values(self.factors, edges), cavities)
        )
        steps = targets - targets[-1] - _select_edge_values(self.values, edges)
        sign_flips = np.flatnonzero(
            (steps * _select_edge_values(self.last_steps, edges)).min(axis=0) < 0
        )
        self.turns[edges[sign_flips]] += 1
        damped = np.flatnonzero(_select_edge_values(self.turns, edges) > _FREE_TURNS)
        steps[:, damped] *= _DAMPING ** (self.turns[edges[damped]] - _FREE_TURNS)
        receivers = _select_edge_values(self.receivers, edges)
        index = slice(None) if len(edges) == len(self.turns) else edges
        for belief, message, last_step, step in zip(
            beliefs[:-1], self.values, self.last_steps, steps
        ):
            np.add.at(belief, receivers, step)
            message[index] += step
            last_step[index] = step
        return receivers


def _select_edge_values(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Select the values for the given distinct edge indices, avoiding a copy when all edges are selected."""
    return values if len(edges) == values.shape[-1] else values[..., edges]
