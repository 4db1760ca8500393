"""A skip-chain conditional random field (CRF) that shares label evidence between distant mentions of a word.

Based on Sutton and McCallum, 'Collective Segmentation and Labeling of Distant Entities in Information Extraction',
2004. Every word is a node, connected to adjacent words by chain edges. A family is a group of words in one document
with identical or similar spelling. Each member is connected by a skip edge (a spoke) to a hub node with its own label,
which takes one edge per mention instead of one per pair. All edges of a type share one potential, and marginals are
computed by `message_passing`.

Mentions are not independent evidence, so each family gets one vote regardless of size, split among its mentions in
proportion to their squared odds of being an entity. A spoke's potential is divided by the part of its message to the
hub that exceeds that share, and a chain edge's potential is scaled down by the larger of its words' family sizes. One
informative mention therefore outweighs many uninformative ones, and repetition alone never makes a phrase an entity.
The last label is the non-entity label.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.message_passing import TOLERANCE, BeliefPropagation, Edges, softmax

UNLABELED = -1
# Bit flags stored in `sorts`: whether the word has a capital letter, and whether it is a common word.
CAPITAL, COMMON = 1, 2
# A spoke type encodes the mention's flags, whether its family's top mention has a capital, and if the spellings match.
SPOKE_TYPES = 16

# Log potential of a label that a node is known not to have.
_EXCLUDED_LOG_POTENTIAL = -30.0
_MIN_FEATURE_COUNT = 10
_GRADIENT_TOLERANCE = 1e-2
_INITIAL_AGREEMENT_WEIGHT = 7.0
_WEIGHT_STEP = 1.5
_EDGE_STEP = 0.5
_FIRST_RATE = 0.04


@dataclass(frozen=True)
class Mentions:
    """Per-word inputs to the hubs: hashed `families` and `spellings`, bit flags (`sorts`) and label `scores`."""

    families: np.ndarray
    spellings: np.ndarray
    sorts: np.ndarray
    scores: np.ndarray

    def __add__(self, other: "Mentions") -> "Mentions":
        return Mentions(
            *(
                np.concatenate(pair, axis=-1)
                for pair in zip(vars(self).values(), vars(other).values())
            )
        )

    def __getitem__(self, index: np.ndarray) -> "Mentions":
        return Mentions(*(values[..., index] for values in vars(self).values()))

    def grouped(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each mention's zero-based family index and vote share, and each family's top mention by log odds."""
        encoded = pa.array(self.families).dictionary_encode()
        family = encoded.indices.to_numpy()
        log_odds = self.scores[:-1].max(axis=0) - self.scores[-1]
        maxima = np.full(len(encoded.dictionary), -np.inf, log_odds.dtype)
        argmax = np.zeros(len(encoded.dictionary), np.int64)
        np.maximum.at(maxima, family, log_odds)
        shifted_log_odds = log_odds - maxima[family]
        top_indices = np.flatnonzero(shifted_log_odds == 0)
        argmax[family[top_indices]] = top_indices
        weights = np.exp(np.maximum(2 * shifted_log_odds, _EXCLUDED_LOG_POTENTIAL))
        return (
            family,
            weights / np.bincount(family, weights).astype(log_odds.dtype)[family],
            argmax,
        )


@dataclass(frozen=True)
class Graph:
    """Word nodes with hashed `features`, a `known` label or `UNLABELED`, and the word attributes used by `Mentions`.

    `chain` holds the two endpoints of each chain edge, and `chain_types` its type.
    """

    features: np.ndarray
    known: np.ndarray
    families: np.ndarray
    spellings: np.ndarray
    sorts: np.ndarray
    chain: np.ndarray
    chain_types: np.ndarray

    def mentions(self, scores: np.ndarray) -> Mentions:
        """Return all words as `Mentions` with the given scores."""
        return Mentions(self.families, self.spellings, self.sorts, scores)


@dataclass(frozen=True)
class Potentials:
    """A model's potentials for one graph: `nodes` (mentions first, then hubs), and the chain and spoke edges.

    The remaining fields record how these were derived from the model parameters, for computing gradients.
    """

    nodes: np.ndarray
    chain: Edges
    spokes: Edges
    chain_scales: np.ndarray
    spoke_types: np.ndarray
    spoke_shares: np.ndarray


@dataclass(frozen=True)
class RandomField:
    """CRF parameters: a `weights` column per `vocabulary` feature plus a zero column, and edge and hub potentials."""

    vocabulary: np.ndarray
    weights: np.ndarray
    chain: np.ndarray
    spokes: np.ndarray
    hub: np.ndarray

    def beliefs(
        self,
        graph: Graph,
        extra_mentions: Mentions | None = None,
        tolerance: float = TOLERANCE,
    ) -> np.ndarray:
        """Return each word's unnormalised log marginals. Any `extra_mentions` are also connected to their hubs."""
        field = self.potentials(graph, extra_mentions)
        return BeliefPropagation(
            field.nodes, [field.chain, field.spokes], tolerance
        ).values[:, : len(graph.known)]

    def potentials(
        self, graph: Graph, extra_mentions: Mentions | None = None
    ) -> Potentials:
        """Return the potentials that define a labelling's probability. They depend on the words, not the labelling."""
        mentions = graph.mentions(self._scores(self._columns(graph), graph.known))
        return self._potentials(
            graph, mentions + extra_mentions if extra_mentions else mentions
        )

    def without_skips(self) -> "RandomField":
        """Return a copy of the model with the spoke potentials zeroed, for ablating the skip edges."""
        return replace(self, spokes=np.zeros_like(self.spokes))

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Graph, np.ndarray]],
        label_count: int,
        num_chain_types: int,
        epochs: int = 20,
        l2_penalty: float = 0.1,
    ) -> "RandomField":
        """Maximise the L2-regularised likelihood of each graph's labels with AdaGrad, in two stages.

        Feature weights are trained first, so that a mention's odds reflect only its local evidence. The edge and hub
        potentials then fit the residual, using the marginals of the full field. Rare features are dropped.
        """
        features = np.concatenate(
            [np.zeros(0, np.uint64), *(graph.features.ravel() for graph, _ in batches)]
        )
        counts = pa.array(features).value_counts()
        vocabulary = counts.field("values").to_numpy()[
            counts.field("counts").to_numpy() >= _MIN_FEATURE_COUNT
        ]
        shapes = [
            (len(vocabulary) + 1,),
            (label_count, num_chain_types),
            (label_count, SPOKE_TYPES),
            (1,),
        ]
        model = cls(
            vocabulary,
            *(np.zeros((label_count, *shape), np.float32) for shape in shapes)
        )
        model.spokes[range(label_count), range(label_count)] = _INITIAL_AGREEMENT_WEIGHT
        examples = [(graph, model._columns(graph), labels) for graph, labels in batches]

        stages = [
            (model._weight_gradients, [model.weights], epochs, _WEIGHT_STEP, l2_penalty)
        ]
        stages += [
            (
                model._edge_gradients,
                [model.chain, model.spokes, model.hub],
                epochs // 5,
                _EDGE_STEP,
                0,
            )
        ]
        for (
            gradient_fn,
            parameters,
            stage_epochs,
            learning_rate,
            stage_penalty,
        ) in stages:
            # A large initial accumulator keeps rare features from taking steps as large as those of common ones.
            accumulators = [
                np.full_like(values, (learning_rate / _FIRST_RATE) ** 2)
                for values in parameters
            ]
            for example in examples * stage_epochs:
                for values, accumulator, gradient in zip(
                    parameters, accumulators, gradient_fn(*example)
                ):
                    gradient = gradient - stage_penalty / len(examples) * values
                    accumulator += gradient**2
                    values += learning_rate * gradient / np.sqrt(accumulator)
        return model

    def _columns(self, graph: Graph) -> np.ndarray:
        """Return each feature's column index in `weights`. Out-of-vocabulary features map to the zero column."""
        indices = pc.index_in(
            graph.features.ravel(), pa.array(self.vocabulary)
        ).fill_null(len(self.vocabulary))
        return indices.to_numpy().astype(np.intp).reshape(graph.features.shape)

    def _scores(self, columns: np.ndarray, known_labels: np.ndarray) -> np.ndarray:
        """Return the words' unary potentials. The last label is the zero baseline, as only differences matter."""
        scores = np.zeros((len(self.weights), len(known_labels)), self.weights.dtype)
        for score, weights in zip(scores[:-1], self.weights):
            weights.take(columns).sum(axis=0, out=score)
        labeled_indices = np.flatnonzero(known_labels != UNLABELED)
        scores[:, labeled_indices] = _EXCLUDED_LOG_POTENTIAL
        scores[known_labels[labeled_indices], labeled_indices] = 0
        return scores

    def _potentials(self, graph: Graph, mentions: Mentions) -> Potentials:
        family, shares, top_by_family = mentions.grouped()
        sizes = np.bincount(family)
        members = np.flatnonzero(sizes[family] > 1)
        hubs = len(family) + np.cumsum(sizes > 1)[family[members]] - 1
        top_mentions = top_by_family[family[members]]
        spelling_differs = (
            mentions.spellings[members] != mentions.spellings[top_mentions]
        )
        types = (
            8 * spelling_differs
            + 4 * (mentions.sorts[top_mentions] & CAPITAL)
            + mentions.sorts[members]
        )
        spokes = self.spokes.take(types, axis=2)
        messages = np.log(
            np.einsum(
                "hme,me->he",
                np.exp(spokes),
                softmax(mentions.scores.take(members, axis=1)),
            )
        )
        spokes -= ((1 - shares[members]) * messages)[:, None]

        scales = 1 / sizes[family][graph.chain].max(axis=0).astype(self.chain.dtype)
        chain = Edges(graph.chain, self.chain.take(graph.chain_types, axis=2) * scales)
        nodes = np.hstack(
            [mentions.scores, np.repeat(self.hub, np.count_nonzero(sizes > 1), axis=1)]
        )
        return Potentials(
            nodes,
            chain,
            Edges(np.stack([hubs, members]), spokes),
            scales,
            types,
            shares[members],
        )

    def _weight_gradients(
        self, graph: Graph, columns: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the observed minus expected feature counts, treating each word independently."""
        errors = self._sure(labels) - softmax(self._scores(columns, graph.known))
        gradients = np.zeros_like(self.weights)
        for gradient, error in zip(gradients[:-1], errors):
            gradient[:-1] = np.bincount(
                columns.ravel(), np.tile(error, len(columns)), len(gradient)
            )[:-1]
        return [gradients]

    def _edge_gradients(
        self, graph: Graph, columns: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the chain, spoke and hub gradients. A hub is labelled as an entity if any of its mentions is."""
        field = self._potentials(
            graph, graph.mentions(self._scores(columns, graph.known))
        )
        beliefs = BeliefPropagation(
            field.nodes, [field.chain, field.spokes], _GRADIENT_TOLERANCE
        )
        hubs, members = field.spokes.ends
        all_labels = np.append(
            labels, np.full(field.nodes.shape[1] - len(labels), len(self.hub) - 1)
        )
        np.minimum.at(all_labels, hubs, labels[members])
        one_hot = self._sure(all_labels)
        node_errors = one_hot - beliefs.marginals()
        chain_errors = (
            _edge_outer_products(one_hot, graph.chain) - beliefs.pair_marginals(0)
        ) * field.chain_scales
        # The gradient also flows through the message that each spoke's potential is divided by.
        joint = np.exp(field.spokes.potentials) * softmax(
            field.nodes.take(members, axis=1)
        )
        message_grad = (
            (1 - field.spoke_shares)
            * node_errors.take(hubs, axis=1)
            / joint.sum(axis=1)
        )[:, None]
        spoke_errors = (
            _edge_outer_products(one_hot, field.spokes.ends)
            - beliefs.pair_marginals(1)
            - message_grad * joint
        )
        return [
            _sum_by_type(chain_errors, graph.chain_types, self.chain.shape[2]),
            _sum_by_type(spoke_errors, field.spoke_types, SPOKE_TYPES),
            node_errors[:, len(labels) :].sum(axis=1, keepdims=True),
        ]

    def _sure(self, labels: np.ndarray) -> np.ndarray:
        return np.eye(len(self.hub), dtype=np.float32).take(labels, axis=1)


def _edge_outer_products(
    probabilities: np.ndarray, endpoints: np.ndarray
) -> np.ndarray:
    return probabilities.take(endpoints[0], axis=1)[:, None] * probabilities.take(
        endpoints[1], axis=1
    )


def _sum_by_type(values: np.ndarray, types: np.ndarray, num_types: int) -> np.ndarray:
    return values @ (types[:, None] == np.arange(num_types)).astype(values.dtype)
