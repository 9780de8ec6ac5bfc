"""A conditional random field over an arbitrary token graph, using loopy belief propagation.

Arrays are indexed by label on the first axis and by token or message on the last.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

_TOLERANCE, _UNDAMPED_MOVES = 0.02, 60


@dataclass(frozen=True)
class TokenGraph:
    """A token graph with hashed ``features`` (one row per template) and ``edges`` by edge type.

    Each edge type is a two-row array of the earlier and the later token indices. A token appears
    at most once in each row.
    """

    features: np.ndarray
    edges: tuple[np.ndarray, ...]


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with ``weights`` per label and feature, and ``potentials`` per edge type and label pair.

    The last column of the weights is zero and is used for all unknown features.
    """

    features: pd.Index
    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label at each token."""
        beliefs, _ = propagate_beliefs(
            self._scores(self._columns(graph)), graph.edges, self.potentials
        )
        return _softmax(beliefs)

    @classmethod
    def fit(
        cls,
        graph: TokenGraph,
        labels: np.ndarray,
        label_count: int,
        features: np.ndarray,
        epochs: int = 70,
        l2_penalty: float = 0.1,
        l1_penalty: float = 1.0,
    ) -> SkipChainCRF:
        """Maximise the regularised likelihood of the labels with Adam, using only ``features``.

        The gradient is the observed minus the expected feature counts, with propagated beliefs
        approximating the exact marginals. In addition to ``l2_penalty``, a smoothed ``l1_penalty``
        shrinks spurious weights to zero; otherwise they would accumulate along a chain of many
        mentions and outweigh a real signal.
        """
        weights = np.zeros((label_count, len(features) + 1), np.float32)
        potentials = np.zeros((len(graph.edges), label_count, label_count), np.float32)
        model = cls(pd.Index(features), weights, potentials)
        columns = model._columns(graph)
        one_hot = np.eye(label_count, dtype=np.float32)[:, labels]
        moments = [np.zeros((2, *param.shape)) for param in (weights, potentials)]
        for epoch in range(1, epochs + 1):
            beliefs, messages = propagate_beliefs(
                model._scores(columns), graph.edges, potentials
            )
            errors = np.tile(one_hot - _softmax(beliefs), len(columns))
            weight_grad = np.array(
                [np.bincount(columns.ravel(), e, len(weights.T)) for e in errors]
            )
            weight_grad[:, -1] = 0
            potential_grad = np.zeros(potentials.shape)
            for edge_type, (earlier, later) in enumerate(graph.edges):
                factor, (forward, backward) = (
                    np.exp(potentials[edge_type]),
                    messages[edge_type],
                )
                left = _softmax(beliefs[:, earlier] - backward)
                right = _softmax(beliefs[:, later] - forward)
                expected = factor * (
                    (left / np.sum(left * (factor @ right), axis=0)) @ right.T
                )
                potential_grad[edge_type] = (
                    one_hot[:, earlier] @ one_hot[:, later].T - expected
                )
            for param, likelihood_grad, moment in zip(
                (weights, potentials), (weight_grad, potential_grad), moments
            ):
                gradient = (
                    likelihood_grad
                    - l2_penalty * param
                    - l1_penalty * np.tanh(10 * param)
                )
                moment += 0.2 * (np.stack([gradient, gradient**2]) - moment)
                param += (
                    0.4
                    * (1 - epoch / (epochs + 1))
                    * moment[0]
                    / (np.sqrt(moment[1]) + 0.1)
                )
        return model

    def _columns(self, graph: TokenGraph) -> np.ndarray:
        indices = self.features.get_indexer(graph.features.ravel()).reshape(
            graph.features.shape
        )
        return np.where(indices < 0, len(self.features), indices)

    def _scores(self, columns: np.ndarray) -> np.ndarray:
        return np.array([weights.take(columns).sum(axis=0) for weights in self.weights])


def propagate_beliefs(
    scores: np.ndarray, edges: tuple[np.ndarray, ...], potentials: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run sum-product message passing.

    Returns the log beliefs, and the forward and backward messages of each edge type.

    A token only resends messages after its belief changes, so converged parts of the graph are
    skipped, and a document's result does not depend on the other documents in the graph.

    Iteration continues until all messages converge, regardless of propagation distance. Cycles can
    make messages oscillate indefinitely, so a message that keeps changing is increasingly damped.
    """
    beliefs = scores.copy()
    changed = np.ones(scores.shape[1], bool)
    messages = [
        np.zeros((2, len(scores), pairs.shape[1]), scores.dtype) for pairs in edges
    ]
    update_counts = [np.zeros(pairs.shape, scores.dtype) for pairs in edges]
    while changed.any():
        is_active = changed
        changed = np.zeros_like(changed)
        for pairs, factor, edge_messages, counts in zip(
            edges, np.exp(potentials), messages, update_counts
        ):
            directions = zip(
                pairs, pairs[::-1], (factor.T, factor), edge_messages, counts
            )
            for source, target, matrix, outgoing, count in directions:
                active_edges = np.flatnonzero(is_active[source])
                incoming = edge_messages.take(active_edges, axis=2).sum(
                    axis=0
                ) - outgoing.take(active_edges, axis=1)
                update = np.log(
                    matrix
                    @ _softmax(beliefs.take(source[active_edges], axis=1) - incoming)
                )
                update -= update[0] + outgoing.take(active_edges, axis=1)
                update *= _UNDAMPED_MOVES / np.maximum(
                    count[active_edges], _UNDAMPED_MOVES
                )
                unconverged = np.flatnonzero(np.abs(update).max(axis=0) > _TOLERANCE)
                active_edges, receivers = (
                    active_edges[unconverged],
                    target[active_edges[unconverged]],
                )
                for label, delta in enumerate(update.take(unconverged, axis=1)):
                    outgoing[label][active_edges] += delta
                    beliefs[label][receivers] += delta
                changed[receivers] = True
                count[active_edges] += 1
    return beliefs, messages


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
