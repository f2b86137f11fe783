"""A conditional random field (CRF) over an arbitrary token graph, with inference by loopy belief propagation."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

HIDDEN = -1
_INFERENCE_ITERATIONS = 6
_OBSERVED_LABEL_SCORE = 40.0
_EPOCHS = 60
_STEP = 0.5
_MOMENTUM = 0.8
_DECAY = 0.02
_MIN_COUNT = 12
_MIN_PURITY = 0.95
_COMMON_SHARE = 0.05


class Graph(NamedTuple):
    """Typed edges and nodes with hashed ``features`` (one row per type) and an ``observed`` label or ``HIDDEN``."""

    features: np.ndarray
    observed: np.ndarray
    earlier: np.ndarray
    later: np.ndarray
    edge_types: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -_OBSERVED_LABEL_SCORE))
    return exp_scores / exp_scores.sum(axis=0)


def _sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the columns of ``values`` grouped by ``index``."""
    return np.stack([np.bincount(index, row, size) for row in values]).astype(
        np.float32
    )


def _select_informative_features(
    features: np.ndarray, targets: np.ndarray, n_labels: int
) -> np.ndarray:
    """Select features that are frequent or almost always occur with one label. The rest would only fit noise."""
    unique_features, inverse = np.unique(features, return_inverse=True)
    label_counts = np.bincount(
        (inverse * n_labels + targets).ravel(),
        minlength=len(unique_features) * n_labels,
    ).reshape(-1, n_labels)
    counts = label_counts.sum(axis=1)
    is_pure = (counts >= _MIN_COUNT) & (
        label_counts.max(axis=1) >= _MIN_PURITY * counts
    )
    return unique_features[is_pure | (counts >= _COMMON_SHARE * len(targets))]


@dataclass(frozen=True)
class Field:
    """CRF log potentials: unary ``weights`` by label and feature, pairwise ``couplings`` by label pair and edge type.

    ``known`` holds the sorted feature hashes. Unknown features map to an extra weight column that is always zero.
    """

    known: np.ndarray
    weights: np.ndarray
    couplings: np.ndarray

    @classmethod
    def fit(
        cls, graph: Graph, targets: np.ndarray, n_labels: int, n_edge_types: int
    ) -> "Field":
        """Maximise the likelihood of ``targets`` with Adam, using expectations from belief propagation.

        Pairwise potentials are constrained to only penalise disagreement. Rewarding agreement would let repeats of
        any sufficiently frequent word reinforce each other until they were labelled as an entity.
        """
        known_features = _select_informative_features(graph.features, targets, n_labels)
        shapes = (n_labels, len(known_features) + 1), (n_labels, n_labels, n_edge_types)
        model = cls(known_features, *(np.zeros(shape, np.float32) for shape in shapes))
        feature_indices = model._columns(graph)
        one_hot = np.eye(n_labels, dtype=np.float32)[:, targets]
        one_hot_pairs = one_hot[:, None, graph.earlier] * one_hot[None, :, graph.later]
        first_moments, second_moments = (
            [np.zeros(shape) for shape in shapes] for _ in range(2)
        )
        for epoch in range(_EPOCHS):
            beliefs, cavities = model._propagate(graph, feature_indices)
            src_cavities, dst_cavities = np.split(cavities, 2, axis=1)
            pair_beliefs = (
                src_cavities[:, None]
                * np.exp(model.couplings).take(graph.edge_types, axis=2)
                * dst_cavities[None, :]
            )
            pair_errors = (
                one_hot_pairs - pair_beliefs / pair_beliefs.sum(axis=(0, 1))
            ).reshape(n_labels * n_labels, -1)
            node_errors = (one_hot - beliefs).astype(np.float64)
            gradients = (
                sum(
                    _sum_by(row, node_errors, len(known_features) + 1)
                    for row in feature_indices
                ),
                _sum_by(graph.edge_types, pair_errors, n_edge_types).reshape(shapes[1]),
            )
            learning_rate = _STEP * min(1, 2 - 2 * epoch / _EPOCHS)
            for params, gradient, m, v in zip(
                (model.weights, model.couplings),
                gradients,
                first_moments,
                second_moments,
            ):
                gradient -= _DECAY * params
                m += (1 - _MOMENTUM) * (gradient - m)
                v += (1 - _MOMENTUM) * (gradient**2 - v)
                params += learning_rate * m / np.sqrt(v + 1)
            model.weights[:, -1] = 0
            model.couplings[:] = np.minimum(model.couplings, 0) * (
                1 - np.eye(n_labels)[..., None]
            )
        return model

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label (rows) at each node (columns)."""
        return self._propagate(graph, self._columns(graph))[0]

    def _columns(self, graph: Graph) -> np.ndarray:
        indices = np.searchsorted(self.known, graph.features)
        return np.where(
            np.append(self.known, np.uint64(0))[indices] == graph.features,
            indices,
            len(self.known),
        )

    def _propagate(
        self, graph: Graph, feature_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return node beliefs and, for both ends of each edge, cavity beliefs that exclude that edge's message."""
        unary_scores = sum(self.weights.take(row, axis=1) for row in feature_indices)
        observed_nodes = np.flatnonzero(graph.observed != HIDDEN)
        unary_scores[graph.observed[observed_nodes], observed_nodes] += (
            100 * _OBSERVED_LABEL_SCORE
        )
        senders = np.concatenate([graph.earlier, graph.later])
        receivers = np.concatenate([graph.later, graph.earlier])
        forward = np.exp(self.couplings).take(graph.edge_types, axis=2)
        potentials = np.concatenate([forward, forward.transpose(1, 0, 2)], axis=2)
        scores = unary_scores
        messages = np.zeros((len(unary_scores), len(senders)), np.float32)
        for _ in range(_INFERENCE_ITERATIONS):
            cavities = _softmax(
                scores.take(senders, axis=1)
                - np.roll(messages, len(graph.earlier), axis=1)
            )
            messages = np.log(np.einsum("ae,abe->be", cavities, potentials))
            scores = unary_scores + _sum_by(receivers, messages, unary_scores.shape[1])
        return _softmax(scores), cavities
