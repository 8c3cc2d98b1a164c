"""A tree-structured conditional random field, with exact marginals by sum-product message passing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NUM_FEATURES = 1 << 17
# A frame is an element that contains both the main content and other elements.
BOILERPLATE, CONTENT, FRAME = STATES = range(3)


@dataclass(frozen=True)
class Forest:
    """A batch of trees stored as flat arrays. ``levels`` groups the nodes by depth, roots first.

    Node ``feature_nodes[i]`` has the feature ``features[i]``.
    """

    parent: np.ndarray
    levels: list[np.ndarray]
    is_text: np.ndarray
    feature_nodes: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials, indexed by (state, feature) and by (child type, parent state, child state)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Forest, np.ndarray]],
        epochs: int = 8,
        learning_rate: float = 0.4,
    ) -> TreeModel:
        """Train with AdaGrad to maximise the conditional likelihood of each forest's labelled states."""
        model = cls(
            np.zeros((len(STATES), NUM_FEATURES)),
            np.zeros((2, len(STATES), len(STATES))),
        )
        parameters = (model.node_weights, model.edge_weights)
        # Initialise the squared-gradient accumulators above zero to damp updates to rare features.
        accumulators = [np.ones_like(weights) for weights in parameters]
        for _ in range(epochs):
            for forest, labels in batches:
                for weights, accumulator, grad in zip(
                    parameters, accumulators, model.gradient(forest, labels)
                ):
                    nonzero = np.nonzero(grad)
                    accumulator[nonzero] += grad[nonzero] ** 2
                    weights[nonzero] += (
                        learning_rate * grad[nonzero] / np.sqrt(accumulator[nonzero])
                    )
        return model

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and its pairwise (parent state, node state) marginals."""
        num_nodes = len(forest.parent)
        state_scores = [
            np.bincount(forest.feature_nodes, row[forest.features], num_nodes)
            for row in self.node_weights
        ]
        belief = np.stack(state_scores, axis=1)
        pairwise = self.edge_weights[forest.is_text.astype(int)]
        # Upward pass: marginalise out each node's state, and store P(node state | parent state).
        for level in forest.levels[:0:-1]:
            scores = pairwise[level] + belief[level, None, :]
            message = _logsumexp(scores)
            pairwise[level] = np.exp(scores - message)
            np.add.at(belief, forest.parent[level], message[..., 0])
        roots = forest.levels[0]
        belief[roots], pairwise[roots] = (
            np.exp(belief[roots] - _logsumexp(belief[roots])),
            0,
        )
        # Downward pass: multiply by the parent's marginal to include evidence from the rest of the tree.
        for level in forest.levels[1:]:
            pairwise[level] *= belief[forest.parent[level], :, None]
            belief[level] = pairwise[level].sum(axis=1)
        return belief, pairwise

    def gradient(
        self, forest: Forest, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the log likelihood of ``labels``: observed minus expected counts."""
        belief, pairwise = self.marginals(forest)
        residuals = (np.eye(len(STATES))[labels] - belief).T
        node_grads = [
            np.bincount(forest.features, row[forest.feature_nodes], NUM_FEATURES)
            for row in residuals
        ]
        children = np.flatnonzero(forest.parent >= 0)
        pairwise[children, labels[forest.parent[children]], labels[children]] -= 1
        return np.stack(node_grads), -np.stack(
            [
                pairwise[~forest.is_text].sum(axis=0),
                pairwise[forest.is_text].sum(axis=0),
            ]
        )


def _logsumexp(scores: np.ndarray) -> np.ndarray:
    max_score = scores.max(axis=-1, keepdims=True)
    return max_score + np.log(np.exp(scores - max_score).sum(axis=-1, keepdims=True))
