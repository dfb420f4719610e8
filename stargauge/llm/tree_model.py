"""A tree-structured conditional random field that classifies each node as boilerplate (0) or content (1).

A node's unary potential is linear in its features. An edge's pairwise potential depends on the parent and child states
and on the child's kind. On a tree, one upward and one downward pass of sum-product message passing give exact
marginals. Each pass is vectorized over all nodes at the same depth, across many pages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stargauge.llm.boosting import sigmoid
from stargauge.llm.dom import Forest
from stargauge.llm.dom_features import Features

Matrix = np.ndarray | Features

UNLABELLED = -1

# Log odds large enough to clamp a node to its label.
HARD_LABEL_CONFIDENCE = 1e3

_COUPLING_LEEWAY = 0.2


@dataclass(frozen=True)
class TreeModel:
    """Feature ``weights`` and pairwise log potentials (``couplings``) indexed by child kind, parent state, child state."""

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(
        self,
        forest: Forest,
        features: Matrix,
        labels: np.ndarray | None = None,
        confidence: float = HARD_LABEL_CONFIDENCE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's content probability given any labels, both marginal and conditional on each parent state.

        A label adds ``confidence`` to the log odds of its state. With low confidence, a label that contradicts strong
        evidence is treated as label noise.
        """
        log_odds = features @ self.weights
        if labels is not None:
            log_odds = log_odds + np.where(
                labels == UNLABELLED, 0, confidence * (2 * labels - 1)
            )

        p_given_parent = np.zeros((len(log_odds), 2))
        for level in reversed(forest.levels):
            couplings = self.couplings[forest.kind[level]]
            boilerplate_score = couplings[:, :, 0]
            content_score = couplings[:, :, 1] + log_odds[level, None]
            messages = np.logaddexp(boilerplate_score, content_score)
            np.add.at(log_odds, forest.parent[level], messages[:, 1] - messages[:, 0])
            p_given_parent[level] = np.exp(content_score - messages)

        # Each root's belief now includes the evidence from its whole tree. The downward message is that belief
        # excluding the child's upward message, which ``p_given_parent`` has already divided out.
        p_content = sigmoid(log_odds)
        for level in forest.levels:
            p_parent = p_content[forest.parent[level]]
            p_content[level] = (1 - p_parent) * p_given_parent[
                level, 0
            ] + p_parent * p_given_parent[level, 1]
        return p_content, p_given_parent

    def trained(
        self,
        forest: Forest,
        features: Matrix,
        labels: np.ndarray,
        confidence: float,
        prior_std: np.ndarray,
        bounds: tuple[np.ndarray, np.ndarray],
        steps: int = 60,
    ) -> TreeModel:
        """Return the maximum a posteriori model for the labels, with a Gaussian prior centred on this model.

        ``prior_std`` is the prior's standard deviation for each weight, and ``bounds`` are its lower and upper limits.
        Unlabelled nodes are marginalized out. Optimization uses Rprop, which follows the sign of the gradient and
        increases the step size while that sign is unchanged.
        """
        prior_mean = np.concatenate([self.weights, self.couplings.ravel()])
        prior_precision = (
            np.append(prior_std, np.full(self.couplings.size, _COUPLING_LEEWAY)) ** -2
        )
        model = self
        params = prior_mean
        step_sizes = np.full(len(prior_mean), 0.1)
        last_signs = np.zeros(len(prior_mean))
        for _ in range(steps):
            signs = np.sign(
                model.gradient(forest, features, labels, confidence)
                - prior_precision * (params - prior_mean)
            )
            sign_product = signs * last_signs
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
                1,
            )
            last_signs = np.where(sign_product < 0, 0, signs)
            params = params + step_sizes * last_signs
            weights, couplings = np.split(params, [len(self.weights)])
            model = TreeModel(
                weights.clip(*bounds, out=weights),
                couplings.reshape(self.couplings.shape),
            )
        return model

    def gradient(
        self,
        forest: Forest,
        features: Matrix,
        labels: np.ndarray,
        confidence: float = HARD_LABEL_CONFIDENCE,
    ) -> np.ndarray:
        """Return the gradient of the labels' log likelihood with respect to the weights, followed by the couplings."""
        clamped, unclamped = (
            self.marginals(forest, features, evidence, confidence)
            for evidence in (labels, None)
        )
        return self._expected_counts(
            forest, features, *clamped
        ) - self._expected_counts(forest, features, *unclamped)

    def _expected_counts(
        self,
        forest: Forest,
        features: Matrix,
        p_content: np.ndarray,
        p_given_parent: np.ndarray,
    ) -> np.ndarray:
        children = np.flatnonzero(forest.parent >= 0)
        p_parent = p_content[forest.parent[children]]
        p_child = p_given_parent[children]
        joint = np.stack([1 - p_parent, p_parent], axis=1)[:, :, None] * np.stack(
            [1 - p_child, p_child], axis=2
        )
        edge_counts = [
            np.bincount(forest.kind[children], probs, len(self.couplings))
            for probs in joint.reshape(-1, 4).T
        ]
        return np.concatenate(
            [p_content @ features, np.column_stack(edge_counts).ravel()]
        )
