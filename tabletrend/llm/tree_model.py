"""A tree-structured conditional random field, with exact inference by sum-product message passing.

Each node has one potential per state, and each edge has one per (parent state, child state) pair. Both are
log-linear in the node's features. Message passing is vectorised over all nodes at the same depth, across many trees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tabletrend.llm.arrays import runs

# Clip log potentials and log odds to this range so that products don't overflow or underflow float32.
_SCORE_LIMIT = 20


class Forest:
    """Trees with nodes numbered in document order, defined by each node's parent (-1 for a root) and depth."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        self.roots = np.maximum.accumulate(
            np.where(parent < 0, np.arange(len(parent)), 0)
        )
        depth_order = np.argsort(depth, kind="stable")
        # For each level below the roots: its nodes, and the start index of each sibling group among them.
        self.levels = [
            (nodes, runs(parent[nodes])[0])
            for nodes in np.split(depth_order, runs(depth[depth_order])[0])[2:]
        ]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.int64)
        for nodes, sibling_starts in reversed(self.levels):
            sums[self.parent[nodes[sibling_starts]]] += np.add.reduceat(
                sums[nodes], sibling_starts
            )
        return sums


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(scores - scores.max(axis=0), -2 * _SCORE_LIMIT))
    return weights / weights.sum(axis=0)


@dataclass(frozen=True)
class TreeModel:
    """CRF feature weights: ``node`` is indexed by state, and ``edge`` by parent state and child state."""

    node: np.ndarray
    edge: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal probabilities over its states and over (parent state, node state) pairs."""
        inside_scores = (self.node.astype(features.dtype) @ features.T).astype(
            np.float64
        )
        pairwise = np.exp(
            np.tensordot(self.edge.astype(features.dtype), features.T, 1).clip(
                -_SCORE_LIMIT, _SCORE_LIMIT
            )
        )
        conditionals = []
        for nodes, sibling_starts in reversed(forest.levels):
            joint = pairwise.take(nodes, axis=2) * _softmax(
                inside_scores.take(nodes, axis=1)
            ).astype(pairwise.dtype)
            upward_messages = joint.sum(axis=1)
            inside_scores[:, forest.parent[nodes[sibling_starts]]] += np.add.reduceat(
                np.log(upward_messages), sibling_starts, axis=1
            )
            conditionals.append(joint / upward_messages[:, None])
        beliefs = _softmax(inside_scores).astype(pairwise.dtype)
        pairwise = np.zeros_like(pairwise)
        for nodes, _ in forest.levels:
            edge_marginals = (
                beliefs.take(forest.parent[nodes], axis=1)[:, None] * conditionals.pop()
            )
            pairwise[:, :, nodes], beliefs[:, nodes] = (
                edge_marginals,
                edge_marginals.sum(axis=0),
            )
        return beliefs, pairwise

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        labels: np.ndarray,
        num_states: int,
        num_steps: int = 150,
    ) -> TreeModel:
        """Maximise the likelihood of ``labels`` under a standard normal prior on the weights, using Adam."""
        one_hot = np.eye(num_states, dtype=features.dtype)[:, labels]
        observed = np.vstack(
            [
                one_hot[None],
                one_hot[:, None, forest.parent] * one_hot * (forest.parent >= 0),
            ]
        )
        weights = np.zeros((1 + num_states, num_states, features.shape[1]))
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step in range(1, num_steps + 1):
            beliefs, pairwise = cls(weights[0], weights[1:]).marginals(forest, features)
            gradient = (
                np.tensordot(
                    observed - np.vstack([beliefs[None], pairwise]), features, 1
                )
                - weights
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.95 * second_moment + 0.05 * gradient**2
            learning_rate = 0.3 * min(1, 2 * (1 - step / num_steps) + 0.02)
            weights += (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
            )
        return cls(weights[0], weights[1:])
