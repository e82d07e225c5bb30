"""A tree-structured conditional random field, with exact marginals by sum-product message passing.

Each node's state is scored by its feature weights. A pairwise potential, selected by the child's
edge kind, links its state to its parent's. Inference is vectorised across trees, level by level.
"""

from dataclasses import dataclass

import numpy as np

from airtally.llm.batches import lengths_to_offsets


class Forest:
    """A batch of trees, stored as per-node `parent`, `depth`, edge `kind` and `features` arrays.

    A root is its own parent. `features` has one row per feature template, holding each node's
    feature index.
    """

    def __init__(
        self,
        parent: np.ndarray,
        depth: np.ndarray,
        kind: np.ndarray,
        features: np.ndarray,
    ):
        self.parent = parent
        self.kind = kind
        self.features = features
        by_depth = depth.argsort(kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, lengths_to_offsets(np.bincount(depth))[1:-1]
        )


@dataclass(frozen=True)
class TreeModel:
    """Log-potentials: `unary[feature, state]` and `pairwise[kind, parent state, child state]`."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return node marginals P(state) and edge marginals P(parent state, state), zero for roots."""
        potentials = np.exp(self.pairwise)
        inside_scores = sum(
            self.unary.take(feature_ids, axis=0) for feature_ids in forest.features
        )
        edge_probs = np.zeros((len(inside_scores), *potentials.shape[1:]))
        for nodes in reversed(forest.levels):
            joint = (
                potentials[forest.kind[nodes]]
                * _softmax(inside_scores[nodes])[:, None, :]
            )
            message = joint.sum(axis=2)
            edge_probs[nodes] = joint / message[:, :, None]
            np.add.at(inside_scores, forest.parent[nodes], np.log(message))
        node_probs = np.empty_like(inside_scores)
        node_probs[forest.roots] = _softmax(inside_scores[forest.roots])
        for nodes in forest.levels:
            edge_probs[nodes] *= node_probs[forest.parent[nodes], :, None]
            node_probs[nodes] = edge_probs[nodes].sum(axis=1)
        return node_probs, edge_probs

    def gradient(self, forest: Forest, labels: np.ndarray) -> "TreeModel":
        """Return the gradient of the labels' log-likelihood: observed minus expected counts."""
        node_residuals, edge_residuals = self.marginals(forest)
        children = np.flatnonzero(forest.parent != np.arange(len(labels)))
        node_residuals[np.arange(len(labels)), labels] -= 1
        edge_residuals[children, labels[forest.parent[children]], labels[children]] -= 1
        unary = [
            sum(
                np.bincount(feature_ids, residuals, len(self.unary))
                for feature_ids in forest.features
            )
            for residuals in np.ascontiguousarray(node_residuals.T)
        ]
        pairwise = [
            edge_residuals[forest.kind == kind].sum(axis=0)
            for kind in range(len(self.pairwise))
        ]
        return TreeModel(-np.array(unary).T, -np.array(pairwise))


def fit_tree_model(
    examples: list[tuple[Forest, np.ndarray]],
    initial_model: TreeModel,
    epochs: int = 20,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.02,
) -> TreeModel:
    """Maximise the L2-regularised log-likelihood with AdaGrad, one labelled forest per step."""
    model = TreeModel(initial_model.unary.copy(), initial_model.pairwise.copy())
    params = model.unary, model.pairwise
    grad_sq_sums = [np.ones_like(param) for param in params]
    for _ in range(epochs):
        for forest, labels in examples:
            gradient = model.gradient(forest, labels)
            for param, grad_sq_sum, grad in zip(
                params, grad_sq_sums, (gradient.unary, gradient.pairwise)
            ):
                grad = (grad - l2_penalty * param).clip(-5, 5)
                grad_sq_sum += grad**2
                param += learning_rate * grad / np.sqrt(grad_sq_sum)
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
