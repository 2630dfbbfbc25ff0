"""Tree-structured conditional random field (CRF) with binary states and exact sum-product inference.

The score of a labelling is the sum of per-node log-potentials, each depending on the node's state, its
parent's state and its features. Message passing is vectorized across all trees in a batch, one level at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wavefold.llm.arrays import run_offsets

# Approximate variance of a node's state under a fitted model. Only affects convergence speed.
_TYPICAL_VARIANCE = 0.02


@dataclass(frozen=True)
class Trees:
    """A batch of trees stored as per-node arrays. Roots have depth 0 and a virtual parent fixed in state 1."""

    parent: np.ndarray
    depth: np.ndarray
    features: np.ndarray
    """The indices of each node's feature values."""
    n_feature_values: int

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, roots first."""
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, run_offsets(self.depth[order])[1:-1])


@dataclass(frozen=True)
class TreeCrf:
    """CRF whose log-potentials sum ``weights[feature value, parent state, node state]`` over a node's features."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        trees: Trees,
        states: np.ndarray,
        penalty: float = 3.0,
        max_iterations: int = 80,
    ) -> TreeCrf:
        """Maximize the log-likelihood of ``states`` with L2 regularization ``penalty / 2 * ||weights||^2``."""
        parent_states = np.where(trees.depth == 0, 1, states[trees.parent])
        observed = np.eye(4)[2 * parent_states + states].reshape(-1, 2, 2)
        # Many nodes have identical features and few feature values occur, so the deduplicated design matrix is small.
        patterns, pattern_ids = np.unique(trees.features, axis=0, return_inverse=True)
        active_features, columns = np.unique(patterns, return_inverse=True)
        design = np.zeros((len(patterns), len(active_features)), np.float32)
        np.put_along_axis(design, columns.reshape(patterns.shape), 1, axis=1)
        # Whitening the features lets a first-order method converge in a few dozen iterations.
        co_occurrences = (
            design.T * np.bincount(pattern_ids).astype(np.float32)
        ) @ design
        moments = _TYPICAL_VARIANCE * co_occurrences.astype(
            np.float64
        ) + penalty * np.eye(len(active_features))
        whitening = np.linalg.inv(np.linalg.cholesky(moments)).T

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = whitening @ params.reshape(-1, 4)
            potentials = (
                (design @ weights.astype(np.float32))
                .astype(np.float64)[pattern_ids]
                .reshape(-1, 2, 2)
            )
            expected, log_partition = sum_product(trees, potentials)
            residuals = [
                np.bincount(pattern_ids, diff, len(patterns))
                for diff in (expected - observed).reshape(-1, 4).T
            ]
            gradient = (np.array(residuals, np.float32) @ design).T + penalty * weights
            loss = (
                log_partition
                - np.vdot(observed, potentials)
                + penalty / 2 * np.vdot(weights, weights)
            )
            return loss, (whitening.T @ gradient).ravel()

        weights = np.zeros((trees.n_feature_values, 4))
        weights[active_features] = whitening @ _minimize(
            compute_loss_and_gradient,
            np.zeros(4 * len(active_features)),
            max_iterations,
        ).reshape(-1, 4)
        return cls(weights.reshape(-1, 2, 2))

    def marginals(self, trees: Trees) -> np.ndarray:
        """Return each node's marginal probability of state 1."""
        potentials = sum(self.weights[values] for values in trees.features.T)
        return sum_product(trees, potentials)[0][:, :, 1].sum(axis=1)


def sum_product(trees: Trees, potentials: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the pairwise marginals ``[node, parent state, node state]`` and the total log partition function."""
    roots, *lower_levels = trees.levels
    child_messages = np.zeros((len(potentials), 2))
    beliefs = np.empty_like(potentials)

    def compute_upward_messages(nodes: np.ndarray) -> np.ndarray:
        subtree_scores = potentials[nodes] + child_messages[nodes, None, :]
        message = np.logaddexp(subtree_scores[:, :, 0], subtree_scores[:, :, 1])
        # Store P(node state | parent state) for now. The downward pass converts it to a joint probability.
        beliefs[nodes] = np.exp(subtree_scores - message[:, :, None])
        return message

    for nodes in reversed(lower_levels):
        for state, message in enumerate(compute_upward_messages(nodes).T):
            np.add.at(child_messages[:, state], trees.parent[nodes], message)
    log_partition = compute_upward_messages(roots)[:, 1].sum()

    beliefs[roots, 0] = 0
    for nodes in lower_levels:
        parent_beliefs = beliefs[trees.parent[nodes]]
        beliefs[nodes] *= (parent_beliefs[:, 0] + parent_beliefs[:, 1])[:, :, None]
    return beliefs, log_partition


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex ``objective`` returning (loss, gradient)."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta

        while (
            gradient @ step < -1e-3
            and (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step
        ):
            step /= 2
        if gradient @ step >= -1e-3:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
