"""Exact inference on a forest of tree-structured graphical models, one level at a time."""

import numpy as np


class Forest:
    """A set of trees stored as a single array of parent indices, where -1 marks a root."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        self.levels = np.split(np.argsort(depths), np.cumsum(np.bincount(depths))[:-1])

    def sum_up(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(np.int64)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def hand_down(
        self, values: np.ndarray, combine: np.ufunc = np.maximum
    ) -> np.ndarray:
        """Aggregate ``values`` over each node and its ancestors, taking the maximum by default."""
        combined = values.copy()
        for level in self.levels[1:]:
            combined[level] = combine(combined[level], combined[self.parents[level]])
        return combined

    def marginals(self, log_potentials: np.ndarray) -> np.ndarray:
        """Compute the pairwise marginals of each node and its parent by the sum-product algorithm.

        Both ``log_potentials`` and the result are indexed by (node, parent state, node state).
        A root is treated as having a parent in state 0.
        """
        log_messages = np.zeros(log_potentials.shape[:2])
        joint = np.empty(log_potentials.shape)
        # Upward pass: each node sends its parent the subtree log-likelihood for each parent state.
        for depth, level in reversed(list(enumerate(self.levels))):
            scores = log_potentials[level] + log_messages[level, None, :]
            max_score = scores.max(axis=2, keepdims=True)
            weights = np.exp(scores - max_score)
            normalizer = weights.sum(axis=2, keepdims=True)
            joint[level] = weights / normalizer
            if depth:
                np.add.at(
                    log_messages,
                    self.parents[level],
                    (max_score + np.log(normalizer))[:, :, 0],
                )
        # Downward pass: multiply each conditional by the parent's marginal to get the joint.
        joint[self.levels[0], 1:] = 0
        for level in self.levels[1:]:
            joint[level] *= joint[self.parents[level]].sum(axis=1)[:, :, None]
        return joint
