"""A conditional random field (CRF) over page nodes, with exact inference by sum-product message passing.

Each node has one of three states: frame (an ancestor of the article), content, or clutter (boilerplate).
A node's features define its unary potentials, and each parent-child edge has a pairwise potential.
All pages in a batch form one forest, and messages are passed level by level.
"""

from collections.abc import Sequence

import numpy as np

from starhouse.llm.pages.features import FEATURE_SLOTS, Outline

FRAME, CONTENT, CLUTTER = STATES = range(3)

# One row per hashed feature, followed by one row per parent state; one column per node state.
WEIGHTS_SHAPE = (FEATURE_SLOTS + len(STATES), len(STATES))

_EPOCHS = 8
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.1


class Forest:
    """Trees stored as arrays of feature indices and parent indices (-1 for a root). Parents precede children."""

    def __init__(self, features: np.ndarray, parents: Sequence[int]):
        self.features = features
        self.parents = np.array(parents, np.int64)
        depths = []
        for parent in parents:
            depths.append(depths[parent] + 1 if parent >= 0 else 0)
        depth_order = np.argsort(depths, kind="stable")
        self.levels = np.split(depth_order, np.cumsum(np.bincount(depths)))[1:-1]

    @classmethod
    def of_pages(cls, outlines: Sequence[Outline]) -> "Forest":
        """Build a forest from the pages' visible nodes, in order. Requires at least one visible node."""
        features, parents = [], []
        for outline in outlines:
            node_ids = {
                index: node_id
                for node_id, index in enumerate(outline.shown, len(parents))
            }
            parents += [
                node_ids.get(outline.nodes[index].parent, -1) for index in outline.shown
            ]
            features += outline.features()
        return cls(np.array(features), parents)

    def marginals(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected counts of parent-child state pairs."""
        # Upward pass: compute each subtree's log score per state, and P(node state | parent state).
        subtree_scores = sum(
            weights[feature_indices] for feature_indices in self.features.T
        )
        conditionals = []
        for level in reversed(self.levels):
            joint = subtree_scores[level, None, :] + weights[FEATURE_SLOTS:]
            messages = np.logaddexp.reduce(joint, axis=2)
            np.add.at(subtree_scores, self.parents[level], messages)
            conditionals.append(np.exp(joint - messages[:, :, None]))

        # Downward pass: root scores already cover the whole tree, so propagate beliefs from parents to children.
        beliefs = np.exp(
            subtree_scores - np.logaddexp.reduce(subtree_scores, axis=1, keepdims=True)
        )
        pair_counts = np.zeros((len(STATES), len(STATES)))
        for level in self.levels:
            joint = beliefs[self.parents[level], :, None] * conditionals.pop()
            beliefs[level] = joint.sum(axis=1)
            pair_counts += joint.sum(axis=0)
        return beliefs, pair_counts

    def gradient(self, weights: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient for the given states: observed counts minus expected counts."""
        beliefs, pair_counts = self.marginals(weights)
        residuals = np.eye(len(STATES))[states] - beliefs
        indices = self.features.ravel()
        width = self.features.shape[1]
        gradient = np.column_stack(
            [
                np.bincount(indices, column.repeat(width), len(weights))
                for column in residuals.T
            ]
        )
        children = np.flatnonzero(self.parents >= 0)
        np.add.at(
            gradient,
            (FEATURE_SLOTS + states[self.parents[children]], states[children]),
            1,
        )
        gradient[FEATURE_SLOTS:] -= pair_counts
        return gradient


def ground_truth_states(outline: Outline, main_text: str) -> list[int]:
    """Label each visible node with its state, given the page's main text with one block per line."""
    content_blocks = set(main_text.split("\n"))
    match_counts = [
        int(bool(node.text) and node.text in content_blocks) for node in outline.nodes
    ]
    for i in reversed(outline.shown[1:]):
        match_counts[outline.nodes[i].parent] += match_counts[i]
    # The article is the innermost element that contains all content blocks (their lowest common ancestor).
    common_ancestors = (
        i
        for i in outline.shown
        if match_counts[i] == match_counts[0] and not outline.nodes[i].text
    )
    article_index = max(common_ancestors, default=0)
    return [
        CLUTTER if not match_counts[i] else FRAME if i < article_index else CONTENT
        for i in outline.shown
    ]


def fit(batches: Sequence[tuple[Forest, np.ndarray]]) -> np.ndarray:
    """Maximise the regularised likelihood of the labelled forests with AdaGrad."""
    weights = np.zeros(WEIGHTS_SHAPE)
    squared_gradient_sum = np.ones(WEIGHTS_SHAPE)
    for _ in range(_EPOCHS):
        for forest, states in batches:
            gradient = forest.gradient(weights, states) - _WEIGHT_DECAY * weights
            squared_gradient_sum += gradient**2
            weights += _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights
