"""Bitmask traversal of wide trees, 64 records at a time, and a record ordering that speeds it up."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from flowgauge.learners.trees import take_unchecked

# Maximum number of records sampled to choose the feature on which a group of records is split.
_SPLIT_SAMPLE_SIZE = 256


class NodeMasks(NamedTuple):
    """Traversal state. Each bitmask in ``members`` marks which records of one 64-bit word are at one node.

    Methods take one split ID per node, and the outcomes of all splits as one row of words per split.
    """

    nodes: np.ndarray
    words: np.ndarray
    members: np.ndarray

    @classmethod
    def at_roots(cls, root_masks: np.ndarray) -> NodeMasks:
        """Build the initial state from one row of bitmasks per root, marking the records that start there."""
        nodes, words = np.nonzero(root_masks)
        return cls(nodes, words, root_masks[nodes, words])

    def divided(self, split_ids: np.ndarray, outcomes: np.ndarray) -> NodeMasks:
        """Return the next level's masks. Records at node ``n`` go to ``2n`` if false and ``2n + 1`` if true."""
        true_masks = self._yes(split_ids, outcomes)
        any_true = true_masks != 0
        # Most masks move to one child intact. For mixed outcomes, the false-branch records get a new mask.
        mixed_indices = np.flatnonzero(any_true & (true_masks != self.members))
        nodes = 2 * self.nodes + any_true
        mixed_true_masks = take_unchecked(true_masks, mixed_indices)
        masks = np.concatenate(
            [
                self.members,
                take_unchecked(self.members, mixed_indices) ^ mixed_true_masks,
            ]
        )
        masks[mixed_indices] = mixed_true_masks
        words = np.concatenate([self.words, take_unchecked(self.words, mixed_indices)])
        return NodeMasks(
            np.concatenate([nodes, take_unchecked(nodes, mixed_indices) - 1]),
            words,
            masks,
        )

    def renumbered(self, node_mapping: np.ndarray) -> NodeMasks:
        """Remap node IDs using ``node_mapping``, dropping masks whose node maps to a negative ID."""
        nodes = take_unchecked(node_mapping, self.nodes)
        valid = np.flatnonzero(nodes >= 0)
        return NodeMasks(
            take_unchecked(nodes, valid),
            take_unchecked(self.words, valid),
            take_unchecked(self.members, valid),
        )

    def count_yes(
        self, split_ids: np.ndarray, outcomes: np.ndarray, counts: np.ndarray
    ) -> None:
        """Add each node's number of true-branch records to ``counts`` in place."""
        np.add.at(
            counts,
            self.nodes,
            np.bitwise_count(self._yes(split_ids, outcomes)).astype(counts.dtype),
        )

    def _yes(self, split_ids: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        flat_indices = take_unchecked(split_ids, self.nodes).astype(np.intp)
        flat_indices *= outcomes.shape[1]
        flat_indices += self.words
        true_masks = take_unchecked(outcomes, flat_indices)
        true_masks &= self.members
        return true_masks


def order_by_similarity(bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return an ordering that makes similar records adjacent, so each 64-record word splits into few node masks.

    Each class is recursively bisected at the mean of the feature with the largest spread. Features
    that separate the classes get more weight, because trees split on them more often.
    """
    scaled = ((bins.T - bins.min(axis=1)) / np.maximum(np.ptp(bins, axis=1), 1)).astype(
        np.float32, order="C"
    )
    stack, ordered = [
        np.flatnonzero(labels == label) for label in np.unique(labels)
    ], []
    scaled *= 0.1 + np.ptp([scaled[indices].mean(axis=0) for indices in stack], axis=0)
    while stack:
        indices = stack.pop()
        if len(indices) > 64:
            subsample = scaled.take(
                indices[:: len(indices) // _SPLIT_SAMPLE_SIZE + 1], axis=0
            )
            values = scaled[
                indices, np.abs(subsample - subsample.mean(axis=0)).sum(axis=0).argmax()
            ]
            above_mean = values > values.mean()
            if 0 < np.count_nonzero(above_mean) < len(indices):
                stack += [indices[above_mean], indices[~above_mean]]
                continue
        ordered.append(indices)
    return np.concatenate(ordered)
