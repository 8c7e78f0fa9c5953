"""SVM with a subsequence string kernel (Lodhi et al., 2002), using the Nyström approximation.

Word similarity is based on shared three-character subsequences, with a decay penalty for gaps,
which makes it robust to inserted characters. Sentence similarity is the sum over all word pairs.
Projecting onto a small set of landmark words gives a low-dimensional feature vector per sentence
and reduces the trained SVM to one additive score per word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain, combinations

import numpy as np
import pandas as pd

from flowgauge.llm.arrays import list_indices_and_positions, chunk_by_weight

GAP_DECAY = 0.75
DEGREE = 3
_SUBSEQUENCE_BATCH_SIZE = 30_000
_WORD_BATCH_SIZE = 20_000
_COMMON_SUBSEQUENCES = 512
_NEWTON_STEPS = 40

Sentence = tuple[str, ...]


@cache
def _build_position_weights(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a word's position triples, their weights, and the decay matrix from position pairs to later pairs."""
    triples = np.array(list(combinations(range(length), 3)))
    gaps = np.arange(length) - np.arange(length)[:, None] - 1
    decay = np.where(gaps >= 0, GAP_DECAY ** gaps.clip(0), 0).astype(np.float32)
    return (
        triples,
        GAP_DECAY ** (triples[:, 2] - triples[:, 0] - 2),
        np.kron(decay, decay),
    )


def _batch_by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length words as (indices, code points), padding each word with a space on both sides."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]).tolist():
        indices = np.flatnonzero(lengths == length)
        for batch in np.array_split(
            indices,
            len(indices)
            * len(_build_position_weights(length + 2)[0])
            // _SUBSEQUENCE_BATCH_SIZE
            + 1,
        ):
            padded = f" {'  '.join(map(words.__getitem__, batch.tolist()))} "
            yield batch, np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(
                len(batch), -1
            ).astype(np.int64)


def _extract_subsequences(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's subsequences as integer keys, their weights, and each word's norm in kernel space."""
    triples, weights, decay = _build_position_weights(code_points.shape[1])
    keys = (
        (code_points << 42)[:, triples[:, 0]]
        | (code_points << 21)[:, triples[:, 1]]
        | code_points[:, triples[:, 2]]
    )
    matches = (
        (code_points[:, :, None] == code_points[:, None, :])
        .reshape(len(code_points), -1)
        .astype(np.float32)
    )
    return (
        keys,
        weights,
        np.sqrt((matches * (matches @ decay) * (matches @ decay.T)).sum(axis=1)),
    )


class LandmarkKernel:
    """Normalized string kernel between input words and a fixed set of landmarks.

    The subsequences shared by the most landmarks are stored in a dense matrix; the rest use an inverted index.
    """

    def __init__(self, landmarks: Sequence[str]) -> None:
        self.landmarks = tuple(landmarks)
        postings = []
        for indices, code_points in _batch_by_length(self.landmarks):
            keys, weights, norms = _extract_subsequences(code_points)
            landmark_ids = indices.repeat(len(weights))
            normalized_weights = (weights / norms[:, None]).ravel()
            postings.append(
                pd.DataFrame(
                    {
                        "key": keys.ravel(),
                        "landmark": landmark_ids,
                        "share": normalized_weights,
                    }
                )
            )
        index = pd.concat(postings).groupby(["key", "landmark"], as_index=False).sum()
        self._keys = (
            index["key"]
            .value_counts()
            .sort_index()
            .sort_values(ascending=False, kind="stable")
            .index
        )
        index = index.assign(entry=self._keys.get_indexer(index["key"])).sort_values(
            ["entry", "landmark"]
        )
        _, self._starts, self._sizes = np.unique(
            index["entry"], return_index=True, return_counts=True
        )
        self._holders = index["landmark"].to_numpy()
        self._shares = index["share"].to_numpy(np.float32)
        common = index[index["entry"] < _COMMON_SUBSEQUENCES]
        self._common = np.zeros((_COMMON_SUBSEQUENCES, len(self.landmarks)), np.float32)
        self._common[common["entry"], common["landmark"]] = common["share"]

    def _cosines(self, code_points: np.ndarray) -> np.ndarray:
        keys, weights, norms = _extract_subsequences(code_points)
        entries = self._keys.get_indexer(keys.ravel())
        rows = np.arange(len(keys)).repeat(len(weights))
        normalized_weights = (weights / norms[:, None]).astype(np.float32).ravel()
        common = np.flatnonzero((entries >= 0) & (entries < _COMMON_SUBSEQUENCES))
        dense_features = np.zeros((len(keys), _COMMON_SUBSEQUENCES), np.float32)
        np.add.at(
            dense_features.reshape(-1),
            rows[common] * _COMMON_SUBSEQUENCES + entries[common],
            normalized_weights[common],
        )
        cosines = dense_features @ self._common

        rare = np.flatnonzero(entries >= _COMMON_SUBSEQUENCES)
        hits, offsets = list_indices_and_positions(self._sizes[entries[rare]])
        hits, postings = rare[hits], self._starts[entries[rare]][hits] + offsets
        flat_indices = rows[hits] * len(self.landmarks) + self._holders[postings]
        np.add.at(
            cosines.reshape(-1),
            flat_indices,
            normalized_weights[hits] * self._shares[postings],
        )
        return cosines

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        similarities = np.zeros((len(words), len(self.landmarks)), np.float32)
        for indices, code_points in _batch_by_length(words):
            similarities[indices] = math.prod([self._cosines(code_points)] * DEGREE)
        return similarities

    def of_sentences(self, sentences: Sequence[Sentence]) -> np.ndarray:
        lengths = np.fromiter(map(len, sentences), np.int64, len(sentences))
        sums = np.zeros((len(sentences), len(self.landmarks)), np.float32)
        for rows in chunk_by_weight(lengths, _WORD_BATCH_SIZE):
            word_ids, vocabulary = pd.factorize(
                np.array(list(chain.from_iterable(sentences[rows])), object)
            )
            sentence_indices, positions = list_indices_and_positions(lengths[rows])
            similarities = self(vocabulary)
            for position in range(lengths[rows].max()):
                sums[rows][sentence_indices[positions == position]] += similarities[
                    word_ids[positions == position]
                ]
        return sums


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a linear SVM by solving the primal problem with Newton's method and step halving."""

    def loss(weights: np.ndarray) -> float:
        hinge_losses = (1 - labels * (features @ weights)).clip(0)
        return weights @ weights / 2 + cost * np.square(hinge_losses).sum(
            dtype=np.float64
        )

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        is_support = labels * (features @ weights) < 1
        support_vectors = features[is_support]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / (
            2 * cost
        )
        step = (
            np.linalg.solve(hessian, support_vectors.T @ labels[is_support]).astype(
                np.float32
            )
            - weights
        )
        loss_threshold = loss(weights) * (1 - 1e-6)
        next_weights = next(
            (
                trial
                for halvings in range(10)
                if loss(trial := weights + step / 2**halvings) < loss_threshold
            ),
            None,
        )
        if next_weights is None:
            break
        weights = next_weights
    return weights


@dataclass(frozen=True)
class SentenceSVM:
    """Sentence classifier whose margin is ``bias`` plus the sum of the sentence's ``word_scores``."""

    kernel: LandmarkKernel
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        positives: Sequence[Sentence],
        negatives: Sequence[Sentence],
        landmarks: Sequence[str],
        cost: float,
    ) -> SentenceSVM:
        kernel = LandmarkKernel(landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks).astype(np.float64))
        whitening = (
            eigenvectors[:, eigenvalues > 1e-4]
            / np.sqrt(eigenvalues[eigenvalues > 1e-4])
        ).astype(np.float32)
        features = kernel.of_sentences([*positives, *negatives]) @ np.pad(
            whitening, [(0, 0), (0, 1)]
        )
        features[:, -1] = 1
        labels = np.repeat(np.float32([1, -1]), [len(positives), len(negatives)])
        weights = _fit_linear_svm(features, labels, cost)
        return cls(kernel, whitening @ weights[:-1], float(weights[-1]))

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        batches = (
            words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(words), _WORD_BATCH_SIZE)
        )
        return np.concatenate(
            [
                np.zeros(0),
                *(self.kernel(batch) @ self.coefficients for batch in batches),
            ]
        )
