"""An inverted-file product quantizer (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_CODEWORDS = 256
_K_MEANS_ITERATIONS = 8
_POINTS_PER_CODEWORD = 32
_BATCH_SIZE = 2048


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    distances = rows @ (-2 * columns.T)
    distances += np.einsum("ij,ij->i", columns, columns)
    distances += np.einsum("ij,ij->i", rows, rows)[:, None]
    return distances


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _BATCH_SIZE + 1)
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit k-means centroids. The points are already shuffled, so the first ones serve as the initial centroids."""
    centroids = points[:num_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [
                np.bincount(assignments, coordinates, len(centroids))
                for coordinates in points.T
            ],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass(frozen=True)
class ProductQuantizer:
    """Coarse centroids, one per inverted list, and a codebook for each subspace of the residuals."""

    centroids: np.ndarray
    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> ProductQuantizer:
        sample = sample.astype(np.float32)
        centroids = _k_means(sample, lists)
        subsample = sample[-NUM_CODEWORDS * _POINTS_PER_CODEWORD :]
        subvectors = np.array_split(
            subsample - centroids[_find_nearest_centroids(subsample, centroids)],
            min(subspaces, sample.shape[1]),
            axis=1,
        )
        return cls(
            centroids,
            tuple(
                _k_means(np.ascontiguousarray(subvector), NUM_CODEWORDS)
                for subvector in subvectors
            ),
        )

    def _indexed(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad or truncate vectors to the index dimension. This never increases a distance."""
        dim = self.centroids.shape[1]
        return np.pad(
            vectors[:, :dim], [(0, 0), (0, max(0, dim - vectors.shape[1]))]
        ).astype(np.float32)

    def _residual_parts(
        self, vectors: np.ndarray, lists: np.ndarray | int
    ) -> list[np.ndarray]:
        return np.array_split(
            self._indexed(vectors) - self.centroids[lists], len(self.codebooks), axis=1
        )

    def nearest_lists(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest inverted lists for each vector, starting with its assigned list."""
        distances = _squared_distances(self._indexed(vectors), self.centroids)
        num_probes = min(num_probes, len(self.centroids))
        closest = np.argpartition(distances, num_probes - 1, axis=1)[:, :num_probes]
        order = np.argsort(np.take_along_axis(distances, closest, axis=1), axis=1)
        return np.take_along_axis(closest, order, axis=1).astype(np.int32)

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each vector's residual from its list centroid as one byte per subspace.

        Returns the codes and the L2 quantization error of each vector.
        """
        subvectors = self._residual_parts(vectors, lists)
        codes = [
            _find_nearest_centroids(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        errors = np.hstack(
            [
                subvector - codebook[code]
                for subvector, codebook, code in zip(subvectors, self.codebooks, codes)
            ]
        )
        return np.stack(codes, axis=1).astype(np.uint8), np.linalg.norm(errors, axis=1)

    def asymmetric_distances(
        self, codes: np.ndarray, queries: np.ndarray, list_id: int
    ) -> np.ndarray:
        """Compute squared distances from one list's codes (rows) to unquantized queries (columns) by table lookup."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvector, codebook, code in zip(
            self._residual_parts(queries, list_id), self.codebooks, codes.T
        ):
            distances += _squared_distances(codebook, subvector)[code]
        return distances
