"""An inverted file index with product-quantized residuals (IVF-PQ) for unit vectors.

Based on Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011). The
coarse quantizer is itself a product quantizer over two subspaces, as in Babenko and Lempitsky's
inverted multi-index, so a few thousand centroids yield the millions of lists a large table needs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from claimlake.llm.vectors import ROWS_PER_BLOCK

_DIMENSIONS_PER_CODE = 4
_CENTROIDS_PER_CODE = 64
_KMEANS_STEPS = 8
_NUM_CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class ProductQuantizer:
    """A quantizer with one codebook of centroids per subspace of consecutive dimensions."""

    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls, vectors: np.ndarray, n_subspaces: int, centroids: int
    ) -> ProductQuantizer:
        return cls(
            [
                _fit_kmeans(part, centroids)
                for part in np.array_split(vectors, n_subspaces, axis=1)
            ]
        )

    def distance_tables(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return one squared distance matrix of shape (n_centroids, n_vectors) per subspace."""
        return list(map(_squared_distances, self.codebooks, self._parts(vectors)))

    def inner_products(self, codes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return inner products of shape (n_codes, n_queries), using one lookup per subspace."""
        products = np.zeros((len(codes), len(queries)), np.float32)
        for codebook, part, code in zip(self.codebooks, self._parts(queries), codes.T):
            products += (codebook @ part.T).astype(np.float32)[code]
        return products

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            list(map(_find_nearest_centroids, self.codebooks, self._parts(vectors)))
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes.T)]
        )

    def _parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.array_split(vectors, len(self.codebooks), axis=1)


@dataclass(frozen=True)
class InvertedIndex:
    """The coarse and residual quantizers of an index, and the number of nearest lists to probe."""

    coarse: ProductQuantizer
    residual: ProductQuantizer
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, min_cosine: float, recall: float
    ) -> InvertedIndex:
        """Train an index with about ``lists`` inverted lists and tune its probes to ``recall``.

        The probe count grows until the target recall is met on calibration pairs at exactly
        ``min_cosine``, the worst case. A pair is found if either vector probes the other's list.
        """
        coarse = ProductQuantizer.fit(sample, 2, math.ceil(math.sqrt(lists)))
        residuals = sample - coarse.decode(coarse.encode(sample))
        n_subspaces = math.ceil(sample.shape[1] / _DIMENSIONS_PER_CODE)
        index = cls(
            coarse,
            ProductQuantizer.fit(residuals, n_subspaces, _CENTROIDS_PER_CODE),
            probes=1,
        )
        pairs = _sample_calibration_pairs(sample, min_cosine)
        while index.probes < index.lists:
            left, right = map(index.nearest_lists, pairs)
            if ((left == right[:, :1]) | (right == left[:, :1])).any(
                axis=1
            ).mean() >= recall:
                break
            index = replace(
                index, probes=min(index.lists, math.ceil(1.2 * index.probes))
            )
        return index

    @property
    def lists(self) -> int:
        return self._side**2

    @property
    def _side(self) -> int:
        return len(self.coarse.codebooks[0])

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the lists each vector probes, nearest first. A vector is indexed in the first."""
        # Prune by rank: for centroid ranks i and j, at least i * j lists are as close or closer.
        ranks = np.arange(1, min(self.probes, self._side) + 1)
        first_rank, second_rank = np.nonzero(np.outer(ranks, ranks) <= self.probes)
        lists, distances = 0, 0
        for table, rank in zip(
            self.coarse.distance_tables(vectors), (first_rank, second_rank)
        ):
            centroids = np.argsort(table, axis=0, kind="stable")[rank]
            lists = lists * self._side + centroids
            distances = distances + np.take_along_axis(table, centroids, axis=0)
        nearest = np.argsort(distances, axis=0, kind="stable")[: self.probes]
        return np.take_along_axis(lists, nearest, axis=0).T

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's residual code in its assigned list and its reconstruction error."""
        residuals = vectors - self.coarse.decode(self._coarse_codes(lists))
        codes = self.residual.encode(residuals)
        errors = np.linalg.norm(residuals - self.residual.decode(codes), axis=1)
        return codes.astype(np.int8), errors

    def squared_distances(
        self, lists: np.ndarray, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return (n_codes, n_queries) squared distances to exact unit vectors via lookup tables."""
        coarse_codes = self._coarse_codes(lists)
        decoded = self.coarse.decode(coarse_codes) + self.residual.decode(codes)
        products = self.coarse.inner_products(coarse_codes, queries)
        products += self.residual.inner_products(codes, queries)
        return 1 + (decoded**2).sum(axis=1, keepdims=True) - 2 * products

    def _coarse_codes(self, lists: np.ndarray) -> np.ndarray:
        return np.column_stack(np.divmod(lists, self._side))


def _sample_calibration_pairs(
    sample: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated toward other samples to the given ``cosine``."""
    rng = np.random.default_rng(0)
    vectors, targets = rng.choice(sample, (2, _NUM_CALIBRATION_PAIRS))
    orthogonal = targets - vectors + 1e-6 * rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(1e-12, np.linalg.norm(orthogonal, axis=1, keepdims=True))
    return vectors, cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    k = min(k, len(points))
    centroids = np.random.default_rng(0).choice(points, k, replace=False)
    for _ in range(_KMEANS_STEPS):
        labels = _find_nearest_centroids(centroids, points)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(1, sizes), centroids)
    return centroids


def _find_nearest_centroids(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    half_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(points, math.ceil(len(points) / ROWS_PER_BLOCK))
    return np.concatenate(
        [(half_norms - block @ centroids.T).argmin(axis=1) for block in blocks]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norms = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    return np.maximum(0, norms - 2 * left @ right.T)
