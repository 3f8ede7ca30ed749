"""The part of a posting-list index that every task holds in memory: the centroids and their proximity graph."""

import math
from dataclasses import dataclass

import numpy as np

from tripstrata.llm.vectors import pairwise_squared_distances

_DISTANCE_BATCH_SIZE = 2**21


def fit_balanced_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of ``k`` equal-sized clusters, found by recursive bisection along a 2-means axis.

    Centroids that are close in the output order were split late, so they are also close in space.
    """
    if k == 1:
        return sample.mean(axis=0, keepdims=True)
    left_size = len(sample) * (k // 2) // k
    axis = sample[-1] - sample[0]
    for _ in range(5):
        left, right = np.split(
            sample[np.argsort(sample @ axis, kind="stable")], [left_size]
        )
        axis = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [
            fit_balanced_centroids(left, k // 2),
            fit_balanced_centroids(right, k - k // 2),
        ]
    )


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each vector's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    batch_size = max(_DISTANCE_BATCH_SIZE // len(centroids), 1)
    nearest, distances = [], []
    for start in range(0, len(vectors), batch_size):
        sq_distances = pairwise_squared_distances(
            vectors[start : start + batch_size], centroids
        )
        top_k = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        top_k = np.take_along_axis(
            top_k,
            np.take_along_axis(sq_distances, top_k, axis=1).argsort(axis=1),
            axis=1,
        )
        nearest.append(top_k)
        distances.append(np.sqrt(np.take_along_axis(sq_distances, top_k, axis=1)))
    return np.vstack(nearest), np.vstack(distances)


def assign_posting_lists(
    vectors: np.ndarray, centroids: np.ndarray, replicas: int, ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroids and a mask of the posting lists it is assigned to.

    A vector is always assigned to its nearest centroid. Boundary vectors are also replicated to centroids within
    ``ratio`` times the minimum distance. A centroid is skipped if it is twice as close to an already assigned
    centroid as to the vector, since those two lists are searched together.
    """
    nearest, distances = find_nearest_centroids(vectors, centroids, replicas)
    is_assigned = distances <= ratio * distances[:, :1]
    for i in range(1, nearest.shape[1]):
        for j in range(i):
            centroid_distance = np.linalg.norm(
                centroids[nearest[:, i]] - centroids[nearest[:, j]], axis=1
            )
            is_assigned[:, i] &= ~is_assigned[:, j] | (
                2 * centroid_distance >= distances[:, i]
            )
    return nearest, is_assigned


@dataclass(frozen=True)
class CentroidGraph:
    """A k-nearest-neighbour graph of centroids, kept connected by skip links at index offsets 1, 2, 4 and so on."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int = 24) -> "CentroidGraph":
        num_centroids = len(centroids)
        skip_links = (
            np.arange(num_centroids)[:, None]
            + 2 ** np.arange(num_centroids.bit_length())
        ) % num_centroids
        return cls(
            centroids,
            np.hstack(
                [
                    find_nearest_centroids(centroids, centroids, degree + 1)[0],
                    skip_links,
                ]
            ),
        )

    def search(
        self, query: np.ndarray, ratio: float, min_results: int, beam_width: int = 32
    ) -> np.ndarray:
        """Return the centroids found within ``ratio`` times the nearest distance, and at least ``min_results``.

        The beam search expands these and the ``beam_width`` nearest centroids seen until it finds no new ones.
        """
        num_centroids = len(self.centroids)
        is_seen = np.zeros(num_centroids, bool)
        is_expanded = np.zeros(num_centroids, bool)
        seen = np.empty(0, np.int64)
        distances = np.empty(0)
        new_nodes = np.arange(0, num_centroids, math.isqrt(num_centroids))
        while True:
            is_seen[new_nodes] = True
            seen = np.append(seen, new_nodes)
            distances = np.append(
                distances, np.linalg.norm(self.centroids[new_nodes] - query, axis=1)
            )
            ranked = seen[np.argsort(distances, kind="stable")]
            num_results = max(
                np.count_nonzero(distances <= ratio * max(distances.min(), 1e-300)),
                min_results,
            )
            frontier = ranked[: max(num_results, beam_width)]
            frontier = frontier[~is_expanded[frontier]]
            is_expanded[frontier] = True
            neighbours = self.links[frontier].ravel()
            new_nodes = np.unique(neighbours[~is_seen[neighbours]])
            if not new_nodes.size:
                return ranked[:num_results]
