"""In-memory part of the vector index: balanced centroids and a graph for approximate nearest-centroid search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

NEAR_LINKS = 24
# Long-range edges keep the graph connected and let the search escape dense clusters.
FAR_LINKS = 8
MIN_BEAM_WIDTH = 32
BISECTION_STEPS = 6
REFINEMENT_STEPS = 3

_CELLS_PER_BLOCK = 2**21


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length as float32. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities of unit vectors to Euclidean distances, clamped above 0 so ratios are defined."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 1e-6))


def balanced_centroids(points: np.ndarray, num_clusters: int) -> Iterator[np.ndarray]:
    """Yield the unit centroids of ``num_clusters`` equal-sized clusters, using bisecting k-means split at a quantile."""
    if num_clusters == 1:
        yield l2_normalize(points.mean(axis=0))
        return
    lower_clusters = num_clusters // 2
    lower_size = len(points) * lower_clusters // num_clusters
    direction = points[0] - points[-1]
    for _ in range(BISECTION_STEPS):
        lower, upper = np.split(
            points[np.argsort(points @ direction, kind="stable")], [lower_size]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    yield from balanced_centroids(lower, lower_clusters)
    yield from balanced_centroids(upper, num_clusters - lower_clusters)


def fit_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to ``num_clusters`` distinct centroids. Requires at least that many unit vectors."""
    centroids = np.unique(list(balanced_centroids(points, num_clusters)), axis=0)
    for _ in range(REFINEMENT_STEPS):
        centroids = _update_centroids(centroids, points)
    return centroids


def _update_centroids(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Recenter each centroid on its nearest points, which an early split may have assigned to another cluster."""
    sums = centroids.copy()
    for block in np.array_split(
        points, len(points) * len(centroids) // _CELLS_PER_BLOCK + 1
    ):
        np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
    return l2_normalize(sums)


@dataclass(frozen=True)
class CentroidGraph:
    """Proximity graph over unit ``centroids``, where ``links`` holds each centroid's neighbor indices."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_clusters: int) -> "CentroidGraph":
        """Cluster at least ``num_clusters`` unit vectors and link each centroid to its nearest and a few distant ones."""
        centroids = fit_centroids(points, num_clusters)
        num_centroids = len(centroids)
        strides = np.linspace(1, num_centroids, FAR_LINKS, endpoint=False).astype(int)
        degree = min(NEAR_LINKS + FAR_LINKS, num_centroids)
        links = []
        for block_ids in np.array_split(
            np.arange(num_centroids),
            -(-num_centroids * num_centroids // _CELLS_PER_BLOCK),
        ):
            cosines = centroids[block_ids] @ centroids.T
            np.put_along_axis(
                cosines, (block_ids[:, None] + strides) % num_centroids, np.inf, axis=1
            )
            np.put_along_axis(cosines, block_ids[:, None], -np.inf, axis=1)
            links.append(
                np.argpartition(-cosines, degree - 1, axis=1)[:, :degree].astype(
                    np.int32
                )
            )
        return cls(centroids, np.concatenate(links))

    def search(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of each unit vector's ``k`` approximate nearest centroids, nearest first."""
        beam_width = min(max(k, MIN_BEAM_WIDTH), len(self.centroids))
        cells_per_point = max(
            len(self.centroids), self.links.shape[1] * self.centroids.shape[1]
        )
        blocks = np.array_split(
            points, len(points) * cells_per_point // _CELLS_PER_BLOCK + 1
        )
        centroid_ids, cosines = (
            np.concatenate(part)[:, :k]
            for part in zip(*(self._walk(block, beam_width) for block in blocks))
        )
        return centroid_ids, cosines_to_distances(cosines)

    def assign(
        self, points: np.ndarray, replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to posting lists, returning parallel arrays of row indices and centroid ids.

        A boundary vector is also replicated to centroids within ``ratio`` times its nearest distance. Centroids that
        are closer to an already selected one than to the vector are skipped, since a query would probe both anyway.
        """
        centroid_ids, distances = self.search(points, replicas)
        selected = distances <= ratio * distances[:, :1]
        pairwise_distances = cosines_to_distances(
            self.centroids[centroid_ids]
            @ self.centroids[centroid_ids].transpose(0, 2, 1)
        )
        for rank in range(1, centroid_ids.shape[1]):
            selected[:, rank] &= ~(
                selected[:, :rank]
                & (pairwise_distances[:, rank, :rank] < distances[:, rank, None])
            ).any(axis=1)
        return np.nonzero(selected)[0], centroid_ids[selected]

    def probe(
        self, points: np.ndarray, num_probes: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the posting lists to probe, returning parallel arrays of query row indices and centroid ids.

        Each query gets up to ``num_probes`` nearest centroids, all within ``ratio`` times its nearest distance.
        """
        centroid_ids, distances = self.search(points, num_probes)
        selected = distances <= ratio * distances[:, :1]
        return np.nonzero(selected)[0], centroid_ids[selected]

    def _walk(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first beam search, vectorized over all points. Each step expands the best unexpanded centroid."""
        entry_points = np.arange(beam_width, dtype=np.int32) * (
            len(self.centroids) // beam_width
        )
        cosines = points @ self.centroids[entry_points].T
        order = np.argsort(-cosines, axis=1, kind="stable")
        beam_ids = entry_points[order]
        cosines = np.take_along_axis(cosines, order, axis=1)
        unexpanded = np.ones(beam_ids.shape, bool)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[:, entry_points] = True
        while len(rows := np.flatnonzero(unexpanded.any(axis=1))):
            best = unexpanded[rows].argmax(axis=1)
            unexpanded[rows, best] = False
            neighbors = self.links[beam_ids[rows, best]]
            is_new = ~visited[rows[:, None], neighbors]
            visited[rows[:, None], neighbors] = True
            neighbor_cosines = np.where(
                is_new,
                (self.centroids[neighbors] @ points[rows, :, None])[..., 0],
                -np.inf,
            )
            order = np.argsort(
                -np.hstack([cosines[rows], neighbor_cosines]), axis=1, kind="stable"
            )[:, :beam_width]
            for state, candidates in (
                (beam_ids, neighbors),
                (cosines, neighbor_cosines),
                (unexpanded, is_new),
            ):
                state[rows] = np.take_along_axis(
                    np.hstack([state[rows], candidates]), order, axis=1
                )
        return beam_ids, cosines
