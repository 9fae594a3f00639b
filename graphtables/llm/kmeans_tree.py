"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014)."""

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

# Lloyd's algorithm has converged once the relative decrease in squared error falls below this.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes numbered depth-first from root 0 to preserve spatial locality."""

    centres: np.ndarray
    children: list[list[int]]

    def grafted(self, subtrees: Mapping[int, Self]) -> Self:
        """Return a tree with the given leaves replaced by subtrees, whose nodes are appended."""
        centres = [self.centres]
        children = list(self.children)
        for leaf, subtree in sorted(subtrees.items()):
            offset = len(children) - 1
            root_children, *descendant_children = (
                [child + offset for child in ids] for ids in subtree.children
            )
            children[leaf] = root_children
            children += descendant_children
            centres.append(subtree.centres[1:])
        return KMeansTree(np.vstack(centres), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and (children := self.children[node]):
                nearest = squared_distances(
                    vectors[rows], self.centres[children]
                ).argmin(axis=1)
                stack += [
                    (child, rows[nearest == i]) for i, child in enumerate(children)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue. The
        next starts at the branch with the lowest sum of squared distances to the cluster boundaries
        along its path. Unlike centre distances, boundary distances are comparable across depths.
        """
        queue = [(0.0, 0)]
        while queue:
            path_cost, node = heapq.heappop(queue)
            while children := self.children[node]:
                centres = self.centres[children]
                distances = np.square(centres - query).sum(axis=1)
                nearest = distances.argmin()
                separations = np.linalg.norm(centres - centres[nearest], axis=1)
                boundary_distances = (distances - distances[nearest]) / np.where(
                    separations > 0, 2 * separations, 1
                )
                node = children[nearest]
                for branch in zip(
                    (path_cost + boundary_distances**2).tolist(), children, strict=True
                ):
                    if branch[1] != node:
                        heapq.heappush(queue, branch)
            yield node


def fit_tree(sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
    """Split `sample` with k-means until each leaf has at most `leaf_size` distinct vectors."""
    rng = np.random.default_rng(0)
    centres, children = [], []
    stack = [(None, np.unique(sample, axis=0))]
    while stack:
        parent, points = stack.pop()
        node = len(centres)
        centres.append(points.mean(axis=0))
        children.append([])
        if parent is not None:
            children[parent].append(node)
        # Use fewer clusters for a slightly oversized node, so leaves stay half full.
        num_clusters = min(branching, 2 * len(points) // leaf_size)
        if (
            len(points) > leaf_size
            and len(clusters := _run_kmeans(points, num_clusters, rng)) > 1
        ):
            stack += [(node, cluster) for cluster in clusters]
    return KMeansTree(np.array(centres), children)


def squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances using one matrix product, subject to rounding error."""
    return (
        np.square(rows).sum(axis=1)[:, None]
        - 2 * rows @ columns.T
        + np.square(columns).sum(1)
    )


def _run_kmeans(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centres = rng.permutation(points)[:count]
    error = np.inf
    while True:
        distances = squared_distances(points, centres)
        labels = distances.argmin(axis=1)
        clusters = [points[labels == label] for label in np.unique(labels)]
        previous_error = error
        error = max(distances.min(axis=1).sum(), 0)
        if not error < previous_error * (1 - _CONVERGENCE_TOLERANCE):
            return clusters
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
