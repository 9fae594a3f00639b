"""Naive single-machine reference implementations for small graphs given as ids and edge tuples."""

import heapq
import random
from collections import Counter, defaultdict

import numpy as np


def make_messy_graph(seed, size=40, edge_count=70):
    """Generate ids and weighted edges, skewed so that a third of the edges start at vertex 0.

    Includes zero weights, ties, duplicate edges, self-loops, orphan edges and an isolated vertex.
    """
    rng = random.Random(seed)
    ids = list(range(size))
    endpoints = ids[:-1]
    edges = [
        (rng.choice(endpoints), rng.choice(endpoints), rng.randrange(4))
        for _ in range(edge_count)
    ]
    edges += [
        (0, dst, rng.randrange(3, 12)) for dst in rng.sample(ids[:-1], edge_count // 2)
    ]
    edges += [(rng.randrange(size - 1), 0, 5) for _ in range(5)]
    edges += [
        *edges[:5],
        (3, 3, 0),
        (4, 5, 0),
        (5, 4, 0),
        (size + 1, 2, 0),
        (2, size + 2, 0),
    ]
    return ids, edges


def between(ids, edges):
    """Return the edges whose endpoints are both in `ids`."""
    ids = set(ids)
    return [edge for edge in edges if edge[0] in ids and edge[1] in ids]


def best_paths(ids, edges, source):
    """Return the minimum (cost, hops, path) for each reachable vertex using Dijkstra's algorithm."""
    out_edges = defaultdict(list)
    best = {}
    queue = [(0, 0, [source])]
    for src, dst, weight in between(ids, edges):
        out_edges[src].append((dst, weight))
    while queue:
        cost, hops, path = heapq.heappop(queue)
        if path[-1] not in best:
            best[path[-1]] = (cost, hops, path)
            for dst, weight in out_edges[path[-1]]:
                heapq.heappush(queue, (cost + weight, hops + 1, [*path, dst]))
    return best


def costs(ids, edges, source):
    """Return the shortest-path cost to each reachable vertex."""
    return {
        vertex: route[0] for vertex, route in best_paths(ids, edges, source).items()
    }


def hop_distances(ids, edges, source):
    """Return the minimum hop count to each reachable vertex."""
    return costs(ids, [(src, dst, 1) for src, dst, *_ in edges], source)


def adjacency_sets(ids, edges):
    """Return each vertex's set of neighbors, ignoring edge direction and self-loops."""
    neighbors = defaultdict(set)
    for src, dst, *_ in between(ids, edges):
        if src != dst:
            neighbors[src].add(dst)
            neighbors[dst].add(src)
    return neighbors


def points_of_failure(ids, edges):
    """Remove each vertex in turn; count resulting components, cut-off vertices and its bridges."""
    neighbors, impact = adjacency_sets(ids, edges), {}
    for removed in ids:
        components = []
        for start in neighbors[removed]:
            if not any(start in component for component in components):
                component = frontier = {start}
                while (
                    frontier := {v for u in frontier for v in neighbors[u]}
                    - component
                    - {removed}
                ):
                    component = component | frontier
                components.append(component)
        bridge_count = sum(
            len(component & neighbors[removed]) == 1 for component in components
        )
        impact[removed] = (
            len(components),
            sum(sorted(map(len, components))[:-1]),
            bridge_count,
        )
    return impact


def transition_matrix(ids, edges, weighted=False):
    """Build the matrix whose entry [v, u] is the transition probability from u to v."""
    matrix = np.zeros((len(ids), len(ids)))
    for edge in between(ids, edges):
        matrix[ids.index(edge[1]), ids.index(edge[0])] += edge[2] if weighted else 1
    return matrix / np.maximum(matrix.sum(axis=0), 1e-300)


def pagerank(ids, edges, reset_prob=0.15, max_iter=10, weighted=False):
    """Return ranks scaled to mean 1 after `max_iter` iterations, or at the fixpoint if None."""
    damped = (1 - reset_prob) * transition_matrix(ids, edges, weighted)
    ranks = np.ones(len(ids))
    if max_iter is None:
        ranks = np.linalg.solve(np.eye(len(ids)) - damped, reset_prob * ranks)
    for _ in range(max_iter or 0):
        ranks = reset_prob + damped @ ranks
    return dict(zip(ids, (ranks / ranks.mean()).tolist(), strict=True))


def betweenness(ids, edges, sources):
    """Compute betweenness centrality by enumerating unweighted shortest paths from `sources`."""
    pairs = {edge[:2] for edge in between(ids, edges)}
    centrality = dict.fromkeys(ids, 0.0)
    for source in sources:
        depth, paths = hop_distances(ids, edges, source), [[source]]
        for path in paths:
            successors = [
                dst for src, dst in pairs if src == path[-1] and depth[dst] == len(path)
            ]
            paths += [[*path, dst] for dst in successors]
        path_counts = Counter(path[-1] for path in paths)
        for path in paths:
            for vertex in path[1:-1]:
                centrality[vertex] += 1 / path_counts[path[-1]]
    return centrality


def area_under_curve(positives, negatives):
    """Compute ROC AUC: the probability that a positive outscores a negative, counting ties half."""
    sorted_negatives = np.sort(negatives)
    rank_sums = sum(
        np.searchsorted(sorted_negatives, positives, side) for side in ("left", "right")
    )
    return rank_sums.mean() / 2 / len(sorted_negatives)
