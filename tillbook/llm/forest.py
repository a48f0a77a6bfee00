"""A random projection forest, searched with a single priority queue shared by all trees."""

import heapq
from collections.abc import Iterator

import numpy as np


class ProjectionForest:
    """Complete binary trees that split at the sample median, along one random direction per tree and level.

    Vectors are augmented with one extra dimension so they all have the same norm. This reduces maximum inner
    product search to nearest neighbour search, which trees support. Nodes use binary heap indexing, and leaves
    are numbered consecutively across trees.
    """

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int) -> None:
        self.trees, self.depth = trees, depth
        self._longest = np.hypot.reduce(sample, axis=1, initial=0).max()
        rng = np.random.default_rng(seed)
        n_dims = sample.shape[1] + 1
        basis_size = min(n_dims, max(trees * depth, 1))
        bases = [
            np.linalg.qr(rng.standard_normal((n_dims, basis_size)))[0]
            for _ in range(trees * depth // basis_size + 1)
        ]
        self._directions = np.hstack(bases)[:, : trees * depth]
        self._medians = np.zeros((trees, 1 << depth))
        projections = self._project(sample / self._longest)
        for tree, medians in enumerate(self._medians):
            nodes = np.ones(len(sample), np.int64)
            for projection in projections[:, tree].T:
                order = np.lexsort((projection, nodes))
                unique_nodes, starts, counts = np.unique(
                    nodes[order], return_index=True, return_counts=True
                )
                medians[unique_nodes] = (
                    projection[order[starts + (counts - 1) // 2]]
                    + projection[order[starts + counts // 2]]
                ) / 2
                nodes = 2 * nodes + (projection > medians[nodes])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        projections = self._project(vectors / self._longest)
        trees = np.arange(self.trees)
        nodes = np.ones((len(vectors), self.trees), np.int64)
        for level in range(self.depth):
            nodes = 2 * nodes + (projections[:, :, level] > self._medians[trees, nodes])
        return nodes + (trees - 1 << self.depth)

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, ordered by the sum of squared distances from the query to the splits crossed."""
        projections = self._project(query[None] / np.hypot.reduce(query, initial=0))[
            0
        ].tolist()
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - self._medians.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield node + (tree - 1 << self.depth)

    def _project(self, scaled: np.ndarray) -> np.ndarray:
        extra_dim = np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))
        return (np.column_stack([scaled, extra_dim]) @ self._directions).reshape(
            len(scaled), self.trees, self.depth
        )
