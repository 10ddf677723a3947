"""A hierarchical navigable small-world (HNSW) graph over one shard's unit vectors (Malkov and Yashunin, 2018).

Searches are vectorized across queries with NumPy, and nodes are inserted in small batches.
"""

from dataclasses import dataclass

import numpy as np

from acrewatt.llm.batches import counts_to_offsets, ragged_indices

NO_NODE = -1
_NODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. Nodes are numbered by descending level, so layer l holds the first `layer_sizes[l]` nodes.

    `neighbours` is a flat adjacency array ordered by layer, then node. Each node has 2 * `degree` slots in the
    bottom layer and `degree` in higher layers. Unused slots hold `NO_NODE`. Node 0 is the entry point.
    """

    units: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @property
    def degree(self) -> int:
        """The number of links created for a node on insertion."""
        return len(self.neighbours) // int(self.layer_sizes[0] + self.layer_sizes.sum())

    def layer(self, level: int) -> np.ndarray:
        """Return one layer's adjacency lists as a view of `neighbours` with one row per node."""
        widths = np.where(
            np.arange(len(self.layer_sizes)) == 0, 2 * self.degree, self.degree
        )
        start, stop = counts_to_offsets(self.layer_sizes * widths)[level : level + 2]
        return self.neighbours[start:stop].reshape(-1, widths[level])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return `beam` approximate nearest neighbours per unit vector, unordered and padded with `NO_NODE`."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layer_sizes))):
            nearest = self._search_layer(
                queries, nearest, level, beam if level == 0 else 1
            )
        return nearest

    def insert(self, nodes: np.ndarray, level: int, beam: int) -> None:
        """Link a batch of nodes of the same level to the graph of all lower-numbered nodes, and to each other."""
        nearest = np.zeros((len(nodes), 1), np.int32)
        distances = np.where(
            nodes < nodes[:, None], -self.units[nodes] @ self.units[nodes].T, np.inf
        )
        batch_neighbours = nodes[np.argsort(distances, axis=1)[:, : self.degree]]
        batch_neighbours[batch_neighbours >= nodes[:, None]] = NO_NODE
        for current_level in reversed(range(len(self.layer_sizes))):
            nearest = self._search_layer(
                self.units[nodes],
                nearest,
                current_level,
                beam if current_level <= level else 1,
            )
            if current_level <= level:
                selected = self._diverse(
                    nodes, np.hstack([nearest, batch_neighbours]), self.degree, beam
                )
                self.layer(current_level)[nodes, : selected.shape[1]] = selected
                self._link_back(self.layer(current_level), nodes, selected)

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        rows, columns = np.nonzero(nodes != NO_NODE)
        similarities = np.full(nodes.shape, -np.inf, np.float32)
        similarities[rows, columns] = np.einsum(
            "ij,ij->i", queries[rows], self.units[nodes[rows, columns]]
        )
        return similarities

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
    ) -> np.ndarray:
        """Run a best-first search, expanding the nearest unexpanded node in the top `beam` until none remain."""
        adjacency = self.layer(level)
        rows = np.arange(len(queries))[:, None]
        nearest = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=NO_NODE,
        )
        scores = self._similarities(queries, nearest)
        frontier_scores = scores.copy()
        # The extra last column is a sentinel slot for NO_NODE.
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[rows, nearest] = True
        while (
            is_active := np.isfinite(
                frontier_scores[
                    rows, best_slots := frontier_scores.argmax(axis=1, keepdims=True)
                ]
            )
        ).any():
            frontier_scores[rows, best_slots] = -np.inf
            candidates = adjacency[nearest[rows, best_slots][:, 0]]
            candidates = np.where(
                is_active & ~visited[rows, candidates], candidates, NO_NODE
            )
            visited[rows, candidates] = True
            new_scores = self._similarities(queries, candidates)
            scores = np.hstack([scores, new_scores])
            top_k = (
                np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
                + rows * scores.shape[1]
            )
            nearest = np.hstack([nearest, candidates]).take(top_k)
            frontier_scores = np.hstack([frontier_scores, new_scores]).take(top_k)
            scores = scores.take(top_k)
        return nearest

    def _nearest(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = self._similarities(self.units[nodes], candidates)
        order = np.argsort(-scores, axis=1)[:, :count]
        return np.take_along_axis(candidates, order, 1), np.take_along_axis(
            scores, order, 1
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int, beam: int
    ) -> np.ndarray:
        """Select neighbours, nearest first, using the HNSW diversity heuristic.

        A candidate closer to a selected neighbour than to the node is pruned and only used to fill spare slots.
        """
        candidates, scores = self._nearest(nodes, candidates, beam)
        vectors = self.units[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :count], 1
        )

    def _link_back(
        self, adjacency: np.ndarray, nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse links, reselecting the neighbours of any node that would exceed its maximum degree."""
        rows, columns = np.nonzero(selected != NO_NODE)
        order = np.argsort(selected[rows, columns], kind="stable")
        targets, counts = np.unique(selected[rows, columns], return_counts=True)
        incoming = np.full((len(targets), counts.max()), NO_NODE, np.int32)
        incoming[ragged_indices(counts)] = nodes[rows[order]]
        merged = -np.sort(-np.hstack([adjacency[targets], incoming]), axis=1)
        max_degree = adjacency.shape[1]
        adjacency[targets] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), _NODE_BATCH_SIZE):
            batch = overflow_rows[start : start + _NODE_BATCH_SIZE]
            adjacency[targets[batch]] = self._diverse(
                targets[batch], merged[batch], max_degree, 2 * max_degree
            )


def build_graph(unit_vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
    """Build the graph from randomly ordered unit vectors. Each level promotes a node with probability 1 / `degree`."""
    levels = (
        np.sort(
            np.random.default_rng(len(unit_vectors)).geometric(
                1 - 1 / degree, len(unit_vectors)
            )
        )[::-1]
        - 1
    )
    layer_sizes = np.cumsum(np.bincount(levels)[::-1])[::-1]
    graph = HnswGraph(
        unit_vectors,
        layer_sizes,
        np.full(degree * (len(unit_vectors) + layer_sizes.sum()), NO_NODE, np.int32),
    )
    start = 1
    while start < len(unit_vectors):
        stop = min(2 * start, start + _NODE_BATCH_SIZE, layer_sizes[levels[start]])
        graph.insert(np.arange(start, stop, dtype=np.int32), levels[start], beam)
        start = stop
    return graph
