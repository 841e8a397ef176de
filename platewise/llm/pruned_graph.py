"""Directed nearest-neighbour graph for one shard, built with RobustPrune.

See Subramanya et al., NeurIPS 2019. Points are unit vectors, so `1 - cosine` is half their squared
Euclidean distance. Search and pruning are vectorised over batches of points. The index one past
the last point is a sentinel for "no point".
"""

import numpy as np

from platewise.llm.arrays import concat_ranges, run_offsets

# Use multiple entry points so that a search does not get trapped in a single dense cluster.
ENTRY_POINTS = 16
BATCH = 128


class PrunedGraph:
    def __init__(self, points: np.ndarray, capacity: int):
        self.none = len(points)
        self.points = np.pad(points.astype(np.float32), [(0, 1), (0, 0)])
        self.edges = np.full((self.none + 1, capacity), self.none, np.int32)

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> "PrunedGraph":
        """Build the graph by inserting points in order, doubling the batch size up to `BATCH`.

        Back edges can grow an adjacency list to 1.5 times `degree` before it is pruned again.
        """
        graph = cls(points, degree + degree // 2)
        n_inserted = 1
        while n_inserted < len(points):
            new_nodes = np.arange(
                n_inserted, min(n_inserted + min(n_inserted, BATCH), len(points))
            )
            entry_points = np.arange(min(n_inserted, ENTRY_POINTS))
            _, candidates = graph.search(
                graph.points[new_nodes], entry_points, beam_width
            )
            graph.edges[new_nodes, :degree] = graph._prune(
                new_nodes, candidates, degree, alpha
            )
            graph._add_back_edges(new_nodes, degree, alpha)
            n_inserted += len(new_nodes)
        return graph

    def entries(self) -> np.ndarray:
        """Return a set of entry points from which every node is reachable."""
        entry_points = []
        visited = np.zeros(self.none + 1, bool)
        frontier = np.arange(min(self.none, ENTRY_POINTS))
        while len(frontier):
            entry_points.extend(frontier)
            while len(frontier):
                visited[frontier] = True
                frontier = np.unique(self.edges[frontier])
                frontier = frontier[~visited[frontier]]
            frontier = np.flatnonzero(~visited[:-1])[:1]
        return np.array(entry_points)

    def search(
        self, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `beam_width` nearest nodes by beam search, and all expanded nodes."""
        row = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), self.none + 1), bool)
        visited[:, self.none] = True
        beam = np.full((len(queries), beam_width), self.none, np.int32)
        distances = np.full(beam.shape, np.inf, np.float32)
        unexpanded = np.zeros(beam.shape, bool)
        candidates = np.tile(entry_points.astype(np.int32), (len(queries), 1))
        expanded = []
        while True:
            candidates = np.where(visited[row, candidates], self.none, candidates)
            visited[row, candidates] = True
            distances = np.hstack([distances, self._distances(queries, candidates)])
            order = np.argsort(distances, axis=1, kind="stable")[:, :beam_width]
            nearest = order + row * distances.shape[1]
            distances = distances.take(nearest)
            beam = np.hstack([beam, candidates]).take(nearest)
            unexpanded = np.hstack([unexpanded, candidates != self.none]).take(nearest)
            if not unexpanded.any():
                return beam, np.hstack(expanded)
            next_idx = unexpanded.argmax(axis=1)[:, None]
            expanded.append(
                np.where(unexpanded[row, next_idx], beam[row, next_idx], self.none)
            )
            unexpanded[row, next_idx] = False
            candidates = self.edges[expanded[-1][:, 0]]

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = np.matvec(self.points.take(nodes, axis=0), queries)
        return np.where(
            nodes == self.none, np.float32(np.inf), np.maximum(1 - cosines, 1e-9)
        )

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> np.ndarray:
        """Select up to `degree` diverse neighbours for each node, nearest first.

        A candidate is *occluded* if it is closer to a selected neighbour than to the node.
        Unoccluded candidates are selected first, then those occluded by at most a factor of `alpha`.
        """
        row = np.arange(len(nodes))
        distances = self._distances(self.points[nodes], candidates)
        vectors = self.points.take(candidates, axis=0)
        occlusion = np.where(candidates == self.none, np.inf, 0).astype(np.float32)
        selected = np.full((len(nodes), degree), self.none, np.int32)
        for slot in range(degree):
            # Distances are at most 2, so a larger penalty ranks occluded candidates last.
            cost = np.where(
                occlusion > alpha**2,
                np.inf,
                distances + np.float32(4) * (occlusion > 1),
            )
            best = cost.argmin(axis=1)
            selected[:, slot] = np.where(
                cost[row, best] < np.inf, candidates[row, best], self.none
            )
            distances_to_best = np.maximum(
                1 - np.matvec(vectors, vectors[row, best]), 1e-9
            )
            occlusion = np.maximum(occlusion, distances / distances_to_best)
            occlusion[row, best] = np.inf
        return selected

    def _add_back_edges(self, new_nodes: np.ndarray, degree: int, alpha: float) -> None:
        capacity = self.edges.shape[1]
        source, slot = np.nonzero(self.edges[new_nodes] != self.none)
        target = self.edges[new_nodes[source], slot]
        order = np.argsort(target, kind="stable")
        runs = run_offsets(target[order])
        nodes = target[order][runs[:-1]]
        n_added = np.diff(runs)
        sizes = (self.edges[nodes] != self.none).sum(axis=1)
        adjacency = np.pad(
            self.edges[nodes], [(0, 0), (0, n_added.max())], constant_values=self.none
        )
        adjacency[
            np.repeat(np.arange(len(nodes)), n_added), concat_ranges(sizes, n_added)
        ] = new_nodes[source[order]]
        self.edges[nodes] = adjacency[:, :capacity]
        over_capacity = np.flatnonzero(sizes + n_added > capacity)
        for start in range(0, len(over_capacity), BATCH):
            batch = over_capacity[start : start + BATCH]
            self.edges[nodes[batch]] = self.none
            self.edges[nodes[batch], :degree] = self._prune(
                nodes[batch], adjacency[batch], degree, alpha
            )
