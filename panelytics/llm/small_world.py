"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2016).

Nodes are numbered by descending level, so each layer holds a prefix of the nodes and node 0 is the
entry point. A layer is a flat array with a fixed number of neighbour slots per node, padded with
-1. Searches and insertions are batched so the work is vectorised in NumPy.
"""

import numpy as np

_SEARCHES_PER_BATCH = 512
_FLOATS_PER_BATCH = 1 << 22

# A beam entry packs the distance bits, the node id and an expanded flag into one sortable integer.
_EMPTY_ENTRY = np.iinfo(np.uint64).max


class SmallWorld:
    """An HNSW graph over unit vectors, searched by Euclidean distance."""

    def __init__(
        self, points: np.ndarray, layer_sizes: np.ndarray, neighbours: np.ndarray
    ):
        self.points = points.astype(np.float32)
        self.layer_sizes = layer_sizes
        self.neighbours = neighbours
        # The bottom layer has twice as many slots per node as the others.
        layer_weights = np.append(2 * layer_sizes[0], layer_sizes[1:])
        parts = np.split(
            neighbours,
            np.cumsum(layer_weights)[:-1] * (len(neighbours) // layer_weights.sum()),
        )
        self.layers = [part.reshape(size, -1) for part, size in zip(parts, layer_sizes)]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build a graph from `points`, which should be distinct and in random order."""
        levels = np.random.default_rng(0).geometric(1 - 1 / degree, len(points))
        sizes = np.array([(levels > layer).sum() for layer in range(levels.max())])
        graph = cls(
            points, sizes, np.full((sizes[0] + sizes.sum()) * degree, -1, np.int32)
        )
        n_inserted = 1
        while n_inserted < len(points):
            # Nodes in a batch cannot find each other, so keep batches small relative to the graph.
            stop = min(
                len(points), n_inserted + min(n_inserted // 8 + 1, _SEARCHES_PER_BATCH)
            )
            graph._insert(np.arange(n_inserted, stop), degree, beam)
            n_inserted = stop
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found per unit vector, nearest first and padded with -1."""
        results = []
        for start in range(0, len(queries), _SEARCHES_PER_BATCH):
            batch = queries[start : start + _SEARCHES_PER_BATCH].astype(np.float32)
            entry_points = np.zeros(len(batch), np.int64)
            for layer in self.layers[:0:-1]:
                entry_points = self._explore(layer, batch, entry_points, 1)[:, 0]
            results.append(self._explore(self.layers[0], batch, entry_points, beam))
        return np.concatenate(results)

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        entry_points = np.zeros(len(nodes), np.int64)
        for layer in self.layers[::-1]:
            in_layer = nodes < len(layer)
            below_layer = nodes >= len(layer)
            nearest = self._explore(
                layer, self.points[nodes[below_layer]], entry_points[below_layer], 1
            )
            entry_points[below_layer] = nearest[:, 0]
            if in_layer.any():
                nearest = self._explore(
                    layer, self.points[nodes[in_layer]], entry_points[in_layer], beam
                )
                entry_points[in_layer] = nearest[:, 0]
                layer[nodes[in_layer], :degree] = self._select(
                    nodes[in_layer], nearest, degree
                )
                self._link_back(layer, nodes[in_layer])

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run best-first search, expanding each beam's nearest unexpanded node until none remain."""
        # The extra sentinel column marks unused slots (-1) as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        beams = np.full((len(queries), beam), _EMPTY_ENTRY)
        active = np.arange(len(queries))
        frontier = entry_points[:, None]
        while len(active):
            row, slot = np.nonzero(~visited[active[:, None], frontier])
            query, node = active[row], frontier[row, slot]
            visited[query, node] = True
            distance = _squared_norms(
                self.points.take(node, 0) - queries.take(query, 0)
            )
            new_entries = np.full(frontier.shape, _EMPTY_ENTRY)
            new_entries[row, slot] = (
                distance.view(np.int32).astype(np.int64) << 32 | node << 1
            )
            merged = np.sort(np.hstack([beams[active], new_entries]), axis=1)[:, :beam]
            beams[active] = merged
            is_unexpanded = merged & 1 == 0
            still_active = is_unexpanded.any(axis=1)
            active = active[still_active]
            nearest = is_unexpanded.argmax(axis=1)[still_active]
            beams[active, nearest] |= 1
            frontier = layer[_unpack_node_ids(beams[active, nearest])]
        return _unpack_node_ids(beams)

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours nearest first, pruning any closer to a selected one than to the node.

        This heuristic diversifies edge directions and preserves connectivity between clusters.
        """
        batch_size = max(
            1, _FLOATS_PER_BATCH // (candidates.shape[1] * self.points.shape[1])
        )
        if len(nodes) > batch_size:
            batches = [
                slice(start, start + batch_size)
                for start in range(0, len(nodes), batch_size)
            ]
            return np.vstack(
                [
                    self._select(nodes[batch], candidates[batch], max_degree)
                    for batch in batches
                ]
            )
        rows = np.arange(len(nodes))[:, None]
        offsets = self.points[candidates] - self.points[nodes, None]
        order = np.argsort(
            np.where(candidates < 0, np.inf, _squared_norms(offsets)), axis=1
        )
        candidates, offsets = candidates[rows, order], offsets[rows, order]
        # With the node at the origin, b is closer to a than to the node if 2 a.b > a.a.
        occludes = (
            2 * offsets @ offsets.transpose(0, 2, 1)
            > _squared_norms(offsets)[:, :, None]
        )
        is_selected = candidates >= 0
        for i in range(candidates.shape[1] - 1):
            is_selected[:, i + 1 :] &= ~(
                is_selected[:, i, None] & occludes[:, i, i + 1 :]
            )
        return _compact_links(np.where(is_selected, candidates, -1))[:, :max_degree]

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes, pruning any neighbour list that overflows."""
        row, slot = np.nonzero(layer[nodes] >= 0)
        order = np.argsort(layer[nodes[row], slot], kind="stable")
        sources = nodes[row][order]
        targets = layer[nodes[row], slot][order]
        ranks = np.arange(len(targets)) - np.searchsorted(targets, targets)
        max_degree = layer.shape[1]
        extra_slots = max_degree // 2
        for start in range(0, ranks.max() + 1, extra_slots):
            in_batch = (ranks >= start) & (ranks < start + extra_slots)
            batch_targets, target_rows = np.unique(
                targets[in_batch], return_inverse=True
            )
            links = np.hstack(
                [layer[batch_targets], np.full((len(batch_targets), extra_slots), -1)]
            )
            links[target_rows, max_degree + ranks[in_batch] - start] = sources[in_batch]
            links = _compact_links(links)
            overflows = links[:, max_degree] >= 0
            if overflows.any():
                links[overflows, :max_degree] = self._select(
                    batch_targets[overflows], links[overflows], max_degree
                )
            layer[batch_targets] = links[:, :max_degree]


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    """Extract node ids from packed beam entries. Empty entries decode to -1."""
    return entries.astype(np.int32) >> 1


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _compact_links(links: np.ndarray) -> np.ndarray:
    """Move unused slots to the end of each row."""
    return np.take_along_axis(
        links, np.argsort(links < 0, axis=1, kind="stable"), axis=1
    )
