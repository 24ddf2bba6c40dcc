"""Per-shard hierarchical navigable small-world (HNSW) graph for inner product search (Malkov and Yashunin, 2018).

Inserts and queries are processed in batches, with graph traversal vectorised across each batch.
"""

from dataclasses import dataclass, replace

import numpy as np

from sideline.llm.text import lengths_to_offsets

NO_NODE = -1
BATCH_COMPONENTS = 1 << 14
EXPANDED_PER_STEP = 4
SEARCH_BEAMS = (128, 192, 256, 384, 512, 768, 1024)
TARGET_RECALL = 0.95
PROBES, NEIGHBOURS_PER_PROBE = 128, 20


@dataclass(frozen=True)
class Graph:
    """An HNSW graph: the vectors and one matrix per layer, with a ``NO_NODE``-padded row of neighbours per node.

    The vectors must be in random order. Each layer then contains the first ``1 / links`` of the nodes in the layer
    below, which gives the usual geometric level distribution, and node 0 is the entry point. The bottom layer has twice
    as many links per node. ``recall`` is the recall against brute force at ``search_beam``, or None if not measured.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]
    search_beam: int = SEARCH_BEAMS[0]
    recall: float | None = None

    @classmethod
    def _unlinked(cls, vectors: np.ndarray, links: int) -> "Graph":
        if links < 2:
            raise ValueError("a node needs at least two links")
        layers = [np.full((len(vectors), 2 * links), NO_NODE, np.int32)]
        while len(layers[-1]) >= 2 * links:
            layers.append(np.full((len(layers[-1]) // links, links), NO_NODE, np.int32))
        return cls((vectors / np.abs(vectors).max()).astype(np.float32), layers)

    @classmethod
    def build(
        cls,
        vectors: np.ndarray,
        links: int,
        beam: int,
        target_recall: float = TARGET_RECALL,
    ) -> "Graph":
        """Build the graph and select the smallest of ``SEARCH_BEAMS`` that meets ``target_recall``, else the largest.

        The last vectors are held out as tuning queries and inserted afterwards, because querying with nodes that are
        already in the graph would overestimate recall.
        """
        graph = cls._unlinked(vectors, links)
        holdout_start = len(vectors) - min(PROBES, len(vectors) // 4)
        graph._insert(1, holdout_start, links, beam)
        if holdout_start < len(vectors):
            graph = graph._tuned(
                vectors[:holdout_start], vectors[holdout_start:], target_recall
            )
            graph._insert(holdout_start, len(vectors), links, beam)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, links: int, neighbours: np.ndarray
    ) -> "Graph":
        """Reconstruct a graph from the neighbour array returned by :meth:`to_flat`."""
        graph = cls._unlinked(vectors, links)
        for layer, indices in zip(graph.layers, graph._flat_places()[1]):
            layer[:] = neighbours[indices]
        return graph

    def to_flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return per-node offsets and a flat array of each node's neighbours, ordered from the bottom layer up."""
        offsets, indices_by_layer = self._flat_places()
        neighbours = np.empty(offsets[-1], np.int32)
        for layer, indices in zip(self.layers, indices_by_layer):
            neighbours[indices] = layer
        return offsets, neighbours

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found for each query, unordered and padded with ``NO_NODE``."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        results = []
        for batch in np.split(queries, range(self._batch, len(queries), self._batch)):
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(self.layers[1:]):
                entry_points = self._search_layer(
                    layer, batch, entry_points, min(beam, layer.shape[1])
                )
            results.append(
                self._search_layer(self.layers[0], batch, entry_points, beam)
            )
        return np.concatenate(results)

    @property
    def _batch(self) -> int:
        return int(np.clip(BATCH_COMPONENTS // self.vectors.shape[1], 16, 256))

    def _insert(self, start: int, stop: int, links: int, beam: int) -> None:
        """Insert the nodes in ``[start, stop)``.

        Nodes in the same batch cannot link to each other, so batches are kept small relative to the graph.
        """
        while start < stop:
            level_ends = [len(layer) for layer in self.layers if len(layer) > start]
            batch = np.arange(
                start, min(start + min(self._batch, start // 4 + 1), stop, *level_ends)
            )
            nearest = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(self.layers):
                in_layer = start < len(layer)
                nearest = self._search_layer(
                    layer,
                    self.vectors[batch],
                    nearest,
                    max(beam, links) if in_layer else links,
                )
                if in_layer:
                    layer[batch, :links] = self._choose_neighbours(
                        batch, nearest, links
                    )
                    self._link_back(layer, batch, links)
            start += len(batch)

    def _tuned(
        self, indexed_vectors: np.ndarray, probes: np.ndarray, target_recall: float
    ) -> "Graph":
        exact_scores = probes @ indexed_vectors.T
        k = min(NEIGHBOURS_PER_PROBE, len(indexed_vectors))
        is_top_k = exact_scores >= np.partition(exact_scores, -k, axis=1)[:, [-k]]
        for beam in SEARCH_BEAMS:
            results = self.search(probes, beam)
            hits = (
                np.take_along_axis(is_top_k, results, axis=1) & (results != NO_NODE)
            ).sum(axis=1)
            recall = float(np.minimum(hits, k).mean() / k)
            if recall >= target_recall:
                break
        return replace(self, search_beam=beam, recall=recall)

    def _flat_places(self) -> tuple[np.ndarray, list[np.ndarray]]:
        nodes = np.arange(len(self.vectors))
        offsets = lengths_to_offsets(
            sum((nodes < len(layer)) * layer.shape[1] for layer in self.layers)
        )
        layer_offsets = lengths_to_offsets(
            np.array([layer.shape[1] for layer in self.layers])
        )
        spans = zip(self.layers, layer_offsets, layer_offsets[1:])
        return offsets, [
            offsets[: len(layer), None] + np.arange(start, end)
            for layer, start, end in spans
        ]

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == NO_NODE,
            -np.inf,
            (self.vectors.take(nodes, 0) @ queries[:, :, None])[:, :, 0],
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a best-first search of one layer, keeping the top ``beam`` nodes until all of them are expanded."""
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=NO_NODE,
        )
        scores = self._scores(queries, nodes)
        is_open = nodes != NO_NODE
        # Each query has a block of visited markers: a leading slot for NO_NODE, then one slot per node.
        visited = np.zeros(len(queries) * (len(layer) + 1), np.int16)
        visited_offsets = np.arange(1, len(visited), len(layer) + 1)[:, None]
        visited[visited_offsets + nodes] = -1
        n_expand = min(EXPANDED_PER_STEP, beam)
        column_ids = np.arange(1, n_expand * layer.shape[1] + 1, dtype=np.int16)
        results = nodes.copy()
        active_queries = np.arange(len(queries))
        while len(active_queries):
            to_expand = _top_k_flat_indices(
                np.where(is_open, scores, -np.inf), n_expand
            )
            neighbours = np.where(
                is_open.take(to_expand)[:, :, None],
                layer.take(nodes.take(to_expand), 0),
                NO_NODE,
            )
            neighbours = neighbours.reshape(len(active_queries), -1)
            is_open.put(to_expand, False)
            # Deduplicate nodes reached more than once in this step: only one column id survives in each slot.
            slots = visited_offsets[active_queries] + neighbours
            is_unvisited = visited.take(slots) == 0
            visited.put(slots, column_ids)
            neighbours = np.where(
                is_unvisited & (visited.take(slots) == column_ids), neighbours, NO_NODE
            )

            scores = np.hstack(
                [scores, self._scores(queries[active_queries], neighbours)]
            )
            top_indices = _top_k_flat_indices(scores, beam)
            is_open = np.hstack([is_open, neighbours != NO_NODE]).take(top_indices)
            results[active_queries] = np.hstack([nodes, neighbours]).take(top_indices)
            is_active = is_open.any(axis=1)
            active_queries = active_queries[is_active]
            nodes = results[active_queries]
            scores = scores.take(top_indices[is_active])
            is_open = is_open[is_active]
        return results

    def _choose_neighbours(
        self, nodes: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` neighbours per node using the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour are preferred, so that links span clusters.
        """
        rows = np.arange(len(nodes))[:, None]
        scores = self._scores(self.vectors[nodes], candidates)
        nearest_first = rows, np.argsort(-scores, axis=1)
        candidates = candidates[nearest_first]
        scores = scores[nearest_first]
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :]
        )
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return candidates[rows, np.argsort(is_pruned, axis=1, kind="stable")[:, :k]]

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray, links: int) -> None:
        """Add reverse links from each node to the nearest new nodes that selected it, pruning on overflow."""
        sources = np.repeat(new_nodes, links)
        targets = layer[new_nodes, :links].ravel()
        order = np.lexsort(
            (
                -self._scores(
                    self.vectors[new_nodes], layer[new_nodes, :links]
                ).ravel(),
                targets,
            )
        )
        order = order[targets[order] != NO_NODE]
        unique_targets, group_starts, row = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        rank = np.arange(len(order)) - group_starts[row]
        reverse_links = np.full(
            (len(unique_targets), min(links, rank.max() + 1)), NO_NODE, np.int32
        )
        reverse_links[row[rank < links], rank[rank < links]] = sources[order][
            rank < links
        ]

        merged = -np.sort(-np.hstack([layer[unique_targets], reverse_links]), axis=1)
        max_degree = layer.shape[1]
        layer[unique_targets] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), self._batch):
            batch = overflow_rows[start : start + self._batch]
            layer[unique_targets[batch]] = self._choose_neighbours(
                unique_targets[batch], merged[batch], max_degree
            )


def _top_k_flat_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` highest scores in the flattened matrix."""
    return (
        np.argpartition(-scores, k - 1, axis=1)[:, :k]
        + np.arange(0, scores.size, scores.shape[1])[:, None]
    )
