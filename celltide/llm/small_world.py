"""Hierarchical navigable small-world (HNSW) graph over one shard's unit vectors (Malkov and Yashunin, 2016).

Nodes are numbered in their random insertion order, and each layer contains a prefix of them. A layer is therefore a
single adjacency array, with a fixed number of neighbour slots per node, padded with `NO_NODE`.
"""

import numpy as np

from celltide.llm.arrays import concat_ranges
from celltide.llm.vectors import Hits

NO_NODE = -1
NODES_PER_BATCH = 256


def build_layers(vectors: np.ndarray, degree: int, beam_width: int) -> list[np.ndarray]:
    """Build the layers, bottom first. Each has 1/`degree` of the nodes below it; the bottom one has twice the slots.

    Each new node's neighbours are found by searching the graph built so far. Nodes are inserted in batches that at most
    double the graph, so that their searches can be vectorized.
    """
    layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
    while (size := len(layers[-1]) // degree) > 1:
        layers.append(np.full((size, degree), NO_NODE, np.int32))
    vectors, start = vectors.astype(np.float32), 1
    while start < len(vectors):
        stop = min(
            2 * start,
            start + NODES_PER_BATCH,
            *(len(layer) for layer in layers if len(layer) > start),
        )
        _insert(
            vectors, layers, np.arange(start, stop), degree, max(beam_width, degree)
        )
        start = stop
    return layers


def search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> Hits:
    """Descend greedily from node 0, then beam search the bottom layer for the `beam_width` nearest nodes."""
    entry_points = np.zeros(len(queries), np.int64)
    for layer in reversed(layers[1:]):
        entry_points = _beam_search(vectors, layer, queries, entry_points, 1)[0][:, 0]
    nodes, scores = _beam_search(
        vectors, layers[0], queries, entry_points, min(beam_width, len(vectors))
    )
    query_idx, slot_idx = np.nonzero(scores > -np.inf)
    return Hits(query_idx, nodes[query_idx, slot_idx], scores[query_idx, slot_idx])


def _insert(
    vectors: np.ndarray,
    layers: list[np.ndarray],
    new_nodes: np.ndarray,
    degree: int,
    beam_width: int,
) -> None:
    """Descend greedily to the new nodes' top layer. From there down, link each to `degree` nodes found by beam search.

    Nodes in the same batch are not yet reachable in the graph, so earlier ones are added to the candidates explicitly.
    """
    new_vectors = vectors[new_nodes]
    entry_points = np.zeros(len(new_nodes), np.int64)
    batch_peers = np.where(new_nodes < new_nodes[:, None], new_nodes, NO_NODE)
    peer_scores = np.where(batch_peers == NO_NODE, -np.inf, new_vectors @ new_vectors.T)
    for layer in reversed(layers):
        in_layer = new_nodes[0] < len(layer)
        nearest, scores = _beam_search(
            vectors,
            layer[: new_nodes[0]],
            new_vectors,
            entry_points,
            beam_width if in_layer else 1,
        )
        entry_points = _sort_by_similarity(nearest, scores)[:, 0]
        if in_layer:
            candidates = _sort_by_similarity(
                np.hstack([nearest, batch_peers]), np.hstack([scores, peer_scores])
            )
            layer[new_nodes, :degree] = _select_diverse_neighbours(
                vectors, new_nodes, candidates[:, :beam_width], degree
            )
            _add_reverse_edges(vectors, layer, new_nodes)


def _add_reverse_edges(
    vectors: np.ndarray, layer: np.ndarray, new_nodes: np.ndarray
) -> None:
    """Add the new nodes to their neighbours' adjacency lists, and prune lists that exceed the maximum degree."""
    max_degree = layer.shape[1]
    row_idx, slot_idx = np.nonzero(layer[new_nodes] != NO_NODE)
    targets = layer[new_nodes[row_idx], slot_idx]
    nodes, n_added = np.unique(targets, return_counts=True)
    n_existing = (layer[nodes] != NO_NODE).sum(axis=1)
    adjacency = np.pad(
        layer[nodes], ((0, 0), (0, n_added.max())), constant_values=NO_NODE
    )
    adjacency[
        np.repeat(np.arange(len(nodes)), n_added), concat_ranges(n_existing, n_added)
    ] = new_nodes[row_idx[targets.argsort(kind="stable")]]
    layer[nodes] = adjacency[:, :max_degree]

    degrees = n_existing + n_added
    overflow_idx = degrees.argsort(kind="stable")[
        np.count_nonzero(degrees <= max_degree) :
    ]
    for start in range(0, len(overflow_idx), NODES_PER_BATCH // 2):
        batch_idx = overflow_idx[start : start + NODES_PER_BATCH // 2]
        batch_nodes = nodes[batch_idx]
        candidates = adjacency[batch_idx, : degrees[batch_idx].max()]
        scores = np.where(
            candidates == NO_NODE,
            -np.inf,
            np.einsum("ncd,nd->nc", vectors[candidates], vectors[batch_nodes]),
        )
        layer[batch_nodes] = _select_diverse_neighbours(
            vectors, batch_nodes, _sort_by_similarity(candidates, scores), max_degree
        )


def _sort_by_similarity(nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.take_along_axis(nodes, np.argsort(-scores, axis=1, kind="stable"), 1)


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, limit: int
) -> np.ndarray:
    """Select up to `limit` neighbours per node from `candidates`, which must be sorted nearest first.

    A candidate that is closer to an already selected neighbour than to the node is used only to fill an otherwise
    empty slot. This preserves edges in all directions and between clusters.
    """
    candidate_vectors = vectors[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        > np.einsum("ncd,nd->nc", candidate_vectors, vectors[nodes])[:, None]
    )
    pruned = candidates == NO_NODE
    for rank in range(candidates.shape[1] - 1):
        pruned[:, rank + 1 :] |= dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
    order = np.argsort(pruned, axis=1, kind="stable")[:, :limit]
    selected = np.full((len(nodes), limit), NO_NODE)
    selected[:, : order.shape[1]] = np.take_along_axis(candidates, order, 1)
    return selected


def _beam_search(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search all queries at once, repeatedly expanding each beam's best unexpanded node and keeping the top nodes."""
    nodes = np.full((len(queries), beam_width), NO_NODE)
    scores = np.full(nodes.shape, -np.inf, vectors.dtype)
    unexpanded = np.zeros(nodes.shape, bool)
    nodes[:, 0], scores[:, 0], unexpanded[:, 0] = (
        entry_points,
        np.einsum("qd,qd->q", vectors[entry_points], queries),
        True,
    )
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[np.arange(len(queries)), entry_points] = visited[:, NO_NODE] = True
    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        best_idx = np.where(unexpanded[active], scores[active], -np.inf).argmax(axis=1)
        unexpanded[active, best_idx] = False
        neighbours = layer[nodes[active, best_idx]]
        unvisited = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        neighbour_scores = np.where(
            unvisited, (vectors[neighbours] @ queries[active, :, None])[..., 0], -np.inf
        )
        top_idx = np.argpartition(
            -np.hstack([scores[active], neighbour_scores]), beam_width, axis=1
        )[:, :beam_width]
        for beam, new_values in (
            (nodes, neighbours),
            (scores, neighbour_scores),
            (unexpanded, unvisited),
        ):
            beam[active] = np.take_along_axis(
                np.hstack([beam[active], new_values]), top_idx, 1
            )
    return nodes, scores
