"""BK-trees over 64-bit fingerprints. Trees are concatenated in flat arrays and processed level by level."""

import numpy as np

from sideline.llm.text import concat_ranges

# Edge key = parent index * EDGES_PER_NODE + Hamming distance.
EDGES_PER_NODE = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one BK-tree per segment of ``values`` delimited by ``offsets``, rooted at the segment's first value.

    Insertion follows the edge keyed by the value's distance to the current node, adding a child if that edge is missing.
    Returns each value's parent index relative to the start of its segment, or -1 for a root.
    """
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    parents = np.full(len(values), -1, np.int32)
    pending = np.flatnonzero(np.arange(len(values)) != roots)
    nodes = roots[pending]
    while len(pending):
        edge_keys = nodes * EDGES_PER_NODE + hamming_distance(
            values[pending], values[nodes]
        )
        _, first_idx, edge_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        inserted = pending[first_idx]
        parents[inserted] = nodes[first_idx] - roots[inserted]
        still_pending = pending != inserted[edge_idx]
        pending = pending[still_pending]
        nodes = inserted[edge_idx][still_pending]
    return parents


def search_trees(
    values: np.ndarray,
    parents: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search tree ``tree_ids[i]`` for ``queries[i]``. Returns the query and value indices of matches within ``radius``.

    By the triangle inequality, a query at distance d from a node can only match in subtrees whose edge distance is
    between d - radius and d + radius. All other subtrees are pruned.
    """
    children = np.flatnonzero(parents >= 0)
    parent_idx = (parents + np.repeat(offsets[:-1], np.diff(offsets)))[children]
    edge_keys = parent_idx * EDGES_PER_NODE + hamming_distance(
        values[children], values[parent_idx]
    )
    order = np.argsort(edge_keys)
    edge_keys = edge_keys[order]
    children = children[order]

    query_idx = np.arange(len(queries))
    nodes = offsets[tree_ids]
    matches = [np.empty((2, 0), np.int64)]
    while len(query_idx):
        distances = hamming_distance(queries[query_idx], values[nodes])
        matches.append(
            np.stack([query_idx[distances <= radius], nodes[distances <= radius]])
        )
        starts = np.searchsorted(
            edge_keys, nodes * EDGES_PER_NODE + np.maximum(distances - radius, 0)
        )
        ends = np.searchsorted(
            edge_keys,
            nodes * EDGES_PER_NODE + np.minimum(distances + radius, 64),
            "right",
        )
        query_idx = np.repeat(query_idx, ends - starts)
        nodes = children[concat_ranges(starts, ends - starts)]
    return tuple(np.concatenate(matches, axis=1))
