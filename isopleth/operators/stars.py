"""Partition-local connected components with path compression.

This module is shipped to executors with the job and imports nothing from this package.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def local_stars(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Convert edges (a, b, hash of a, hash of b) into star graphs with the same connectivity.

    Within each chunk of edges, every node ``a`` is linked to ``b``, the node with the lowest hash
    in its connected component.
    """
    for first_batch in batches:
        chunk = [first_batch]
        edge_count = len(first_batch)
        while edge_count < edges_at_once and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            edge_count += len(batch)
        a, b, a_hash, b_hash = pa.concat_batches(chunk).columns
        hash_order = pc.sort_indices(pa.concat_arrays([a_hash, b_hash]))
        nodes = pa.concat_arrays([a, b]).take(hash_order).unique()
        edges = np.stack(
            [pc.index_in(endpoints, nodes).to_numpy() for endpoints in (a, b)]
        )
        yield pa.record_batch(
            {"a": nodes, "b": nodes.take(find_min_reachable_nodes(edges, len(nodes)))}
        )


def find_min_reachable_nodes(edges: np.ndarray, size: int) -> np.ndarray:
    """Return the lowest reachable node index for each of ``size`` nodes.

    ``edges`` is a two-row array of endpoint indices, with one column per undirected edge.
    """
    parent = np.arange(size)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    return parent
