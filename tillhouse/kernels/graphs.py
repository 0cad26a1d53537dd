"""Connected components over the edges within a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAX_EDGES_AT_ONCE = 2_000_000


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node ID in each node's connected component. Node IDs are zero-based."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each bounded chunk of `node`-`root` edges to a minimal set with the same connectivity."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= MAX_EDGES_AT_ONCE:
            yield _contract_batch(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _contract_batch(pa.Table.from_batches(buffer))


def _contract_batch(edges: pa.Table) -> pa.RecordBatch:
    nodes, idx = np.unique(
        np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = nodes[find_component_roots(*np.split(idx, 2), len(nodes))]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )
