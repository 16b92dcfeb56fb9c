"""Connected components of a graph of linked documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aislepulse.llm.tasks import Batches, Columns, map_partitions
from aislepulse.operators.components import connected_components

# Approximate number of edges (8 MB) that a task contracts at a time.
EDGE_BATCH_SIZE = 500_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `doc_id` in an edge list to `component_id`, the minimum id in its component.

    The minimum id itself has no output row. Each task first contracts its edges locally, which
    leaves fewer and shorter paths for the subsequent shuffles.
    """
    contracted = map_partitions(edges, _contract_edges, "doc_id long, root long")
    return connected_components(contracted).toDF("doc_id", "component_id")


def find_component_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in a (2, n) edge array and the minimum id in each one's component."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return ids, ids[roots]


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGE_BATCH_SIZE:
            yield _union_find(buffer)
            buffer = []
    if buffer:
        yield _union_find(buffer)


def _union_find(batches: list[pa.RecordBatch]) -> Columns:
    edges = np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    return dict(zip(("doc_id", "root"), find_component_roots(edges)))
