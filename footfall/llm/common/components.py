"""Distributed connected components for graphs whose edges do not fit on one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.common.tables import checkpoint_rows
from footfall.plans.workers import add_package_to_worker_path

LINKS = "a bigint, b bigint"

_LINKS_AT_ONCE = 1 << 19


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in the edges ``(a, b)``; a component's id is its smallest node.

    Each iteration gives every node the minimum label in its neighbourhood and contracts nodes that share a
    label. The iteration count is logarithmic in the longest path, provided that node ids are randomly
    distributed, as hashes are. High-degree nodes are aggregated map-side, and AQE splits their skewed joins.
    """
    add_package_to_worker_path(edges_df.sparkSession)
    # The edges a task emits may depend on its row order, so checkpoint them before repartitioning.
    edges_df = checkpoint_rows(edges_df, "links")
    label_history = []
    while True:
        edges_df = checkpoint_rows(
            edges_df.hint("rebalance").mapInArrow(_sparsify_batches, LINKS), "links"
        )
        if edges_df.isEmpty():
            break
        endpoints_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("least")
        )
        labels_df = checkpoint_rows(
            endpoints_df.groupBy("node").agg(F.min("least").alias("component")),
            "components",
        )
        label_history.append(labels_df)
        edges_df = (
            _relabel_nodes(_relabel_nodes(edges_df, "a", labels_df), "b", labels_df)
            .filter("a != b")
            .distinct()
        )

    components_df = (
        label_history.pop() if label_history else edges_df.toDF("node", "component")
    )
    for labels_df in reversed(label_history):
        components_df = _relabel_nodes(labels_df, "component", components_df)
    return components_df


def spanning_edges(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Sparsify a stream of ``(2, n)`` edge arrays into star graphs with the same connectivity."""
    buffer, count = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        count += edges.shape[1]
        if count >= _LINKS_AT_ONCE:
            buffer = [_star_edges(np.hstack(buffer))]
            count = buffer[0].shape[1]
            if count >= _LINKS_AT_ONCE // 2:
                yield pa.record_batch(list(buffer.pop()), ["a", "b"])
                count = 0
    if count:
        yield pa.record_batch(list(_star_edges(np.hstack(buffer))), ["a", "b"])


def _sparsify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return spanning_edges(
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    )


def _star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, ancestor := root[root]):
            root = ancestor
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[root]
    return np.stack([nodes[is_leaf], nodes[root[is_leaf]]])


def _relabel_nodes(rows: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    joined_df = rows.join(labels_df.toDF(column, "new_name"), column, "left")
    return joined_df.withColumn(column, F.coalesce("new_name", column)).select(
        *rows.columns
    )
