"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from civitally.storage.scratch import materialize

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the smallest node ID in its component."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node in a partition with the smallest node ID in its partition-local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        nodes, endpoint_indices = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        src, dst = endpoint_indices.reshape(2, -1)
        roots = nodes[find_component_roots(src, dst, len(nodes))]
        yield pa.record_batch({"node": nodes, "root": roots})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a two-column integer edge list with its ``component`` (minimum node ID).

    Each iteration range-partitions the edges into partitions of bounded size and contracts the
    components within each. Only nodes with different roots in different partitions produce edges
    for the next iteration. Edges are emitted in both directions, so even long paths converge in
    few iterations, and high-degree nodes are spread across partitions.
    """
    spark = edges.sparkSession
    edges = materialize(
        edges.toDF("a", "b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    )
    mappings: list[DataFrame] = []
    while num_edges := edges.count():
        # Use all cores if each gets enough edges; exceed the core count only when partitions are full.
        min_partitions = min(
            spark.sparkContext.defaultParallelism, 100 * num_edges // edges_per_task
        )
        mapping = materialize(
            edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
            .repartitionByRange(
                max(min_partitions, math.ceil(num_edges / edges_per_task)), "a", "b"
            )
            .mapInArrow(_find_local_roots, "node bigint, root bigint")
            .groupBy("node")
            .agg(F.min("root").alias("component"), collect_set("root").alias("roots"))
        )
        mappings.append(mapping.select("node", "component"))
        edges = (
            mapping.selectExpr("explode(roots) AS a", "component AS b")
            .filter("a <> b")
            .distinct()
        )

    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels
