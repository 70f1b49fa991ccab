"""Connected components for graphs of any size, using iterative contraction.

Each task merges a bounded batch of edges into local components, each labeled with a root node. A node that appears in
several local components connects their roots, and those edges form the smaller graph for the next iteration. A node
emits one row per batch regardless of its degree, so high-degree nodes never become hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coppice.learning.trees.draws import splitmix64
from coppice.llm.frames import salted_join, checkpoint_frame
from coppice.runtime import ExecutionLimits, ship_package, batch_by_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, identified by one of the component's nodes."""
    ship_package(edges.sparkSession)
    batch_rows = ExecutionLimits.of(edges.sparkSession).task_rows
    labels_by_level: list[DataFrame] = []
    while True:
        contract_partition = partial(
            _merge_batches, batch_rows=batch_rows, level=len(labels_by_level)
        )
        local_roots = edges.select("a", "b").mapInArrow(
            contract_partition, "node long, root long"
        )
        local_roots = checkpoint_frame(
            local_roots.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        labels_by_level.append(local_roots.select("node", "component").distinct())
        edges = local_roots.filter("root != component").select(
            F.col("root").alias("a"), F.col("component").alias("b")
        )
        if not (n_edges := edges.count()):
            break
        edges = edges.coalesce(math.ceil(n_edges / batch_rows))

    labels = checkpoint_frame(labels_by_level.pop())
    for level_labels in reversed(labels_by_level):
        joined = salted_join(
            level_labels, labels.toDF("component", "merged"), ["component"], "left"
        )
        labels = checkpoint_frame(
            joined.select("node", F.coalesce("merged", "component").alias("component"))
        )
    return labels


def with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``component`` column by joining on ``node``. An isolated node is its own component."""
    return nodes.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def union_links(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest in which every entry points to the lowest index in its component."""
    while len(unmerged := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _merge_batches(
    batches: Iterator[pa.RecordBatch], batch_rows: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Label each local component with its lowest-hash node. Reseeding per level shrinks long chains geometrically."""
    for batch_group in batch_by_size(batches, len, batch_rows):
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in ("a", "b") for batch in batch_group]
        )
        _, first_indices, inverse = np.unique(
            splitmix64(splitmix64(endpoints) + np.uint64(level)), True, True
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    union_links(np.arange(len(nodes)), *np.split(inverse, 2))
                ],
            }
        )
