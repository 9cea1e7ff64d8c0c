"""Distributed connected components for graphs of any size.

Iterations alternate the two steps of Kiveris et al., "Connected components in MapReduce and beyond" (2014). The
large-star step is an aggregation and a join; in both, Spark handles the skew caused by a high-degree node.
The small-star step is extended so that a task merges all nodes that are connected within a batch.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_batches
from shelfcast.llm.tables import Store


def label_components(nodes: DataFrame, edges: DataFrame, store: Store) -> DataFrame:
    """Label each ``node`` with its component's ``root`` and ``component_id`` (the component's minimum ``first_id``).

    ``edges`` has two node columns. Edges may be in any order or direction and may contain duplicates.
    """
    parents = store(_merge_batches(edges))
    while not _is_star_forest(parents):
        parents = store(
            _merge_batches(
                _large_star(parents)
                .hint("rebalance", "node")
                .sortWithinPartitions("node")
            )
        )
    with_roots = (
        nodes.join(parents, "node", "left")
        .withColumn("root", F.coalesce("parent", "node"))
        .drop("parent")
    )
    with_roots = store(with_roots)
    return with_roots.join(
        store(with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))),
        "root",
    )


def spanning_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _merge_batches(edges: DataFrame) -> DataFrame:
    def merge(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return spanning_star_edges(batch[0].to_numpy(), batch[1].to_numpy())

    return map_batches(edges, merge, "node long, parent long")


def _large_star(parents: DataFrame) -> DataFrame:
    """Replace the parent of each edge with that parent's smallest parent, if it has one."""
    min_parents = (
        parents.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return parents.join(min_parents, "parent", "left").select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def _is_star_forest(parents: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = parents.select("node", F.lit(1).alias("up")).union(
        parents.select("parent", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("parents"), F.count("*").alias("links")
    )
    return degrees.filter("parents > 0 AND links > 1").count() == 0
