"""Partition groups of vectors into overlapping clusters of bounded size, and route queries to them.

Oversized clusters are split recursively with k-means, so no global list of centroids is needed. Each vector has
one ``HOME`` shard. At each split it is also replicated to the second-nearest cluster as a ``GUEST``, which makes
the shards overlap, and sent as a query-only ``PROBE`` to each cluster whose boundary is nearby. Probes only go
from lower- to higher-numbered clusters, so each pair of vectors is compared at most once.
"""

from collections.abc import Sequence
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_group_pairs, map_groups
from shelfcast.llm.flat_graph import fit_centroids, squared_distances
from shelfcast.llm.tables import Store
from shelfcast.operators.joins import lookup_join

HOME, GUEST, PROBE = range(3)
BLOCK_KEY = ["shard", "block"]
# Approximate number of cluster members sampled to fit centroids. All of the cluster's rows are then assigned.
SAMPLE_ROWS = 4_096
BLOCK_ROWS = 1_024
_MIN_CHILDREN, _MAX_CHILDREN = 4, 64
# Over-partition because GUEST replicas double the member count and cluster sizes are skewed.
_HEADROOM = 2.5
# Squared distances that differ by less than this count as equal.
_TIE_TOLERANCE = 1e-12
_POINTS_SCHEMA = "shard string, role int, detour double, node long, copies long, draw long, vector array<double>"


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a float64 matrix of L2-normalised rows. Vectors must be finite, non-zero and of equal dimension."""
    vectors = np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_overlapping_shards(
    nodes: DataFrame, shard_rows: int, reach: float, store: Store
) -> DataFrame:
    """Assign each node its shards and roles, with at most ``shard_rows`` ``HOME`` and ``GUEST`` rows per shard.

    The probe radius is ``reach`` divided by the square root of the dimension, because the difference between two
    vectors typically shrinks by that factor when projected onto the normal of any one cluster boundary.
    """
    routing_columns = (
        F.col("group").alias("shard"),
        F.lit(HOME).alias("role"),
        F.lit(0.0).alias("detour"),
    )
    points = nodes.select(*routing_columns, "node", "copies", "draw", "vector")
    leaf_shards = []
    is_member = F.col("role") != PROBE
    while True:
        oversized_shards = store(
            points.filter(is_member)
            .groupBy("shard")
            .count()
            .filter(F.col("count") > shard_rows)
        )
        if oversized_shards.isEmpty():
            return store(reduce(DataFrame.unionByName, leaf_shards, points))
        with_counts = lookup_join(points, oversized_shards, ["shard"], "left")
        leaf_shards.append(with_counts.filter("count IS NULL").drop("count"))
        with_counts = with_counts.dropna(subset="count")
        sample = with_counts.filter(
            is_member
            & (F.pmod(F.xxhash64("shard", "draw"), F.col("count")) < SAMPLE_ROWS)
        )
        fit = partial(_fit_shard_centroids, shard_rows=shard_rows)
        centroids = map_groups(
            sample, ["shard"], fit, "shard string, centres array<array<double>>"
        )
        blocks = split_into_blocks(with_counts, centroids, store)
        points = store(
            map_group_pairs(
                *blocks,
                BLOCK_KEY,
                partial(_route_to_children, reach=reach),
                _POINTS_SCHEMA,
            )
        )


def split_into_blocks(
    points: DataFrame, shared_rows: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Split each shard's points into blocks of about ``BLOCK_ROWS``, and replicate its shared rows to each block."""
    block_counts = store(
        points.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    )
    block_id = F.pmod("draw", F.col("blocks"))
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        lookup_join(points, block_counts, ["shard"])
        .withColumn("block", block_id)
        .drop("blocks"),
        lookup_join(shared_rows, block_counts, ["shard"])
        .withColumn("block", all_block_ids)
        .drop("blocks"),
    )


def _fit_shard_centroids(sample: pa.Table, shard_rows: int) -> Sequence:
    num_children = min(
        max(ceil(_HEADROOM * sample["count"][0].as_py() / shard_rows), _MIN_CHILDREN),
        _MAX_CHILDREN,
    )
    centroids = fit_centroids(
        to_unit_vectors(sample.sort_by("draw")["vector"]), num_children
    )
    return [sample["shard"][0].as_py()], [centroids.tolist()]


def _route_to_children(points: pa.Table, fitted: pa.Table, reach: float) -> Sequence:
    """Route a block of points to child clusters. ``detour`` sums the squared distances to the boundaries crossed."""
    points = points.sort_by([("draw", "ascending"), ("role", "ascending")])
    roles = points["role"].to_numpy()[:, None]
    centroids = np.array(fitted["centres"][0].as_py())
    distances = squared_distances(to_unit_vectors(points["vector"]), centroids)
    # Break ties randomly so that even vectors with the same direction are spread across child clusters.
    rng = np.random.default_rng(points["draw"].to_numpy().view(np.uint64).sum())
    nearest, second_nearest = np.argsort(
        distances + _TIE_TOLERANCE * rng.random(distances.shape), axis=1
    ).T[:2, :, None]

    margins = np.maximum(
        distances - np.take_along_axis(distances, nearest, axis=1) - _TIE_TOLERANCE, 0
    )
    boundary_distances = margins**2 / (
        4 * squared_distances(centroids, centroids)[nearest[:, 0]] + _TIE_TOLERANCE
    )
    total_distances = points["detour"].to_numpy()[:, None] + boundary_distances
    within_radius = total_distances <= reach**2 / centroids.shape[1]

    child_ids = np.arange(len(centroids))
    role_masks = {
        HOME: (roles == HOME) & (child_ids == nearest),
        GUEST: (roles == HOME) & (child_ids == second_nearest)
        | (roles == GUEST) & (child_ids == nearest),
        PROBE: within_radius
        & ((roles == HOME) & (child_ids > nearest) | (roles == PROBE)),
    }
    new_roles, rows, targets = np.nonzero(
        [role_masks[role] for role in sorted(role_masks)]
    )
    shard_names = pa.array(
        [f"{fitted['shard'][0].as_py()}/{child_id}" for child_id in child_ids]
    )
    payload = points.select(["node", "copies", "draw", "vector"]).take(rows).columns
    return (
        shard_names.take(targets),
        new_roles,
        total_distances[rows, targets],
        *(column.combine_chunks() for column in payload),
    )
