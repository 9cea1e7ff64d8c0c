"""Near-duplicate detection for embeddings using a robust-pruned flat graph index.

1. Deduplicate identical vectors and cluster each label's vectors into overlapping shards.
2. Build a graph per shard and merge each node's adjacency lists across shards.
3. For each vector, search the merged graph within its home shard and adjacent shards, starting from their medoids
   and expanding until no new nodes are in range. Verify the candidates in double precision.
4. Measure recall against brute force. If it is too low, retry with a wider search.

Each task counts the links it finds and emits only their spanning forest, so a large cluster of near-duplicates
is never output as a full list of pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    to_list_array,
    map_group_pairs,
    map_groups,
    map_partitions,
    lengths_to_offsets,
)
from shelfcast.llm.components import label_components, spanning_star_edges
from shelfcast.llm.flat_graph import FlatGraph, find_medoids
from shelfcast.llm.tables import Store, scratch_tables, materialize_result
from shelfcast.llm.vector_shards import (
    BLOCK_KEY,
    GUEST,
    HOME,
    PROBE,
    split_into_blocks,
    assign_overlapping_shards,
    to_unit_vectors,
)

MIN_COSINE = 0.93
# Allow for rounding error, since the search runs in single precision.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphParams:
    """Parameters for the graph index and its recall audit.

    A vector also probes an adjacent shard if it is within ``probe_spread`` standard deviations of the boundary.
    The audit compares a hash-based sample of ``audit_rows`` vectors against all vectors.
    """

    shard_rows: int = 1_024
    degree: int = 16
    alpha: float = 1.2
    beam: int = 24
    probe_spread: float = 2.5
    audit_rows: int = 1_024
    min_recall: float = 0.95


DEFAULT_GRAPH = GraphParams()


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    params: GraphParams = DEFAULT_GRAPH,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the run's audited ``recall`` for each input row.

    Two rows are linked if they share a ``label`` and the search finds that their ``embedding`` cosine similarity is
    at least ``min_cosine``; pairs below the threshold are never linked. ``component_id`` is the minimum ID in the
    component, and rows with that ID are marked ``kept``.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows and IDs are counted
    separately and each produce an output row. Rows with a null ID can still be linked; ``component_id`` is null
    only if every ID in the component is null. Other columns are ignored.
    """
    if params.shard_rows < 2:
        raise ValueError("A shard must have room for two vectors.")
    input_df = embeddings.select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")
    )
    with scratch_tables(embeddings.sparkSession, "embedding-dedup") as store:
        nodes = store(_distinct_vectors(input_df))
        while True:
            matches = store(_search_graph(nodes, min_cosine, params, store))
            link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
            node_stats = store(
                nodes.drop("vector")
                .join(link_counts, "node", "left")
                .fillna(0, "links")
            )
            recall = _audit_recall(nodes, node_stats, min_cosine, params.audit_rows)
            if recall >= params.min_recall or params.beam >= params.shard_rows:
                break
            params = replace(
                params, beam=2 * params.beam, probe_spread=2 * params.probe_spread
            )
        forest = matches.select("node", "parent").filter("node != parent")
        components = label_components(node_stats, forest, store).join(
            nodes.select("node", "vector"), "node"
        )
        n_links = (F.col("links") + F.col("copies") - 1).alias("n_links")
        results = materialize_result(
            components.select("label", "vector", n_links, "component_id"),
            "embedding-groups",
        )
    component_id = F.coalesce("component_id", "vec_id")
    return input_df.join(results, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("recall"),
    )


def _distinct_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate by label and vector, and assign ``node`` IDs.

    Nodes are only comparable within a ``group``. ``draw`` is a pseudorandom sort key.
    """
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return (
        df.filter(F.col("label").isNotNull() & is_finite & is_nonzero)
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn(
            "group", F.to_json(F.struct("label", F.size("vector").alias("size")))
        )
        .withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "draw": F.xxhash64("group", "vector"),
            }
        )
    )


def _search_graph(
    nodes: DataFrame, min_cosine: float, params: GraphParams, store: Store
) -> DataFrame:
    """Build and search the graph, returning rows of ``node``, a partial ``links`` count and a connected ``parent``."""
    radius = sqrt(2 - 2 * min_cosine)
    assignments = assign_overlapping_shards(
        nodes, params.shard_rows, params.probe_spread * radius, store
    )
    members = assignments.filter(F.col("role") != PROBE)
    queries = assignments.filter(F.col("role") != GUEST)
    adjacency = map_groups(
        members,
        ["shard"],
        partial(_build_shard_graph, params=params),
        "node long, neighbours array<long>",
    )
    merged = adjacency.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )
    search_fn = partial(_search_shard, min_cosine=min_cosine, beam=params.beam)
    blocks = split_into_blocks(queries, store(members.join(merged, "node")), store)
    return map_group_pairs(
        *blocks, BLOCK_KEY, search_fn, "node long, links long, parent long"
    )


def _build_shard_graph(members: pa.Table, params: GraphParams) -> Sequence:
    members = members.sort_by("draw")
    node_ids = members["node"].to_numpy()
    vectors = to_unit_vectors(members["vector"]).astype(np.float32)
    edges = FlatGraph.build(vectors, params.degree, params.beam, params.alpha).edges
    return node_ids, to_list_array(
        node_ids[np.nonzero(edges)[1]], lengths_to_offsets(edges.sum(axis=1))
    )


def _search_shard(
    queries: pa.Table, members: pa.Table, min_cosine: float, beam: int
) -> Sequence:
    """Match a block of queries against the shard's ``HOME`` vectors. ``GUEST`` vectors are only used for traversal."""
    members = members.sort_by("draw")
    query_vecs = to_unit_vectors(queries["vector"])
    member_vecs = to_unit_vectors(members["vector"])
    # Relax the threshold, since nodes slightly out of range may lead to others that are in range.
    relaxed_cosine = 2 * min_cosine - 1 - _ROUNDING_TOLERANCE
    is_candidate = _merge_shard_graphs(
        members, member_vecs.astype(np.float32)
    ).range_search(query_vecs.astype(np.float32), relaxed_cosine, beam)

    is_probe = queries["role"].to_numpy() == PROBE
    owns_pair = is_probe[:, None] | (
        queries["draw"].to_numpy()[:, None] < members["draw"].to_numpy()
    )
    linked = is_candidate & owns_pair & (members["role"].to_numpy() == HOME)
    rows = np.flatnonzero(linked.any(axis=1))
    columns = np.flatnonzero(linked.any(axis=0))
    linked = linked[np.ix_(rows, columns)] & (
        query_vecs[rows] @ member_vecs[columns].T >= min_cosine
    )

    query_ids = queries["node"].to_numpy()[rows]
    member_ids = members["node"].to_numpy()[columns]
    link_counts = (
        linked @ members["copies"].to_numpy()[columns],
        queries["copies"].to_numpy()[rows] @ linked,
    )
    query_idx, member_idx = np.nonzero(linked)
    children, parents = spanning_star_edges(
        query_ids[query_idx], member_ids[member_idx]
    )
    return (
        np.concatenate([query_ids, member_ids, children]),
        np.concatenate([*link_counts, np.zeros_like(children)]),
        np.concatenate([query_ids, member_ids, parents]),
    )


def _merge_shard_graphs(members: pa.Table, vectors: np.ndarray) -> FlatGraph:
    """Return the subgraph induced by a shard's members, including edges built by other shards."""
    adjacency = members["neighbours"].combine_chunks()
    targets = (
        pc.index_in(adjacency.flatten(), members["node"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    sources = pc.list_parent_indices(adjacency).to_numpy()
    edges = np.zeros((len(vectors), len(vectors)), bool)
    edges[sources[targets >= 0], targets[targets >= 0]] = True
    return FlatGraph(vectors, edges, find_medoids(vectors))


def _audit_recall(
    nodes: DataFrame, node_stats: DataFrame, min_cosine: float, audit_rows: int
) -> float:
    """Return the lower of micro- and macro-averaged link recall on a sample, using brute force as ground truth."""
    vectors = nodes.select("group", "node", "copies", "vector", "draw")
    sample = nodes.sparkSession.sparkContext.broadcast(
        vectors.orderBy(F.xxhash64("draw")).limit(audit_rows).toArrow()
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for group in set(pc.unique(batch["group"])) & set(
                pc.unique(sample.value["group"])
            ):
                queries, candidates = (
                    rows.filter(pc.equal(rows["group"], group))
                    for rows in (sample.value, batch)
                )
                linked = (
                    to_unit_vectors(queries["vector"])
                    @ to_unit_vectors(candidates["vector"]).T
                    >= min_cosine
                )
                linked &= (
                    queries["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
                )
                yield queries["node"].to_numpy(), linked @ candidates[
                    "copies"
                ].to_numpy()

    expected = (
        map_partitions(vectors, count_links, "node long, due long")
        .groupBy("node")
        .agg(F.sum("due").alias("due"))
    )
    recall = F.least(
        F.sum("links") / F.sum("due"), F.avg(F.col("links") / F.col("due")), F.lit(1.0)
    )
    return expected.filter("due > 0").join(node_stats, "node").agg(recall).first()[0]
