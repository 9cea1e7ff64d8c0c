from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.embedding_dedup import GraphParams, embedding_components
from shelfcast.llm.flat_graph import FlatGraph, robust_prune
from shelfcast.llm.queries import near_duplicate_embeddings
from tests.llm.corpora import multiset, read_table_rows
from tests.llm.graphs import min_component_ids

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id long, label int, embedding array<double>"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(("node", "vector", "shard", "kept", "n_links"), F.lit("extra"))
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_near_duplicate_vectors(seed, n_base, cluster_size):
    """Generate random vectors, a near-threshold neighbour for half of them, and one large near-duplicate cluster."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n_base, 64))
    neighbours = base[::2] + 0.36 * rng.normal(size=base[::2].shape)
    return unit(
        np.concatenate(
            [base, neighbours, base[1] + 0.1 * rng.normal(size=(cluster_size, 64))]
        )
    )


def brute_force_adjacency(vectors, labels):
    return (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def test_robust_prune_drops_occluded_neighbours():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [-4, 0]], np.float32)
    candidates = np.ones((1, 5), bool)
    assert np.flatnonzero(
        robust_prune(points, np.array([0]), candidates, 8, 1.2)
    ).tolist() == [1, 3, 4]
    assert np.flatnonzero(
        robust_prune(points, np.array([0]), candidates, 2, 1.2)
    ).tolist() == [1, 3]
    assert np.flatnonzero(
        robust_prune(points, np.array([0]), candidates, 8, 2.5)
    ).tolist() == [1, 2, 3, 4]


def test_range_search_expands_beyond_beam_without_full_shard_scan():
    vectors = (
        np.random.default_rng(1)
        .permutation(make_near_duplicate_vectors(1, 500, 250))
        .astype(np.float32)
    )
    graph = FlatGraph.build(vectors, 16, 24, 1.2)
    expected = vectors @ vectors.T >= 0.9
    assert graph.edges.sum(axis=1).max() <= 32
    assert np.isfinite(graph.greedy_search(vectors, 24)[0]).mean() < 0.5
    assert (
        (graph.range_search(vectors, 0.9, 24) & expected).sum(axis=1)
        / expected.sum(axis=1)
    ).mean() > 0.98


def test_finds_links_across_shards_without_false_positives(spark):
    vectors = make_near_duplicate_vectors(2, 1_400, 1_000)
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    adjacency = brute_force_adjacency(vectors, labels)
    df = embeddings(
        spark,
        list(zip(range(len(vectors)), labels.tolist(), vectors.tolist(), strict=True)),
    )

    result = (
        embedding_components(df, params=GraphParams(shard_rows=256))
        .toPandas()
        .sort_values("vec_id")
    )

    expected_degrees = adjacency.sum(axis=1)
    actual_degrees = result.n_links.to_numpy()
    components = np.array(min_component_ids(adjacency, list(range(len(vectors)))))
    assert (actual_degrees <= expected_degrees).all()
    assert (
        actual_degrees[expected_degrees > 10].tolist()
        == expected_degrees[expected_degrees > 10].tolist()
    )
    assert actual_degrees[expected_degrees == 1].mean() > 0.95
    assert (components[result.component_id] == components).all()
    assert (result.component_id == components).mean() > 0.99


def test_audit_widens_search_when_recall_is_low(spark):
    vectors = make_near_duplicate_vectors(3, 400, 0)
    expected_links = brute_force_adjacency(vectors, np.zeros(len(vectors))).sum()
    df = embeddings(
        spark, [(vec_id, 0, vector) for vec_id, vector in enumerate(vectors.tolist())]
    )
    narrow_params = GraphParams(
        shard_rows=512, probe_spread=0.6, beam=8, min_recall=0.0
    )

    def measure_recall(params):
        return (
            embedding_components(df, params=params)
            .agg(F.sum("n_links") / expected_links, F.max("recall"))
            .first()
        )

    actual_recall, audited_recall = measure_recall(narrow_params)
    assert actual_recall == pytest.approx(audited_recall)
    assert (
        actual_recall
        < 0.95
        <= measure_recall(replace(narrow_params, min_recall=0.95))[0]
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    chain = [(3, 1, [1.0, 0.0]), (2, 1, [1.0, 0.3]), (1, 1, [1.0, 0.7])]
    singletons = [
        (4, 2, [1.0, 0.0]),
        (5, None, [1.0, 0.0]),
        (6, None, [1.0, 0.0]),
        (7, 1, [1.0, 0.0, 0.0]),
    ]
    singletons += [(20 + i, 1, vector) for i, vector in enumerate(invalid_vectors)]
    duplicates = [
        (8, 3, [1e300, 1e300]),
        (8, 3, [1e300, 1e300]),
        (None, 3, [1e-300, 1e-300]),
    ]
    collinear = [(100 + step, 4, [step + 1.0, 2.0 * step + 2]) for step in range(40)]
    df = embeddings(spark, chain + singletons + duplicates + collinear)

    result = embedding_components(df, params=GraphParams(shard_rows=32))

    expected = [
        (3, 1, 1, False),
        (2, 2, 1, False),
        (1, 1, 1, True),
        (8, 2, 8, True),
        (8, 2, 8, True),
    ]
    expected += [
        (None, 2, 8, False),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in singletons),
    ]
    expected += [(vec_id, 39, 100, vec_id == 100) for vec_id, _, _ in collinear]
    assert multiset(result.select(*RESULT_COLUMNS)) == multiset(expected)


def test_standard_table_matches_brute_force(spark, small_dir):
    ids, labels, vectors = zip(
        *read_table_rows(small_dir, "embeddings", "vec_id", "label", "embedding"),
        strict=True,
    )
    adjacency = brute_force_adjacency(unit(np.array(vectors)), np.array(labels))
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        min_component_ids(adjacency, list(ids)),
        strict=True,
    )
    assert multiset(
        near_duplicate_embeddings(spark, small_dir).select(*RESULT_COLUMNS[:3])
    ) == multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(embeddings(spark, [])).count() == 0
