"""Test embedding links and connected components against the full cosine similarity matrix."""

import numpy as np
import pyarrow as pa

from freshet.llm.embedding_duplicates import (
    cluster_embeddings,
    principal_axes,
    find_candidate_rows,
)
from tests.tables import NAN, collect_sorted_rows


def embeddings(spark, rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], types[name])
        for i, name in enumerate(types)
    }
    conflicting_columns = (
        f"'x' AS {name}" for name in ("digest", "node", "pool", "size", "n_links", "x")
    )
    return (
        spark.createDataFrame(pa.table(columns))
        .selectExpr("*", *conflicting_columns)
        .repartition(3)
    )


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(12, 10))[rng.integers(12, size=400)]
    vectors += rng.normal(scale=0.35, size=vectors.shape)
    vectors[300:] = vectors[rng.integers(3, size=100)]
    labels = rng.integers(3, size=400)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component = np.arange(400)
    for _ in range(50):
        component = np.where(adjacency, component, 400).min(axis=1)

    rows = list(zip(range(400), vectors.tolist(), labels.tolist()))
    actual = collect_sorted_rows(
        cluster_embeddings(embeddings(spark, rows), tile_rows=30)
    )
    assert actual == list(
        zip(range(400), adjacency.sum(1) - 1, component, component == range(400))
    )
    assert 40 < len(set(component)) < 250


def test_invalid_vectors_are_singletons_and_duplicate_rows_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1.0, 1.0], 1)] * 2 + [
        (31, [1e300, 1e300], 1),
        (32, [1e-310, 1e-310], 1),
    ]
    rows += [(40, [1.0, 1.0, 0.0], 1), (41, [1.0, 1.0, 0.1], 1), (None, [1.0, 1.0], 1)]
    assert collect_sorted_rows(cluster_embeddings(embeddings(spark, rows))) == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0), (3, [3.0, -4.0000001], 0)]
    clusters_df = cluster_embeddings(embeddings(spark, rows), threshold=0.6)
    assert collect_sorted_rows(clusters_df, "vec_id", "n_links") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_dominant_principal_axis_is_first_and_prunes_candidates(spark):
    vectors = np.random.default_rng(0).normal(size=(200, 8)) * [1, 1, 1, 1, 1, 1, 1, 4]
    axes = principal_axes(
        embeddings(spark, [(0, vector, 0) for vector in vectors.tolist()])
    )
    assert abs(axes[-1, 0]) > 0.95
    rotated = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ axes
    _, columns = find_candidate_rows(rotated[:3], rotated, 0.93)
    assert (
        columns.tolist()
        == np.flatnonzero((rotated[:3] @ rotated.T >= 0.93).any(0)).tolist()
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(embeddings(spark, [])).isEmpty()
