"""Tests for projection-based embedding deduplication against the full cosine similarity matrix."""

from collections import Counter

import numpy as np

from starloom.llm import embedding_dedup
from starloom.llm.embedding_dedup import ProjectionConfig, find_near_duplicate_vectors
from tests.llm.corpus import reference_component_ids
from tests.support import table, collect_tuples, create_isolated_session

SCHEMA = "vec_id long, embedding array<double>, node string, vector string, digest string, kept string"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_link_counts_are_exact_for_clusters_larger_than_window(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 40)
    rng = np.random.default_rng(5)
    clusters = [
        (200, 0.03),
        (150, np.linspace(0.05, 0.35, 150)[:, None]),
        (5, 0),
        *[(2, 0.2)] * 20,
        *[(1, 0)] * 100,
    ]
    vectors = np.vstack(
        [
            rng.normal(size=32) + spread * rng.normal(size=(n, 32))
            for n, spread in clusters
        ]
    )
    rng.shuffle(vectors)
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_ids = reference_component_ids(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )

    vectors_df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    result = find_near_duplicate_vectors(
        vectors_df, ProjectionConfig(window=16, recall=0.99999)
    )

    assert collect_tuples(result) == [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(6)
    originals = l2_normalize(rng.normal(size=(2_000, 64)))
    noise = rng.normal(size=(2_000, 64))
    orthogonal = l2_normalize(
        noise - originals * (noise * originals).sum(axis=1, keepdims=True)
    )
    cosine = np.tile([[0.900001], [0.899999]], (1_000, 1))
    vectors = np.vstack(
        [originals, 3 * (cosine * originals + np.sqrt(1 - cosine**2) * orthogonal)]
    )

    result = find_near_duplicate_vectors(
        table(spark, SCHEMA, enumerate(vectors.tolist())), ProjectionConfig(window=32)
    )

    matches_by_parity = Counter(
        vec_id % 2
        for vec_id, n_links in collect_tuples(result, "vec_id", "n_links")
        if n_links
    )
    assert matches_by_parity[0] >= 0.98 * 2_000 and matches_by_parity[1] == 0


def test_finds_pairs_within_dense_cluster_just_below_threshold(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 300)
    rng = np.random.default_rng(8)
    cluster = np.hstack(
        [
            np.full((3_000, 1), np.sqrt(0.76)),
            np.sqrt(0.24) * l2_normalize(rng.normal(size=(3_000, 63))),
        ]
    )
    originals = cluster[:500]
    noise = rng.normal(size=(500, 64))
    noise[:, 0] = 0
    residuals = l2_normalize(originals * (np.arange(64) > 0))
    orthogonal = l2_normalize(
        noise - residuals * (noise * residuals).sum(axis=1, keepdims=True)
    )
    cos_theta = (0.901 - 0.76) / 0.24
    near_duplicates = originals + np.sqrt(0.24) * (
        (cos_theta - 1) * residuals + np.sqrt(1 - cos_theta**2) * orthogonal
    )
    vectors = np.vstack(
        [cluster, near_duplicates, l2_normalize(rng.normal(size=(1_000, 64)))]
    )
    left, right = np.nonzero(np.triu(vectors @ vectors.T >= 0.9, 1))

    result = find_near_duplicate_vectors(
        table(spark, SCHEMA, enumerate(vectors.tolist())), ProjectionConfig(window=16)
    )

    _, n_links, component_ids = np.array(
        collect_tuples(result, "vec_id", "n_links", "component_id")
    ).T
    assert (component_ids[left] == component_ids[right]).mean() >= 0.98
    assert n_links.sum() == 2 * (component_ids[left] == component_ids[right]).sum()


def test_window_spans_range_partitions_smaller_than_window_size(spark):
    spark_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    rng = np.random.default_rng(7)
    vectors = np.repeat(rng.normal(size=(30, 64)), 2, axis=0) + 0.2 * rng.normal(
        size=(60, 64)
    )
    at_threshold = [(60, [1.0, 0.0, 0.0, 0.0]), (61, [9.0, 3.0, 3.0, 1.0])]
    schema = "vec_id long, embedding array<float>"
    vectors_df = table(
        create_isolated_session(spark, spark_conf),
        schema,
        [*enumerate(vectors.tolist()), *at_threshold],
    )

    assert collect_tuples(find_near_duplicate_vectors(vectors_df)) == [
        (i, 1, i - i % 2, i % 2 == 0) for i in range(62)
    ]


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid = [
        (20, [1e300, 1e299]),
        (21, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (None, [-1.0, 0.0]),
    ]
    duplicates = [(23, [0.0, 2.0])] * 2

    result = find_near_duplicate_vectors(
        table(spark, SCHEMA, [*enumerate(invalid), *valid, *duplicates])
    )

    expected_unmatched = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, None]
    ]
    expected_matched = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        *[(23, 1, 23, True)] * 2,
    ]
    assert Counter(collect_tuples(result)) == Counter(
        expected_unmatched + expected_matched
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, SCHEMA, [])).count() == 0
