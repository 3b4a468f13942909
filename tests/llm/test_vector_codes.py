"""Test similarity screening on 8-bit quantized vectors against exact cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import vector_codes
from tests.llm.corpus import reference_component_ids

WINDOW = 8


def build_sorted_range(vectors):
    """Quantize the vectors and return their codes as a single range of a single pass, in input order."""
    nodes = np.arange(len(vectors))
    ones = np.ones(len(vectors), np.int32)
    (codes,) = vector_codes.encode(
        [pa.record_batch({"node": nodes, "vector": vectors.tolist()})]
    )
    columns = {
        "node": nodes,
        "code": codes["code"],
        "pass": ones,
        "bits": nodes,
        "length": ones * vectors.shape[1],
    }
    return pa.table(columns)


def screened(vectors, batch_rows):
    batches = build_sorted_range(vectors).to_batches(batch_rows)
    rows = pa.Table.from_batches(vector_codes.screen(batches, 0.9, WINDOW)).to_pylist()
    edges = {(row["leader"], row["node"]) for row in rows}
    return edges, {row["node"] for row in rows if row["bits"] is not None}


@pytest.mark.parametrize("length", [1, 3, 64, 2_000])
@pytest.mark.parametrize("batch_rows", [3, 50, 1_000])
def test_edges_in_window_are_confirmed_or_unresolved_with_no_false_positives(
    length, batch_rows
):
    rng = np.random.default_rng(length)
    centroids = np.repeat(rng.normal(size=(30, length)), 10, axis=0)
    vectors = centroids + rng.uniform(0, 0.5, (300, 1)) * rng.normal(
        size=centroids.shape
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.tril(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1), WINDOW)

    edges, unresolved = screened(vectors, batch_rows)

    component_ids = reference_component_ids(
        range(300),
        lambda a, b: (a, b) in edges or adjacency[a, b] and {a, b} <= unresolved,
    )
    assert component_ids == reference_component_ids(
        range(300), lambda a, b: adjacency[a, b]
    )
    assert unresolved >= {*range(WINDOW), *range(300 - WINDOW, 300)}


def test_only_range_boundaries_are_unresolved_when_no_pair_is_near_threshold():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(50, 64)), 4, axis=0) + 0.05 * rng.normal(
        size=(200, 64)
    )

    edges, unresolved = screened(vectors, 64)

    assert unresolved == {*range(WINDOW), *range(200 - WINDOW, 200)}
    assert edges >= {(node - node % 4, node) for node in range(200) if node % 4}
