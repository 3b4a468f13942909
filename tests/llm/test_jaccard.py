"""Tests for the Jaccard similarity join against a brute-force pairwise reference."""

import random
from collections import Counter

import numpy as np
import pytest

from starloom.llm import arrays, jaccard
from starloom.llm.jaccard import drop_near_duplicates, jaccard_components
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    reference_component_ids,
    lowercase_words,
    generate_text,
)
from tests.support import collect_tuples


def shingles(text, width):
    words = lowercase_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def generate_near_duplicates(seed):
    """Generate clusters of texts by randomly editing earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text((seed, cluster_id), length, 40).split()
        for cluster_id, length in enumerate([1, 2, 6, 25, 40, 60, 90])
    ]
    for _ in range(220):
        words = list(rng.choice(texts))
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randrange(3)] = (
            generate_text(rng.random(), rng.randrange(3), 6).upper().split()
        )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "width, percent, block_entries",
    [(3, 90, 200), (5, 80, 400), (1, 50, 1 << 19), (2, 100, 200)],
)
def test_components_match_brute_force_reference(
    spark, monkeypatch, width, percent, block_entries
):
    monkeypatch.setattr(jaccard, "BLOCK_ENTRIES", block_entries)
    monkeypatch.setattr(arrays, "SLICE_BYTES", 9_000)
    rows = [
        *enumerate(generate_near_duplicates(width)),
        *EDGE_CASE_ROWS,
        (9100, f"{LONG_TEXT} more"),
        (9101, generate_text("no id", 70)),
    ]
    doc_ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], width) for row in rows]
    component_ids = reference_component_ids(
        doc_ids,
        lambda a, b: 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
        > 0,
    )

    result = jaccard_components(documents(spark, rows), width, percent / 100)

    assert Counter(collect_tuples(result)) == Counter(
        zip(doc_ids, map(len, shingle_sets), component_ids)
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "b c d e f g h i"),
    ]
    assert collect_tuples(jaccard_components(documents(spark, rows), 1, 0.9)) == [
        (1, 10, 1),
        (2, 9, 1),
        (3, 8, 3),
    ]


def test_count_overlaps_matches_matrix_product_for_sparse_and_dense_columns(
    monkeypatch,
):
    monkeypatch.setattr(jaccard, "WORK_CELLS", 500)
    rng = np.random.default_rng(2)
    matrix = (rng.random((90, 300)) < np.linspace(0, 0.7, 300) ** 2).astype(int)
    left, right = rng.random((2, 90)) < 0.7
    overlaps = jaccard.count_overlaps(
        matrix.nonzero()[1], arrays.lengths_to_offsets(matrix.sum(axis=1)), left, right
    )
    assert np.array_equal(overlaps, matrix[left] @ matrix[right].T)


def test_drop_near_duplicates_keeps_one_document_per_component(spark):
    original = generate_text("original", 200)
    rows = [
        (7, original),
        (5, f"{original} and more"),
        (None, original.upper()),
        (6, generate_text("unrelated", 200)),
    ]

    deduplicated_df = drop_near_duplicates(documents(spark, rows + EDGE_CASE_ROWS))

    assert Counter(collect_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        {rows[1], rows[3], *(row[:2] for row in EDGE_CASE_ROWS)}
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).count() == 0
