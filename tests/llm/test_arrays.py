"""Tests for the array helpers and corpus-wide key counting."""

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import arrays, counting
from starloom.llm.linking import build_spanning_edges
from starloom.llm.words import split_words
from tests.llm.corpus import reference_component_ids, words
from tests.support import table, collect_tuples


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1)), min_size=1))
def test_varints_round_trip_after_slicing(lists):
    encoded = arrays.to_varints(
        np.array(list(chain(*lists)), np.int64),
        arrays.lengths_to_offsets([*map(len, lists)]),
    )
    values, offsets = arrays.from_varints(encoded[1:])
    assert arrays.to_lists(values, offsets).to_pylist() == lists[1:]


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_split_by_weight_covers_input_and_respects_limit(weights, limit):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in arrays.split_by_weight(np.array(weights, int), limit)
    ]
    assert list(chain(*chunks)) == weights
    assert all(chunk and sum(chunk[:-1]) <= limit for chunk in chunks)


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85 aé\x00")))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    vocabulary, ids, offsets = split_words(pa.array(texts, pa.string()))
    assert arrays.to_lists(vocabulary.take(ids), offsets).to_pylist() == [
        words(text) for text in texts
    ]


@settings(deadline=None)
@given(st.sets(st.tuples(st.integers(0, 14), st.integers(0, 14))))
def test_spanning_edges_connect_nodes_to_component_minimum(edges):
    component_ids = reference_component_ids(
        range(15), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    result = build_spanning_edges(
        np.arange(15), *np.array(list(edges), int).reshape(-1, 2).T
    )
    assert collect_tuples(result) == sorted(
        (root, node) for node, root in enumerate(component_ids) if root != node
    )


def test_count_keys_returns_global_counts_for_each_block(spark):
    rng = np.random.default_rng(1)
    keys = [
        [
            0,
            -2,
            *rng.choice([-(2**63), 2**63 - 2, *range(0, 2**62, 2**55)], 60).tolist(),
        ]
        for _ in range(5)
    ]
    blocks = table(spark, "block long, keys array<long>", enumerate([*keys, []]))

    def extract_keys(block):
        return (
            arrays.from_lists(block["keys"])[0].view(np.uint64),
            block["block"][0].as_py() != 0,
        )

    result = counting.count_keys(blocks, extract_keys, 310).toArrow()

    expected = Counter(chain(*keys[1:]))
    for block_id, block_keys in enumerate(keys):
        block_result = result.filter(result["block"].to_numpy() == block_id)
        counts = counting.read_counts(
            np.array(block_keys).view(np.uint64), block_result
        )
        assert counts.totals[counts.key_at].tolist() == [
            expected[key] for key in block_keys
        ]
    assert sum(result["n_distinct"].to_pylist()) == len(expected)
    assert sum(result["n_counted"].to_pylist()) == expected.total()
