"""Test split points against a brute-force search, and packed chunks against the tokenizer output."""

import zlib
from collections import Counter
from itertools import accumulate, chain, combinations, groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_min_cost_splits,
    pack_documents,
)
from starloom.llm.queries import with_checksums
from starloom.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_tuples


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_splits_have_minimum_cost(segments):
    positions = list(accumulate((length for length, _ in segments), initial=5))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in segments)]))

    def compute_cost(splits):
        return sum(
            10 - (end - start) + penalties[end] if end - start <= 10 else np.inf
            for start, end in pairwise(splits)
        )

    candidates = chain.from_iterable(
        combinations(positions[1:-1], count) for count in range(len(positions))
    )
    splits = find_min_cost_splits(positions, list(penalties.values()), 10)
    assert (splits[0], splits[-1]) == (positions[0], positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([positions[0], *inner, positions[-1]]) for inner in candidates
    )


def test_packs_every_token_once_in_order_with_low_padding(spark, vocabulary, encode):
    rows = [(i, generate_text(i, 11 * i)) for i in range(30)] + [
        (40, "no stop " * 900),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_documents(
        documents(spark, rows), vocabulary, PackingConfig(1024, stretch_sequences=20)
    )
    packed_df = materialize(packed_df, "test")
    chunks = packed_df.orderBy("sequence_id", "offset").collect()

    reconstructed = []
    for _, doc_chunks in groupby(chunks, lambda chunk: chunk.doc_position):
        ids = []
        for chunk in doc_chunks:
            assert (chunk.start, 2 * chunk.length) == (len(ids), len(chunk.ids))
            ids += np.frombuffer(chunk.ids, "<u2").tolist()
        assert chunk.doc_tokens == len(ids)
        reconstructed.append((chunk.doc_id, *ids))
    assert Counter(reconstructed) == Counter((row[0], *encode(row[1])) for row in rows)
    assert [row[0] for row in reconstructed[:-2]] == sorted(
        row[0] for row in rows if row[0] is not None
    )

    sequences = collect_tuples(
        assemble_sequences(packed_df, vocabulary, 1024, pad_id=7)
    )
    assert [sequence_id for sequence_id, *_ in sequences] == list(range(len(sequences)))
    for (_, ids, lengths), (_, sequence_chunks) in zip(
        sequences, groupby(chunks, lambda chunk: chunk.sequence_id)
    ):
        sequence_chunks = list(sequence_chunks)
        assert [chunk.offset for chunk in sequence_chunks] == list(
            accumulate(lengths, initial=0)
        )[:-1]
        padding = 0 if sum(lengths).bit_count() == 1 else 1024 - sum(lengths)
        assert (
            ids
            == b"".join(chunk.ids for chunk in sequence_chunks) + b"\x07\x00" * padding
        )
    assert sum(chunk.length for chunk in chunks) > 0.93 * 1024 * len(sequences)

    expected_checksums = [
        zlib.crc32(np.frombuffer(chunk.ids, "<u2").astype("<u4")) for chunk in chunks
    ]
    checksum_rows = collect_tuples(
        with_checksums(packed_df, vocabulary), "sequence_id", "offset", "ids_crc32"
    )
    assert [checksum for *_, checksum in checksum_rows] == expected_checksums


def test_splits_prefer_document_then_sentence_then_word_boundaries(spark, vocabulary):
    rows = [
        (1, "a b c d e f"),
        (2, "a . b c"),
        (3, "a b c d . e f g h i j k"),
        (4, "a " * 14),
    ]
    config = PackingConfig(10, sentence_penalty=2, mid_sentence_penalty=30)
    packed_df = pack_documents(documents(spark, rows), vocabulary, config)
    chunks = collect_tuples(packed_df, "doc_id", "start", "length", "sequence_id")
    assert chunks[:4] == [(1, 0, 7, 0), (2, 0, 5, 1), (3, 0, 5, 1), (3, 5, 8, 2)]
    assert len(chunks) == 6
    assert [
        len(ids) // 2
        for _, ids, _ in collect_tuples(
            assemble_sequences(packed_df, vocabulary, 10, 0)
        )
    ][:3] == [10, 10, 8]


def test_empty_input(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).count() == 0
