"""Test the training order permutation and that tokens round-trip exactly through the shard files."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import arrays, tokens
from starloom.llm.tokens import Vocabulary, materialize_token_stream
from starloom.llm.training_order import permute, read_sequences, write_training_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_tuples

ROWS = [(i, generate_text(i, 9 * i, 300), "a") for i in range(30)] + EDGE_CASE_ROWS


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permute_is_bijective(count):
    assert sorted(permute(np.arange(count), count, key=-7)) == list(range(count))


def test_permutation_is_pseudorandom_and_depends_on_key():
    indices = np.arange(20_000)
    first = permute(indices, 20_000, 0)
    second = permute(indices, 20_000, 1)
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    assert permute(indices[500:600], 20_000, 0).tolist() == first[500:600].tolist()
    assert permute(indices, 3 * 10**13, 0).max() < 3 * 10**13


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text(st.characters(max_codepoint=0x17F))
        | st.text("aAsàÀÍßÿİΣ\u030c .,!?'\n")
        | st.text()
    )
)
def test_word_cache_matches_tokenizer(vocabulary, encode, texts):
    encoded = tokens._encode_with_word_cache(
        vocabulary.tokenizer, pa.array(texts, pa.string()), {}
    )
    assert arrays.to_lists(*encoded).to_pylist() == [
        encode(text)[:-1] for text in texts
    ]


def test_word_cache_matches_tokenizer_on_sample_corpus_and_all_latin1_characters(
    vocabulary, encode, sample_dir
):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [f"{char} x{char}{char}?!" for char in map(chr, range(0x100))]
    encoded = tokens._encode_with_word_cache(vocabulary.tokenizer, pa.array(texts), {})
    assert arrays.to_lists(*encoded).to_pylist() == [
        encode(text)[:-1] for text in texts
    ]


@pytest.mark.parametrize(
    "name, end_id, by_words",
    [("word_bpe_49k", 2, True), ("byte_bpe_50k", 70_000, False)],
)
def test_token_stream_matches_tokenizer_in_doc_id_order(
    spark, monkeypatch, name, end_id, by_words
):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 2_000)
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 6_000)
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"), end_id, by_words
    )

    stream = collect_tuples(
        materialize_token_stream(documents(spark, ROWS), vocabulary),
        "position",
        "n_tokens",
        "doc_id",
        "ids",
    )

    encode = vocabulary.tokenizer.encode
    expected = [
        (doc_id, *encode(text or "", add_special_tokens=False).ids, end_id)
        for doc_id, text, _ in ROWS
    ]
    assert Counter(
        (doc_id, *np.frombuffer(ids, vocabulary.dtype)) for *_, doc_id, ids in stream
    ) == Counter(expected)
    positions, lengths, doc_ids, _ = zip(*stream)
    assert list(positions) == arrays.lengths_to_offsets(lengths)[:-1].tolist()
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]


def test_shard_files_round_trip_tokens_and_support_resumed_reads(
    spark, tmp_path, vocabulary
):
    docs = documents(spark, ROWS)
    output_dir = f"{tmp_path}/my shards"
    index = (
        write_training_shards(docs, vocabulary, output_dir, 128, 50, key=3)
        .orderBy("slot")
        .collect()
    )

    sequences = list(read_sequences(output_dir))
    stream = b"".join(
        ids
        for _, ids in collect_tuples(
            materialize_token_stream(docs, vocabulary), "position", "ids"
        )
    )
    unshuffled = sorted(index, key=lambda row: row.sequence_id)
    assert (
        b"".join(sequences[row.slot][: row.n_tokens].tobytes() for row in unshuffled)
        == stream
    )
    assert [row.slot for row in unshuffled] == permute(
        np.arange(len(index)), len(index), 3
    ).tolist()
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row[0] for row in ROWS
    }
    shards = [
        path.read_bytes() for path in sorted(Path(output_dir).glob("shard-*.bin"))
    ]
    assert {len(shard) for shard in shards[:-1]} == {50 * 256}
    assert all(
        zlib.crc32(shards[row.shard][row.byte_offset :][:256]) == row.crc32
        for row in index
    )
    for start_slot in (49, 50, 173, len(sequences)):
        assert np.array_equal(
            list(read_sequences(output_dir, start_slot)), sequences[start_slot:]
        )

    write_training_shards(
        docs.repartition(5), vocabulary, f"{tmp_path}/again", 128, 50, key=3, waves=1
    )
    assert np.array_equal(list(read_sequences(f"{tmp_path}/again")), sequences)
    with pytest.raises(FileExistsError):
        write_training_shards(docs, vocabulary, output_dir)


def test_empty_input(spark, tmp_path, vocabulary):
    assert (
        write_training_shards(documents(spark, []), vocabulary, str(tmp_path)).count()
        == 0
    )
    assert list(read_sequences(str(tmp_path))) == []
