"""Tokenize texts into arrays of word IDs and materialize a corpus as a table of tokenized blocks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from starloom.llm import arrays
from starloom.llm.documents import get_column_type
from starloom.scratch import materialize_with_ids


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. A null text yields no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_nonempty = arrays.numbers(pc.binary_length(tokens.values)) > 0
    encoded = tokens.values.filter(is_nonempty).dictionary_encode()
    offsets = arrays.lengths_to_offsets(is_nonempty)[arrays.numbers(tokens.offsets)]
    return TokenizedTexts(encoded.dictionary, arrays.numbers(encoded.indices), offsets)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    return arrays.hash_lists(*arrays.from_binary(vocabulary, np.uint8))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every word n-gram, indexed by start position."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, ngram_size):
        ngram_hashes = arrays.mix64(
            ngram_hashes * arrays.GOLDEN + hashes[offset : offset + count]
        )
    return ngram_hashes


def ngram_start_positions(offsets: np.ndarray, ngram_size: int) -> arrays.RaggedArray:
    """Return the start positions of the n-grams that fit entirely within each text."""
    counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    return arrays.spans(offsets[:-1], counts), arrays.lengths_to_offsets(counts)


def materialize_word_blocks(docs: DataFrame, metadata: Column) -> DataFrame:
    """Lowercase (ASCII only) and tokenize all texts once, then materialize them in rows of a few megabytes.

    Each row has a ``block`` ID, its ``n_words``, and each document's ``metadata`` value in the ``about`` column.
    """
    texts = docs.select(metadata.alias("about"), "text")
    schema = f"about array<{get_column_type(texts, 'about')}>, n_words long, lengths binary, vocabulary binary, ids binary"
    return materialize_with_ids(texts.mapInArrow(_to_blocks, schema), "block")


def get_block_word_hashes(block: pa.RecordBatch | pa.Table) -> arrays.RaggedArray:
    """Return the word hashes of each document in a materialized block."""
    vocabulary, _ = arrays.from_binary(block["vocabulary"], np.uint64)
    ids, _ = arrays.from_varints(block["ids"])
    lengths, _ = arrays.from_varints(block["lengths"])
    return vocabulary[ids], arrays.lengths_to_offsets(lengths)


def get_block_metadata(block: pa.RecordBatch | pa.Table) -> pa.Array:
    """Return the metadata of each document in a block."""
    return arrays.whole(block["about"]).flatten()


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_bounded_batches(batches, "text"):
        vocabulary, ids, offsets = split_words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {
                "about": arrays.to_lists(batch["about"], [0, len(batch)]),
                "n_words": [len(ids)],
                "lengths": arrays.to_varints(np.diff(offsets), [0, len(batch)]),
                "vocabulary": arrays.to_binary(
                    hash_words(vocabulary), [0, len(vocabulary)]
                ),
                "ids": arrays.to_varints(ids, [0, len(ids)]),
            }
        )
