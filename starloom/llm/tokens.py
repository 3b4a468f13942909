"""Tokenize documents into a single stream of token ids and compute each document's offset in it."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from tokenizers import Tokenizer

from starloom.functions import ColumnOrName, column
from starloom.llm import arrays
from starloom.llm.documents import document_key, get_column_type
from starloom.llm.words import split_words
from starloom.operators.ordering import Ranges, materialize_with_running_total

REMEMBERED_BYTES = 48 << 20
BYTES_PER_CALL = 1 << 16
SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？")
PUNCTUATION = "[.,;:!?]"
PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+{PUNCTUATION}*$"
ID_LISTS = pa.list_(pa.int32())

# Byte-level BPE maps bytes that are not visible Latin-1 characters to consecutive code points starting at U+0100.
BYTE_SYMBOLS = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file, loaded on the driver, and its end-of-document token id.

    Set ``by_words`` for a byte-level BPE that lowercases, drops whitespace and splits letters from punctuation.
    Each distinct word is then encoded once, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    by_words: bool = False

    @classmethod
    def word_bpe(cls, directory: str | None = None) -> "Vocabulary":
        """Return the 49,408-token lowercase BPE vocabulary in ``directory`` (default: ``$TOKENIZER_DIR``)."""
        return cls(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
            end_id=2,
            by_words=True,
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def dtype(self) -> str:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return (
            "<u2"
            if max(self.tokenizer.get_vocab_size() - 1, self.end_id) < 1 << 16
            else "<u4"
        )

    def sentence_ends(self) -> np.ndarray:
        """Return a boolean mask, indexed by token id, of the tokens that end a sentence."""
        token_ids = range(max(self.tokenizer.get_vocab_size(), self.end_id + 1))
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        texts = (
            self.tokenizer.decode([token_id]).removesuffix(suffix)
            for token_id in token_ids
        )
        return np.array(
            [text.rstrip("\"') ").endswith((*SENTENCE_ENDS, "\n")) for text in texts]
        )


def materialize_token_stream(
    docs_df: DataFrame, vocabulary: Vocabulary, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Tokenize each document once and materialize ``doc_id``, ``ids`` (raw bytes), ``n_tokens`` and ``position``.

    The end-of-document id is appended to every document, so null or empty text yields only that id. ``position`` is
    the token count of all preceding documents, sorted by ``order_by``, then document id (nulls last), then text hash.
    """
    sort_cols = [
        column(sort_col).alias(f"part_{index}")
        for index, sort_col in enumerate(order_by)
    ]
    texts_df = docs_df.select(struct(*sort_cols, document_key()).alias("order"), "text")
    end_id = vocabulary.end_id
    by_words = vocabulary.by_words
    dtype = vocabulary.dtype
    # Each Python worker reuses its copy of a broadcast, so the word cache stored in it persists across tasks.
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        (vocabulary.tokenizer, {})
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, word_cache = broadcast_state.value
        for batch in arrays.iter_bounded_batches(batches, "text"):
            if by_words:
                token_ids, offsets = _encode_with_word_cache(
                    tokenizer, batch["text"], word_cache
                )
            else:
                token_ids, offsets = arrays.from_lists(
                    _encode(tokenizer, batch["text"].fill_null(""))
                )
            token_ids = np.insert(token_ids.astype(dtype), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = {
                "order": batch["order"],
                "ids": arrays.to_binary(token_ids, offsets),
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(columns)

    encoded_df = texts_df.mapInArrow(
        encode_batches,
        f"order {get_column_type(texts_df, 'order')}, ids binary, n_tokens long",
    )
    materialized_df = materialize_with_running_total(
        encoded_df, "end", col("n_tokens"), Ranges.sample(texts_df, ["order"]), "zstd"
    )
    broadcast_state.unpersist()
    position = col("end") - col("n_tokens")
    return materialized_df.select(
        "order.document.doc_id", "ids", "n_tokens", position.alias("position")
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    chunks = []
    for batch_slice in arrays.split_by_weight(
        arrays.numbers(pc.binary_length(texts)), BYTES_PER_CALL
    ):
        encodings = tokenizer.encode_batch_fast(
            texts[batch_slice].to_pylist(), add_special_tokens=False
        )
        chunks.append(pa.array([encoding.ids for encoding in encodings], ID_LISTS))
    return pa.chunked_array(chunks, ID_LISTS).combine_chunks()


def _encode_with_word_cache(
    tokenizer: Tokenizer, texts: pa.Array, word_cache: dict[str, pa.Array]
) -> arrays.RaggedArray:
    """Encode ``texts``, tokenizing only the words missing from ``word_cache`` and caching them until it is full."""
    vocabulary, word_indices, offsets = split_words(texts)
    cached_words = word_cache.get("words", vocabulary[:0])
    cached_ids = word_cache.get("ids", pa.array([], ID_LISTS))
    cache_to_vocab = arrays.numbers(pc.index_in(cached_words, vocabulary).fill_null(-1))
    hit_indices = np.flatnonzero(cache_to_vocab >= 0)
    is_cache_miss = np.ones(len(vocabulary), bool)
    is_cache_miss[cache_to_vocab[hit_indices]] = False

    miss_indices = np.flatnonzero(is_cache_miss)
    is_plain = arrays.numbers(
        pc.match_substring_regex(vocabulary.take(miss_indices), PLAIN_WORD)
    )
    plain_indices = miss_indices[is_plain]
    other_indices = miss_indices[~is_plain]
    encoded = [
        _encode_plain_words(tokenizer, vocabulary.take(plain_indices)),
        _encode(tokenizer, vocabulary.take(other_indices)),
    ]
    if cached_words.nbytes + cached_ids.nbytes < REMEMBERED_BYTES:
        all_words = pa.concat_arrays(
            [
                cached_words,
                vocabulary.take(plain_indices),
                vocabulary.take(other_indices),
            ]
        )
        word_cache.update(words=all_words, ids=pa.concat_arrays([cached_ids, *encoded]))

    vocab_to_entry = np.empty(len(vocabulary), np.int64)
    vocab_to_entry[
        np.concatenate([cache_to_vocab[hit_indices], plain_indices, other_indices])
    ] = np.arange(len(vocabulary))
    return _gather_token_ids(
        pa.concat_arrays([cached_ids.take(hit_indices), *encoded]),
        vocab_to_entry[word_indices],
        offsets,
    )


def _encode_plain_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode ``PLAIN_WORD`` matches, skipping the normalization and pre-tokenization that dominate tokenizer time."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words), f"{PUNCTUATION}+", r" \0"
    )
    pretokens, pretoken_indices, offsets = split_words(normalized)
    symbols = (
        pretoken.decode("latin-1").translate(BYTE_SYMBOLS)
        for pretoken in pretokens.cast(pa.binary()).to_pylist()
    )
    token_lists = map(tokenizer.model.tokenize, symbols)
    token_id_lists = pa.array(
        ([token.id for token in tokens] for tokens in token_lists), ID_LISTS
    )
    return arrays.to_lists(
        *_gather_token_ids(token_id_lists, pretoken_indices, offsets)
    )


def _gather_token_ids(
    token_id_lists: pa.ListArray, entries: np.ndarray, offsets: np.ndarray
) -> arrays.RaggedArray:
    """Concatenate the token id lists indexed by ``entries`` within each group delimited by ``offsets``."""
    token_ids, list_offsets = arrays.from_lists(token_id_lists)
    lengths = np.diff(list_offsets)[entries]
    return (
        token_ids[arrays.spans(list_offsets[entries], lengths)],
        arrays.lengths_to_offsets(lengths)[offsets],
    )
