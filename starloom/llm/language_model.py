"""Score documents with an n-gram model trained on the same corpus and evaluated as a weighted backoff automaton.

The model is unpruned, so it grows with the corpus and does not fit on a single machine. Each block of documents
looks up the counts of its own n-grams and builds only the states and arcs reachable from its texts.

With ``c`` the training count, ``N`` the number of training tokens and ``V`` the vocabulary size::

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | h) = (c(h w) + m(h) P(w | h without its first token)) / (c(h) + m(h))

This is Witten-Bell smoothing with ``m(h)``, the number of distinct tokens following ``h``, estimated by Heaps' law.
Each observed n-gram is an arc. Other tokens follow the failure arc of ``h``, with weight ``m(h) / (c(h) + m(h))``.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct

from starloom.functions import null_to_false
from starloom.llm import arrays
from starloom.llm.counting import count_keys, read_counts
from starloom.llm.words import (
    get_block_metadata,
    get_block_word_hashes,
    materialize_word_blocks,
    hash_ngrams,
)

BOUNDARY_HASH = arrays.GOLDEN
ROOT_STATE = 0
LANE_TOKENS = 128

SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class NgramConfig:
    """Maximum n-gram order and the Heaps' law parameters in ``m(h) = variety * c(h) ** growth``."""

    order: int = 3
    variety: float = 15.0
    growth: float = 2 / 3

    def __post_init__(self) -> None:
        if self.order < 1 or self.variety <= 0:
            raise ValueError("order and variety must be positive")

    def backoff_mass(self, counts: np.ndarray) -> np.ndarray:
        return self.variety * np.maximum(counts, 1) ** self.growth


def score_documents(
    docs: DataFrame, is_training: Column, config: NgramConfig = NgramConfig()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Tokens are the ASCII-lowercased words plus an end token. The result has ``doc_id``, ``trained``,
    ``n_tokens``, ``n_known`` (seen in training), the log10 probabilities ``unigram_score`` and ``score``, and
    ``train_tokens``.

    Null and empty texts have only the end token; long texts are not truncated. Duplicate rows are each counted
    and scored. Null ids are preserved, a null ``is_training`` is treated as false, and other columns are ignored.
    With no training rows, all tokens are out of vocabulary and all scores are 0. Empty input returns no rows.
    """
    metadata = struct(
        col("doc_id").cast("long").alias("doc_id"),
        null_to_false(is_training).alias("trained"),
    )
    blocks = materialize_word_blocks(docs, metadata)
    token_count = blocks.agg(F.sum(col("n_words") + size("about"))).first()[0] or 0
    counts = [
        count_keys(
            blocks, partial(_extract_training_ngrams, order=order), token_count
        ).withColumn("order", lit(order))
        for order in range(1, config.order + 1)
    ]
    train_tokens, vocab_size = (
        total or 0
        for total in counts[0].agg(F.sum("n_counted"), F.sum("n_distinct")).first()
    )

    def score(block: pa.Table, count_responses: pa.Table) -> pa.Table:
        return _score_block(
            block, count_responses, config, train_tokens + vocab_size + 1
        )

    by_block = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, counts).groupBy("block")
    )
    return by_block.applyInArrow(score, SCORE_SCHEMA).withColumn(
        "train_tokens", lit(train_tokens).cast("long")
    )


class Tokens(NamedTuple):
    """A block's concatenated tokens. A boundary token ends each text and is the start context of the next."""

    hashes: np.ndarray
    depth: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch | pa.Table) -> "Tokens":
        words, offsets = get_block_word_hashes(block)
        lengths = np.diff(offsets) + 1
        return cls(
            np.insert(words, offsets, BOUNDARY_HASH),
            np.append(0, arrays.spans(1, lengths)),
            lengths,
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and end position of every n-gram that does not cross a document boundary."""
        ends = np.flatnonzero(self.depth >= order - 1)
        return hash_ngrams(self.hashes, order)[ends - (order - 1)], ends


class Automaton(NamedTuple):
    """Backoff automaton over contexts. Arcs are keyed by ``state << 32 | label``; weights are log10 probabilities."""

    arcs: pd.Index
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one label each, backing off until an arc matches; return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(states[pending] << 32 | labels[pending])
            has_arc = arcs >= 0
            matched = pending[has_arc]
            pending = pending[~has_arc]
            arcs = arcs[has_arc]
            weights[matched] += self.arc_weight[arcs]
            states[matched] = self.arc_target[arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return weights

    def read(self, labels: np.ndarray, context_length: int) -> np.ndarray:
        """Return the weight of each label in a left-to-right traversal.

        A state depends only on the last ``context_length`` labels, so the input is split into vectorized lanes.
        Each lane initializes its state by reading that many labels from the end of the previous lane.
        """
        starts = np.arange(0, len(labels), LANE_TOKENS)
        states = np.full(len(starts), ROOT_STATE)
        weights = [
            self.step(states, labels.take(starts + offset, mode="clip"))
            for offset in range(-context_length, LANE_TOKENS)
        ]
        return np.column_stack(weights[context_length:]).ravel()[: len(labels)]


def _extract_training_ngrams(
    block: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    tokens = Tokens.of(block)
    is_training = np.append(
        False,
        np.repeat(
            arrays.numbers(get_block_metadata(block).field("trained")), tokens.lengths
        ),
    )
    hashes, ends = tokens.ngrams(order)
    return hashes, is_training[ends]


def _score_block(
    block: pa.Table, count_responses: pa.Table, config: NgramConfig, unigram_total: int
) -> pa.Table:
    tokens = Tokens.of(block)
    metadata = get_block_metadata(block)
    labels, _, word_counts = read_counts(
        tokens.hashes, count_responses.filter(pc.equal(count_responses["order"], 1))
    )
    word_probability = (word_counts + 1) / unigram_total
    automaton = _build_automaton(
        tokens, labels, word_counts, word_probability, count_responses, config
    )
    offsets = arrays.lengths_to_offsets(tokens.lengths)
    return pa.table(
        {
            "doc_id": metadata.field("doc_id"),
            "trained": metadata.field("trained"),
            "n_tokens": tokens.lengths,
            "n_known": arrays.list_sums((word_counts > 0)[labels[1:]], offsets),
            "unigram_score": np.add.reduceat(
                np.log10(word_probability)[labels[1:]], offsets[:-1]
            ),
            "score": np.add.reduceat(
                automaton.read(labels, config.order - 1)[1:], offsets[:-1]
            ),
        }
    )


def _build_automaton(
    tokens: Tokens,
    labels: np.ndarray,
    counts: np.ndarray,
    probability: np.ndarray,
    count_responses: pa.Table,
    config: NgramConfig,
) -> Automaton:
    """Build the part of the model reachable from ``tokens``, given their unigram ``counts`` and ``probability``.

    The n-grams of each order become the states of the next. The root has an arc for every word, even unseen ones.
    """
    ngram_ids = labels
    backoff_states = np.full(len(counts), ROOT_STATE, np.int32)
    first_state = ROOT_STATE + 1
    start_state = first_state + labels[0]
    word_ids = np.arange(len(counts))
    arcs = [
        (
            word_ids,
            np.log10(probability),
            first_state + word_ids if config.order > 1 else backoff_states,
        )
    ]
    failure_arcs = [(np.zeros(1), np.full(1, ROOT_STATE, np.int32))]
    for order in range(2, config.order + 1):
        mass = config.backoff_mass(counts)
        normalizer = 1 / (counts + mass)
        failure_arcs.append((np.log10(mass * normalizer), backoff_states))

        hashes, ends = tokens.ngrams(order)
        next_ngram_ids, occurrence_indices, counts = read_counts(
            hashes, count_responses.filter(pc.equal(count_responses["order"], order))
        )
        positions = ends[occurrence_indices]
        context = ngram_ids[positions - 1]
        suffix = ngram_ids[positions]
        probability = (counts + mass[context] * probability[suffix]) * normalizer[
            context
        ]
        source = first_state + context
        backoff_states = first_state + suffix
        first_state += len(mass)

        seen = np.flatnonzero(counts)
        label = labels[positions[seen]]
        target = np.where(
            label == labels[0],
            start_state,
            first_state + seen if order < config.order else backoff_states[seen],
        )
        arcs.append(
            (
                source[seen].astype(np.int64) << 32 | label,
                np.log10(probability[seen]),
                target,
            )
        )
        ngram_ids = np.zeros_like(labels)
        ngram_ids[ends] = next_ngram_ids
    keys, weights, targets = map(np.concatenate, zip(*arcs))
    return Automaton(
        pd.Index(keys), weights, targets, *map(np.concatenate, zip(*failure_arcs))
    )
