"""Test the n-gram automaton against a recursive reference model, and against a unigram baseline on held-out text."""

from collections import Counter
from math import log10

import pytest
from pyspark.sql.functions import col, lit

from starloom.llm import arrays, queries
from starloom.llm.language_model import NgramConfig, score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lowercase_words, generate_text
from tests.support import collect_tuples

END = " "
ROWS = [
    (i, generate_text(i, i * 7, vocabulary=12).title(), "a") for i in range(40)
] + EDGE_CASE_ROWS
COLUMNS = (
    "doc_id",
    "trained",
    "n_tokens",
    "n_known",
    "train_tokens",
    "unigram_score",
    "score",
)


def is_training(doc_id):
    return doc_id is not None and doc_id % 3 != 0


class ReferenceModel:
    def __init__(self, texts, config):
        self.model = config
        self.counts = Counter()
        self.contexts = Counter()
        for text in texts:
            for ngram in self.ngrams(text):
                self.counts.update(ngram[start:] for start in range(len(ngram)))
                self.contexts.update(ngram[start:-1] for start in range(len(ngram)))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def ngrams(self, text):
        tokens = (END, *lowercase_words(text), END)
        return [
            tokens[max(end - self.model.order, 0) : end]
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        context_count = self.contexts[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (context_count + len(self.vocabulary) + 1)
        backoff_mass = self.model.variety * max(context_count, 1) ** self.model.growth
        return (self.counts[ngram] + backoff_mass * self.probability(ngram[1:])) / (
            context_count + backoff_mass
        )

    def figures(self, text):
        ngrams = self.ngrams(text)
        scores = (
            sum(log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.contexts[()],
            *scores,
        )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_across_multiple_blocks(spark, monkeypatch, order):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 4_000)
    config = NgramConfig(order, variety=2)
    reference = ReferenceModel(
        [text for doc_id, text, _ in ROWS if is_training(doc_id)], config
    )

    scored = collect_tuples(
        score_documents(documents(spark, ROWS), col("doc_id") % 3 != 0, config),
        *COLUMNS,
    )

    assert len(scored) == len(ROWS)
    for doc_id, text, _ in ROWS:
        expected_metrics = (
            pytest.approx(metric, rel=1e-10) for metric in reference.figures(text)
        )
        scored.remove((doc_id, is_training(doc_id), *expected_metrics))


def test_reference_probabilities_sum_to_one_in_every_context():
    reference = ReferenceModel([text for _, text, _ in ROWS[:40]], NgramConfig())
    for ngram in reference.ngrams(f"{ROWS[2][1]} unseen words"):
        assert sum(
            reference.probability((*ngram[:-1], word))
            for word in [*reference.vocabulary, "?"]
        ) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, large_sample_dir
):
    scores = queries.language_model_scores(spark, large_sample_dir).toPandas()
    held_out = scores[scores.held_out]
    assert len(held_out) == pytest.approx(len(scores) / 7, rel=0.1)
    assert (held_out.score - held_out.base_score).median() > 0


def test_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(documents(spark, [(1, "a b")]), lit(False))
    assert collect_tuples(untrained_df, *COLUMNS) == [(1, False, 3, 0, 0, 0, 0)]
    assert score_documents(documents(spark, []), lit(True)).count() == 0
