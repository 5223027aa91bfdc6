"""Test automaton scores against a reference that applies the smoothing formula to each n-gram."""

from collections import Counter
from math import log10

import pytest
from pyspark.sql.functions import expr, lit

from shelfmark.llm import block_counts, lm_scoring
from shelfmark.llm.automaton import Smoothing
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    prose,
    split_words,
)

END = " "


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter(
            ngram[n:]
            for text in texts
            for ngram in self.ngrams(text)
            for n in range(len(ngram))
        )
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[word,] for word in self.vocabulary)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (END, *split_words(ascii_lower(text)), END)
        return [tokens[max(0, n - self.order) : n] for n in range(2, len(tokens) + 1)]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / (
                self.tokens + 0.1 * (len(self.vocabulary) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        prior = Smoothing().strength * context_count ** Smoothing().growth
        return (
            (self.counts[ngram] + prior * backoff_prob) / (context_count + prior)
            if context_count
            else backoff_prob
        )

    def describe(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        n_in_vocab = sum(ngram[-1:] in self.counts for ngram in ngrams)
        unigram_score = sum(log10(self.probability(ngram[-1:])) for ngram in ngrams)
        score = sum(log10(self.probability(ngram)) for ngram in ngrams)
        return len(ngrams), n_in_vocab, self.tokens, unigram_score, score


@pytest.mark.parametrize("order, fan_out", [(1, 256), (3, 3), (4, 256)])
def test_scores_match_reference_across_blocks_and_fan_outs(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr(block_counts, "FAN_OUT", fan_out)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(block_counts, "ENTRIES_PER_SHARD", 3000)
    corpus = [row[:2] for row in EDGE_CASE_ROWS] + [
        (100 + n, prose(n % 25)) for n in range(40)
    ]
    train_mask = [doc_id is not None and doc_id % 2 != 0 for doc_id, _ in corpus]
    reference = ReferenceLanguageModel(
        [text for (_, text), is_train in zip(corpus, train_mask) if is_train], order
    )
    expected = [
        (doc_id, is_train, *reference.describe(text))
        for (doc_id, text), is_train in zip(corpus, train_mask)
    ]

    scores_df = lm_scoring.score_documents(
        documents(spark, corpus), expr("doc_id % 2 != 0"), order
    )
    for actual, row in zip(rows(scores_df), sort_rows(expected), strict=True):
        assert actual[:5] == row[:5] and actual[5:] == pytest.approx(row[5:], rel=1e-9)


@pytest.mark.parametrize(
    "history", [(), (END,), ("the",), ("of", "the"), (END, "the"), ("new", "of")]
)
def test_conditional_probabilities_sum_to_one(history):
    reference = ReferenceLanguageModel([prose(n) for n in range(20)], 3)
    outcomes = [*reference.vocabulary, "an unknown word"]
    assert sum(
        reference.probability((*history, word)) for word in outcomes
    ) == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scores_df = lm_scoring.score_documents(documents(spark, [(1, "a b")]), lit(None))
    assert rows(scores_df) == [(1, False, 3, 0, 0, 0.0, 0.0)]


def test_empty_input_returns_no_scores(spark):
    assert rows(lm_scoring.score_documents(documents(spark, []), lit(True))) == []
