"""Test join-based Kneser-Ney scoring against a recursive reference, and the perplexity filter."""

import random
import re
from collections import Counter, defaultdict
from math import ceil, log10
from pathlib import Path

import pytest

from shelfmark.filesystem import to_local_path
from shelfmark.llm import block_counts, kneser_ney
from shelfmark.llm.perplexity_filter import classify_documents, train_on_trusted
from tests.helpers import get_final_plan, make_df, rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, prose, split_words

START, END = "<start of text>", "<end of text>"
TRUSTED_TEXTS = [prose(n) for n in range(60)] + [""]
LABEL_SCHEMA = "doc_id long, quality int"


class ReferenceKneserNeyModel:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 1, -1):
            self.counts.update([ngram[1:] for ngram in self.counts if len(ngram) == n])
        self.discounts = {
            n: (
                0,
                *kneser_ney.discounts(
                    Counter(c for g, c in self.counts.items() if len(g) == n)
                ),
            )
            for n in range(1, order + 1)
        }
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.totals = Counter()
        self.withheld = defaultdict(float)
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.withheld[ngram[:-1]] += self.discount(ngram)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (START, *split_words(text), END)
        return [tokens[max(0, n - self.order) : n] for n in range(2, len(tokens) + 1)]

    def discount(self, ngram: tuple) -> float:
        return self.discounts[len(ngram)][min(self.counts[ngram], 3)]

    def probability(self, ngram: tuple) -> float:
        backoff_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / (len(self.vocabulary) + 1)
        )
        if not (total := self.totals[ngram[:-1]]):
            return backoff_prob
        discounted_count = self.counts[ngram] - self.discount(ngram)
        return (discounted_count + self.withheld[ngram[:-1]] * backoff_prob) / total

    def score(self, text: str | None) -> tuple[int, float]:
        ngrams = self.ngrams(text)
        return len(ngrams), sum(log10(self.probability(ngram)) for ngram in ngrams)


@pytest.fixture(scope="module")
def model(spark):
    return kneser_ney.train(
        make_df(spark, "text string", zip(TRUSTED_TEXTS)).repartition(3)
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert kneser_ney.discounts({1: 5, 2: 1}) == kneser_ney.FALLBACK_DISCOUNTS
    assert (
        kneser_ney.discounts({1: 100, 2: 1, 3: 90, 4: 1})
        == kneser_ney.FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(
    "history", [(START,), ("of", "the"), (START, "The"), ("new", "of")]
)
def test_conditional_probabilities_sum_to_one(history):
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS, 3)
    outcomes = [*reference.vocabulary, "an unknown word"]
    assert sum(
        reference.probability((*history, word)) for word in outcomes
    ) == pytest.approx(1)


@pytest.mark.parametrize("hot, bits", [(0, 27), (50, 7), (10**5, 27)])
def test_scores_do_not_depend_on_hot_ngrams_or_presence_bits(
    spark, model, monkeypatch, hot, bits
):
    monkeypatch.setattr(kneser_ney, "HOT_NGRAMS", hot)
    monkeypatch.setattr(kneser_ney, "PRESENCE_BITS", bits)
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS] + [
        prose(n) for n in range(55, 65)
    ]
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS, 3)
    texts_df = make_df(spark, "id long, text string", enumerate(texts))
    expected = [
        pytest.approx((n, *reference.score(text))) for n, text in enumerate(texts)
    ]
    assert rows(kneser_ney.log_probabilities(texts_df, model)) == expected


def test_hot_ngrams_are_a_minority_even_in_small_model(model):
    assert (
        0
        < kneser_ney._most_frequent_ngrams(model.ngrams).count()
        < model.ngrams.count() / 4
    )


def test_quantile_threshold_is_per_language_and_inclusive(spark, model):
    corpus = [
        *EDGE_CASE_ROWS,
        *((100 + n, prose(100 + n).upper(), "loud") for n in range(10)),
    ]
    result = rows(
        classify_documents(documents(spark, corpus), model, keep_quantile=0.5)
    )
    assert [row[:2] for row in result] == sort_rows(
        (doc_id, lang) for doc_id, _, lang in corpus
    )

    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS, 3)
    for language in {lang for *_, lang in corpus}:
        scores = [reference.score(text) for _, text, lang in corpus if lang == language]
        expected = sorted(10 ** (-score / n_tokens) for n_tokens, score in scores)
        actual = sorted(row[2:] for row in result if row[1] == language)
        median = expected[ceil(len(expected) / 2) - 1]
        assert [perplexity for perplexity, _, _ in actual] == pytest.approx(expected)
        assert all(median <= threshold < median * 1.003 for _, threshold, _ in actual)
        empty_perplexity = 10 ** -reference.score("")[1]
        for perplexity, threshold, is_kept in actual:
            assert is_kept == (
                perplexity <= threshold
                and perplexity != pytest.approx(empty_perplexity)
            )


def test_trains_on_bounded_sample_of_trusted_documents(spark):
    docs_df = documents(spark, [(n, f"word{n}") for n in range(10)] + [(None, "no id")])
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(0, 0), (1, None), (None, 1), (2, 1), (2, 1), (3, 1), (4, 1)],
    )
    for limit, n_words in ((2, 2), (100, 3)):
        assert (
            train_on_trusted(docs_df, labels_df, limit, order=1).ngrams.count()
            == n_words + 1
        )


def test_trains_on_all_trusted_documents_by_default(spark):
    docs_df = documents(spark, [(n, f"word{n}") for n in range(2600)])
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, int(n < 2500)) for n in range(2600)])
    assert train_on_trusted(docs_df, labels_df, order=1).ngrams.count() == 2500 + 1


def test_large_model_is_joined_in_partitions_of_bounded_size(spark, model, monkeypatch):
    monkeypatch.setattr(kneser_ney, "PART_NGRAMS", ceil(model.ngrams.count() / 20))
    texts_df = make_df(spark, "id long, text string", [(0, prose(3))])
    scores_df = kneser_ney.log_probabilities(texts_df, model)
    assert re.search(r"hashpartitioning\(key#\w+, 20\)", get_final_plan(scores_df))
    assert rows(scores_df) == [
        pytest.approx((0, *ReferenceKneserNeyModel(TRUSTED_TEXTS, 3).score(prose(3))))
    ]


def test_stored_model_uses_under_six_bytes_per_ngram(spark):
    words = [f"word{n}" for n in range(2000)]
    texts = [" ".join(random.Random(n).choices(words, k=1000)) for n in range(200)]
    ngrams_df = kneser_ney.train(make_df(spark, "text string", zip(texts))).ngrams
    stored_bytes = sum(
        Path(to_local_path(url)).stat().st_size for url in ngrams_df.inputFiles()
    )
    assert ngrams_df.count() == (
        expected := len(ReferenceKneserNeyModel(texts, 3).counts)
    )
    assert 0 < stored_bytes < 6 * expected


@pytest.mark.parametrize("order, fan_out", [(1, 256), (2, 256), (3, 3), (4, 256)])
def test_scores_do_not_depend_on_partitions_waves_or_fan_out(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr(kneser_ney, "PART_NGRAMS", 100)
    monkeypatch.setattr(kneser_ney, "WAVES", 2)
    monkeypatch.setattr(block_counts, "FAN_OUT", fan_out)
    monkeypatch.setattr(block_counts, "ENTRIES_PER_SHARD", 400)
    trusted = [*TRUSTED_TEXTS[:12], TRUSTED_TEXTS[0], "", "alone"]
    model = kneser_ney.train(
        make_df(spark, "text string", zip(trusted)).repartition(3), order
    )
    reference = ReferenceKneserNeyModel(trusted, order)
    assert (model.layout.waves, model.size) == (2, len(reference.counts))
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS] + [
        prose(n) for n in range(8, 16)
    ]
    texts_df = make_df(spark, "id long, text string", enumerate(texts))
    scores = [(n, *reference.score(text)) for n, text in enumerate(texts)]
    expected = [pytest.approx(score, rel=1e-10) for score in scores]
    assert rows(kneser_ney.log_probabilities(texts_df, model)) == expected


def test_frequent_word_does_not_cause_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "PART_NGRAMS", 500)
    monkeypatch.setattr(kneser_ney, "WAVES", 1)
    texts = [" ".join(f"the word{n}x{m}" for m in range(100)) for n in range(30)]
    model = kneser_ney.train(make_df(spark, "text string", zip(texts)))
    sizes_df = (
        model.ngrams.selectExpr("spark_partition_id() AS part").groupBy("part").count()
    )
    assert max(size for _, size in rows(sizes_df)) < 3 * 500


@pytest.mark.parametrize("trusted", [[""], ["a"], ["a b c"] * 8])
def test_tiny_models_handle_empty_partitions(spark, monkeypatch, trusted):
    monkeypatch.setattr(kneser_ney, "PART_NGRAMS", 1)
    monkeypatch.setattr(kneser_ney, "WAVES", 1)
    model = kneser_ney.train(make_df(spark, "text string", zip(trusted)).repartition(8))
    texts = ["", "a", "a b c", "c b a d"]
    reference = ReferenceKneserNeyModel(trusted, 3)
    texts_df = make_df(spark, "id long, text string", enumerate(texts))
    expected = [
        pytest.approx((n, *reference.score(text))) for n, text in enumerate(texts)
    ]
    assert rows(kneser_ney.log_probabilities(texts_df, model)) == expected


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    empty_model = train_on_trusted(docs_df, make_df(spark, LABEL_SCHEMA, []))
    assert rows(classify_documents(docs_df, empty_model)) == [(1, "en", 1.0, 1.0, True)]
    assert rows(classify_documents(documents(spark, []), empty_model)) == []
