"""Tests for PII patterns, the CRF and redaction. All names, numbers and credentials are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit

from shelfmark.llm import crf, pii
from shelfmark.llm.pii_examples import example, generate_synthetic_examples
from shelfmark.llm.pii_patterns import PATTERNS, find_pattern_spans
from tests.helpers import make_df, rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_FRAGMENTS = [*"a1.@-_+ (é", "1.", "b.c", "@d.e", "+1"]
EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(generate_synthetic_examples(spark))


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=40).map("".join))
def test_optimized_patterns_match_reference_patterns(text):
    for kind, (pattern, _) in PATTERNS.items():
        expected = [
            match.span() for match in re.finditer(REFERENCE_PATTERNS[kind], text)
        ]
        assert [match.span() for match in regex.finditer(pattern, text)] == expected


@pytest.mark.parametrize(
    "text, spans",
    [
        ("😀 p@x.org.", [("email", 2, 9)]),
        ("0255.0.0.1 and 256.0.0.1.2", [("ip", 0, 10)]),
        ("4111 1111 1111 1111, 4111 1111 1111 1112", [("card", 0, 19)]),
        ("4111 1111 1111 1111 2024", []),
        ("+1 (234) 567-8901 or +1 234", [("phone", 0, 17)]),
        ("1.2.3.4@x.org", [("email", 0, 13), ("ip", 0, 7)]),
        ("9" * 5000 + ".1.1.1", []),
    ],
)
def test_match_failing_validation_is_not_retried(text, spans):
    assert find_pattern_spans(text) == spans


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 4])
    starts = np.cumsum(lengths) - lengths
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    marginals = np.zeros_like(emissions)
    counts = np.zeros_like(transitions)
    for start, length in zip(starts, lengths):
        tokens, paths = np.arange(start, start + length), list(
            product(range(3), repeat=length)
        )
        steps = [(np.array((0, *path))[:-1], np.array(path, int)) for path in paths]
        weights = np.exp(
            [
                emissions[tokens, dst].sum() + transitions[src, dst].sum()
                for src, dst in steps
            ]
        )
        best_labels += paths[weights.argmax()]
        for step, probability in zip(steps, weights / weights.sum()):
            marginals[tokens, step[1]] += probability
            np.add.at(counts, step, probability)

    assert crf.viterbi(emissions, transitions, starts, lengths).tolist() == best_labels
    actual = crf.forward_backward(emissions, transitions, starts, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(actual[1], counts)


@pytest.mark.parametrize("stickiness", [0, 4, 1000])
def test_strided_viterbi_matches_sequential_across_self_transition_weights(
    monkeypatch, stickiness
):
    rng = np.random.default_rng(stickiness)
    lengths = np.array([700, 0, 1, 333])
    emissions = rng.integers(-2, 3, (lengths.sum(), 4)).astype(np.float32)
    transitions = (rng.integers(-1, 2, (4, 4)) + stickiness * np.eye(4)).astype(
        np.float32
    )
    emissions[0, 2] += 2 * stickiness
    decoded = []
    for stride in (10**6, 7):
        monkeypatch.setattr(crf, "MIN_STRIDE", stride)
        decoded.append(
            crf.viterbi(emissions, transitions, np.cumsum(lengths) - lengths, lengths)
        )
    assert decoded[0].tolist() == decoded[1].tolist()


def test_tagger_finds_spans_in_held_out_examples(tagger):
    rng = Random(99)
    held_out = [example(rng) for _ in range(1000)]
    expected = {
        (n, *span.values()) for n, row in enumerate(held_out) for span in row["spans"]
    }
    tagged = tagger.tag(pa.array([row["text"] for row in held_out]))
    predicted = {(n, *span) for n, spans in enumerate(tagged) for span in spans}
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_redacts_pii_missed_by_patterns_and_preserves_non_pii(spark, tagger):
    redactions = {
        "Écris à p.doe@x.org, or call (555) 010-9988.": "Écris à <EMAIL>, or call <PHONE>.",
        "it was 4111111111111112%%% that": "it was <CARD>%%% that",
        "Ask Dr. Ada Quill about it": "Ask Dr. <NAME> about it",
        'set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" here': 'set token = "<SECRET>" here',
        "write to ada [at] mail [dot] org today": "write to <EMAIL> today",
        "from 10.0.0.1\n+1 (555) 010-9988": "from <IP>\n<PHONE>",
        "1.2.3.4@x.org": "<EMAIL>",
        "password: hunter2!abcDEF99": "password: <SECRET>",
        "my password is $Tr0ub4dor&3#, so there": "my password is <SECRET>, so there",
        "passwd=P@ssw0rd!é and more": "passwd=<SECRET> and more",
    }
    non_pii_texts = [
        "Licensed under the Apache License, Version 2.0.",
        "New York grew by 12.5% from 1990 to 2020, to 8,804,190 people on 2020-04-01.",
        "See commit 0a1b2c3d4e5f60718293a4b5c6d7e8f90a1b2c3d for a token of thanks.",
        prose(1, 2000),
        prose(2, 200).upper(),
    ]
    expected = redactions | dict(zip(non_pii_texts, non_pii_texts))
    texts = make_df(spark, "text string", zip(expected))
    assert (
        dict(rows(texts.select("text", pii.redact_text("text", tagger).alias("clean"))))
        == expected
    )


def test_redaction_preserves_edge_case_rows_and_scans_long_text_fully(spark, tagger):
    long_text = prose(3, 30_000).replace("\n", " ")
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, f"{long_text} p@x.org")]).withColumn(
        "n_chars", lit(-1)
    )
    expected_df = documents(spark, [*EDGE_CASE_ROWS, (9, f"{long_text} <EMAIL>")])
    assert rows(pii.redact_documents(docs, tagger)) == rows(
        expected_df.withColumn("n_chars", F.length("text"))
    )
    spans = docs.select("doc_id", inline(pii.find_pii_spans("text", tagger)))
    assert rows(spans) == [(9, "email", len(long_text) + 1, len(long_text) + 8, True)]
    assert rows(pii.redact_documents(documents(spark, []), tagger)) == []


@pytest.mark.parametrize("examples", [[], [(None, None), ("plain words", [])]])
def test_untrained_tagger_redacts_only_pattern_matches(spark, examples):
    untrained = pii.train_tagger(make_df(spark, EXAMPLE_SCHEMA, examples))
    docs = documents(spark, [(1, "Dr. Ada Quill p@x.org")])
    assert rows(pii.redact_documents(docs, untrained), "text") == [
        ("Dr. Ada Quill <EMAIL>",)
    ]
