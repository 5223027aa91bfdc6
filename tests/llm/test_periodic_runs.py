"""Test Lyndon arrays and periodic runs against their definitions. All texts are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmark.llm import periodic_runs
from shelfmark.llm.lyndon import SEPARATOR, lyndon_array
from shelfmark.llm.periodic_runs import (
    RunRule,
    collapse_runs,
    find_runs,
    build_run_report,
)
from tests.helpers import get_final_plan, rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, prose, split_words


@given(st.lists(st.integers(0, 3), max_size=60))
def test_lyndon_array_finds_and_ranks_longest_lyndon_words(letters):
    symbols = [SEPARATOR, *letters, SEPARATOR]
    lengths, ranks = lyndon_array(np.array(symbols))
    word_ranks = set()
    for start in np.flatnonzero(symbols):
        suffix = symbols[start : symbols.index(SEPARATOR, start)]
        prefixes = (suffix[:n] for n in range(len(suffix), 0, -1))
        word = next(w for w in prefixes if all(w < w[n:] for n in range(1, len(w))))
        assert lengths[start] == len(word)
        word_ranks.add((tuple(word), ranks[start]))
    ordered_ranks = [rank for _, rank in sorted(word_ranks)]
    assert ordered_ranks == sorted(set(ordered_ranks)) and len(word_ranks) == len(
        dict(word_ranks)
    )


def generate_nested_repeats(rng: Random, depth: int) -> list[str]:
    """Generate nested repetitions, each of which may end partway through its period."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    period = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (period * 7)[: rng.randint(len(period), 7 * len(period))]


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(9, 3)])
def test_all_runs_are_found_and_collapsed(spark, monkeypatch, rule):
    monkeypatch.setattr(periodic_runs, "SLICE_SYMBOLS", 100)
    rng = Random(rule.min_words)
    texts = [
        *product("ab", repeat=10),
        *(generate_nested_repeats(rng, n % 4) for n in range(400)),
    ]
    texts += [
        [*generate_nested_repeats(rng, 2), "once", *generate_nested_repeats(rng, 2)]
        for _ in range(100)
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    actual = docs_df.select("doc_id", find_runs("text", rule).alias("found")).collect()
    assert len(actual) == len(texts)
    for doc_id, (runs, collapsed_text) in actual:
        expected = plain.find_periodic_runs(
            texts[doc_id], rule.min_words, rule.min_repeats
        )
        assert list(map(tuple, runs)) == expected
        assert collapsed_text == plain.collapsed(texts[doc_id], expected)


def test_report_handles_edge_cases_ties_and_long_periods_without_shuffle(spark):
    repetitive_rows = [
        (20, "a a a a a a b b b b b b"),
        (21, "x\ta\nb  a b a\r\nb a b A b"),
        (22, "a a a a a"),
        (23, "a a a"),
        (23, "a a a"),
        (24, f"{prose(1)} " + f"{prose(2, 3000)} " * 5),
    ]
    report_df = build_run_report(
        documents(spark, EDGE_CASE_ROWS + repetitive_rows, partitions=1)
    )
    expected = [
        (row[0], *plain.summarise_runs(split_words(row[1])))
        for row in EDGE_CASE_ROWS + repetitive_rows
    ]
    assert rows(report_df) == sort_rows(expected)
    assert [row[1:6] for row in expected[-6:-3]] == [
        (2, 0, 6, 1, 6000),
        (1, 1, 8, 2, 4000),
        (0, None, None, None, None),
    ]
    assert (
        get_final_plan(report_df).count("Exchange") == 1
    )  # From repartitioning the test input.


def test_long_single_word_repetition_is_one_run(spark):
    report_df = build_run_report(documents(spark, [(1, "la " * 300_000)]))
    assert rows(report_df, "n_runs", "length", "period") == [(1, 300_000, 1)]


def test_collapse_changes_only_texts_with_runs(spark):
    def make_docs(text: str):
        return documents(spark, [*EDGE_CASE_ROWS, (20, text)]).selectExpr(
            "*", "1 AS found"
        )

    assert rows(collapse_runs(make_docs("so\n" + "on and " * 9 + "on"))) == rows(
        make_docs("so on and")
    )


def test_keep_layout_preserves_whitespace_around_runs(spark):
    def make_docs(*texts: str):
        return documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts, start=20)])

    repetitive_df = make_docs(
        " Tïtle\n\n\tso " + "on  and " * 9 + "on\r\nend\xa0x \n", "la\n" * 100_000
    )
    expected_df = make_docs(" Tïtle\n\n\tso on  and\r\nend\xa0x \n", "la\n")
    assert rows(collapse_runs(repetitive_df, keep_layout=True)) == rows(expected_df)
    assert rows(collapse_runs(documents(spark, []), keep_layout=True)) == []


def test_collapse_removes_same_words_regardless_of_keep_layout(spark):
    rng = Random(0)
    texts = [generate_nested_repeats(rng, n % 4) for n in range(200)]
    separators = [" ", "\n", "\t ", "\x0b\x0c"]
    spaced_texts = [
        "".join(word + rng.choice(separators) for word in text) for text in texts
    ]
    result_df = collapse_runs(
        documents(spark, enumerate(spaced_texts)), keep_layout=True
    )
    expected = [
        plain.collapsed(text, plain.find_periodic_runs(text, 6, 4)) for text in texts
    ]
    assert [
        " ".join(text.split()) for _, text in rows(result_df, "doc_id", "text")
    ] == expected


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert (
        rows(build_run_report(documents(spark, [])))
        == rows(collapse_runs(documents(spark, [])))
        == []
    )
    with pytest.raises(ValueError):
        RunRule(min_repeats=1)
