"""Test quality counts against a Python reference, and each rule on synthetic text that violates it."""

import re
from collections import Counter
from random import Random

from pyspark.sql.functions import col

from shelfmark.llm.quality_rules import Rule, assess_quality, keep_good_documents
from tests.helpers import get_final_plan, rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, prose, split_words

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def compute_reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def evaluate_rules(spark, corpus, *rules):
    verdict = assess_quality("text", col("lang"), *rules).alias("verdict")
    return (
        documents(spark, corpus).select("doc_id", verdict).select("doc_id", "verdict.*")
    )


def test_counts_match_python_reference(spark):
    rng, fragments = Random(0), [
        "a ",
        "a ",
        "b ",
        "a b a ",
        "\n",
        "\r\n",
        "😀#",
        "\xa0",
        "\t",
    ]
    corpus = [row[:2] for row in EDGE_CASE_ROWS]
    corpus += [(100 + n, "".join(rng.choices(fragments, k=n // 4))) for n in range(300)]
    expected = sort_rows(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in corpus
    )
    assert rows(evaluate_rules(spark, corpus), "doc_id", *COUNT_COLUMNS) == expected


def test_each_rule_flags_violating_text(spark):
    valid_text = prose(1)
    lines = [prose(n, 6).replace("\n", " ") for n in range(12)]
    cases = [
        (valid_text, "en", []),
        (prose(1, 9), "en", ["too_short"]),
        (f"{valid_text} {valid_text}".replace("\n", " "), "en", ["repetitive"]),
        (
            " ".join(word * 5 for word in prose(1, 20).split()),
            "en",
            ["odd_word_length"],
        ),
        (valid_text.replace(" the ", " the ## "), "en", ["many_symbols"]),
        (valid_text.upper(), "en", ["shouting"]),
        (re.sub(r"(?i)\b(the|of|and)\b", "kai", valid_text), None, ["few_stop_words"]),
        (re.sub(r"(?i)\b(the|of|and)\b", "kai", valid_text), "el", []),
        (" ".join(lines) + "\nShare" * 4, "en", ["repeated_lines"]),
        ("\n".join(f"• {line}" for line in lines), "en", ["mostly_bullets"]),
        ("..\n".join(lines), "en", ["teaser_lines"]),
    ]
    corpus = [(n, text, lang) for n, (text, lang, _) in enumerate(cases)]
    expected = [
        (n, violations, not violations) for n, (*_, violations) in enumerate(cases)
    ]
    assert rows(evaluate_rules(spark, corpus), "doc_id", "broken", "kept") == expected


def test_rule_thresholds_are_inclusive(spark):
    corpus = list(enumerate([None, "a# b c d e", "a# b c d", "#"]))
    rules = [Rule("symbols", "symbol_ratio", most=0.2, from_words=2)]
    assert dict(rows(evaluate_rules(spark, corpus, rules), "doc_id", "kept")) == {
        0: True,
        1: True,
        2: False,
        3: True,
    }
    assert rows(evaluate_rules(spark, corpus, []), "kept") == [(True,)] * 4


def test_filter_preserves_valid_rows_without_udfs_or_shuffles(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(str(tmp_path / "docs"))
    filtered_df = keep_good_documents(spark.read.parquet(str(tmp_path / "docs")))
    valid_rows = [row for row in EDGE_CASE_ROWS if len(split_words(row[1])) > 10]
    assert rows(filtered_df) == rows(documents(spark, valid_rows))
    assert not re.search("Python|Arrow|Exchange", get_final_plan(filtered_df))
    assert rows(keep_good_documents(documents(spark, []).drop("lang"))) == []
