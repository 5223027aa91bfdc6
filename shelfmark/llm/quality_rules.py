"""Heuristic quality rules: a table of thresholds, compiled into one SQL expression.

The rules are evaluated in a single projection, with no shuffle, Python UDF or second pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfmark.llm.batches import text_or_empty
from shelfmark.llm.expressions import ALL_STOP_WORDS, STOP_WORDS, indexes, let, total

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*+[-*•‣●]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+$"
# A word counts as repeated if it is part of an n-gram of this length that occurs more than once.
REPEAT_WINDOW = 5

# Ratio metrics that a rule can reference in addition to raw counts, as (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """A quality rule that is violated when ``measure`` is below ``least`` or above ``most``.

    Texts under ``from_words`` words are exempt, since some metrics are unreliable on short texts.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repetitive", "repeat_word_ratio", most=0.2),
    Rule("odd_word_length", "mean_word_length", least=3, most=12),
    Rule("many_symbols", "symbol_ratio", most=0.1),
    Rule("shouting", "capital_ratio", most=0.4),
    Rule("few_stop_words", "stop_word_ratio", least=0.03, from_words=50),
    Rule("repeated_lines", "duplicate_line_ratio", most=0.5),
    Rule("mostly_bullets", "bullet_line_ratio", most=0.9, from_words=50),
    Rule("teaser_lines", "ellipsis_line_ratio", most=0.5, from_words=50),
)


def assess_quality(
    text: Column | str, lang: Column | None = None, rules: Sequence[Rule] = RULES
) -> Column:
    """Return a struct of text counts, the names of violated rules (``broken``) and a ``kept`` flag.

    A metric equal to its threshold passes. Null or empty text has zero counts. A ratio with a zero
    denominator is null and violates no rule, as is the stop word count when ``lang`` has no stop
    word list. A null ``lang`` is assumed to have one. Texts are evaluated without truncation, in
    O(n log n) time. Duplicate rows get identical results, empty input gives empty output, and other
    columns are ignored.
    """

    def apply_rules(counts: Column) -> Column:
        names = array(
            *(when(_violates_rule(rule, counts), rule.name) for rule in rules)
        )
        return let(
            array_compact(names.cast("array<string>")),
            lambda failed: counts.withField("broken", failed).withField(
                "kept", size(failed) == 0
            ),
        )

    has_stop_list = (
        lit(True) if lang is None else lang.isNull() | lang.isin(*STOP_WORDS)
    )
    return let(_text_counts(text_or_empty(text), has_stop_list), apply_rules)


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Filter to rows whose ``text`` passes every rule, preserving all columns.

    ``lang`` is used if present. Rows are evaluated independently, so duplicates are either all kept
    or all dropped.
    """
    lang = col("lang") if "lang" in docs.columns else None
    return docs.filter(assess_quality("text", lang, rules)["kept"])


def _violates_rule(rule: Rule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        value = try_divide(*(counts[name] for name in RATIOS[rule.measure]))
    else:
        value = counts[rule.measure]
    out_of_range = (value < lit(rule.least)) | (value > lit(rule.most))
    return out_of_range & (counts["n_words"] >= rule.from_words)


def _text_counts(text: Column, has_stop_list: Column) -> Column:
    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        stop_words = F.filter(words, lambda word: lower(word).isin(ALL_STOP_WORDS))
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": when(has_stop_list, size(stop_words)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, comparing n-grams by their 64-bit hash."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(ngrams, i - 1)["hash"], get(ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(lit(REPEAT_WINDOW), start - get(starts, i - 1))

        return total(transform(starts, count_new_words))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_repeated).otherwise(
            0
        )

    starts = indexes(size(words) - REPEAT_WINDOW + 1)
    hashes = transform(starts, lambda i: xxhash64(F.slice(words, i + 1, REPEAT_WINDOW)))
    return let(hashes, count_from_hashes)
