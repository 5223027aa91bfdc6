"""Detect periodic repetitions in text and collapse each to a single period.

A *run* is a maximal repetition: a span of words that cannot be extended in either direction with
the same smallest period. One rotation of its period is a Lyndon word, its *root*. Under one of two
opposite word orderings, every occurrence of the root is the longest Lyndon word starting at that
position (Bannai et al., "The runs theorem", 2017). Each run therefore appears in one of the two
Lyndon arrays as consecutive equal Lyndon words, and the longest common extensions to the left and
right of the first occurrence give its exact boundaries.

Words are compared exactly, never by hash, and period length is unbounded.
"""

import re
from dataclasses import dataclass
from itertools import chain, compress, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, struct, transform, when

from shelfmark.llm.arrays import lengths_to_offsets, segment_ids
from shelfmark.llm.batches import apply_text_udf
from shelfmark.llm.frames import unique_column_name
from shelfmark.llm.lyndon import SEPARATOR, lyndon_array
from shelfmark.llm.tokens import TokenBatch, split

# Approximate number of symbols processed per slice. Slices start and end at separators.
SLICE_SYMBOLS = 8192

# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_SPACED_WORD = re.compile(r"\s*\S*", re.ASCII)

_RUN_FIELDS = ["start", "length", "period"]
_FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


@dataclass(frozen=True)
class RunRule:
    """Detection thresholds: a run needs ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run has at least two periods.")


def find_runs(text: Column | str, rule: RunRule = RunRule()) -> Column:
    """Return a struct column with each text's ``runs`` and its ``collapsed`` form.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, ``length`` and
    ``period`` in words. Runs may overlap or nest, and are sorted by start, then period.
    ``collapsed`` drops the words after each run's first period and joins the rest with one space.

    Null or empty text has no runs and collapses to the empty string. Long text is never truncated.
    Rows are processed independently, so duplicate rows get identical results, empty input produces
    an empty result, and other columns are ignored.
    """
    return apply_text_udf(lambda texts: _analyse(texts, rule), _FOUND, text)


def longest_run(runs: Column | str) -> Column:
    """Return the run with the most words (earliest on ties), or null if there are no runs."""
    keyed_runs = transform(runs, lambda run: struct(-run["length"], run.alias("run")))
    return array_min(keyed_runs)["run"]


def build_run_report(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``doc_id``, ``n_runs``, the longest run and two SHA-256 digests for each row.

    The longest run is described by ``start``, ``length``, ``period`` and ``exponent_milli`` (repeat
    count in thousandths), all null if there are no runs. ``runs_sha256`` hashes one
    ``start,length,period`` line per run, and ``collapsed_sha256`` hashes the collapsed text.
    """
    runs_df = docs.select("doc_id", find_runs("text", rule).alias("found"))
    lines_expr = (
        r"transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n')"
    )
    return runs_df.select(
        "doc_id", "found.*", longest_run("found.runs").alias("run")
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "run.*",
        "1000 * run.length DIV run.period AS exponent_milli",
        f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def collapse_runs(
    docs: DataFrame, rule: RunRule = RunRule(), keep_layout: bool = False
) -> DataFrame:
    """Collapse the runs in ``text``, leaving other columns and rows without runs unchanged.

    With ``keep_layout``, the same words are removed along with their leading whitespace, and the
    remaining line breaks and indentation are preserved. Null text stays null in both modes.
    """
    if keep_layout:
        collapsed = apply_text_udf(
            lambda texts: _remove_repeats(texts, rule), "string", "text"
        )
        return docs.withColumn("text", coalesce(collapsed, "text"))
    temp_col = unique_column_name(docs, "found")
    result = col(temp_col)
    text = when(F.size(result["runs"]) > 0, result["collapsed"]).otherwise(col("text"))
    return (
        docs.withColumn(temp_col, find_runs("text", rule))
        .withColumn("text", text)
        .drop(temp_col)
    )


def _locate_word_runs(
    words: TokenBatch, rule: RunRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (starts, periods, lengths) of all runs, with starts as batch-level word indices."""
    symbols, word_indices = _encode_symbols(words, rule)
    runs = np.array(sorted(_find_symbol_runs(symbols, rule)), np.int64).reshape(-1, 3)
    return word_indices[runs[:, 0]], runs[:, 1], runs[:, 2]


def _remove_repeats(texts: pa.Array, rule: RunRule) -> list[str | None]:
    """Remove repeats from each text. Unchanged texts map to ``None`` to avoid serialising them."""
    words = split(texts)
    starts, periods, lengths = _locate_word_runs(words, rule)
    keep_mask = _outside_ranges_mask(words, starts + periods, starts + lengths)
    results = [None] * len(texts)
    for text_index in np.flatnonzero(np.diff(np.searchsorted(starts, words.offsets))):
        text_mask = keep_mask[words.offsets[text_index] : words.offsets[text_index + 1]]
        spaced_words = _SPACED_WORD.findall(texts[text_index].as_py())
        results[text_index] = "".join(
            compress(spaced_words, chain(text_mask, repeat(True)))
        )
    return results


def _analyse(texts: pa.Array, rule: RunRule) -> pa.StructArray:
    words = split(texts)
    starts, periods, lengths = _locate_word_runs(words, rule)
    run_offsets = np.searchsorted(starts, words.offsets)
    fields = [starts - words.offsets[segment_ids(run_offsets)], lengths, periods]
    runs = pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(fields, _RUN_FIELDS)
    )
    collapsed = _without(words, starts + periods, starts + lengths)
    return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])


def _encode_symbols(words: TokenBatch, rule: RunRule) -> tuple[np.ndarray, np.ndarray]:
    """Encode all texts as one symbol array and return it with the word index of each position.

    Each text uses a disjoint alphabet. A word that occurs fewer than ``min_repeats`` times in its
    text can only terminate a run, so it becomes a separator. Consecutive separators are merged.
    """
    text_word_keys = segment_ids(words.offsets) * len(words.vocabulary) + words.codes
    codes = pa.array(text_word_keys).dictionary_encode().indices.to_numpy()
    word_symbols = np.where(
        np.bincount(codes)[codes] >= rule.min_repeats, codes + 1, SEPARATOR
    )
    symbols = np.insert(word_symbols, words.offsets, SEPARATOR)
    word_indices = np.insert(np.arange(len(word_symbols)), words.offsets, -1)
    is_word = symbols != SEPARATOR
    keep_mask = is_word | np.append(True, is_word[:-1])
    return symbols[keep_mask], word_indices[keep_mask]


def _find_symbol_runs(symbols: np.ndarray, rule: RunRule) -> set[tuple[int, int, int]]:
    """Return (start, period, length) for each run, deduplicated across the two orderings."""
    runs = set()
    separators = np.flatnonzero(symbols == SEPARATOR)
    targets = [*range(0, len(symbols), SLICE_SYMBOLS), len(symbols) - 1]
    for start, end in pairwise(
        np.unique(separators[np.searchsorted(separators, targets)]).tolist()
    ):
        alphabet, ascending_ranks = np.unique(
            symbols[start : end + 1], return_inverse=True
        )
        for ranks in (ascending_ranks, -ascending_ranks % len(alphabet)):
            for root, period in _find_lyndon_roots(ranks, rule.min_repeats - 1):
                right_lce = _longest_common_extension(
                    ranks[root:], ranks[root + period :]
                )
                left_lce = _longest_common_extension(
                    ranks[root - 1 :: -1], ranks[root + period - 1 :: -1]
                )
                length = left_lce + period + right_lce
                if length >= max(rule.min_words, rule.min_repeats * period):
                    runs.add((start + root - left_lce, period, length))
    return runs


def _find_lyndon_roots(symbols: np.ndarray, min_repeats: int) -> list[tuple[int, int]]:
    """Return (start, period) for each series of at least ``min_repeats`` equal Lyndon words."""
    lengths, ranks = lyndon_array(symbols)
    is_first = symbols != SEPARATOR
    positions = np.flatnonzero(is_first)
    next_positions = positions + lengths[positions]
    is_first[next_positions[ranks[next_positions] == ranks[positions]]] = False
    roots = np.flatnonzero(is_first)
    for repeat_index in range(1, min_repeats):
        roots = roots[ranks[roots + repeat_index * lengths[roots]] == ranks[roots]]
    return list(zip(roots.tolist(), lengths[roots].tolist()))


def _longest_common_extension(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length, stopping at a separator, in time linear in the result."""
    window = 16
    while True:
        window = min(window, len(left), len(right))
        stop_mask = (left[:window] != right[:window]) | (left[:window] == SEPARATOR)
        if stop_mask.any():
            return int(stop_mask.argmax())
        window *= 4


def _outside_ranges_mask(
    words: TokenBatch, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the words outside all of the given ranges."""
    size = len(words.codes) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
    )
    return coverage[:-1] == 0


def _without(words: TokenBatch, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Drop the words in the given ranges and join each text's remaining words with spaces."""
    mask = _outside_ranges_mask(words, starts, stops)
    tokens = words.vocabulary.cast(pa.string()).take(words.codes[mask])
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(mask)[words.offsets], tokens), " "
    )
