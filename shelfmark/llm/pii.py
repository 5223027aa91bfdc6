"""PII detection and redaction with a conditional random field (CRF) over word shapes.

The tagger uses token shapes ("+9", "(999)", "999-9999") and a few nearby cue words as features,
so it detects PII that regex patterns miss: mistyped card numbers, local phone numbers, obfuscated
email addresses, credentials and names that follow a cue. Validated pattern matches are always
returned alongside the tagger's spans.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length, xxhash64

from shelfmark.llm import crf
from shelfmark.llm.arrays import texts_to_buffers, concat_ranges
from shelfmark.llm.batches import apply_text_udf, text_or_empty
from shelfmark.llm.pii_patterns import PREFILTER_PATTERN, Span, find_pattern_spans
from shelfmark.llm.tokens import TokenBatch, split

# Token delimiters. GAPS are discarded, while MARKS are emitted as tokens.
GAPS, MARKS = b" \t\x0b\x0c\r\"'`<>{}|*#$%&!?", b"\n,;:="
# Delimiters that can also appear inside passwords.
PASSWORD_SYMBOLS = b"!#$%&*?"
_REST_OF_SECRET = re.compile(
    b"(?:[%s]|[^%s])*+" % (PASSWORD_SYMBOLS, re.escape(GAPS + MARKS))
)
# Stripped from both ends of a span, except for an opening parenthesis that is closed inside it.
TRIM_CHARS = b".()[]"
# Relative token positions in the feature context window.
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

# Context words that help classify nearby tokens, grouped by category.
CUES = {
    "title": "mr mrs ms dr prof herr frau monsieur madame mme señor señora sra",
    "name": "name",
    "is": "is",
    "secret": "token secret password passwd api_key apikey access_key secret_key bearer",
    "phone": "call tel phone mobile fax",
    "card": "card visa mastercard",
    "id": "ssn iban",
    "at": "[at] (at) [dot] (dot)",
    "harmless": "version commit isbn",
}
_WORD_TO_CUE = {word: cue for cue, words in CUES.items() for word in words.split()}

SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


@dataclass(frozen=True)
class _Lines:
    """A batch of texts tokenized into CRF input sequences, one per line."""

    tokens: TokenBatch
    starts: np.ndarray
    lengths: np.ndarray
    shapes: list[
        str
    ]  # Distinct word shapes. The last entry is the padding for line boundaries.
    shape_codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        tokens = split(texts, GAPS, MARKS)
        is_newline = pc.equal(tokens.vocabulary, "\n").to_numpy(zero_copy_only=False)
        bounds = np.union1d(
            tokens.offsets, np.flatnonzero(is_newline[tokens.codes]) + 1
        )
        shapes = _word_shapes(tokens.vocabulary).dictionary_encode()
        codes = np.where(is_newline, len(shapes.dictionary), shapes.indices.to_numpy())[
            tokens.codes
        ]
        shape_vocab = [*shapes.dictionary.to_pylist(), "||"]
        return cls(tokens, bounds[:-1], np.diff(bounds), shape_vocab, codes)

    def neighbours(self, offset: int) -> np.ndarray:
        """Return the shape code ``offset`` positions from each token, padded at line boundaries."""
        codes = np.roll(self.shape_codes, -offset)
        pad_lengths = np.minimum(abs(offset), self.lengths)
        pad_starts = self.starts + (self.lengths - pad_lengths if offset > 0 else 0)
        codes[concat_ranges(pad_starts, pad_lengths)] = len(self.shapes) - 1
        return codes

    def token_ends(self) -> np.ndarray:
        byte_lengths = pc.binary_length(self.tokens.vocabulary).to_numpy()
        return self.tokens.starts + byte_lengths[self.tokens.codes]


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with BIO labels: 0 is O, and kind k uses 2k + 1 for B and 2k + 2 for I."""

    kinds: list[str]
    weights: dict[str, np.ndarray]
    transitions: np.ndarray

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the predicted spans for each text, using Viterbi decoding on each line."""
        lines = _Lines.of(texts)
        emissions = np.zeros(
            (len(lines.shape_codes), len(self.transitions)), np.float32
        )
        for offset in CONTEXT_OFFSETS:
            shape_scores = [
                self._score(_shape_features(shape, offset)) for shape in lines.shapes
            ]
            emissions += np.array(shape_scores, np.float32).take(
                lines.neighbours(offset), axis=0
            )
        transitions = self.transitions.astype(np.float32)
        labels = crf.viterbi(emissions, transitions, lines.starts, lines.lengths)

        is_inside = (labels > 0) & (labels % 2 == 0)
        first_tokens = np.flatnonzero(labels % 2)
        last_tokens = np.flatnonzero(
            (labels > 0) & ~np.append(is_inside[1:], False)[: len(labels)]
        )
        data, text_starts = texts_to_buffers(texts)
        byte_spans = [[] for _ in range(len(texts))]
        for first_token, end in zip(first_tokens, lines.token_ends()[last_tokens]):
            row = np.searchsorted(lines.tokens.offsets, first_token, side="right") - 1
            kind = self.kinds[labels[first_token] // 2]
            start = lines.tokens.starts[first_token]
            min_start = byte_spans[row][-1][2] if byte_spans[row] else text_starts[row]
            if kind == "secret":
                start, end = _expand_secret_span(
                    data, start, end, min_start, text_starts[row + 1]
                )
            if end > min_start:
                byte_spans[row].append(
                    (kind, *_trim_span(data, max(start, min_start), end))
                )
        return [
            list(_to_code_point_spans(data, *pair))
            for pair in zip(text_starts, byte_spans)
        ]

    def _score(self, features: Iterable[str]) -> np.ndarray:
        zeros = np.zeros(len(self.transitions))
        return sum((self.weights.get(name, 0) for name in features), zeros)


def train_tagger(examples: DataFrame, max_examples: int = 5000) -> Tagger:
    """Train on at most ``max_examples`` short rows of ``text`` and ``spans`` (kind, start, end).

    Null texts and null span lists are treated as empty. A tagger trained without any spans
    predicts none.
    """
    train_df = examples.select(text_or_empty("text").alias("text"), "spans")
    table = train_df.orderBy(xxhash64("text", "spans")).limit(max_examples).toArrow()
    return fit_tagger(
        table["text"].combine_chunks(), [s or [] for s in table["spans"].to_pylist()]
    )


def fit_tagger(texts: pa.Array, spans: list[list[dict]]) -> Tagger:
    """Fit the CRF on in-memory texts and labelled spans. See :func:`train_tagger`."""
    lines = _Lines.of(texts)
    kinds = sorted({span["kind"] for text_spans in spans for span in text_spans})
    labels = np.zeros(len(lines.shape_codes), np.int64)
    ends = lines.token_ends()
    for text, text_start, text_spans in zip(
        texts.to_pylist(), texts_to_buffers(texts)[1], spans
    ):
        for span in text_spans:
            start, end = (
                text_start + len(text[: span[key]].encode()) for key in ("start", "end")
            )
            first = ends.searchsorted(start, "right")
            stop = lines.tokens.starts.searchsorted(end)
            span_labels = labels[first:stop]
            span_labels[:] = 2 * kinds.index(span["kind"]) + 2
            span_labels[:1] -= 1

    feature_ids: dict[str, int] = {}
    columns = []
    for offset in CONTEXT_OFFSETS:
        features = (_shape_features(shape, offset) for shape in lines.shapes)
        ids = [
            [feature_ids.setdefault(f, len(feature_ids)) for f in names]
            for names in features
        ]
        columns.append(np.array(ids)[lines.neighbours(offset)])

    prev, curr = np.indices((2 * len(kinds) + 1,) * 2)
    allowed = (curr == 0) | (curr % 2 == 1) | (prev == curr) | (prev == curr - 1)
    weights, transitions = crf.fit(
        np.hstack(columns), labels, lines.starts, lines.lengths, allowed
    )
    return Tagger(kinds, dict(zip(feature_ids, weights)), transitions)


def find_pii_spans(text: Column | str, tagger: Tagger) -> Column:
    """Return PII spans as structs of ``kind``, ``start``, ``end`` (code points) and ``by_pattern``.

    The result has every validated pattern match, plus each tagger span not contained in one. Spans
    are sorted by start, with pattern matches first on ties. Null or empty text has no spans. Time
    and memory are linear in the text length. Duplicate rows get identical spans, empty input gives
    empty output, and other columns are ignored.
    """

    def detect_batch(texts: pa.Array) -> list[list[tuple]]:
        return [
            [(*span, by_pattern) for span, by_pattern in spans]
            for spans in _detect_spans(texts, tagger)
        ]

    return apply_text_udf(detect_batch, SPANS_SCHEMA, text)


def redact_text(text: Column | str, tagger: Tagger) -> Column:
    """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, named after the first. Nulls are preserved.
    """

    def redact_batch(texts: pa.Array) -> list[str | None]:
        detections = zip(texts, _detect_spans(texts, tagger))
        return [
            _redact(text.as_py(), spans) if spans else None
            for text, spans in detections
        ]

    return coalesce(apply_text_udf(redact_batch, "string", text), text)


def redact_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Redact PII in the ``text`` column and recompute ``n_chars`` if that column is present."""
    redacted = docs.withColumn("text", redact_text("text", tagger))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def _detect_spans(texts: pa.Array, tagger: Tagger) -> Iterator[list[tuple[Span, bool]]]:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    for text, crf_spans, may_match in zip(texts, tagger.tag(texts), prefilter_mask):
        matches = find_pattern_spans(text.as_py()) if may_match else []
        candidates = [(span, True) for span in matches] + [
            (span, False) for span in crf_spans
        ]
        spans, max_match_end = [], 0
        for span, by_pattern in sorted(
            candidates, key=lambda candidate: candidate[0].start
        ):
            if by_pattern:
                max_match_end = max(max_match_end, span.end)
            if by_pattern or span.end > max_match_end:
                spans.append((span, by_pattern))
        yield spans


def _redact(text: str, spans: list[tuple[Span, bool]]) -> str:
    parts, cursor = [], 0
    for span, _ in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _word_shapes(words: pa.Array) -> pa.Array:
    """Encode words as "outline|length bucket|cue". Letter runs map to A or a, and digits to 9."""
    outline = words
    for pattern, symbol in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        ("[0-9]", "9"),
    ):
        outline = pc.replace_substring_regex(outline, pattern, symbol)
    normalized = pc.utf8_lower(pc.ascii_rtrim(words, "."))
    cue = (
        pa.array(_WORD_TO_CUE.values())
        .take(pc.index_in(normalized, pa.array(list(_WORD_TO_CUE))))
        .fill_null("")
    )
    length_bucket = pa.array(
        np.digitize(pc.utf8_length(normalized).to_numpy(), [2, 20])
    )
    parts = (part.cast(pa.string()) for part in (outline, length_bucket, cue))
    return pc.binary_join_element_wise(*parts, "|")


def _shape_features(shape: str, offset: int) -> list[str]:
    """Return the CRF features for a word shape at ``offset`` from the token being labelled."""
    outline, length_bucket, cue = shape.split("|")
    stripped = outline.rstrip(".")
    collapsed = regex.sub(r"(.)\1+", r"\1", stripped)
    # Collapse mixed alphanumeric runs, which would otherwise produce many equivalent outlines.
    coarse = regex.sub(r"[Aa9]{4,}", "x", collapsed)
    features = [
        f"coarse={coarse}",
        f"cue={cue}",
        f"stop={outline != stripped and cue != 'title'}",
    ]
    if abs(offset) <= 1:
        features.append(f"outline={stripped},{length_bucket}")
    if offset == 0:
        symbols = "".join(sorted(set(stripped.lower())))
        n_digits = min(stripped.count("9"), 21)
        features += "bias", f"at={'@' in stripped[1:]}"
        features += f"signs={symbols},{length_bucket}", f"digits={symbols},{n_digits}"
    return [f"{offset}:{feature}" for feature in features]


def _expand_secret_span(
    data: np.ndarray, start: int, end: int, min_start: int, max_end: int
) -> tuple[int, int]:
    """Extend a secret span, within bounds, over adjacent password symbols and the rest of it."""
    while start > min_start and data[start - 1] in PASSWORD_SYMBOLS:
        start -= 1
    return start, _REST_OF_SECRET.match(data.data, end, max_end).end()


def _trim_span(data: np.ndarray, start: int, end: int) -> tuple[int, int]:
    value = data[start:end].tobytes()
    trimmed = value.strip(TRIM_CHARS) or value
    prefix_len = value.index(trimmed)
    keep_open_paren = prefix_len > 0 and trimmed.count(b")") > trimmed.count(b"(")
    return start + prefix_len - keep_open_paren, start + prefix_len + len(trimmed)


def _to_code_point_spans(
    data: np.ndarray, byte_offset: int, spans: list[tuple[str, int, int]]
) -> Iterator[Span]:
    """Convert sorted byte spans to code point spans within the text starting at ``byte_offset``."""
    n_code_points = 0
    for kind, *bounds in spans:
        offsets = []
        for bound in bounds:
            n_code_points += int(
                np.count_nonzero(data[byte_offset:bound] & 0xC0 != 0x80)
            )
            offsets.append(n_code_points)
            byte_offset = bound
        yield Span(kind, *offsets)
