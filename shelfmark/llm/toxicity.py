"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Two things are learned from labelled documents: additional insults (words and stems, in any
language), and a logistic regression that maps a text's clause weight to a probability.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, ln, xxhash64

from shelfmark.llm.abuse_grammar import BOUNDARIES, LEXICON, Symbol, compile_grammar
from shelfmark.llm.arrays import segment_ids
from shelfmark.llm.batches import map_text_batches, apply_text_udf
from shelfmark.llm.frames import sample_labelled_documents
from shelfmark.llm.tokens import TokenBatch, split
from shelfmark.llm.transducers import Machine
from shelfmark.workspace import materialize

PUNCTUATION = b'\n.!?,;:"'
DELIMITERS = bytes(
    n for n in range(128) if not chr(n).isalnum() and n not in b"'" + PUNCTUATION
)
# Replacements for non-ASCII symbols, in order. Invisible ones are removed to keep words intact.
CHAR_REPLACEMENTS = {
    "’": "'",
    "[“”„«»]": '"',
    "[…。！？]": ".",
    "[—，；：、]": ",",
    r"\p{Cf}": "",
    r"[^\p{L}\p{M}\p{N}\x00-\x7F]": " ",
}
_WORD_TO_CLASS = {
    word: word_class for word_class, words in LEXICON.items() for word in words.split()
}
_WORD_TO_CLASS["\n"] = Symbol.LINE_END

# A term is a word, or a stem of one of these lengths plus a "*" wildcard matching any longer word.
STEM_LENGTHS = range(4, 9)
# A learned insult must be at least this many times as frequent in toxic documents as in clean ones.
MIN_RATE_RATIO = 15
# Minimum log-likelihood ratio. About one term in e ** 10 would reach it by chance.
MIN_SIGNIFICANCE = 10.0
# Drop a stem ("path*") if a longer term ("pathetic") accounts for this share of its occurrences.
EXPLAINED_SHARE = 0.9

# Default coefficients and the strength of L2 regularisation towards them. The coefficients are the
# intercept and the weights of log(1 + clause weight) and log(1 + clause weight per 100 tokens).
PRIOR_CURVE = (-4.0, 3.0, 3.0)
PRIOR_FIRMNESS = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    insults: tuple[
        str, ...
    ] = ()  # Learned terms, in addition to the grammar's built-in lexicon.
    curve: tuple[float, ...] = PRIOR_CURVE
    grammar: Machine = field(default_factory=compile_grammar)

    def weigh_clauses(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's total clause weight, matched clause count and token count."""
        tokens = _tokenise(texts)
        classes = self._classes(_normalise_words(tokens.vocabulary))[tokens.codes]
        symbols = np.insert(classes, tokens.offsets[1:], Symbol.LINE_END)
        line_starts = np.append(0, np.flatnonzero(symbols == Symbol.LINE_END) + 1)
        # Skip lines with no abusive token: they can't match, and the state resets after each line.
        abusive_indices = np.flatnonzero(
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        )
        lines = np.unique(
            np.searchsorted(line_starts, abusive_indices, side="right") - 1
        )
        weights = self.grammar.run(
            symbols, line_starts[lines], np.diff(line_starts)[lines]
        )

        match_indices = np.flatnonzero(weights)
        text_starts = tokens.offsets + np.arange(len(tokens.offsets))
        text_ids = np.searchsorted(text_starts, match_indices, side="right") - 1
        clause_weight = np.bincount(
            text_ids, weights[match_indices], len(texts)
        ).astype(float)
        is_clause_end = np.isin(symbols[match_indices], list(BOUNDARIES))
        n_clauses = np.bincount(text_ids[is_clause_end], minlength=len(texts))
        return clause_weight, n_clauses, np.diff(tokens.offsets)

    def _classes(self, words: pa.Array) -> np.ndarray:
        classes = pa.array(
            [int(word_class) for word_class in _WORD_TO_CLASS.values()], pa.int8()
        )
        lexicon_classes = classes.take(
            pc.index_in(words, pa.array(list(_WORD_TO_CLASS)))
        )
        is_learned_insult = np.zeros(len(words), bool)
        for word_indices, terms in _extract_terms(words):
            is_match = pc.is_in(terms, pa.array(self.insults, pa.string()))
            is_learned_insult[word_indices] |= is_match.to_numpy(zero_copy_only=False)
        fallback_classes = np.where(
            is_learned_insult, Symbol.INSULT, Symbol.OTHER
        ).astype(np.int8)
        return pc.coalesce(lexicon_classes, fallback_classes).to_numpy()


def train_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Duplicates count once. With no examples, or only one class, the default model is returned.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    sample = sample_labelled_documents(docs, labels, "toxic", max_examples)
    examples = materialize(sample.repartition(parallelism, xxhash64("text")))
    char_counts = dict(examples.groupBy("label").agg(F.sum(F.length("text"))).collect())
    if not (char_counts.get(0) and char_counts.get(1)):
        return ToxicityModel()

    model = ToxicityModel(
        _learn_toxic_terms(examples, char_counts[1] / (char_counts[0] + char_counts[1]))
    )
    scored = examples.select("label", inline(array(toxicity("text", model)))).toArrow()
    features = _build_features(
        scored["clause_weight"].to_numpy(), scored["n_tokens"].to_numpy()
    )
    return replace(
        model, curve=_fit_logistic_regression(features, scored["label"].to_numpy())
    )


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of ``score`` (0 to 1), ``clause_weight``, ``n_clauses`` and ``n_tokens``.

    The result depends only on the text, so duplicate rows get the same score and other columns are
    ignored. Texts with no matched clause, including null and empty ones, get the lowest score. Time
    and memory are linear in the text's length. Empty input gives an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        weight, n_clauses, n_tokens = model.weigh_clauses(texts)
        columns = (
            _sigmoid(_build_features(weight, n_tokens) @ model.curve),
            weight,
            n_clauses,
            n_tokens,
        )
        names = ["score", "clause_weight", "n_clauses", "n_tokens"]
        return pa.StructArray.from_arrays(columns, names)

    schema = (
        "struct<score: double, clause_weight: double, n_clauses: long, n_tokens: long>"
    )
    return apply_text_udf(score_batch, schema, text)


def _tokenise(texts: pa.Array) -> TokenBatch:
    if pc.any(pc.match_substring_regex(texts, "|".join(CHAR_REPLACEMENTS))).as_py():
        for pattern, replacement in CHAR_REPLACEMENTS.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
    return split(texts, DELIMITERS, PUNCTUATION)


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim(words, "'")).cast(pa.string())


def _extract_terms(words: pa.Array) -> list[tuple[np.ndarray, pa.Array]]:
    """Return (word indices, terms) for the whole words and for each stem length."""
    lengths = pc.utf8_length(words).to_numpy()
    term_groups = [(np.arange(len(words)), words)]
    for length in STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths > length)
        stems = pc.utf8_slice_codeunits(words.take(word_indices), 0, length)
        term_groups.append((word_indices, pc.binary_join_element_wise(stems, "*", "")))
    return term_groups


def _count_terms(examples: pa.RecordBatch) -> dict:
    """Count each term's toxic and clean occurrences, and the toxic documents that contain it.

    Each word counts once per document, so repetition in one document can't mark it as an insult.
    """
    tokens = _tokenise(examples["text"])
    words = _normalise_words(tokens.vocabulary).dictionary_encode()
    n_texts = len(examples)
    codes = words.indices.to_numpy().astype(np.int64)[tokens.codes]
    word_ids, text_ids = np.divmod(
        _sorted_unique(codes * n_texts + segment_ids(tokens.offsets)), n_texts
    )
    is_toxic = (examples["label"].to_numpy() == 1)[text_ids]
    batches = []
    for word_indices, terms in _extract_terms(words.dictionary):
        encoded = terms.dictionary_encode()
        n_terms, word_to_term = len(encoded.dictionary), np.full(
            len(words.dictionary), -1
        )
        word_to_term[word_indices] = encoded.indices.to_numpy()
        term_ids = word_to_term[word_ids]
        toxic_mask = (term_ids >= 0) & is_toxic
        clean_mask = (term_ids >= 0) & ~is_toxic
        doc_term_ids = (
            _sorted_unique(term_ids[toxic_mask] * n_texts + text_ids[toxic_mask])
            // n_texts
        )
        occurrences = {
            "toxic": term_ids[toxic_mask],
            "clean": term_ids[clean_mask],
            "users": doc_term_ids,
        }
        counts = {
            name: np.bincount(ids, minlength=n_terms)
            for name, ids in occurrences.items()
        }
        batches.append(pa.record_batch({"term": encoded.dictionary, **counts}))
    term_counts = pa.concat_batches(batches)
    return dict(zip(term_counts.schema.names, term_counts.columns))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _learn_toxic_terms(examples: DataFrame, toxic_share: float) -> tuple[str, ...]:
    """Select terms overrepresented in toxic documents, which are ``toxic_share`` of all text."""
    n_toxic = col("toxic")
    n_clean = col("clean")
    clean_share = 1 - toxic_share

    def class_llr(count: Column, share: float) -> Column:
        return coalesce(count * ln(count / (n_toxic + n_clean) / share), lit(0))

    llr = class_llr(n_toxic, toxic_share) + class_llr(
        n_clean, clean_share
    )  # Log-likelihood ratio.
    candidates = (
        map_text_batches(
            examples, _count_terms, "term string, toxic long, clean long, users long"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "users")))
        .filter((col("users") > 1) & (llr >= MIN_SIGNIFICANCE))
        .filter(n_toxic / toxic_share >= MIN_RATE_RATIO * n_clean / clean_share)
    )
    term_counts = dict(candidates.select("term", "toxic").collect())
    redundant_stems = {
        stem
        for term, count in term_counts.items()
        for stem in (f"{term[:length]}*" for length in range(len(term.rstrip("*"))))
        if count >= EXPLAINED_SHARE * term_counts.get(stem, 0)
    }
    return tuple(sorted(term_counts.keys() - redundant_stems))


def _build_features(weight: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    # Assume at least 100 tokens, so one negated insult can't give a short text a high density.
    density = 100 * weight / np.maximum(n_tokens, 100)
    return np.column_stack([np.ones(len(weight)), np.log1p(weight), np.log1p(density)])


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression using coordinate-wise Newton steps.

    Feature weights are constrained to be non-negative, so more abuse never lowers a score.
    """
    prior = np.array(PRIOR_CURVE)
    coefs = np.array(PRIOR_CURVE)
    for i in np.tile(np.arange(len(coefs)), 100):
        predicted = _sigmoid(features @ coefs)
        column = features[:, i]
        gradient = column @ (predicted - labels) + PRIOR_FIRMNESS * (
            coefs[i] - prior[i]
        )
        hessian = column**2 @ (predicted * (1 - predicted)) + PRIOR_FIRMNESS
        coefs[i] = max(
            coefs[i] - np.clip(gradient / hessian, -1, 1), 0 if i else -np.inf
        )
    return tuple(coefs.round(6).tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))
