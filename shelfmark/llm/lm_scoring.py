"""Language-model scoring with a backoff automaton trained on the corpus itself.

The model keeps every n-gram of the training documents, so it is larger than the corpus and can't be
broadcast. Instead the documents are stored in blocks. Each block fetches the counts of its own
n-grams, compiles the reachable part of the automaton, and traverses it.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, monotonically_increasing_id

from shelfmark.llm.arrays import pack, unpack
from shelfmark.llm.automaton import BackoffAutomaton, Smoothing
from shelfmark.llm.batches import arrow_schema, map_text_batches
from shelfmark.llm.block_counts import (
    exchange_counts,
    repartition_and_group,
    read_totals,
)
from shelfmark.llm.frames import select_id_and_text
from shelfmark.llm.tokens import WordStream
from shelfmark.workspace import materialize

# Bytes of text per block. Larger blocks need fewer lookups per token, but exceed the CPU caches.
BLOCK_BYTES = 4 << 20

_BLOCK = """doc_ids array<long>, trains array<boolean>, lengths array<long>, words binary,
            hashes binary, tokens long, train_tokens long"""
_SCORES = """doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long,
             unigram_score double, score double"""


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Score every document with a model trained on those that match ``train_filter``.

    Texts are ASCII-lowercased, split on ASCII whitespace, and get one end token. The result has
    ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``score`` (the text's log10 probability) and ``unigram_score`` (the same without any history).
    N-grams are identified by 64-bit hashes.

    Each input row produces one output row, and duplicates are counted each time. A null or empty
    text is one end token, and a null ``train_filter`` is treated as false. Without training text,
    every token is the unknown word, with probability 1. Texts are never truncated. Other columns
    are ignored, and an empty input gives an empty result.
    """
    flagged_df = select_id_and_text(
        docs, coalesce(train_filter, lit(False)).alias("trains")
    )
    encoded_df = map_text_batches(flagged_df, _encode, _BLOCK, BLOCK_BYTES)
    blocks_df = materialize(
        encoded_df.withColumn("block", monotonically_increasing_id())
    )
    sizes = blocks_df.agg(count("*"), F.sum("tokens"), F.sum("train_tokens")).first()
    n_blocks, n_tokens, train_tokens = (size or 0 for size in sizes)

    exchanges = [
        exchange_counts(blocks_df, partial(_count_ngrams, n + 1), n_tokens)
        for n in range(order)
    ]
    vocab_size = exchanges[0].distinct_keys()
    schema = arrow_schema(_SCORES)

    def score_group(block: pa.Table, totals: pa.Table) -> pa.Table:
        counts = [read_totals(totals.filter(pc.field("n") == n)) for n in range(order)]
        scores = _score_block(
            block.to_pylist()[0], counts, train_tokens, vocab_size, smoothing
        )
        return pa.table(scores, schema)

    totals_dfs = (
        exchange.answers.withColumn("n", lit(n)) for n, exchange in enumerate(exchanges)
    )
    grouped_totals = repartition_and_group(
        reduce(DataFrame.union, totals_dfs), "block", n_blocks
    )
    return (
        repartition_and_group(blocks_df, "block", n_blocks)
        .cogroup(grouped_totals)
        .applyInArrow(score_group, _SCORES)
    )


def _encode(docs: pa.RecordBatch) -> dict:
    stream = WordStream.of(pc.ascii_lower(docs["text"]))
    is_train = docs["trains"].to_numpy(zero_copy_only=False)
    return {
        "doc_ids": [docs["doc_id"].to_pylist()],
        "trains": [is_train],
        "lengths": [stream.lengths],
        "words": [pack(stream.words)],
        "hashes": [stream.hashes.astype("<u8").tobytes()],
        "tokens": [stream.lengths.sum()],
        "train_tokens": [stream.lengths[is_train].sum()],
    }


def _decode_block(block: dict) -> WordStream:
    words = unpack(block["words"]).astype(np.int32)
    hashes = np.frombuffer(block["hashes"], "<u8")
    return WordStream(words, hashes, np.array(block["lengths"]))


def _count_ngrams(n: int, block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct n-gram keys in a block, and their counts in its training documents."""
    stream = _decode_block(block)
    *_, keys = stream.ngram_keys(n)
    is_ngram = stream.reach() >= n
    distinct_keys, counts = np.unique(keys[is_ngram], return_counts=True)
    held_out_keys = np.sort(
        keys[is_ngram & ~np.array(block["trains"])[stream.documents()]]
    )
    return distinct_keys, counts - np.bincount(
        distinct_keys.searchsorted(held_out_keys), minlength=len(counts)
    )


def _score_block(
    block: dict,
    counts: list[np.ndarray],
    train_tokens: int,
    vocab_size: int,
    smoothing: Smoothing,
) -> dict:
    stream = _decode_block(block)
    automaton = BackoffAutomaton.compile(
        stream, counts, train_tokens, vocab_size, smoothing
    )
    in_vocab = np.empty(len(stream.hashes), bool)
    in_vocab[np.argsort(stream.hashes)] = counts[0] > 0
    doc_idx = stream.documents()[1:]

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, values[1:])

    return {
        "doc_id": block["doc_ids"],
        "trained": block["trains"],
        "n_tokens": stream.lengths,
        "n_known": sum_by_document(in_vocab[stream.words]).astype(np.int64),
        "train_tokens": np.full(len(stream.lengths), train_tokens),
        "unigram_score": sum_by_document(automaton.root_weights()[stream.words]),
        "score": sum_by_document(automaton.traverse(stream.words, len(counts))),
    }
