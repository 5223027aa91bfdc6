"""Test chunked token counts against unchunked encoding. All texts are synthetic."""

import os
from base64 import b64decode
from pathlib import Path
from random import Random

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfmark.llm import queries, token_counts
from shelfmark.llm.bpe import MAX_FAST_CHARS, SPLIT_PATTERN, TOKENIZER_FILE
from shelfmark.llm.pieces import (
    PIECES_FILE,
    TiktokenTokenizer,
    load_chunkable_tokenizer,
)
from shelfmark.llm.token_counts import ChunkingConfig, count_tokens
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, prose

# Covers single-character runs, byte fallback, and SentencePiece's space marker and special tokens.
EDGE_CASE_FRAGMENTS = [*" \n=x1é語𝔘😀▁\x00", "   ", "ab", "the", "<s>", "</s>"]


@pytest.fixture(scope="module")
def tokenizer():
    return load_chunkable_tokenizer()


@pytest.fixture(scope="module")
def at_once():
    reference = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    )

    def count_unchunked(corpus) -> list[tuple]:
        texts = [(doc_id, text or "") for doc_id, text, *_ in corpus]
        return sort_rows(
            (n, len(text.encode()), len(reference.encode(text))) for n, text in texts
        )

    return count_unchunked


def collect_token_counts(result) -> list[tuple]:
    return rows(result, "doc_id", "n_bytes", "n_tokens")


def test_token_end_offsets_align_with_character_boundaries(tokenizer):
    _, end_offsets = tokenizer.encode_with_ends("a 𝔘\né▁the".encode())
    assert end_offsets.tolist() == [1, 2, 6, 6, 6, 6, 7, 9, 15]


def test_handles_edge_case_rows_and_empty_tables(spark, tokenizer, at_once):
    counts = count_tokens(
        documents(spark, EDGE_CASE_ROWS + EDGE_CASE_ROWS[8:9]), tokenizer
    ).toArrow()
    assert collect_token_counts(counts) == at_once(EDGE_CASE_ROWS + EDGE_CASE_ROWS[8:9])
    assert dict(rows(counts, "doc_id", "n_chunks"))[7] > 5
    assert rows(count_tokens(documents(spark, []), tokenizer)) == []


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(7, 1, 3), ChunkingConfig(61, 5, 4), ChunkingConfig(256, 32)],
)
def test_edge_case_counts_are_exact_for_any_chunking(
    spark, tokenizer, at_once, chunking
):
    rng = Random(chunking.chunk_bytes)

    def generate_text() -> str:
        fragments = rng.choices(
            rng.sample(EDGE_CASE_FRAGMENTS, 4), k=rng.randint(0, 40)
        )
        return "".join(
            fragment * rng.choice([1, 1, 2, 3, 17, 40]) for fragment in fragments
        )

    corpus = [(n, generate_text() + prose(n, n % 30)) for n in range(300)]
    assert collect_token_counts(
        count_tokens(documents(spark, corpus), tokenizer, chunking)
    ) == at_once(corpus)


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(11, 3, 8), ChunkingConfig(256, 32)]
)
def test_byte_level_chunks_are_never_merged_mid_word(spark, tokenizer_json, chunking):
    rng = Random(chunking.chunk_bytes)
    fragments = [
        *EDGE_CASE_FRAGMENTS,
        "'re",
        "'ll",
        " we",
        "<|endoftext|>",
        "\n\n",
        "\xa0",
        "2024",
    ]
    corpus = [
        (n, "".join(rng.choices(fragments, k=n % 60)) + prose(n, n % 90))
        for n in range(400)
    ]
    corpus += [(None, None), (400, "=" * 700)]
    tokenizer = load_chunkable_tokenizer(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    counts = count_tokens(documents(spark, corpus), tokenizer, chunking).toArrow()

    reference = Tokenizer.from_str(tokenizer_json)
    expected = [
        (n, len(reference.encode(text or "", add_special_tokens=False)))
        for n, text in corpus
    ]
    assert rows(counts, "doc_id", "n_tokens") == sort_rows(expected)
    assert max(rows(counts, "n_chunks")) > (1,)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_counts_match_tiktoken(spark, name):
    rank_file = Path(os.environ["TOKENIZER_DIR"], name)
    pairs = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in pairs}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokenizer = load_chunkable_tokenizer(str(rank_file))
    rng = Random(name)
    fragments = [
        *EDGE_CASE_FRAGMENTS,
        "'re",
        "'ll",
        " we",
        "<|endoftext|>",
        "\n\n",
        *"\xa0\x1c\x85\u2003",
        "2024",
    ]

    long_text = "".join(rng.choices(fragments, k=MAX_FAST_CHARS + 1))
    assert tokenizer.encode_with_ends(long_text.encode())[
        0
    ].tolist() == reference.encode_ordinary(long_text)

    corpus = [
        (n, "".join(rng.choices(fragments, k=n % 60)) + prose(n, n % 90))
        for n in range(400)
    ]
    corpus += [(None, None), (400, ""), (400, "=" * 700)]
    counts = count_tokens(
        documents(spark, corpus), tokenizer, ChunkingConfig(61, 9, 64)
    ).toArrow()
    expected = [(n, len(reference.encode_ordinary(text or ""))) for n, text in corpus]
    assert rows(counts, "doc_id", "n_tokens") == sort_rows(expected)
    assert max(rows(counts, "n_chunks")) > (3,)


def test_rank_file_must_cover_every_byte():
    with pytest.raises(ValueError):
        TiktokenTokenizer(b"YQ== 0\n")


def test_reencodes_only_chunks_that_fail_to_merge(
    spark, tokenizer, at_once, monkeypatch
):
    original_encode = token_counts._encode
    chunk_counts = []

    def encode_spy(texts, chunks, tokenizer):
        chunk_counts.append(chunks.count())
        return original_encode(texts, chunks, tokenizer)

    monkeypatch.setattr(token_counts, "_encode", encode_spy)
    corpus = [(1, "word " * 381 + "=" * 203 + " word" * 1500)]
    counts = count_tokens(
        documents(spark, corpus), tokenizer, ChunkingConfig(1000, 20)
    ).toArrow()
    assert collect_token_counts(counts) == at_once(corpus)
    assert chunk_counts == [10, 2] and rows(counts, "n_chunks") == [(10,)]


def test_counts_are_exact_after_executor_loss_without_broadcast(
    spark, tokenizer, at_once, monkeypatch, losing_executors
):
    monkeypatch.setattr(token_counts, "MAX_BROADCAST_ROWS", 0)
    corpus = [
        (1, prose(1, 50_000)),
        (2, prose(2, 9000) + " " * 70_001 + prose(3, 9000)),
    ]
    assert collect_token_counts(
        count_tokens(documents(spark, corpus), tokenizer)
    ) == at_once(corpus)


def test_overlap_must_fit_in_chunk():
    with pytest.raises(ValueError):
        ChunkingConfig(chunk_bytes=10, reach=6)


def test_counts_sample_tokens_and_flags_documents_over_limit(spark, sample, at_once):
    counts = queries.document_token_counts(spark, sample).toArrow()
    texts = rows(queries.read_table(spark, sample, "documents"), "doc_id", "text")
    assert rows(counts.drop("n_chunks")) == [
        (*row, row[2] > 4096) for row in at_once(texts)
    ]
    assert max(rows(counts, "n_chunks")) > (1,)
