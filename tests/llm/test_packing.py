"""Test that packing round-trips token IDs and that its splits match an exhaustive search."""

from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmark.llm import packing
from shelfmark.llm.bpe import ByteLevelBpe
from shelfmark.llm.packing import (
    Layout,
    find_optimal_splits,
    pack_documents,
    build_training_sequences,
)
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, prose

examples = settings(deadline=None, derandomize=True, database=None, max_examples=400)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　aé7.'<😀",
    " ",
    "\n",
    "the",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_json):
    return ByteLevelBpe(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of(tokenizer_json):
    encode = Tokenizer.from_str(tokenizer_json).encode
    return lambda text: [*encode(text or "", add_special_tokens=False).ids, 0]


@examples
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, ids_of, texts):
    ids, offsets = tokenizer.encode(pa.array(texts), end_id=0)
    ids_per_text = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert ids_per_text == list(map(ids_of, texts))


def test_rejects_tokenizer_that_modifies_input(tokenizer_json):
    prefix_tokenizer = Tokenizer.from_str(tokenizer_json)
    prefix_tokenizer.pre_tokenizer.add_prefix_space = True
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(prefix_tokenizer.to_str())


@examples
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=25)
)
def test_splits_have_minimum_cost(steps):
    gaps, penalties = zip((0, 0), *steps)
    positions = list(accumulate(gaps))
    penalty = dict(zip(positions, penalties))

    @cache
    def min_cost(end: int) -> int:
        starts = [start for start in positions if 0 < end - start <= 10]
        costs = (
            min_cost(start) + 10 - (end - start) + penalty[end] for start in starts
        )
        return min(costs, default=0)

    splits = find_optimal_splits(positions, penalties, 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert all(0 < b - a <= 10 for a, b in pairwise(splits))
    assert sum(10 - (b - a) + penalty[b] for a, b in pairwise(splits)) == min_cost(
        positions[-1]
    )


def test_packed_chunks_reconstruct_documents_in_order(
    spark, tokenizer, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "STRETCH_BYTES", 4000)
    monkeypatch.setattr(packing, "MAX_RUNS", 40)
    corpus = [row[:2] for row in EDGE_CASE_ROWS] + [
        (100 + n, prose(n)) for n in range(60)
    ]
    packed_df = pack_documents(documents(spark, corpus), tokenizer, Layout(window=128))
    columns = "sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", "ids"

    restored, seq_lengths = [], defaultdict(int)
    for seq_id, offset, doc_id, start, length, total, ids in (
        chunks := rows(packed_df, *columns)
    ):
        if start == 0:
            restored.append((doc_id, total, []))
        assert (offset, doc_id, start) == (
            seq_lengths[seq_id],
            restored[-1][0],
            len(restored[-1][2]),
        )
        restored[-1][2].extend(np.frombuffer(ids, "<u4", length).tolist())
        seq_lengths[seq_id] += length
    expected = sort_rows(
        (doc_id, len(ids_of(text)), ids_of(text)) for doc_id, text in corpus
    )
    assert sort_rows(restored) == expected and max(seq_lengths.values()) <= 128
    assert [row[0] for row in restored] == [row[0] for row in expected]

    reordered_df = pack_documents(
        documents(spark, corpus[::-1], 7), tokenizer, Layout(window=128)
    )
    assert rows(reordered_df, *columns) == chunks


def test_rows_with_duplicate_ids_are_distributed_across_runs(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "STRETCH_BYTES", 4000)
    packed_df = pack_documents(
        documents(spark, [(None, prose(n)) for n in range(50)]), tokenizer
    )
    assert len({seq_id >> 32 for (seq_id,) in rows(packed_df, "sequence_id")}) > 3


def test_sequences_end_at_sentence_boundaries_and_are_padded(spark, tokenizer, ids_of):
    first = "One two three."
    second = ' He said "four five."'
    third = " Six seven eight nine ten."
    docs_df = documents(spark, [(1, first + second + third), (2, "End.")])
    sequences = rows(
        build_training_sequences(docs_df, tokenizer, Layout(window=12), pad_id=-1)
    )
    expected = [ids_of(first + second)[:-1], ids_of(third) + ids_of("End.")]
    padded = [
        (n, len(ids), ids + [-1] * (12 - len(ids))) for n, ids in enumerate(expected)
    ]
    assert sequences == padded


def test_empty_input_returns_no_chunks(spark, tokenizer):
    assert rows(pack_documents(documents(spark, []), tokenizer)) == []
