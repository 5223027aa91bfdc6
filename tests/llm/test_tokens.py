"""Tests for hashing words without a vocabulary."""

import pyarrow as pa
import pytest

from shelfmark.llm.tokens import END_HASH, WordStream

# Synthetic words of each length that differ in one byte, or only in trailing null bytes.
NEAR_DUPLICATE_STRINGS = [
    "x" * pos + c + "x" * (n - pos)
    for n in range(26)
    for pos in range(n + 1)
    for c in "y\0é"
]


@pytest.mark.parametrize(
    "texts",
    [
        [""],
        [" \t", "", "a"],
        [
            "a\x0bb\xa0c",
            "a \0 \0\0",
            " ".join(NEAR_DUPLICATE_STRINGS),
            *NEAR_DUPLICATE_STRINGS,
        ],
    ],
)
def test_hashes_map_one_to_one_to_vocabulary_ids(texts):
    batch = pa.array(["not in the slice", *texts])[1:]
    indexed = WordStream.of(batch)
    hashed = WordStream.hashed(batch)
    token_ids = indexed.words.tolist()
    hashes = hashed.hashes[hashed.words].tolist()
    assert hashed.lengths.tolist() == indexed.lengths.tolist()
    assert (
        len(set(zip(token_ids, hashes, strict=True)))
        == len(set(token_ids))
        == len(set(hashes))
    )
    assert hashes[0] == hashes[-1] == END_HASH
