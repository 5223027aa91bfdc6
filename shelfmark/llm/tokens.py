"""Vectorised tokenisation and n-gram hashing for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shelfmark.llm.arrays import (
    texts_to_buffers,
    buffers_to_arrow,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# End-of-document token. It also serves as the start token of the next document.
END, END_HASH = 0, xxh3_64_intdigest(b"")

_GAP, _MARK, _WORD = range(3)

_WORD_BYTE_TABLE = bytes(n not in WHITE_SPACE for n in range(256))
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenBatch:
    """The flattened, dictionary-encoded tokens of a batch of texts."""

    vocabulary: pa.Array  # The distinct tokens.
    codes: np.ndarray  # Each token's index in the vocabulary.
    starts: np.ndarray  # Each token's byte offset from the start of the batch.
    offsets: (
        np.ndarray
    )  # Index of each text's first token, followed by the total token count.


def split(
    texts: pa.Array, delimiters: bytes = WHITE_SPACE, marks: bytes = b""
) -> TokenBatch:
    """Split on the ASCII characters in ``delimiters`` (dropped) and ``marks`` (kept as tokens)."""
    data, text_starts = texts_to_buffers(texts)
    class_table = bytes(
        _MARK if n in marks else _GAP if n in delimiters else _WORD for n in range(256)
    )
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    in_word = byte_classes == _WORD
    in_token = byte_classes != _GAP
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_starts] = False
    starts = np.flatnonzero(in_token & ~continues_word[:-1])
    lengths = np.flatnonzero(in_token & ~continues_word[1:]) + 1 - starts
    encoded = buffers_to_arrow(
        data[in_token], lengths_to_offsets(lengths)
    ).dictionary_encode()
    return TokenBatch(
        encoded.dictionary.view(pa.large_string()),
        encoded.indices.to_numpy(),
        starts,
        np.searchsorted(starts, text_starts),
    )


@dataclass(frozen=True)
class WordStream:
    """Documents as one sequence of word ids, with ``END`` at the start and after each document."""

    words: np.ndarray
    hashes: (
        np.ndarray
    )  # Indexed by word id. Unlike ids, hashes are stable across streams.
    lengths: np.ndarray  # Token count of each document, including its ``END``.

    @classmethod
    def of(cls, texts: pa.Array) -> "WordStream":
        """Split on whitespace. Frequent words get low ids, which compress well."""
        tokens = split(texts)
        by_frequency = np.argsort(-np.bincount(tokens.codes), kind="stable")
        word_ids = np.empty(len(by_frequency), np.int32)
        word_ids[by_frequency] = np.arange(len(word_ids)) + 1
        vocabulary = [
            b"",
            *tokens.vocabulary.view(pa.large_binary()).take(by_frequency).to_pylist(),
        ]
        return cls(
            np.insert(word_ids[tokens.codes], tokens.offsets, END),
            np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64),
            np.diff(tokens.offsets) + 1,
        )

    @classmethod
    def hashed(cls, texts: pa.Array) -> "WordStream":
        """Split on whitespace, using positions as word ids to avoid building a vocabulary.

        The tokens match those from :meth:`of`, but the word hashes differ.
        """
        data, text_starts = texts_to_buffers(texts)
        # Separate texts with a leading space, and pad the end so any word can be read as 16 bytes.
        padded = np.insert(data, text_starts, ord(" ")).tobytes() + b" " * 16
        boundaries = (
            np.flatnonzero(
                np.diff(np.frombuffer(padded.translate(_WORD_BYTE_TABLE), bool))
            )
            + 1
        )
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]
        offsets = np.searchsorted(starts, text_starts + np.arange(len(text_starts)))
        hashes = np.insert(_hash_words(padded, starts, lengths), offsets, END_HASH)
        return cls(np.arange(len(hashes)), hashes, np.diff(offsets) + 1)

    def documents(self) -> np.ndarray:
        """Return the document index at each position, or -1 for the leading ``END``."""
        return np.repeat(
            np.arange(-1, len(self.lengths), dtype=np.int32), [1, *self.lengths]
        )

    def reach(self) -> np.ndarray:
        """Return the length of the longest n-gram ending at each position within its document."""
        return np.concatenate(
            [[0], concat_ranges(np.full(len(self.lengths), 2), self.lengths)]
        )

    def ngram_keys(self, order: int) -> Iterator[np.ndarray]:
        """For n from 1 to ``order``, yield the 64-bit hash of the n tokens ending at each position.

        A hash identifies a valid n-gram only where :meth:`reach` is at least n.
        """
        keys = word_hashes = self.hashes[self.words]
        yield keys
        for _ in range(1, order):
            keys = longer_keys(np.roll(keys, 1), word_hashes)
            yield keys


def longer_keys(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine history keys and last-word hashes into n-gram keys. Overwrites ``histories``."""
    return _splitmix64_finalise(histories) + words


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words of up to 16 bytes by mixing two integers, and longer words one by one (XXH3)."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = uint64_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    hashes += lengths.view(np.uint64) * 0x9E3779B97F4A7C15
    hashes = _splitmix64_finalise(hashes)
    over_8_bytes = np.flatnonzero(lengths > 8)
    second_blocks = uint64_view[starts[over_8_bytes] + 8] & _PREFIX_MASKS.take(
        lengths[over_8_bytes] - 8, mode="clip"
    )
    hashes[over_8_bytes] = _splitmix64_finalise(hashes[over_8_bytes] ^ second_blocks)
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    spans = zip(starts[over_16_bytes].tolist(), lengths[over_16_bytes].tolist())
    hashes[over_16_bytes] = [
        xxh3_64_intdigest(data[start : start + length]) for start, length in spans
    ]
    return hashes


def _splitmix64_finalise(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys ^= keys >> shift
        keys *= factor
    keys ^= keys >> 31
    return keys
