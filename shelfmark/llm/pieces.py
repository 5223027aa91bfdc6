"""Tokenizer adapters that expose token end offsets and safe splice points between chunks."""

import os
from base64 import b64decode
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor

from shelfmark.llm.bpe import (
    MAX_FAST_CHARS,
    WHITESPACE_LEAD_BYTES,
    SPLIT_PATTERN,
    ByteLevelBpe,
)

PIECES_FILE = "piece_bpe_32k.model"

# Round-trip test input: text that common normalisers modify, plus an out-of-vocabulary character.
_PROBE_TEXT = "  A\t\xa0ﬁ é \U0010fffd  "


class ChunkableTokenizer(Protocol):
    """Interface for chunked token counting. Input is UTF-8, and no BOS or EOS tokens are added."""

    n_ids: int

    def count(self, text: bytes) -> int:
        """Return the number of tokens."""

    def encode_with_ends(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their exclusive end offsets in bytes."""

    def may_splice(self, text: bytes, end_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of offsets where splicing is provably safe if both chunks share the token."""


class SentencePieceTokenizer:
    """A SentencePiece BPE tokenizer with byte fallback and no normalisation."""

    def __init__(self, model: bytes):
        self._model = model
        processor = self._processor
        if (
            _supports_nbest(processor)
            or processor.decode(processor.encode(_PROBE_TEXT)) != _PROBE_TEXT
        ):
            raise ValueError(
                "Only BPE models with byte fallback and no normaliser will do."
            )
        self.n_ids = len(processor)
        self._widths = np.array(
            [_token_char_count(processor, i) for i in range(self.n_ids)], np.int16
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_processor"
        }

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids, without BOS or EOS tokens."""
        return np.asarray(self._processor.encode_as_numpy(text))

    def count(self, text: bytes) -> int:
        return len(self.encode(text))

    def encode_with_ends(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and end offsets. A character's byte-fallback tokens share its end offset."""
        ids = self.encode(text)
        char_starts = np.flatnonzero(is_lead_byte(np.frombuffer(text, np.uint8)))
        cumulative_chars = np.cumsum(self._widths[ids], dtype=np.int64)
        prefix_length = cumulative_chars[-1:] - len(
            char_starts
        )  # The model may prepend a space.
        return ids, np.append(char_starts, len(text))[cumulative_chars - prefix_length]

    def may_splice(self, text: bytes, end_offsets: np.ndarray) -> np.ndarray:
        """Allow splicing after any token.

        A token sequence is the encoding of its text if and only if each adjacent pair is the
        encoding of its own text. After splicing, every adjacent pair comes from one of the chunks.
        """
        return np.ones(len(end_offsets), bool)


class HuggingFaceTokenizer(ByteLevelBpe):
    """A byte-level BPE tokenizer from the Hugging Face ``tokenizers`` library."""

    @property
    def n_ids(self) -> int:
        return len(self._token_bytes)

    def count(self, text: bytes) -> int:
        return len(self._ids(text.decode()))

    def encode_with_ends(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids(text.decode())
        return ids, np.cumsum(self._token_bytes[ids], dtype=np.int64)

    def may_splice(self, text: bytes, end_offsets: np.ndarray) -> np.ndarray:
        """Allow splicing only before a space or newline followed by a non-whitespace character.

        The pre-tokenizer always splits there and uses no lookbehind. Elsewhere, two chunks may
        agree on a token only because each contains just part of a contraction or special token.
        """
        padded = np.frombuffer(text + b"\0\0", np.uint8)
        return self._opens_word(padded[end_offsets], padded[end_offsets + 1])


class TiktokenTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tiktoken`` rank file, with no special tokens.

    Rank files omit the pre-tokenization pattern, so the file must be built for ``SPLIT_PATTERN``.
    """

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._ranks = {b64decode(token): int(rank) for token, rank in pairs}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("A rank file must have a token for every byte.")
        self.n_ids = max(self._ranks.values()) + 1
        self._widths = np.zeros(self.n_ids, np.int32)
        self._widths[list(self._ranks.values())] = list(map(len, self._ranks))
        self._encodings = {}  # Loaded lazily in each task.

    def __getstate__(self) -> dict:
        return vars(self) | {"_encodings": {}}

    def count(self, text: bytes) -> int:
        return len(self._ids(text.decode()))

    def encode_with_ends(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids(text.decode())
        return ids, np.cumsum(self._widths[ids], dtype=np.int64)

    def may_splice(self, text: bytes, end_offsets: np.ndarray) -> np.ndarray:
        """Apply the same rule as :class:`HuggingFaceTokenizer`, which pre-tokenizes identically."""
        padded = np.frombuffer(text + b"\0\0", np.uint8)
        return np.isin(padded[end_offsets], list(b" \n")) & ~np.isin(
            padded[end_offsets + 1], list(WHITESPACE_LEAD_BYTES)
        )

    def _ids(self, text: str) -> np.ndarray:
        if len(text) <= MAX_FAST_CHARS:
            return self._encoding(SPLIT_PATTERN).encode_to_numpy(text)
        word_encoding = self._encoding("(?s).+")
        matches = regex.finditer(SPLIT_PATTERN, text)
        ids = (
            token_id
            for match in matches
            for token_id in word_encoding.encode_ordinary(match[0])
        )
        return np.fromiter(ids, np.uint32)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]


def load_chunkable_tokenizer(path: str | None = None) -> ChunkableTokenizer:
    """Load a ``.json`` tokenizer, a ``.tiktoken`` rank file or a SentencePiece model.

    Defaults to ``PIECES_FILE`` under the ``TOKENIZER_DIR`` directory. The tokenizer is serialised
    with the tasks, so executors don't need access to the file.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    if file.suffix == ".json":
        return HuggingFaceTokenizer(file.read_text(encoding="utf-8"))
    return (
        TiktokenTokenizer if file.suffix == ".tiktoken" else SentencePieceTokenizer
    )(file.read_bytes())


def is_lead_byte(byte: int | np.ndarray) -> bool | np.ndarray:
    """Return whether a byte starts a UTF-8 character."""
    return byte & 0xC0 != 0x80


def _token_char_count(processor: SentencePieceProcessor, token_id: int) -> int:
    """Count the characters that start in a token. Byte-fallback tokens have the form ``<0xE2>``."""
    piece = processor.id_to_piece(token_id)
    return (
        int(is_lead_byte(int(piece[1:-1], 16)))
        if processor.is_byte(token_id)
        else len(piece)
    )


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding.

    Only unigram models do, and their tokenization may depend on the entire text.
    """
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True
