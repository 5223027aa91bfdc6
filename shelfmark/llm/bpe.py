"""Encode batches of texts as token ids, tokenizing each distinct word only once per batch."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from shelfmark.llm.arrays import texts_to_buffers, buffers_to_arrow, lengths_to_offsets

TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a vocabulary. The rest map to code points starting at 256.
PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
# UTF-8 lead bytes of all characters that are, or may be treated as, whitespace.
WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Sentence terminators and the closing punctuation that may follow them.
SENTENCE_ENDS = (".", "!", "?", "\n", "…", "。")
CLOSING_PUNCTUATION = "\"')]”’"

# Concatenate up to this many distinct words per tokenizer call to amortise call overhead.
WORDS_PER_CALL = 256
# The tiktoken regex engine can overflow its stack on longer strings.
MAX_FAST_CHARS = 100_000


class ByteLevelBpe:
    """A byte-level BPE tokenizer built from a ``tokenizers`` JSON definition.

    Token ids match that library's but are computed with ``tiktoken``, which merges five times as
    fast. Both always start a new token at a space or newline that precedes a visible character,
    regardless of context. Texts are therefore split there and deduplicated before encoding.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "Only byte-level BPE tokenizers that keep the text as it is will do."
            )
        self._definition = definition
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - PRINTABLE_BYTES), start=256)
        )
        self._ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in self._added
        }
        vocab = self._ranks | {
            token.encode(): token_id for token, token_id in self._added.items()
        }
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self.ends_sentence = np.zeros(len(self._token_bytes), bool)
        for token, token_id in vocab.items():
            self._token_bytes[token_id] = len(token)
            token_text = token.decode(errors="replace")
            self.ends_sentence[token_id] = token_text.rstrip(
                CLOSING_PUNCTUATION
            ).endswith(SENTENCE_ENDS)
        self._is_visible = np.ones(256, bool)
        self._is_visible[
            [*WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._added)]
        ] = False
        self._fast = self._general = None  # Loaded lazily in each task.

    def __getstate__(self) -> dict:
        return vars(self) | {"_fast": None, "_general": None}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        data, text_starts = texts_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self._opens_word(data[:-1], data[1:])
        is_boundary[text_starts[1:] - 1] = (
            False  # The lookahead must not cross into the next text.
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = buffers_to_arrow(data, boundaries).dictionary_encode()
        ids, offsets = self._encode_words(words.dictionary)
        # Add the end token as an extra dictionary entry and insert it after each text.
        ids_by_word = pa.LargeListArray.from_arrays(
            np.append(offsets, len(ids) + 1), np.append(ids, np.uint32(end_id))
        )
        first_word_idx = np.searchsorted(boundaries, text_starts)
        word_indices = np.insert(
            words.indices.to_numpy(), first_word_idx[1:], len(words.dictionary)
        )
        encoded = ids_by_word.take(word_indices)
        text_offsets = encoded.offsets.to_numpy()[
            first_word_idx + np.arange(len(first_word_idx))
        ]
        return encoded.values.to_numpy(), text_offsets

    def _opens_word(
        self, current_bytes: np.ndarray, next_bytes: np.ndarray
    ) -> np.ndarray:
        is_word_start = (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
        is_word_start[is_word_start] = self._is_visible[next_bytes[is_word_start]]
        return is_word_start

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = texts_to_buffers(words)
        starts = offsets[:-1]
        can_concat = self._opens_word(
            data[starts], data[np.minimum(starts + 1, offsets[1:] - 1)]
        )
        can_concat[::WORDS_PER_CALL] = False
        joined = buffers_to_arrow(data, np.append(starts[~can_concat], len(data))).view(
            pa.large_string()
        )
        ids = np.concatenate(
            [np.zeros(0, np.uint32), *map(self._ids, joined.to_pylist())]
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _ids(self, text: str) -> np.ndarray:
        if len(text) > MAX_FAST_CHARS:
            self._general = self._general or Tokenizer.from_str(self._definition)
            (encoded,) = self._general.encode_batch_fast(
                [text], add_special_tokens=False
            )
            return np.array(encoded.ids, np.uint32)
        self._fast = self._fast or tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )
        return self._fast.encode_to_numpy(text, allowed_special="all")


def load_tokenizer(path: str | None = None) -> ByteLevelBpe:
    """Load a tokenizer from ``path``, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

    The tokenizer is serialized with the tasks, so executors don't need the file.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return ByteLevelBpe(Path(path).read_text(encoding="utf-8"))


def _is_plain_byte_level(config: dict) -> bool:
    """Check that encoding uses only standard pre-tokenization and merges ranked by token id."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if pre_tokenizer.get("type") != "ByteLevel" or "merges" not in model:
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids)) and not (
        any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
