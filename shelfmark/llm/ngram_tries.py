"""Compact n-gram count tries that take only a few bytes per n-gram to shuffle and store."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

from shelfmark.llm.arrays import unique_with_inverse, pack, unpack
from shelfmark.llm.tokens import END_HASH, longer_keys


@dataclass(frozen=True)
class Trie:
    """Stores each n-gram as its first word and the index of its suffix among the (n - 1)-grams.

    A bigram's suffix is a word. Words stored only as part of longer n-grams have a count of zero.
    """

    hashes: np.ndarray  # Word hashes.
    counts: list[np.ndarray]  # One array per order, starting at 1.
    links: list[
        tuple[np.ndarray, np.ndarray]
    ]  # Suffix and first-word indices per order, from 2.

    def __len__(self) -> int:
        return sum(map(len, self.counts))

    @classmethod
    def of(
        cls,
        tokens: np.ndarray,
        unigram_pos: np.ndarray,
        end_pos: np.ndarray,
        order: int,
    ) -> "Trie":
        """Count hashed ``tokens`` at ``unigram_pos`` and longer n-grams ending at ``end_pos``."""
        word_positions, links = [unigram_pos, end_pos], []
        nodes = len(unigram_pos) + np.arange(len(end_pos))
        for n in range(2, order + 1):
            # An n-gram that begins with an end token starts a document, so it can't be extended.
            can_extend = (tokens[end_pos - n + 2] != END_HASH) | (n == 2)
            end_pos = end_pos[can_extend]
            suffixes = nodes[can_extend]
            nodes = np.arange(can_extend.sum())
            links.append((suffixes, sum(map(len, word_positions)) + nodes))
            word_positions.append(end_pos - n + 1)
        hashes = tokens[np.concatenate(word_positions)]
        counts = [
            np.arange(len(hashes)) < len(unigram_pos),
            *(np.ones(len(suffix_idx)) for suffix_idx, _ in links),
        ]
        return cls.merge([cls(hashes, counts, links)])

    @classmethod
    def merge(cls, tries: list["Trie"]) -> "Trie":
        """Merge tries, deduplicating and sorting their n-grams and summing the counts."""

        def sum_counts(n: int, inverse_indices: list[np.ndarray]) -> np.ndarray:
            all_counts = np.concatenate([trie.counts[n] for trie in tries])
            return np.bincount(np.concatenate(inverse_indices), all_counts).astype(
                np.int64
            )

        hashes, word_maps = unique_with_inverse([trie.hashes for trie in tries])
        node_maps, counts, links = word_maps, [sum_counts(0, word_maps)], []
        for n, level in enumerate(zip(*(trie.links for trie in tries)), start=1):
            remapped_codes = [
                node_map[suffixes] * len(hashes) + word_map[first_words]
                for node_map, word_map, (suffixes, first_words) in zip(
                    node_maps, word_maps, level
                )
            ]
            codes, node_maps = unique_with_inverse(remapped_codes)
            counts.append(sum_counts(n, node_maps))
            links.append(np.divmod(codes, len(hashes)))
        return cls(hashes, counts, links)

    def packed(self) -> list[bytes]:
        codes = (
            suffixes * len(self.hashes) + first_words
            for suffixes, first_words in self.links
        )
        deltas = (
            np.diff(values, prepend=values.dtype.type(0))
            for values in (self.hashes, *codes)
        )
        return [*map(pack, deltas), *map(pack, self.counts)]

    @classmethod
    def unpacked(cls, packed: list[bytes]) -> "Trie":
        order = len(packed) // 2
        hashes, *codes = (np.cumsum(unpack(deltas)) for deltas in packed[:order])
        counts = [unpack(buffer).view(np.int64) for buffer in packed[order:]]
        return cls(
            hashes,
            counts,
            [np.divmod(level.view(np.int64), len(hashes)) for level in codes],
        )

    def keys(self, n: int) -> np.ndarray:
        """Return the n-gram hash keys, matching those computed by :class:`WordStream`."""
        return reduce(longer_keys, self._words(n))

    def history_keys(self, n: int) -> np.ndarray:
        """Return the hash key of each n-gram's history (all but its last word)."""
        *history, _ = self._words(n)
        return reduce(longer_keys, history)

    def _words(self, n: int) -> Iterator[np.ndarray]:
        nodes = np.arange(len(self.counts[n - 1]))
        for suffixes, first_words in reversed(self.links[: n - 1]):
            yield self.hashes[first_words[nodes]]
            nodes = suffixes[nodes]
        yield self.hashes[nodes]
