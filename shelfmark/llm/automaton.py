"""A smoothed n-gram model as a weighted automaton with failure arcs.

The construction is from Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing
Statistical Language Models" (ACL 2003). A state is a history that was seen in training. It has an
arc for each word that followed it, and a failure arc to the history without its oldest word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfmark.llm.tokens import END, WordStream

# The state of the empty history. It has an arc for every word, including out-of-vocabulary words.
ROOT = 0

# A stream is split into lanes of this many tokens, which are traversed in lockstep.
LANE_TOKENS = 32


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for estimating probabilities from n-gram counts.

    The root adds ``pseudo_count`` to each word's count, with one extra entry for unknown words.
    Every other history h uses its lower-order distribution as a Dirichlet prior:

        p(w | h) = (c(hw) + a * p(w | shorter h)) / (c(h) + a),   a = strength * c(h) ** growth

    This is Witten-Bell smoothing with the number of distinct successors estimated by Heaps' law.
    It only needs counts, which avoids grouping all successors of a frequent word in one place.
    """

    pseudo_count: float = 0.1
    strength: float = 8.0
    growth: float = 0.8

    def at_root(self, counts: np.ndarray, n_tokens: int, vocab_size: int) -> np.ndarray:
        return (counts + self.pseudo_count) / (
            n_tokens + self.pseudo_count * (vocab_size + 1)
        )

    def failure(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the backoff weight: the probability mass assigned to the shorter history."""
        return self.strength / (history_counts ** (1 - self.growth) + self.strength)


@dataclass(frozen=True)
class BackoffAutomaton:
    """The states and arcs reachable by one word stream. Weights are log10 probabilities."""

    labels: int
    arc_keys: np.ndarray  # state * labels + word, sorted.
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def compile(
        cls,
        stream: WordStream,
        counts: Sequence[np.ndarray],
        n_tokens: int,
        vocab_size: int,
        smoothing: Smoothing,
    ) -> "BackoffAutomaton":
        """Build the automaton. ``counts[n - 1]`` holds training counts per n-gram, in key order.

        ``n_tokens`` and ``vocab_size`` describe the training text.
        """
        n_labels = len(stream.hashes)
        order = len(counts)
        max_orders = stream.reach()
        arcs, failures = [], [([ROOT], [0.0])]
        # The previous order's n-grams, and the id of the one ending at each position.
        lower_order = _NgramTable(
            np.array([n_tokens]), np.ones(1), np.array([ROOT], np.int32)
        )
        lower_order_ids = np.zeros(len(max_orders), np.int32)
        n_states = 1
        for n, (keys, count) in enumerate(
            zip(stream.ngram_keys(order), counts), start=1
        ):
            positions, ngram_ids = _factorize_keys(keys, (max_orders >= n) | (n == 1))
            history = lower_order_ids[positions - 1]
            suffix = lower_order_ids[positions]
            word = stream.words[positions]
            if n == 1:
                probability = smoothing.at_root(count, n_tokens, vocab_size)
            else:
                backoff = smoothing.failure(lower_order.count)
                mass_per_count = (1 - backoff) / np.maximum(lower_order.count, 1)
                probability = count * mass_per_count[history]
                probability += backoff[history] * lower_order.probability[suffix]

            target = lower_order.target[suffix]
            if n < order:
                # After an END token, the history resets to the start-of-document context.
                states = np.flatnonzero((count > 0) & ((word != END) | (n == 1)))
                failures.append(
                    (target[states], np.log10(smoothing.failure(count[states])))
                )
                target[states] = np.arange(n_states, n_states := n_states + len(states))
            seen = (count > 0) | (n == 1)
            key = (
                lower_order.target[history[seen]].astype(np.int64) * n_labels
                + word[seen]
            )
            by_key = np.argsort(key)
            arcs.append(
                (key[by_key], target[seen][by_key], np.log10(probability[seen])[by_key])
            )
            lower_order = _NgramTable(count, probability, target)
            lower_order_ids = ngram_ids
        # State ids increase with n-gram order, so the concatenated arcs are already sorted.
        return cls(
            n_labels,
            *map(np.concatenate, zip(*arcs)),
            *map(np.concatenate, zip(*failures)),
        )

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume a word per state, backing off until an arc matches. Return states and weights."""
        states = states.astype(np.int64)
        weights = np.zeros(len(words))
        pending = np.arange(len(words))
        while len(pending):
            keys = states[pending] * self.labels + words[pending]
            by_key = np.argsort(keys)  # Sorted lookups have better CPU cache locality.
            keys, pending = keys[by_key], pending[by_key]
            arcs = np.minimum(
                np.searchsorted(self.arc_keys, keys), len(self.arc_keys) - 1
            )
            found = self.arc_keys[arcs] == keys
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, words: np.ndarray, order: int) -> np.ndarray:
        """Return the weight of each token in a left-to-right traversal.

        A state holds fewer than ``order`` words, so a lane starting ``order - 1`` tokens early is
        in the correct state at its first token. The step count is thus independent of text length.
        """
        overlap = order - 1
        padded = np.pad(
            words, (overlap, -len(words) % LANE_TOKENS), constant_values=END
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + LANE_TOKENS)[
            ::LANE_TOKENS
        ]
        states = np.full(len(lanes), ROOT)
        weights = np.empty(lanes.shape)
        for column in range(lanes.shape[1]):
            states, weights[:, column] = self.step(states, lanes[:, column])
        return weights[:, overlap:].ravel()[: len(words)]

    def root_weights(self) -> np.ndarray:
        """Return the unigram weight of each word."""
        return self.arc_weights[: self.labels]


class _NgramTable(NamedTuple):
    """The count, probability and target state of each distinct n-gram of one order."""

    count: np.ndarray
    probability: np.ndarray
    target: np.ndarray


def _factorize_keys(
    keys: np.ndarray, valid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one position per distinct valid key, in key order, and each position's dense rank."""
    positions = np.flatnonzero(valid).astype(np.int32)[np.argsort(keys[valid])]
    sorted_keys = keys[positions]
    is_first = np.ones(len(positions), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    ranks = np.zeros(len(keys), np.int32)
    ranks[positions] = np.cumsum(is_first, dtype=np.int32) - 1
    return positions[is_first], ranks
