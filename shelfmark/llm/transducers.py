"""Composition and batch execution of deterministic weighted finite-state transducers."""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from itertools import islice

import numpy as np

from shelfmark.llm.arrays import concat_ranges


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``arc(state, symbol)`` returns (next state, output symbol, weight)."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], tuple[Hashable, Hashable, float]]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which reads this transducer's output. Weights are multiplied."""

        def composed_arc(states, symbol):
            first_state, intermediate, first_weight = self.arc(states[0], symbol)
            second_state, output, second_weight = other.arc(states[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), composed_arc)

    def compile(self, n_symbols: int) -> "Machine":
        """Build transition tables for the states reachable over symbols in ``range(n_symbols)``.

        The start state has id 0.
        """
        states = [self.start]
        state_ids = {self.start: 0}
        targets = []
        weights = []
        for state in states:
            for symbol in range(n_symbols):
                target, _, weight = self.arc(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                targets.append(state_ids[target])
                weights.append(weight)
        return Machine(
            np.reshape(targets, (-1, n_symbols)), np.reshape(weights, (-1, n_symbols))
        )


@dataclass(frozen=True)
class Machine:
    """A compiled transducer, with arc targets and weights indexed by state and symbol."""

    targets: np.ndarray
    weights: np.ndarray

    def run(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the arc weight at each symbol of the given sequences, and 0 elsewhere."""
        indices = concat_ranges(starts, lengths)
        arc_weights = np.zeros(len(symbols))
        symbol_iter = iter(symbols[indices].tolist())
        n_symbols = self.targets.shape[1]
        target_offsets = (self.targets.ravel() * n_symbols).tolist()
        arcs = []
        for length in lengths.tolist():
            state_offset = 0
            for symbol in islice(symbol_iter, length):
                arcs.append(arc := state_offset + symbol)
                state_offset = target_offsets[arc]
        arc_weights[indices] = self.weights.ravel()[arcs]
        return arc_weights
