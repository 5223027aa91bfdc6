"""Online Viterbi decoding, which emits the best path incrementally without a final traceback.

Each state keeps one *survivor*, the best path that ends in it. The survivors' backpointers form a
reference-counted tree, and a node is removed once no survivor or child refers to it. When the root
has a single child, all survivors descend from that child. Its label is then final regardless of
later input, so it is emitted and released. Only the undecided part of the tree stays in memory.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple


class Transition(NamedTuple):
    """A trellis edge that emits ``label``, leads to ``state`` and adds ``cost``."""

    label: object
    state: int
    cost: int


# The transitions available from each state at one step. Between paths of equal cost, the one with
# the earlier listed transition at the point of divergence wins.
Step = Mapping[int, Sequence[Transition]]


class _Node:
    __slots__ = ("parent", "label", "references", "children")

    def __init__(self, parent: "_Node | None", label: object):
        self.parent = parent
        self.label = label
        self.references = 1
        self.children = []
        if parent:
            parent.references += 1
            parent.children.append(self)


class ViterbiDecoder:
    """Tracks the best paths from state ``entry`` through the steps processed so far.

    Paths that exceed the lowest cost by more than ``beam`` are pruned, so that a state that can no
    longer win doesn't keep the tree from coalescing. The result is exact if the remaining costs
    from any two states differ by at most ``beam``.

    Attributes:
        undecided: The number of nodes in the tree below its root.
    """

    def __init__(self, entry: int, beam: float):
        self.undecided = 0
        self._beam = beam
        self._root = _Node(None, None)
        self._paths = [(entry, 0, self._root)]

    def costs(self) -> list[tuple[int, int]]:
        """Return the (state, cost) of each survivor, in tie-breaking order."""
        return [(state, cost) for state, cost, _ in self._paths]

    def advance(self, step: Step) -> list:
        """Process one step and return the labels that became final.

        Survivors are sorted by their full undecided suffixes, and extending them in that order
        preserves the sort. The first of two tied candidates is therefore the one that a comparison
        starting at their common ancestor would choose, however far back that ancestor is.
        """
        best = {}
        for state, cost, node in self._paths:
            for label, target, transition_cost in step.get(state, ()):
                if target not in best or cost + transition_cost < best[target][0]:
                    best.pop(target, None)
                    best[target] = cost + transition_cost, node, label
        max_cost = min(cost for cost, _, _ in best.values()) + self._beam
        previous_paths = self._paths
        self._paths = [
            (state, cost, _Node(node, label))
            for state, (cost, node, label) in best.items()
            if cost <= max_cost
        ]
        self.undecided += len(self._paths)
        for _, _, node in previous_paths:
            self._release(node)
        return self._coalesced()

    def _release(self, node: _Node) -> None:
        node.references -= 1
        while node.references == 0:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1
            self.undecided -= 1

    def _coalesced(self) -> list:
        labels = []
        while self._root.references == 1 and self._root.children:
            (self._root,) = self._root.children
            self._root.parent = None
            labels.append(self._root.label)
        self.undecided -= len(labels)
        return labels


def decode_best_path(entry: int, steps: Iterable[Step], beam: float) -> Iterator:
    """Yield the best path's labels as they become final. The last step must have one target."""
    decoder = ViterbiDecoder(entry, beam)
    for step in steps:
        yield from decoder.advance(step)
