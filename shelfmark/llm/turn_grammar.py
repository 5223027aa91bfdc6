"""Conversation grammar, and the minimum-cost edits that make a sequence of turns conform to it.

A well-formed conversation is empty, or has an optional system turn followed by user/assistant
pairs. The decoder operates on a one-letter *code* per turn and never reads the text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

from shelfmark.llm.survivors import Transition, Step, ViterbiDecoder, decode_best_path

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
_END = -1

DELETE, INSERT, KEEP, REROLE = "DIKR"

# A code is a role's initial or ``OTHER_ROLE``, in upper case if the turn is truncated. A turn that
# must be deleted is ``UNUSABLE``.
ROLE_INITIALS = "sua"
OTHER_ROLE = "o"
UNUSABLE = "x"
VALID_ROLE_PAIRS = ("su", "ua", "au")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping is free, but a retained truncated turn adds ``truncated``."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something."
            )


class Edit(NamedTuple):
    """A single edit operation.

    ``row`` is the zero-based index of the input turn, or None for an insertion. ``role`` is set
    only for insertions and role changes.
    """

    edit: str
    cost: int
    row: int | None = None
    role: str | None = None


class TurnGrammar:
    """Decodes turn codes into minimum-cost edits, breaking ties alphabetically by edit letters."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        # Two insertions can reach any state except START, whose only advantage is not having to
        # delete a system turn. A path that trails by more than these costs can never be optimal.
        self.beam = 2 * costs.insert + costs.delete
        codes = ROLE_INITIALS + OTHER_ROLE
        self.steps: dict[str, Step] = {
            code: {state: list(self._moves(state, code)) for state in STATES}
            for code in codes + codes.upper() + UNUSABLE
        }
        self._endings = {state: [self._ending(state)] for state in STATES}

    def edits(
        self, codes: Iterable[str], entry: int = START, exit_state: int | None = None
    ) -> Iterator[Edit]:
        """Yield the edits from ``entry`` to ``exit_state``, or by default to a well-formed end."""
        final_step = (
            self._endings
            if exit_state is None
            else {exit_state: [Transition((), _END, 0)]}
        )
        steps = chain(map(self.steps.get, codes), [final_step])
        row = 0
        for edit in chain.from_iterable(decode_best_path(entry, steps, self.beam)):
            if edit.edit != INSERT:
                edit, row = edit._replace(row=row), row + 1
            yield edit

    def crossings(self, codes: str) -> list[tuple[int, int, int]]:
        """Return each surviving (entry, exit, cost) through a segment, in tie-breaking order."""
        path_costs = []
        for entry in STATES:
            decoder = ViterbiDecoder(entry, self.beam)
            for code in codes:
                decoder.advance(self.steps[code])
            path_costs += [(entry, state, cost) for state, cost in decoder.costs()]
        return path_costs

    def route(self, segments: Iterable[tuple[int, Iterable[tuple]]]) -> Iterator[tuple]:
        """Yield (segment, entry, exit) on the best path, given ordered (segment, ``crossings``).

        Runs a second Viterbi pass that treats each segment as one step. The last segment's exit is
        None, because it must be decoded through to a well-formed end.
        """

        def iter_steps() -> Iterator[Step]:
            for segment, path_costs in segments:
                step = {state: [] for state in STATES}
                for entry, exit_state, cost in path_costs:
                    step[entry].append(
                        Transition((segment, entry, exit_state), exit_state, cost)
                    )
                yield step
            yield {
                state: [self._ending(state)._replace(label=None)] for state in STATES
            }

        for (segment, entry, exit_state), next_label in pairwise(
            decode_best_path(START, iter_steps(), self.beam)
        ):
            yield segment, entry, exit_state if next_label else None

    def _moves(self, state: int, code: str) -> Iterator[Transition]:
        """Yield the transitions that consume one turn, in alphabetical order: D, IK, IR, K, R.

        No others are needed. Insert-then-delete is equivalent to delete-then-insert, which sorts
        first, and a second insertion only returns to a state that expects the same role.
        """
        yield _make_transition(state, Edit(DELETE, self._costs.delete))
        if code != UNUSABLE:
            insertion, next_state = self._insertion(state)
            yield from self._ways_to_stay(next_state, code, insertion)
            yield from self._ways_to_stay(state, code)

    def _ways_to_stay(
        self, state: int, code: str, *prior_edits: Edit
    ) -> Iterator[Transition]:
        penalty = self._costs.truncated if code.isupper() else 0
        role, next_state = _next_turn(state)
        if code.lower() == role[0]:
            yield _make_transition(next_state, *prior_edits, Edit(KEEP, penalty))
            return
        if code.lower() == "s" and state == START:
            yield _make_transition(AFTER_SYSTEM, Edit(KEEP, penalty))
        yield _make_transition(
            next_state,
            *prior_edits,
            Edit(REROLE, self._costs.rerole + penalty, role=role)
        )

    def _ending(self, state: int) -> Transition:
        insertions = []
        while state not in (START, AFTER_ASSISTANT):
            insertion, state = self._insertion(state)
            insertions.append(insertion)
        return _make_transition(_END, *insertions)

    def _insertion(self, state: int) -> tuple[Edit, int]:
        role, next_state = _next_turn(state)
        return Edit(INSERT, self._costs.insert, role=role), next_state


def _next_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _make_transition(state: int, *edits: Edit) -> Transition:
    return Transition(edits, state, sum(edit.cost for edit in edits))
