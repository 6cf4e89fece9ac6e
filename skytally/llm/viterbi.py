"""Streaming Viterbi decoding of the minimum-cost edits that make conversation turns alternate.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
An edit script has one of K (keep), R (reassign role) or D (delete) per turn, plus I for each
inserted empty turn. Ties between minimum-cost scripts are broken lexicographically.

Each state has a survivor path: its best script so far. Survivors form a reference-counted tree of
backpointers. A branch is freed when its last survivor is pruned. Once the root has a single child,
all survivors share that step and it is emitted, so only the unresolved suffixes stay in memory.
"""

from collections.abc import Iterator
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
STATE_BY_ROLE_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_BY_STATE = {USER: "user", ASSISTANT: "assistant"}

# Insertions required to complete a conversation from each state.
CLOSING_EDITS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}


class EditCosts(NamedTuple):
    """The cost of each edit (must be positive) and the penalty for keeping a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def of(self, edits: str, is_truncated: bool = False) -> int:
        """Return the total cost of one turn's edits."""
        cost_by_edit = {"K": 0, "R": self.rerole, "D": self.delete, "I": self.insert}
        return sum(map(cost_by_edit.get, edits)) + self.truncated * (
            is_truncated and "D" not in edits
        )

    @property
    def greatest_lead(self) -> int:
        """Upper bound on the difference in remaining cost between any two states.

        One state can match another with two insertions, or one insertion and a deleted system turn.
        """
        return self.insert + max(self.insert, self.delete)


class Symbol(NamedTuple):
    """Decoder input for one turn. ``role`` is the state that the turn's role maps to, if any."""

    role: int | None
    must_go: bool = False
    is_truncated: bool = False


class Step(NamedTuple):
    """The edits for one turn and the state before they are applied."""

    state: int
    edits: str


def next_speaker(state: int) -> int:
    """Return the state reached after inserting a turn or reassigning its role."""
    return ASSISTANT if state == USER else USER


class _Node:
    __slots__ = ("parent", "step", "references", "children")

    def __init__(self, parent: "_Node | None", step: Step | None):
        self.parent, self.step = parent, step
        # Count one reference per child, plus one while a survivor path ends at this node.
        self.references, self.children = 1, []
        if parent is not None:
            parent.references += 1
            parent.children.append(self)

    def release(self) -> None:
        node = self
        node.references -= 1
        while not node.references:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1


# One (state, cost relative to the minimum) pair per survivor, ordered by edit script.
_Frontier = tuple[tuple[int, int], ...]


class Trellis:
    """Computes transitions between frontiers, memoized because few distinct frontiers exist.

    Survivors share the emitted prefix and end at the same turn, so no script is a prefix of
    another. Their order therefore depends only on their full unresolved suffixes, and later edits
    cannot change it. Sorting by parent and then by the new edits compares two tied suffixes in
    full without rescanning them.
    """

    def __init__(self, costs: EditCosts = EditCosts()):
        if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
            raise ValueError(
                "every edit must cost something, and no surcharge less than nothing"
            )
        self.costs = costs
        self._known: dict[tuple[_Frontier, Symbol], tuple] = {}

    def advance(
        self, frontier: _Frontier, symbol: Symbol
    ) -> tuple[_Frontier, list[tuple[int, Step]], int]:
        """Return the next frontier, its (parent, step) backpointers and the added minimum cost."""
        if (frontier, symbol) not in self._known:
            best_by_state = {}
            for parent, (state, relative_cost) in enumerate(frontier):
                for edits, next_state in _iter_transitions(state, symbol):
                    candidate = (
                        relative_cost + self.costs.of(edits, symbol.is_truncated),
                        parent,
                        edits,
                    )
                    best_by_state[next_state] = min(
                        candidate, best_by_state.get(next_state, candidate)
                    )
            min_cost = min(best_by_state.values())[0]
            survivors = sorted(
                (parent, Step(frontier[parent][0], edits), state, cost - min_cost)
                for state, (cost, parent, edits) in best_by_state.items()
                if cost - min_cost <= self.costs.greatest_lead
            )
            next_frontier = tuple(survivor[2:] for survivor in survivors)
            self._known[frontier, symbol] = (
                next_frontier,
                [survivor[:2] for survivor in survivors],
                min_cost,
            )
        return self._known[frontier, symbol]


def _iter_transitions(state: int, symbol: Symbol) -> Iterator[tuple[str, int]]:
    """Yield every (edits, next state) transition that consumes a turn.

    At most two insertions are tried, since a third would only undo the second.
    """
    for inserts in ("", "I", "II"):
        yield inserts + "D", state
        if not symbol.must_go:
            if symbol.role == next_speaker(state) or (state, symbol.role) == (
                START,
                SYSTEM,
            ):
                yield inserts + "K", symbol.role
            yield inserts + "R", next_speaker(state)
        state = next_speaker(state)


class Decoder:
    """Decodes a conversation, or a segment of one, emitting one `Step` per turn."""

    def __init__(self, trellis: Trellis, entry: int = START):
        self._trellis = trellis
        self._front: _Frontier = ((entry, 0),)
        self._least = 0
        self._root = _Node(None, None)
        self._leaves = [self._root]

    def push(self, symbol: Symbol) -> list[Step]:
        """Consume the next turn and return any new steps shared by all survivors."""
        self._front, backpointers, added_cost = self._trellis.advance(
            self._front, symbol
        )
        self._least += added_cost
        previous_leaves = self._leaves
        self._leaves = [
            _Node(previous_leaves[parent], step) for parent, step in backpointers
        ]
        return self._release(previous_leaves)

    def outcomes(self) -> list[tuple[int, int]]:
        """Return the state and total cost of each survivor, ordered by edit script."""
        return [
            (state, self._least + relative_cost) for state, relative_cost in self._front
        ]

    def best_end(self) -> int:
        """Return the final state with the lowest total cost, including closing edits."""
        edit_cost = self._trellis.costs.of
        return min(
            self._front,
            key=lambda survivor: survivor[1] + edit_cost(CLOSING_EDITS[survivor[0]]),
        )[0]

    def finish(self, final_state: int) -> list[Step]:
        """Select the survivor ending in ``final_state`` and return its remaining steps."""
        pruned_leaves = [
            leaf
            for leaf, (state, _) in zip(self._leaves, self._front)
            if state != final_state
        ]
        return self._release(pruned_leaves)

    def _release(self, leaves: list[_Node]) -> list[Step]:
        for leaf in leaves:
            leaf.release()
        resolved_steps = []
        while self._root.references == 1 and self._root.children:
            self._root = self._root.children.pop()
            self._root.parent = None
            resolved_steps.append(self._root.step)
        return resolved_steps


def find_boundary_states(
    segments: list[list[list[tuple[int, int]]]], costs: EditCosts
) -> list[int]:
    """Return the optimal script's states before, between and after a conversation's segments.

    Each segment is a list of `Decoder.outcomes` results, indexed by entry state.
    """
    remaining_costs, choices = [costs.of(CLOSING_EDITS[state]) for state in STATES], []
    for outcomes_by_entry in reversed(segments):
        best_outcomes = [
            min(outcomes, key=lambda x: x[1] + remaining_costs[x[0]])
            for outcomes in outcomes_by_entry
        ]
        remaining_costs = [
            cost + remaining_costs[state] for state, cost in best_outcomes
        ]
        choices.append(best_outcomes)
    states = [START]
    for best_outcomes in reversed(choices):
        states.append(best_outcomes[states[-1]][0])
    return states
