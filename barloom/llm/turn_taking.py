"""Row-by-row dynamic programming for minimum-cost conversation repair.

A well-formed conversation is empty, or has at most one system message followed by user/assistant
message pairs. Roles are identified by their first letter. A four-state machine accepts this grammar,
so a repair is a minimum-cost path through it. The repair's *audit* string lists the edits on that
path: Delete, Insert, Keep, Rerole.
"""

from dataclasses import astuple, dataclass
from functools import lru_cache

START, PROMPTED, ASKED, ANSWERED = STATES = range(4)

# Indexed by state: the expected role, the state it leads to, and the insertions needed to end the conversation.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
STATE_AFTER_EXPECTED_ROLE = (ASKED, ASKED, ANSWERED, ASKED)
CLOSING_EDITS = ("", "II", "I", "")

# (state, minimum cost) for each reachable state, in lexicographic order of the paths' audit strings.
Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((START, 0),)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a row is free; any truncated row not deleted adds the `truncated` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                f"no cost may be negative, and an insertion must cost something, got {self}"
            )

    def of(self, edit: str, defect: str | None) -> int:
        penalty = self.truncated if defect == "truncated" else 0
        return {
            "D": self.delete,
            "I": self.insert,
            "K": penalty,
            "R": self.rerole + penalty,
        }[edit]


def get_next_state(state: int, edit: str, role_initial: str) -> int:
    if edit == "D":
        return state
    return (
        PROMPTED
        if edit == "K" and role_initial == "s"
        else STATE_AFTER_EXPECTED_ROLE[state]
    )


class RepairPlanner:
    """Dynamic programming steps for given edit costs, LRU-cached because conversations often share a prefix."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self.moves, self.advance = (
            lru_cache(maxsize=1024)(method) for method in (self.moves, self.advance)
        )

    def moves(
        self, role_initial: str, defect: str | None
    ) -> list[dict[int, tuple[int, str]]]:
        """Return a row's best (cost, audit) by source and target state, including any insertions before the row."""
        transitions = []
        for state in STATES:
            best = {}
            for insertions in ("", "I", "II"):
                edits = "D"
                if defect not in ("blank", "duplicate"):
                    edits += (
                        "KR"
                        if role_initial == EXPECTED_ROLE[state][0]
                        or (role_initial, state) == ("s", START)
                        else "R"
                    )
                for edit in edits:
                    candidate = (
                        len(insertions) * self.costs.insert
                        + self.costs.of(edit, defect),
                        insertions + edit,
                    )
                    target = get_next_state(state, edit, role_initial)
                    best[target] = min(candidate, best.get(target, candidate))
                state = STATE_AFTER_EXPECTED_ROLE[state]
            transitions.append(best)
        return transitions

    def advance(
        self, frontier: Frontier, role_initial: str, defect: str | None
    ) -> tuple[Frontier, int]:
        """Return the frontier after one more row, and a backpointer byte with two bits per state's predecessor.

        Every audit string in a frontier ends with an edit of the same row, so none is a prefix of another.
        Their order is therefore enough to break later ties, and the strings need not be stored.
        """
        best = {}
        for rank, (source, path_cost) in enumerate(frontier):
            for target, (cost, audit) in self.moves(role_initial, defect)[
                source
            ].items():
                path = path_cost + cost, (rank, audit), source
                best[target] = min(path, best.get(target, path))
        sorted_states = sorted(best, key=lambda target: best[target][1])
        backpointers = sum(
            source << 2 * target for target, (_, _, source) in best.items()
        )
        return (
            tuple((target, best[target][0]) for target in sorted_states),
            backpointers,
        )

    def last_state(self, frontier: Frontier) -> int:
        """Return the best path's state after the last row, taking the cost of its `CLOSING_EDITS` into account."""
        return min(
            frontier,
            key=lambda entry: entry[1]
            + len(CLOSING_EDITS[entry[0]]) * self.costs.insert,
        )[0]


def trace_back(backpointers: bytes, final_state: int) -> list[int]:
    """Reconstruct the path: the state before each backpointer byte, followed by `final_state`."""
    path = [final_state]
    for byte in reversed(backpointers):
        path.append(byte >> 2 * path[-1] & 3)
    return path[::-1]


def compose_backpointers(backpointers: bytes) -> int:
    """Compose a sequence of backpointer bytes into a single equivalent byte."""
    return sum(trace_back(backpointers, state)[0] << 2 * state for state in STATES)
